"""One versioned store that every job reads and writes.

A version names, for each table, the folders that hold its rows. A job reads the newest
version, writes its rows to new folders and then publishes a version that names them, in
one step. Until then nobody sees anything of the job; from then on the next job reads what
it wrote. Appending rows copies nothing, and readers of an older version keep its files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.plans.context import Context
from replenish.sources.tables import SCHEMAS, Tables, empty_table, table_path


def _month(path: str) -> str:
    """The month (yyyy-MM) in the name of a folder that holds one."""
    return path.rsplit("month=", 1)[-1]


class StoreConflict(RuntimeError):
    """Another job published a version first; run the job again on that one."""


class Store:
    """The newest version of the store in ``root`` at the time of opening.

    ``root`` must be a folder that all executors share. ``commit`` moves this object to the
    version that it publishes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = max(self._versions(), default=None)
        if self.version is None:
            raise FileNotFoundError(f"no store in {self.root}")
        rows = spark.read.text(self._manifest(self.version), wholetext=True)
        self.parts: dict[str, list[str]] = json.loads(rows.first()["value"])

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables_dir: str) -> Store:
        """A new store whose first version is the tables of a folder, read where they are."""
        store = cls.__new__(cls)
        store.spark, store.root, store.version = spark, root.rstrip("/"), 0
        store.parts = {}
        for name in SCHEMAS:
            path = table_path(tables_dir, name)
            if store._exists(path):
                store.parts[name] = [path]
        store._publish(store.parts, 0)
        return store

    def read(self, name: str) -> DataFrame:
        """The rows of a table in this version."""
        paths = self.parts.get(name, [])
        if name in SCHEMAS:
            if not paths:
                return empty_table(self.spark, name)
            return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def read_months(self, name: str, first: dt.date, last: dt.date) -> DataFrame | None:
        """The rows from ``first`` to ``last`` of a table stored by month; no other month is
        opened. None if there are none of those months."""
        low, high = (f"{d:%Y-%m}" for d in (first, last))
        paths = [p for p in self.parts.get(name, []) if low <= _month(p) <= high]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).filter(F.col("date").between(first, last))

    def context(self, as_of=None) -> Context:
        """The tables of this version for a job; the business day defaults to the newest
        stored stock day."""
        run = Context(self.spark, self.root, as_of)
        run.tables = Tables(self.spark, self.root).replaced(**{n: self.read(n) for n in SCHEMAS})
        return run

    def commit(
        self,
        append: dict[str, DataFrame] | None = None,
        replace: dict[str, DataFrame] | None = None,
        months: dict[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Publish a version with rows added to some tables and others replaced whole, all
        or nothing; returns what was written. Appending no rows changes nothing.

        Tables in ``months`` are stored by the month of their ``date``: the rows given
        replace all rows of the months in which they lie, and other months stay.

        The rows may be computed from the version being replaced: its files stay.
        """
        parts, written = dict(self.parts), {}
        for kept, tables in ((True, append or {}), (False, replace or {})):
            for name, rows in tables.items():
                path = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
                rows.write.parquet(path)
                written[name] = self.spark.read.schema(rows.schema).parquet(path)
                if not kept:
                    parts[name] = [path]
                elif not written[name].isEmpty():
                    parts[name] = [*parts.get(name, []), path]
        for name, rows in (months or {}).items():
            path = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
            by_month = rows.withColumn("month", F.date_format("date", "yyyy-MM"))
            # the rows of one month are few enough for one file
            by_month.repartition("month").write.partitionBy("month").parquet(path)
            new = [f"{path}/{folder}" for folder in self._folders(path) if "month=" in folder]
            given = {_month(p) for p in new}
            parts[name] = sorted(
                [*(p for p in parts.get(name, []) if _month(p) not in given), *new], key=_month
            )
        if parts != self.parts:
            self._publish(parts, self.version + 1)
            self.parts, self.version = parts, self.version + 1
        return written

    # Versions are single files, listed, created and renamed through Hadoop's file system
    # interface, which reaches every store that Spark can read.

    def _manifest(self, version: int) -> str:
        return f"{self.root}/versions/{version:09d}.json"

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return self._files(path).exists(self._path(path))

    def _folders(self, path: str) -> list[str]:
        """The names in a folder; none if it doesn't exist."""
        if not self._exists(path):
            return []
        return [f.getPath().getName() for f in self._files(path).listStatus(self._path(path))]

    def _versions(self) -> list[int]:
        names = self._folders(f"{self.root}/versions")
        return [int(n.removesuffix(".json")) for n in names if n[:9].isdigit() and n[9:] == ".json"]

    def _publish(self, parts: dict[str, list[str]], version: int) -> None:
        """The version's file appears whole, and only if no one else published it."""
        draft = f"{self.root}/versions/draft-{uuid.uuid4().hex[:12]}"
        out = self._files(draft).create(self._path(draft), False)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        target = self._path(self._manifest(version))
        files = hadoop.FileContext.getFileContext(
            self._files(draft).getUri(), self.spark._jsc.hadoopConfiguration()
        )
        no_overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            files.rename(self._path(draft), target, no_overwrite)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise StoreConflict(f"version {version} of {self.root} exists") from error
            raise
