"""A Merkle manifest of a data set: one root for all records, a proof for each.

Records are leaves. Those of one group, in order, form a tree of three children a
node, and the groups' roots form one more such tree. The last run of a level may be
shorter, even a single node, and is hashed like any other.

A tree is an append log. Its leaves are dealt in aligned blocks of a power of three, so
every block is a whole subtree, and a builder writes the subtree's nodes in the order
in which they are completed: each node right after its last child. The roots of the
blocks are the leaves of the next log, until one root is left. Where a node lies in its
log follows from the sizes of the subtrees before it, so a proof is read from the log
by address, without walking the tree.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.sequence import sequence_number
from replenish.llm.tables import read_table, stored

FANOUT = 3
#: Levels in one block of the log: 2,187 leaves.
LEVELS = 7
_SIBLINGS = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its value,
    or as a hyphen if it is null."""
    texts = [f.cast("string") for f in fields]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings of its proof give."""
    return F.aggregate(
        siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)
    )


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level from the leaf, left to right."""
    return F.sha2(
        F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256
    )


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def position(level: int, index: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of a level lie in the log of a subtree.

    Before a node come its own subtree and everything completed before that began:
    below its level all nodes over the leaves up to its last one, on its level the nodes
    to its left, and above it the parents whose last child lies to its left.
    """
    seen = np.minimum((index + 1) * FANOUT**level, leaves)
    below = sum(-(-seen // FANOUT**low) for low in range(level))
    above = sum(index // FANOUT ** (high - level) for high in range(level + 1, levels + 1))
    return below + index + above


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes over ``leaves`` in order of completion; the root comes last."""
    log: list[str] = []
    pending: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, leaf in enumerate(leaves, 1):
        node, level = leaf, 0
        while True:
            log.append(node)
            if level == levels:
                break
            pending[level].append(node)
            if len(pending[level]) < FANOUT and number < len(leaves):
                break
            node = hashlib.sha256("".join(pending[level]).encode()).hexdigest()
            pending[level] = []
            level += 1
    return log


def _build(key: tuple, rows: pa.Table, block_levels: int) -> pa.Table:
    """The log of one aligned block."""
    rows = rows.sort_by("index")
    levels = height(len(rows)) if key[1].as_py() == 0 else block_levels
    log = append_log(rows["node"].to_pylist(), levels)
    return pa.table(
        {
            "tree": pa.array([key[0].as_py()], pa.string()),
            "block": pa.array([key[1].as_py()], pa.int64()),
            "leaves": pa.array([len(rows)], pa.int32()),
            "levels": pa.array([levels], pa.int32()),
            "root": pa.array([log[-1]], pa.string()),
            "log": pa.array([log], pa.list_(pa.string())),
        }
    )


def _extract(rows: pa.Table, page: dict, block_levels: int) -> pa.Table:
    """``rows`` of one block with their siblings: in the block, and above it."""
    log = np.array([*page["log"], ""], object)
    leaves, levels = page["leaves"], page["levels"]
    index = rows["index"].to_numpy() % FANOUT**block_levels
    before = np.full((len(rows), levels + len(page["above"])), "", object)
    after = before.copy()
    for level in range(levels):
        own = index // FANOUT**level
        count = -(-leaves // FANOUT**level)
        for step in range(1 - FANOUT, FANOUT):
            other = own + step
            sibling = (other // FANOUT == own // FANOUT) & (other < count) & (step != 0)
            at = np.where(sibling, position(level, np.maximum(other, 0), leaves, levels), -1)
            side = before if step < 0 else after
            side[:, level] += log[at]
    for place, pair in enumerate(page["above"], levels):
        before[:, place], after[:, place] = pair["before"], pair["after"]
    pairs = pa.StructArray.from_arrays(
        [pa.array(before.ravel(), pa.string()), pa.array(after.ravel(), pa.string())],
        ["before", "after"],
    )
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * before.shape[1]
    rows = rows.append_column("subroot", pa.array([page["subroot"]] * len(rows), pa.string()))
    return rows.append_column("siblings", pa.ListArray.from_arrays(bounds, pairs))


def _block(block_levels: int) -> Column:
    return F.floor(F.col("index") / FANOUT**block_levels).alias("block")


def _logs(nodes: DataFrame, block_levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """(nodes, blocks with their logs) from the leaves to the last root of every tree;
    ``nodes`` has tree, index and node."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        return _build(key, rows, block_levels)

    out = []
    while True:
        blocks = stored(
            nodes.select("tree", "index", "node")
            .groupBy("tree", _block(block_levels))
            .applyInArrow(
                build,
                "tree string, block long, leaves int, levels int, root string, log array<string>",
            ),
            "manifest-log",
        )
        out.append((nodes, blocks))
        wide = blocks.filter("block > 0").select("tree").distinct()
        if wide.isEmpty():
            return out
        same = blocks["tree"].eqNullSafe(wide["tree"])
        nodes = blocks.join(wide, same, "left_semi").selectExpr("tree", "block index", "root node")


def _tops(logs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(tree, node) of the root of every tree."""
    found = None
    for _, blocks in reversed(logs):
        own = blocks.filter("block = 0").select("tree", F.col("root").alias("node"))
        if found is not None:
            # the trees that a higher log finishes
            own = own.join(found, own["tree"].eqNullSafe(found["tree"]), "left_anti")
            own = own.union(found)
        found = own
    return found


def _with_siblings(
    logs: list[tuple[DataFrame, DataFrame]], tops: DataFrame, block_levels: int
) -> DataFrame:
    """The leaves of all trees with subroot and siblings; ``tops`` has tree, subroot and
    the siblings of each tree's root."""

    def extract(rows: pa.Table, page: pa.Table) -> pa.Table:
        return _extract(rows.drop_columns(["block"]), page.to_pylist()[0], block_levels)

    above = None
    for nodes, blocks in reversed(logs):
        first = tops.select("tree", F.lit(0).cast("long").alias("block"), "subroot", "siblings")
        if above is not None:
            same = first["tree"].eqNullSafe(above["tree"])
            first = first.join(above.select("tree"), same, "left_anti").unionByName(above)
        first = first.toDF("_tree", "_block", "subroot", "above")
        met = blocks["tree"].eqNullSafe(first["_tree"]) & (blocks["block"] == first["_block"])
        pages = blocks.join(first, met).drop("_tree", "_block")
        dealt = nodes.select("*", _block(block_levels))
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
        found = (
            dealt.groupBy("tree", "block")
            .cogroup(pages.groupBy("tree", "block"))
            .applyInArrow(extract, ", ".join([*fields, "subroot string", f"siblings {_SIBLINGS}"]))
        )
        above = found.selectExpr("tree", "index block", "subroot", "siblings")
    return found


@dataclass(frozen=True)
class Manifest:
    """The root of all records; proofs has each record with ``subroot``, its group's
    root, and ``siblings``, its proof from the leaf up to the root."""

    root: str | None
    proofs: DataFrame


def build_manifest(records: DataFrame, *, block_levels: int = LEVELS) -> Manifest:
    """The manifest of ``records``: tree (text, the group), key (its order in the group)
    and node (the record's digest); other columns are kept, but for index, subroot and
    siblings, which are replaced.

    Groups are ordered by the bytes of their names, a null one first; a null key comes
    first in its group, and equal keys are ordered by digest. Repeated rows are leaves of
    their own. The root of an empty table is null. A proof holds at most two siblings a
    level, so it grows with the logarithm of the number of records. The result doesn't
    depend on ``block_levels``, the levels that one task builds.
    """
    records = records.drop("index", "subroot", "siblings")
    order = [F.col("key").asc_nulls_first(), F.col("node")]
    numbered = sequence_number(records, ["tree"], order, "index")
    leaves = stored(numbered.withColumn("index", F.col("index") - 1), "manifest-leaves")
    logs = _logs(leaves, block_levels)
    subroots = stored(_tops(logs), "manifest-subroots")
    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    ordered = sequence_number(names, ["tree"], [F.col("name").asc_nulls_first()], "index")
    crown = _logs(stored(ordered.withColumn("index", F.col("index") - 1), "manifest-groups"), block_levels)
    root = _tops(crown).first()
    last = F.array().cast(_SIBLINGS)
    top = _tops(crown).select("tree", F.col("node").alias("subroot"), last.alias("siblings"))
    tops = _with_siblings(crown, top, block_levels).selectExpr("name tree", "node subroot", "siblings")
    tops = stored(tops, "manifest-group-proofs")
    return Manifest(root and root["node"], _with_siblings(logs, tops, block_levels))


def manifest_proofs(
    spark: SparkSession, tables_dir: str, *, block_levels: int = LEVELS
) -> DataFrame:
    """All documents with their leaf, their source's root, the root and a checksum of
    their proof, and whether the proof holds after some texts lost their line feeds.

    Null fields are hashed as such. Repeated rows, null ids and null sources are leaves
    like any other, other columns are ignored, and an empty table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")

    def leaf(text: Column) -> Column:
        return record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    records = docs.select(
        F.col("source").alias("tree"),
        F.col("doc_id").alias("key"),
        leaf(F.col("text")).alias("node"),
        F.when(damaged, leaf(F.replace("text", F.lit("\n"), F.lit("")))).alias("damaged"),
    )
    manifest = build_manifest(records, block_levels=block_levels)
    root = F.lit(manifest.root).cast("string")
    found = manifest.proofs.select(
        F.col("key").alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        root.alias("root"),
        proof_digest(F.col("siblings")).alias("proof_sha256"),
        fold(F.coalesce("damaged", "node"), F.col("siblings")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
