"""Document fingerprints: Merkle trees over sections, paragraphs and clauses.

Sections are parted by blank lines, paragraphs by line feeds, and a paragraph's
leaves are clauses, the long ones in pieces. A node's hash covers its children's, so
equal roots mean equal texts, and unequal branches show where texts differ. A
fingerprint is written as ``root:section;section``, a section as paragraphs joined by
``/`` and a paragraph as the short hashes of its leaves joined by ``.``.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.tables import read_table, stored

#: At most so many characters up to the next punctuation marks, and those.
LEAF = r"[^.,;:!?|]{1,32}[.,;:!?|]*|[.,;:!?|]+"
_SHORT = 6


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text is an empty one."""

    def paragraph(lines: Column) -> Column:
        return F.transform(F.regexp_extract_all(lines, F.lit(LEAF), F.lit(0)), F.md5)

    def section(part: Column) -> Column:
        return F.transform(F.split(part, "\n"), paragraph)

    whole = F.coalesce(text, F.lit(""))

    def node(part: Column) -> Column:
        short = F.transform(
            part, lambda x: F.array_join(F.transform(x, lambda leaf: F.left(leaf, F.lit(_SHORT))), ".")
        )
        full = F.transform(part, lambda x: F.md5(F.array_join(x, ".")))
        return F.struct(
            F.md5(F.array_join(full, "/")).alias("hash"), F.array_join(short, "/").alias("leaves")
        )

    nodes = F.transform(F.split(whole, "\n\n"), lambda part: _once(section(part), node))

    def written(found: Column) -> Column:
        root = F.sha2(F.array_join(found["hash"], ";"), 256)
        return F.concat_ws(":", root, F.array_join(found["leaves"], ";"))

    return _once(nodes, written)


def _leaves(mark: Column) -> Column:
    found = F.split(F.substring_index(mark, ":", -1), "[./;]")
    return F.array_distinct(F.filter(found, lambda leaf: leaf != ""))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, 0 to 1: 1 for equal roots, else the
    distinct leaves in both against the mean number of distinct leaves."""

    def dice(both: Column) -> Column:
        sizes = F.size(both["a"]) + F.size(both["b"])
        common = F.array_intersect(both["a"], both["b"])
        return F.size(common) * 2.0 / F.greatest(sizes, F.lit(1))

    shared = _once(F.struct(_leaves(one).alias("a"), _leaves(other).alias("b")), dice)
    same = F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1)
    return F.when(same, F.lit(1.0)).otherwise(shared)


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``one`` that ``other`` doesn't have."""

    def paragraphs(mark: Column) -> Column:
        return F.split(F.substring_index(mark, ":", -1), "[/;]")

    theirs = paragraphs(other)
    numbered = F.transform(
        paragraphs(one), lambda own, i: F.when(~F.array_contains(theirs, own), i)
    )
    return F.filter(numbered, lambda i: i.isNotNull())


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the one that follows it in order
    of doc_id, and of the text's hash where ids repeat; the first follows the last.

    Repeated rows have the same follower. Only ids and hashes are sorted: by ranges,
    whose first entries then close the gaps between them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = stored(
        texts.select("doc_id", "hash")
        .distinct()
        .select(F.struct("doc_id", "hash").alias("key"))
        .repartitionByRange(parts, "key")
        .withColumn("slice", F.spark_partition_id()),
        "document-order",
    )
    firsts = keys.groupBy("slice").agg(F.min("key").alias("first"))
    # one row for each slice
    order = Window.orderBy("slice")
    firsts = firsts.select(
        "slice",
        F.coalesce(
            F.lead("first").over(order),
            F.first("first").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        ).alias("after"),
    )
    within = Window.partitionBy("slice").orderBy("key")
    follows = (
        keys.withColumn("next", F.lead("key").over(within))
        .join(firsts, "slice")
        .select(
            F.col("key.doc_id").alias("doc_id"),
            _written(F.col("key")).alias("own"),
            _written(F.coalesce("next", "after")).alias("following"),
        )
    )
    # both sides of the pairs read the texts from one exchange
    dealt = texts.select(_written(F.struct("doc_id", "hash")).alias("own"), "text")
    dealt = dealt.repartition(parts, "own")
    other = dealt.dropDuplicates(["own"]).select(
        F.col("own").alias("following"), F.col("text").alias("next_text")
    )
    return dealt.join(follows, "own").join(other, "following").select("doc_id", "text", "next_text")


def _written(key: Column) -> Column:
    """An id and a hash as one text; a null id is a value like any other."""
    return F.concat_ws(":", F.coalesce(key["doc_id"].cast("string"), F.lit("null")), key["hash"])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of an edit of each (its second half replaced by
    the start of the next document), and how alike they are.

    A null text is an empty one, whose edit is empty too. Repeated rows and null ids
    are kept, other columns are ignored, and an empty table gives an empty result.
    """
    pairs = with_next_text(read_table(spark, tables_dir, "documents"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.left("text", length - half), F.left("next_text", half))
    marks = pairs.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"),
        edited.alias("edited"),
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return marks.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
