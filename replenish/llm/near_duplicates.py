"""Near-duplicate documents by SuperMinHash signatures.

Every shingle of a document draws its own random order of the signature's
components. A component keeps the smallest pair (place in the order, random
fraction) that any shingle gives it. The places of one shingle are all different,
so the components are spread more evenly than with independent hash functions and
estimate the similarity with less variance; and once every component has a value,
no later place can lower one, so long documents need only a few places per shingle.

Documents with equal shingle sets are joined first. Of the others, those that share
a band of their signatures are candidates; a link counts only if the full shingle
sets confirm it. The linked documents form components.

Each member of a band is compared with the band's pivot first. That links most copies,
and it also orders the members' shingles: those that the pivot lacks come first. Two
members that are similar enough have one of their first shingles in common, so the
members of a large family that all differ in their own ways never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.components import connected_components
from replenish.llm.tables import read_table, stored
from replenish.llm.word_hashes import mix, shingle_sets, text_slices

BANDS, ROWS = 32, 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(BANDS * ROWS + 1, dtype=np.uint64) * _STEP
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def super_min_hash(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures (rows x size) of the sets hashes[bounds[i]:bounds[i + 1]]; an
    empty set has no value in any component."""
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    out = np.full(n * size, _EMPTY, np.uint64)
    order = np.tile(np.arange(size, dtype=np.uint16), (len(hashes), 1))
    for place in range(size):
        if not len(hashes):
            break
        drawn = mix(hashes + _STEPS[place + 1])
        pick = (drawn >> _HALF) * np.uint64(size - place) >> _HALF
        pick = pick.astype(np.int64) + place
        at = np.arange(len(hashes))
        component = order[at, pick]
        order[at, pick] = order[:, place]
        cell = rows * size + component
        value = (drawn & _LOW) | (np.uint64(place) << _HALF)
        free = out[cell] > value
        np.minimum.at(out, cell[free], value[free])
        active = (out.reshape(n, size) == _EMPTY).any(axis=1)[rows]
        if np.count_nonzero(active) < 0.8 * len(active):
            hashes, rows, order = hashes[active], rows[active], order[active]
    return out.reshape(n, size)


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for j in range(ROWS):
        keys = mix(keys + signatures[:, j::ROWS] + _STEP)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that together name a set."""
    keys = []
    for salt in (np.uint64(1), np.uint64(2)):
        summed = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ mix(hashes + salt)), out=summed[1:])
        keys.append((summed[bounds[1:]] - summed[bounds[:-1]]).view(np.int64))
    return keys[0], keys[1]


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch["text"]):
                part = batch.slice(first, end - first)
                hashes, bounds = shingle_sets(part["text"], width)
                keys = _bands(super_min_hash(hashes, bounds, BANDS * ROWS))
                high, low = _set_keys(hashes, bounds)
                bands = pa.ListArray.from_arrays(
                    np.arange(len(part) + 1, dtype=np.int32) * BANDS, keys.ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], np.diff(bounds), high, low, bands],
                    names=["doc_id", "text_hash", "n_shingles", "high", "low", "bands"],
                )

    return sign


def _set_writer(width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch["text"]):
                hashes, bounds = shingle_sets(batch["text"].slice(first, end - first), width)
                high, low = _set_keys(hashes, bounds)
                cells = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(),
                    end - first,
                    [None, pa.py_buffer(bounds * 8), pa.py_buffer(hashes)],
                )
                yield pa.RecordBatch.from_arrays(
                    [high, low, cells.cast(pa.binary())], names=["high", "low", "shingles"]
                )

    return write


def _set_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each pair: the set of b, the set of a, and which of a's shingles b has."""
    last, one = None, None
    for i in range(len(batch)):
        raw = batch["shingles_b"][i].as_buffer()
        if last is None or not raw.equals(last):
            last, one = raw, np.frombuffer(raw, np.uint64)
        other = np.frombuffer(batch["shingles_a"][i].as_buffer(), np.uint64)
        at = np.searchsorted(one, other)
        yield one, other, one[np.minimum(at, len(one) - 1)] == other


def _similar(one: np.ndarray, other: np.ndarray, shared: np.ndarray, percent: int) -> bool:
    common = np.count_nonzero(shared)
    return 100 * common >= percent * (len(one) + len(other) - common)


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array([_similar(*sets, percent) for sets in _set_pairs(batch)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["a"].filter(keep), batch["b"].filter(keep)], names=["a", "b"]
            )

    return confirm


def _pivot_comparer(percent: int):
    """Is a linked with its pivot b, and which are a's first shingles: in the order
    of those that the pivot lacks and then the others, as many as may come before the
    first common one of a similar set, and that one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, firsts = [], [], []
            for one, other, shared in _set_pairs(batch):
                linked.append(_similar(one, other, shared, percent))
                sizes.append(len(other))
                most = len(other) - -(-percent * len(other) // 100) + 1
                own = other[~shared][:most]
                firsts.append(np.concatenate([own, other[shared][: most - len(own)]]))
            bounds = np.zeros(len(batch) + 1, np.int32)
            np.cumsum([len(f) for f in firsts], out=bounds[1:])
            values = np.concatenate(firsts) if firsts else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["a"],
                    batch["b"],
                    pa.array(linked, pa.bool_()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(bounds, values.view(np.int64)),
                ],
                names=["a", "b", "linked", "n", "firsts"],
            )

    return compare


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id,
    kept, text_hash, component.

    Two documents are linked if their sets of distinct shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest doc_id
    reachable over links, itself included, and ``kept`` marks its row. text_hash is
    ``xxhash64(text)``, which tells apart rows that share a doc_id, and component numbers
    the components; it is null for texts without shingles.

    Null or blank texts have no shingles, are linked with nothing and keep their own
    doc_id. Repeated rows are linked like any equal texts and stay in the result. A
    null doc_id takes part and gets its component's smallest id. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            _signer(shingle_words),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long,"
            " n_shingles long, high long, low long, bands array<long>",
        ),
        "signatures",
    )
    nodes = stored(
        signed.filter("n_shingles > 0")
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = _with_pivots(stored(members.join(sizes, "band"), "shared-bands"))
    star = shared.filter("node != pivot").selectExpr("node a", "pivot b").distinct()
    sets = _candidate_sets(texts, nodes, shared, shingle_words)
    compared = stored(
        _with_sets(star, sets).mapInArrow(
            _pivot_comparer(percent),
            "a long, b long, linked boolean, n long, firsts array<long>",
        ),
        "pivot-links",
    )
    links = compared.filter("linked").select("a", "b")
    rest = _unlinked_pairs(compared, connected_components(links), percent)
    confirmed = _with_sets(rest, sets).mapInArrow(_confirmer(percent), "a long, b long")
    components = connected_components(links.union(confirmed))

    lowest = (
        components.join(nodes.select("node", "doc_id"), "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("lowest"))
    )
    named = components.join(lowest, "component").select("node", "component", "lowest")
    by_set = nodes.join(named, "node", "left").select(
        "high",
        "low",
        F.coalesce("lowest", "doc_id").alias("component_id"),
        F.coalesce("component", "node").alias("component"),
    )
    own = F.col("doc_id")
    found = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(own)
    return signed.drop("bands").join(by_set, ["high", "low"], "left").select(
        "doc_id",
        "n_shingles",
        found.alias("component_id"),
        own.eqNullSafe(found).alias("kept"),
        "text_hash",
        F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"),
    )


def _with_pivots(shared: DataFrame) -> DataFrame:
    """Each band's members with its pivot: the one that shares most bands with others.

    Copies of one text are more like that text than like each other, and so the text
    itself links them all where another copy would not.
    """
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    rank = F.struct(F.col("met"), -F.col("node"))
    weighed = shared.join(met, "node")
    pivots = weighed.groupBy("band").agg(F.max_by("node", rank).alias("pivot"))
    return stored(shared.join(pivots, "band"), "band-pivots")


def _candidate_sets(
    texts: DataFrame, nodes: DataFrame, shared: DataFrame, width: int
) -> DataFrame:
    """(node, shingles) of every node that shares a band with another one."""
    wanted = nodes.join(shared.select("node").distinct(), "node")
    ids = wanted.select("doc_id").distinct()
    again = texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    sets = again.select("text").mapInArrow(
        _set_writer(width), "high long, low long, shingles binary"
    )
    found = sets.join(wanted.select("high", "low", "node"), ["high", "low"])
    return stored(
        found.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets"
    )


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the full sets of both."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b"))
    found = pairs.join(one, "a").join(other, "b")
    return found.select("a", "b", "shingles_a", "shingles_b")


def _unlinked_pairs(compared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs with a common pivot that may be similar but are not yet in one component.

    Members in their pivot's component need no test among themselves. Of the others,
    two can only be similar if they have one of their first shingles in common, with
    enough shingles after it in both sets.
    """
    names = components.select(F.col("node").alias("b"), F.col("component").alias("of_pivot"))
    members = (
        compared.join(components.withColumnRenamed("node", "a"), "a", "left")
        .join(names, "b", "left")
        .withColumn("component", F.coalesce("component", "a"))
        .withColumn("away", F.col("component") != F.coalesce("of_pivot", "b"))
    )
    members = stored(members.select("a", "b", "n", "firsts", "component", "away"), "members")
    open_pivots = members.filter("away").select("b").distinct()
    firsts = members.join(open_pivots, "b").select(
        "a", "b", "n", "component", "away", F.posexplode("firsts").alias("place", "shingle")
    )
    firsts = firsts.withColumn("rest", F.col("n") - F.col("place")).drop("place")
    one, other = firsts.filter("away").alias("one"), firsts.alias("other")
    most_common = F.least("one.rest", "other.rest")
    return (
        one.join(other, ["b", "shingle"])
        .filter(F.col("one.component") != F.col("other.component"))
        .filter(~F.col("other.away") | (F.col("one.a") > F.col("other.a")))
        .filter(most_common * (100 + percent) >= (F.col("one.n") + F.col("other.n")) * percent)
        .select(F.col("one.a").alias("a"), F.col("other.a").alias("b"))
        .distinct()
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents over links of 80 % common four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    found = near_duplicates(docs, shingle_words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
