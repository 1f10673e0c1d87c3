"""Similarity join of documents on word n-grams: light sets by their subsets, heavy sets
by inverted lists.

Two sets that are similar enough have a minimum number of shingles in common, which
follows from their sizes. A light set is small enough to write down all its subsets of
that number; similar light sets share one. A heavy set scans the inverted lists of its
rarest shingles: so many that a similar set must be in one of the lists. The boundary
between the two is the size at which both together write and read the fewest entries.

The members of a list are compared by bit maps, which tell at once that most are too
different. Lists with the same members count once. In all but short lists each member first
meets, in two of its lists, only the one partner that most others may be similar to. Members
that are still in other components are then compared where their list is, which gives at most
one link for each of them. Lists that are too long for one task have a pivot
that all members are compared with; those that stay apart meet the others over the shingles
that the pivot lacks. Every link counts only if the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.components import connected_components
from replenish.llm.tables import read_table, stored
from replenish.llm.word_hashes import mix, shingle_sets, text_slices

#: The largest size for which subsets are considered.
MOST_LIGHT = 12
#: Members of a list that all meet at once, and of one that a task compares by bit maps.
SHORT_LIST = 16
LONG_LIST = 4096
#: The full sets of a list's members are compared in one task up to so many shingles in all.
LIST_SHINGLES = 1 << 22
#: Shingles are counted in 2**22 counters, which tasks send in blocks of 2**16, and up to so
#: many ids are sent to every task.
_COUNTER_BITS = 22
_BLOCK_BITS = 16
_BROADCAST_IDS = 1_000_000


def least_common(one: int, other: int, percent: int) -> int:
    """Shingles that similar sets of these sizes have in common at least."""
    return -(-percent * (one + other) // (100 + percent))


def list_entries(size, percent: int):
    """In how many lists a heavy set looks: a similar set can't lack them all."""
    return size + (-percent * size) // 100 + 1


def subset_sizes(size: int, most: int, percent: int) -> list[tuple[int, int]]:
    """(size of the partner, size of the subsets) for all light partners of a light set."""
    partners = range(-(-percent * size // 100), min(most, 100 * size // percent) + 1)
    return [(other, least_common(size, other, percent)) for other in partners]


def _subset_keys(shingles: np.ndarray, most: int, percent: int) -> list[int]:
    """A key for every subset that a similar light set may share."""
    drawn, size, keys = mix(shingles + np.uint64(1)), len(shingles), []
    for other, common in subset_sizes(size, most, percent):
        pair = np.array([min(size, other) * 1000 + max(size, other)], np.uint64)
        subsets = np.array(list(combinations(range(size), common)))
        keys.append(mix(drawn[subsets].sum(axis=1, dtype=np.uint64) + mix(pair)))
    return np.concatenate(keys)


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    """(rows, hashes, bounds) of slices of the texts."""
    for batch in batches:
        for first, end in text_slices(batch["text"]):
            part = batch.slice(first, end - first)
            yield part, *shingle_sets(part["text"], width)


def _set_names(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that together name each set."""
    names = []
    for salt in (np.uint64(3), np.uint64(4)):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ mix(hashes + salt)), out=total[1:])
        names.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return names


def bit_maps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Of each set a map of a power of two bits, at least as many as it has shingles: a bit
    is set if an odd number of shingles fall on it."""
    sizes = np.diff(bounds)
    bits = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(bits)])
    wanted = np.repeat(bits - 1, sizes).astype(np.uint64)
    at = np.repeat(starts[:-1], sizes) + (hashes & wanted).astype(np.int64)
    odd = np.bincount(at, minlength=starts[-1]) & 1
    raw = np.packbits(odd.astype(bool), bitorder="little")
    ends = pa.py_buffer((starts // 8).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, ends, pa.py_buffer(raw)])


def may_be_similar(one: tuple[int, np.ndarray], other: tuple[int, np.ndarray], percent: int) -> bool:
    """False only for sets, as (size, bit map), that are surely not similar: every bit in
    which the maps differ stands for a shingle that only one set has."""
    (size, bits), (size_other, bits_other) = one, other
    if 100 * min(size, size_other) < percent * max(size, size_other):
        return False
    while len(bits) != len(bits_other):
        if len(bits) < len(bits_other):
            bits, bits_other = bits_other, bits
        half = len(bits) // 2
        bits = bits[:half] ^ bits[half:]
    apart = int(np.bitwise_count(bits ^ bits_other).sum())
    return size + size_other - apart >= 2 * least_common(size, size_other, percent)


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte each, true to a twentieth: eight levels for each doubling."""
    return np.rint(8 * np.log2(1.0 + np.minimum(counts, 2**31))).astype(np.uint8)


#: The count that each level stands for.
_LEVEL_COUNTS = np.rint(2.0 ** (np.arange(256) / 8) - 1).astype(np.int64)


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall on each counter, as levels. Frequent shingles
    stand out from the others on their counters whatever the size of the corpus."""
    block_size = 1 << _BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
        for _, hashes, _ in _sets(batches, width):
            np.add.at(counts, _counters(hashes), 1)
        for block, own in enumerate(counts.reshape(-1, block_size)):
            at = np.flatnonzero(own)
            if len(at):
                # gaps and small numbers compress well
                cells = (np.diff(at, prepend=0).astype(np.uint16), own[at])
                packed = [pa.array([pa.compress(c.tobytes(), "zstd", asbytes=True)], pa.binary()) for c in cells]
                columns = [pa.array([block], pa.int32()), pa.array([len(at)], pa.int32()), *packed]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "touched", "gaps", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["block"], np.zeros(block_size, np.int64))
                gaps = np.frombuffer(pa.decompress(row["gaps"], 2 * row["touched"], "zstd"), np.uint16)
                own = np.frombuffer(pa.decompress(row["n"], 4 * row["touched"], "zstd"), np.uint32)
                total[np.cumsum(gaps, dtype=np.int64)] += own
        columns = [pa.array(list(totals), pa.int32()), pa.array([_levels(t).tobytes() for t in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "n"])

    found = docs.select("text").mapInArrow(count, "block int, touched int, gaps binary, n binary")
    found = found.repartition("block").mapInArrow(add, "block int, n binary")
    levels = np.zeros((1 << _COUNTER_BITS - _BLOCK_BITS, block_size), np.uint8)
    # one row for each block of counters
    for row in found.collect():
        levels[row["block"]] = np.frombuffer(row["n"], np.uint8)
    return levels.reshape(-1)


def _signer(width: int, percent: int, levels: np.ndarray):
    """The size, name and bit map of each document's set, its rarest shingles (all of a set
    that may be light), and about how many list entries they would scan."""
    usual = int(np.bincount(levels, minlength=256) @ _LEVEL_COUNTS / len(levels))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, bounds in _sets(batches, width):
            sizes = np.diff(bounds)
            rows = np.repeat(np.arange(len(part)), sizes)
            often = _LEVEL_COUNTS[levels[_counters(hashes)]]
            order = np.lexsort((hashes, often, rows))
            place = np.arange(len(hashes)) - bounds[rows]
            scans = place < list_entries(sizes, percent)[rows]
            length = np.where(scans, np.maximum(often[order] - usual, 1), 0)
            scanned = np.bincount(rows, weights=length, minlength=len(part)).astype(np.int64)
            kept = scans | (sizes <= MOST_LIGHT)[rows]
            ends = np.zeros(len(part) + 1, np.int32)
            np.cumsum(np.bincount(rows[kept], minlength=len(part)), out=ends[1:])
            rarest = pa.ListArray.from_arrays(ends, hashes[order][kept].view(np.int64))
            columns = [part["doc_id"], sizes, *_set_names(hashes, bounds), scanned, rarest]
            columns.append(bit_maps(hashes, bounds))
            names = ["doc_id", "n_shingles", "high", "low", "scanned", "rarest", "bits"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return sign


def choose_boundary(sizes: dict[int, tuple[int, int]], percent: int) -> int:
    """The largest size of a light set, 0 if there are to be none; ``sizes`` has the number
    of sets of each size and the list entries they would scan."""

    def cost(most: int) -> int:
        total = 0
        for size, (count, scanned) in sizes.items():
            if size <= most:
                total += count * sum(comb(size, c) for _, c in subset_sizes(size, most, percent))
            if 100 * size >= percent * (most + 1):
                total += count * list_entries(size, percent) + scanned
        return total

    return min(range(MOST_LIGHT + 1), key=cost)


def _lister(most: int, percent: int):
    """(key, node) for every subset of a light set and every list of a heavy one; light
    sets that may have a heavy partner are in its lists too."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            ids, sizes = batch["node"].to_numpy(), batch["n"].to_numpy()
            for row, (node, size) in enumerate(zip(ids, sizes, strict=True)):
                own = batch["rarest"][row].values.to_numpy().view(np.uint64)
                if size <= most:
                    keys.append(_subset_keys(own, most, percent))
                    nodes.append(np.full(len(keys[-1]), node))
                if 100 * size >= percent * (most + 1):
                    keys.append(own[: list_entries(size, percent)])
                    nodes.append(np.full(len(keys[-1]), node))
            columns = [np.concatenate(keys).view(np.int64), np.concatenate(nodes)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "node"])

    return write


def _set_writer(width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, bounds in _sets(batches, width):
            high, low = _set_names(hashes, bounds)
            cells = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [high, low, pa.array(cells, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "shingles"])

    return write


def _possible_partners(sizes: np.ndarray, maps: list[np.ndarray], percent: int):
    """(rows, partners, passed) blocks of members of a list; ``passed`` tells which pairs the
    bit maps don't part. Every pair of similar sizes is in one block, or in two."""
    lengths = np.array([len(m) for m in maps])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        double = np.flatnonzero(lengths == 2 * length)
        others = np.concatenate([own, double])
        folded = [maps[i][:length] ^ maps[i][length:] for i in double]
        bits = np.stack([*(maps[i] for i in own), *folded])
        step = max(1, (1 << 21) // bits.size)
        for first in range(0, len(own), step):
            rows = own[first : first + step]
            apart = np.bitwise_count(bits[first : first + len(rows), None] ^ bits[None]).sum(axis=2)
            one, other = sizes[rows][:, None], sizes[others][None]
            close = 100 * np.minimum(one, other) >= percent * np.maximum(one, other)
            passed = close & (one + other - apart >= 2 * least_common(one, other, percent))
            yield rows, others, passed & (rows[:, None] != others[None])


def _member_columns(members: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Nodes, sizes, components and bit maps of the members of a list."""
    rows = members.as_py()
    numbers = [np.array([m[name] for m in rows], np.int64) for name in ("node", "n", "component")]
    return *numbers, [np.frombuffer(m["bits"], np.uint64) for m in rows]


def _pair_finder(percent: int):
    """Pairs (a, b): for each member of a list one whose bit map leaves them a chance."""

    def pairs(members: pa.Scalar) -> np.ndarray:
        nodes, sizes, _, maps = _member_columns(members)
        partners = np.zeros(len(nodes), np.int64)
        for rows, others, passed in _possible_partners(sizes, maps, percent):
            np.add.at(partners, rows, passed.sum(axis=1))
            np.add.at(partners, others, passed.sum(axis=0))
        rank = partners * len(nodes) + np.argsort(np.argsort(-nodes))
        best = np.full(len(nodes), -1, np.int64)
        for rows, others, passed in _possible_partners(sizes, maps, percent):
            best[rows] = np.maximum(best[rows], np.where(passed, rank[others], -1).max(axis=1))
            best[others] = np.maximum(best[others], np.where(passed, rank[rows][:, None], -1).max(axis=0))
        one = np.flatnonzero(best >= 0)
        order = np.argsort(rank)
        other = order[np.searchsorted(rank[order], best[one])]
        a, b = nodes[one], nodes[other]
        return np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64), *(pairs(m) for m in batch["members"])]
            found = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"]
            )

    return find


def _apart_finder(percent: int, most_shingles: int):
    """(key, a) of the members of a list whose bit maps leave them a chance with one of another
    component. If their full sets have more than ``most_shingles``, their pairs (a, b) instead."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, members in zip(batch["key"], batch["members"], strict=True):
                nodes, sizes, own, maps = _member_columns(members)
                chance = np.zeros(len(nodes), bool)
                for rows, others, passed in _possible_partners(sizes, maps, percent):
                    passed &= own[rows][:, None] != own[others]
                    chance[rows] |= passed.any(axis=1)
                    chance[others] |= passed.any(axis=0)
                if sizes[chance].sum() <= most_shingles:
                    a = pa.array(nodes[chance])
                    columns = [pa.array([key.as_py()] * len(a), pa.int64()), a, pa.nulls(len(a), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "a", "b"])
                    continue
                for rows, others, passed in _possible_partners(sizes, maps, percent):
                    i, j = np.nonzero(passed & (own[rows][:, None] != own[others]))
                    one, other = nodes[rows[i]], nodes[others[j]]
                    columns = [pa.nulls(len(i), pa.int64()), np.maximum(one, other), np.minimum(one, other)]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "a", "b"])

    return find


def joining_links(own: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` that join the components ``own`` as all their links would: fewer
    than there are sets."""
    own, sizes = own.copy(), np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    hashes = np.concatenate(sets)
    maps = [np.frombuffer(m.as_buffer(), np.uint64) for m in bit_maps(hashes, bounds)]
    distinct, shingles = np.unique(hashes, return_inverse=True)
    mine, links = np.zeros(len(distinct), bool), []
    for rows, others, passed in _possible_partners(sizes, maps, percent):
        for row, chance in zip(rows, passed, strict=True):
            met = others[chance]
            met = met[own[met] != own[row]]
            if not len(met):
                continue
            ends = np.cumsum(sizes[met])
            starts = ends - sizes[met]
            at = np.arange(ends[-1]) + np.repeat(bounds[met] - starts, sizes[met])
            mine[shingles[bounds[row] : bounds[row + 1]]] = True
            common = np.add.reduceat(mine[shingles[at]], starts, dtype=np.int64)
            mine[shingles[bounds[row] : bounds[row + 1]]] = False
            met = met[common >= least_common(sizes[row], sizes[met], percent)]
            joined, first = np.unique(own[met], return_index=True)
            links += [(int(row), int(other)) for other in met[first]]
            own[np.isin(own, joined)] = own[row]
    return links


def _list_joiner(percent: int):
    """Links (a, b) that join the components of each list's members."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                rows = members.as_py()
                sets = [np.frombuffer(m["shingles"], np.uint64) for m in rows]
                links = joining_links(np.array([m["component"] for m in rows]), sets, percent)
                sides = [pa.array([rows[link[side]]["node"] for link in links], pa.int64()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(sides, names=["a", "b"])

    return join


def _first_lists(lists: DataFrame) -> DataFrame:
    """Two of each set's ``lists`` (key, node), drawn so that near copies draw the same."""
    drawn = F.expr("array(min_by(key, xxhash64(key)), min_by(key, xxhash64(key, 1)))")
    return lists.groupBy("node").agg(drawn.alias("keys")).select("node", F.explode(F.array_distinct("keys")).alias("key"))


def _mixed_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """(key, node, component) of ``lists`` whose members aren't all in one component yet."""
    own = lists.select("key", "node").join(components, "node", "left")
    own = own.withColumn("component", F.coalesce("component", "node"))
    range_ = own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return own.join(range_.filter("low < high").select("key"), "key")


def _members(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """key and members (node, n, bits, component) of ``lists`` (key, node, component)."""
    sets = lists.join(nodes.select("node", "n", "bits"), "node")
    return sets.groupBy("key").agg(F.collect_list(F.struct("node", "n", "bits", "component")).alias("members"))


def _close_pairs(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b) of sets that ``lists`` (key, node, component) bring together and bit maps don't
    part, one partner for each."""
    members = _members(lists, nodes).select("members")
    return members.mapInArrow(_pair_finder(percent), "a long, b long").distinct()


def _joined_lists(apart: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of the members ``apart`` (key, node) of each list."""
    own = apart.join(components, "node", "left").join(sets, "node")
    member = F.struct("node", F.coalesce("component", "node").alias("component"), "shingles")
    members = own.groupBy("key").agg(F.collect_list(member).alias("members"))
    return members.select("members").mapInArrow(_list_joiner(percent), "a long, b long")


def _comparer(percent: int):
    """Whether a and b are similar and, if b is a pivot, the shingles of a over which it
    can meet any other similar set that was compared with b: first those that b lacks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, firsts = [], []
            columns = (batch["shingles_a"], batch["shingles_b"], batch["pivot"])
            for own, other, pivot in zip(*columns, strict=True):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                other = np.frombuffer(other.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                shared = other[at] == own
                common = int(np.count_nonzero(shared))
                linked.append(common >= least_common(len(own), len(other), percent))
                order = np.concatenate([own[~shared], own[shared]])
                most = list_entries(len(own), percent) if pivot.as_py() else 0
                firsts.append(order[:most].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["a"],
                    batch["b"],
                    batch["pivot"],
                    pa.array(linked, pa.bool_()),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                names=["a", "b", "pivot", "linked", "firsts"],
            )

    return compare


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, pivot) with the outcome of the full comparison."""
    own = sets.toDF("a", "shingles_a")
    other = sets.toDF("b", "shingles_b")
    both = pairs.join(own, "a").join(other, "b")
    compared = both.select("a", "b", "pivot", "shingles_a", "shingles_b").mapInArrow(
        _comparer(percent), "a long, b long, pivot boolean, linked boolean, firsts array<long>"
    )
    return stored(compared, "compared-sets")


def _with_pivots(lists: DataFrame) -> DataFrame:
    """(a, b): every member of a list with its pivot, the one that meets most others."""
    met = lists.groupBy("node").agg(F.sum("size").alias("met"))
    rank = F.struct("met", -F.col("node"))
    pivots = lists.join(met, "node").groupBy("key").agg(F.max_by("node", rank).alias("b"))
    return lists.join(pivots, "key").filter("node != b").selectExpr("node a", "b").distinct()


def _apart(
    compared: DataFrame, components: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """(a, b) of members with a common pivot that may be similar but aren't yet in one
    component.

    In the order of shingles that their pivot gives, similar sets share one of their
    first, with enough shingles after it in both.
    """
    named = (
        compared.join(components.toDF("a", "own"), "a", "left")
        .join(components.toDF("b", "other"), "b", "left")
        .withColumn("own", F.coalesce("own", "a"))
        .withColumn("away", F.col("own") != F.coalesce("other", "b"))
    )
    split = named.filter("away").select("b").distinct()
    members = named.join(split, "b", "left_semi").join(nodes.selectExpr("node a", "n"), "a")
    members = members.select(
        "a", "n", "own", "away", "b", F.posexplode("firsts").alias("place", "shingle")
    )
    members = members.withColumn("rest", F.col("n") - F.col("place")).drop("place")
    members = stored(members, "list-members")
    one, other = members.filter("away").alias("one"), members.alias("other")
    enough = F.least("one.rest", "other.rest") * (100 + percent)
    met = (
        one.join(other, ["b", "shingle"])
        .filter("one.own != other.own and (not other.away or one.a > other.a)")
        .filter(enough >= (F.col("one.n") + F.col("other.n")) * percent)
    )
    return met.selectExpr("one.a a", "other.a b").distinct()


def _with_bits(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that bit maps don't part."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [
                    (n, np.frombuffer(bits.as_buffer(), np.uint64))
                    for n, bits in zip(batch[size].to_pylist(), batch[maps], strict=True)
                ]
                for size, maps in (("n_a", "bits_a"), ("n_b", "bits_b"))
            ]
            passed = [may_be_similar(*pair, percent) for pair in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    own = nodes.selectExpr("node a", "n n_a", "bits bits_a")
    other = nodes.selectExpr("node b", "n n_b", "bits bits_b")
    return pairs.join(own, "a").join(other, "b").mapInArrow(keep, "a long, b long")


def _links(
    lists: DataFrame, pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links (a, b) that give the components of all similar sets: those among ``pairs``,
    and enough of those between the members of ``lists`` (key, node, size)."""
    long = lists.filter(F.col("size") > LONG_LIST)
    star = _with_pivots(long).withColumn("pivot", F.lit(True))
    pairs = stored(star.union(pairs.withColumn("pivot", F.lit(False))), "close-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    compared = _compare(pairs, _full_sets(texts, nodes, met, width), percent)
    links = compared.filter("linked").select("a", "b")
    components = stored(connected_components(links), "joined-sets")
    middle = lists.filter((F.col("size") > SHORT_LIST) & (F.col("size") <= LONG_LIST))
    rest = _members(_mixed_lists(middle, components), nodes)
    rest = stored(rest.mapInArrow(_apart_finder(percent, LIST_SHINGLES), "key long, a long, b long"), "apart-members")
    apart = _apart(compared.filter("pivot"), components, nodes, percent)
    pairs = rest.filter("b is not null").select("a", "b").union(_with_bits(apart, nodes, percent))
    pairs = stored(pairs.distinct().withColumn("pivot", F.lit(False)), "other-pairs")
    members = rest.filter("b is null").selectExpr("key", "a node")
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(members.select("node"))
    sets = _full_sets(texts, nodes, met, width)
    links = links.union(_joined_lists(members, components, sets, percent))
    return links.union(_compare(pairs, sets, percent).filter("linked").select("a", "b"))


def _full_sets(texts: DataFrame, nodes: DataFrame, met: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the ``nodes`` in ``met`` (node), from one document of each."""
    nodes = stored(nodes.select("node", "doc_id", "high", "low").join(met.distinct(), "node"), "met-sets")
    ids, names = nodes.select("doc_id").distinct(), nodes.select("high", "low", "node")
    if nodes.count() <= _BROADCAST_IDS:
        ids, names = F.broadcast(ids), F.broadcast(names)
    again = texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    sets = again.select("text").mapInArrow(
        _set_writer(width), "high long, low long, shingles binary"
    )
    found = sets.join(names, ["high", "low"])
    return stored(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "full-sets")


def _different_lists(lists: DataFrame) -> DataFrame:
    """``lists`` (key, node, size) without those that have the same members as another: all
    shingles of a shared passage bring the same sets together."""
    members = lists.groupBy("key").agg(
        F.first("size").alias("size"), *(F.expr(f"bit_xor(xxhash64(node, {i}))").alias(f"members_{i}") for i in (1, 2))
    )
    kept = members.groupBy("size", "members_1", "members_2").agg(F.min("key").alias("key"))
    return stored(lists.join(kept.select("key"), "key"), "different-lists")


def similar_documents(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of distinct shingles have at least ``percent`` %
    of their union in common, and ``component_id`` is the smallest doc_id that links lead
    to, the document's own included. ``percent`` must be above 50.

    Null or blank texts have no shingles and are linked with nothing. Repeated rows are
    linked like any equal texts. A null doc_id takes part and gets its component's
    smallest id. Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(
            _signer(shingle_words, percent, _shingle_counts(texts, shingle_words)),
            f"doc_id {id_type}, n_shingles long, high long, low long, scanned long,"
            " rarest array<long>, bits binary",
        ),
        "rarest-shingles",
    )
    sets = stored(
        signed.filter("n_shingles > 0")
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n"),
            F.first("scanned").alias("scanned"),
            F.first("rarest").alias("rarest"),
            F.first("bits").alias("bits"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    alone = sets.select("high", "low", F.col("doc_id").alias("first"))
    # at most one row for each small size
    small = sets.filter(F.col("n") <= 2 * MOST_LIGHT).groupBy("n")
    small = small.agg(F.count("*").alias("sets"), F.sum("scanned").alias("scanned")).collect()
    most = choose_boundary({r["n"]: (r["sets"], r["scanned"]) for r in small}, percent)
    entries = sets.select("node", "n", "rarest").mapInArrow(
        _lister(most, percent), "key long, node long"
    )
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    lists = _different_lists(stored(entries.join(shared, "key"), "shared-lists"))
    short = lists.filter(F.col("size") <= SHORT_LIST)
    one, other = short.alias("one"), short.alias("other")
    together = one.join(other, "key").filter("one.node > other.node")
    together = together.selectExpr("one.node a", "other.node b").distinct()
    middle = lists.filter((F.col("size") > SHORT_LIST) & (F.col("size") <= LONG_LIST))
    first = _first_lists(middle).withColumn("component", F.col("node"))
    pairs = _with_bits(together, sets, percent).union(_close_pairs(first, sets, percent))
    links = _links(lists, pairs.distinct(), texts, sets, shingle_words, percent)
    named = connected_components(links).join(sets.select("node", "doc_id", "high", "low"), "node")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    joined = named.join(lowest, "component").select("high", "low", "lowest")
    by_set = alone.join(joined, ["high", "low"], "left").select(
        "high", "low", F.coalesce("lowest", "first").alias("component_id")
    )
    found = signed.select("doc_id", "n_shingles", "high", "low").join(by_set, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents over links of 80 % common five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
