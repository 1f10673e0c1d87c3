"""The similarity join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from replenish.llm import ngram_join
from replenish.llm.ngram_join import similar_documents


def components(texts: list[str], percent: int, words: int = 5) -> list[int]:
    split = [t.split() for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} for w in split]
    lowest = list(range(len(texts)))

    def root(i: int) -> int:
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                one, other = sorted((root(i), root(j)))
                lowest[other] = one
    return [root(i) for i in range(len(texts))]


def made_texts(seed: int) -> list[str]:
    """Families of copies with some words changed, small and large ones."""
    draw = random.Random(seed)
    texts = []
    families = [(draw.randrange(5, 120), draw.randrange(1, 7), 4) for _ in range(40)]
    for words, copies, edits in [*families, (9, 60, 2), (14, 60, 2), (150, 90, 9)]:
        base = [f"w{draw.randrange(500)}" for _ in range(words)]
        for _ in range(copies):
            copy = base[draw.randrange(1 + words // 20) :]
            for _ in range(draw.randrange(edits)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(30)}"
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, long", [(80, 3), (80, 4096), (65, 4096)])
def test_components_equal_all_pairs(spark, monkeypatch, percent, long):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long)
    texts = made_texts(percent + long)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(docs, percent=percent).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts, percent)


def test_components_equal_all_pairs_where_sets_are_too_large_for_a_task(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LIST_SHINGLES", 0)
    texts = made_texts(7)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts, 80)


def test_a_group_gives_fewer_links_than_members():
    """Sets that are all nearly similar enough, which bit maps can't part."""
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 140).astype(np.uint64)
    sets = []
    for _ in range(300):
        new = draw.integers(0, 2**63, 140).astype(np.uint64)
        sets.append(np.unique(np.where(draw.random(140) < draw.uniform(0.02, 0.2), new, base)))
    own = np.arange(300)
    links = ngram_join.joining_links(own, sets, 80)
    expected = own.copy()
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            common = len(np.intersect1d(one, other))
            if 100 * common >= 80 * (len(one) + len(other) - common):
                expected[expected == expected[a]] = expected[b]
    for a, b in links:
        assert own[a] != own[b]
        own[own == own[a]] = own[b]
    assert len(links) == 300 - len(np.unique(expected))
    assert 1 < len(np.unique(expected)) < 300
    assert ((own[:, None] == own) == (expected[:, None] == expected)).all()


def test_similar_light_sets_share_a_subset():
    draw = np.random.default_rng(1)
    for _ in range(300):
        one = draw.integers(1, 2**60, draw.integers(1, 13)).astype(np.uint64)
        other = np.append(one[draw.random(len(one)) < 0.9], draw.integers(1, 2**60, draw.integers(0, 2)).astype(np.uint64))
        if not 1 <= len(other) <= 12:
            continue
        common = len(np.intersect1d(one, other))
        if 100 * common >= 80 * (len(one) + len(other) - common):
            keys = [ngram_join._subset_keys(s, 12, 80) for s in (one, other)]
            assert len(np.intersect1d(*keys))


def test_bit_maps_part_no_similar_sets():
    draw = np.random.default_rng(2)
    kept = 0
    for size in [1, 5, 60, 70, 130, 1000, 1100] * 20:
        one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        changed = draw.random(size) < draw.choice([0.05, 0.12, 0.9])
        other = np.unique(np.where(changed, draw.integers(0, 2**63, size).astype(np.uint64), one))
        maps = ngram_join.bit_maps(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]))
        own = [(len(s), np.frombuffer(m.as_buffer(), np.uint64)) for s, m in zip((one, other), maps, strict=True)]
        common = len(np.intersect1d(one, other))
        similar = 100 * common >= 80 * (len(one) + len(other) - common)
        found = ngram_join.may_be_similar(*own, 80)
        assert found or not similar
        kept += found and not similar
    assert kept < 20


def test_boundary_follows_the_cost():
    """Long lists make subsets worth their number; short lists don't."""
    long_lists = {s: (100, 10**9) for s in range(1, 25)}
    short_lists = {s: (100, 100) for s in range(1, 25)}
    assert ngram_join.choose_boundary(long_lists, 80) == ngram_join.MOST_LIGHT
    assert ngram_join.choose_boundary(short_lists, 80) < 9
    assert ngram_join.choose_boundary({}, 80) == 0


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (4, "one two"), (9, "ONE  two"), (4, "three"), (None, "one two"),
            (5, "long words " * 30_000), (6, "x" * 3_000), (7, "é́ü 漢字 \x1c\x85 a b c")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, key string")
    found = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    expected = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (9, 1, 4), (4, 1, 4), (None, 1, 4), (5, 2, 5), (6, 1, 6), (7, 2, 7)]
    assert found == sorted(expected, key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_counters_take_a_byte_each(spark):
    docs = spark.createDataFrame([("a b c d e",)] * 40 + [("f g h i j",)], "text string")
    levels = ngram_join._shingle_counts(docs, 5)
    assert levels.nbytes == 1 << 22
    assert sorted(ngram_join._LEVEL_COUNTS[levels[levels > 0]]) == pytest.approx([1, 40], rel=0.05)
