"""Ranked search against plain scoring of all documents, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from replenish.llm import lexical_search
from replenish.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, count in counts:
            score = 0
            for t in terms(text):
                if count[t]:
                    m = 75 + 25 * count.total() * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += weight * (10**9 * count[t] // (1000 * count[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        best = sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k]
        out += [(item_id, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(20_000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60)))) for i in range(700)]
    docs += [(i + 700, docs[i][1]) for i in range(40)]
    docs += [(900, None), (901, ""), (902, " .,;\n"), (903, "Ünï-ÜNI_w1\x85w2 w1"), (None, "w1 w1 w250"), (904, "w7 " * 40_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 25)))) for i in range(40)]
    items += [(50, None), (51, ""), (52, "unknown"), (53, "W1 w1 ünï"), (53, "W1 w1 ünï"), (54, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("k, sent", [(1, 10**6), (20, 10**6), (20, 0)])
def test_search_equals_plain_scoring(spark, monkeypatch, texts, k, sent):
    docs, items = texts
    if not sent:  # queries too many to send to every task, in several blocks
        monkeypatch.setattr(lexical_search, "BROADCAST_TERMS", 0)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, part int, terms string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, query int")
    found = search(build_index(table.repartition(5)), asked, k=k)
    assert sorted(map(tuple, found.collect())) == plain(docs, items, k)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
    assert search(build_index(docs.filter("false").union(docs.selectExpr("doc_id", "null"))), items).count() == 0


def test_late_terms_open_no_accumulators():
    """Two documents hold a rare term; no other can pass them by a frequent one."""
    one = next(lexical_search._index_slices(iter([_batch(["rare common", "rare", *["common"] * 50])])))
    row = {name: one[name][0].as_py() for name in one.schema.names}
    part = lexical_search._Slice(row, 52, 53)
    rows, hashes = lexical_search.term_hashes(_batch(["rare common"])["text"])
    ids, _ = part.search(hashes, lexical_search.np.array([3000, 10]), 2, 0)
    assert sorted(ids) == [0, 1] and len(rows) == 2


def _batch(rows):
    pa = lexical_search.pa
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int64()), pa.array(rows)], names=["doc_id", "text"])


def test_index_is_stored_in_small_row_groups(spark):
    # made-up terms; every text is a slice of the index of its own
    texts = spark.range(0, 24, 1, 1).selectExpr(
        "id doc_id", "array_join(transform(sequence(1, 60000), i -> hex(xxhash64(i, id))), ' ') text"
    )
    groups = [
        pq.read_metadata(unquote(urlparse(path).path)).num_row_groups for path in build_index(texts).inputFiles()
    ]
    assert sum(groups) > len(groups)
