"""Very large vector components and telling names of page elements, on made-up rows."""

from __future__ import annotations

import pytest

from replenish.llm.page_text import page_blocks
from replenish.llm.top_matches import nearest_embeddings


def test_large_components_rank_exactly(spark, scratch):
    vectors = {0: [1e7, 1.0], 1: [1e5, 2.0], 2: [1e5, 3.0], 3: [-1e7, 0.5], 4: [0.25, 1e6], 5: [1e30, 0.0], 6: [1e7, 0.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows.write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: [int(x * 1024) for x in v] for i, v in vectors.items()}
    exact = {i: sum(a * b for a, b in zip(whole[0], v, strict=True)) for i, v in whole.items() if i}
    most = 2**63 - 1
    exact = {i: max(-most, min(most, score)) for i, score in exact.items()}
    found = sorted(nearest_embeddings(spark, scratch).collect(), key=lambda r: r["rank"])
    assert [r["vec_id"] for r in found] == sorted(exact, key=lambda i: (-exact[i], i))
    assert [r["score"] for r in found] == [exact[r["vec_id"]] for r in found]


@pytest.mark.parametrize("name, kept", [
    ("share-price", True), ("menu-of-the-week", True), ("ad", False), ("site-footer", False), ("post share", False),
])
def test_names_of_elements(name, kept):
    page = f'<article><p>One</p><div class="{name}"><p>Two</p></div></article>'
    assert page_blocks(page)[0] == (["One", "Two"] if kept else ["One"])
