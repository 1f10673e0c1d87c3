"""The toxicity job's result when its labels teach nothing, on made-up rows."""

from __future__ import annotations

from replenish.llm.toxicity import toxicity_scores


def test_prediction_follows_the_score(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = toxicity_scores(spark, scratch).collect()
    assert [(r["score"], r["predicted"]) for r in found] == [(0.5, 1), (0.5, 1)]
