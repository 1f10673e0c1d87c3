"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, which are
stored before the next stage reads them; the last one returns token pieces in their
places. Labels for the two classifiers come from the tables folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm import quality, toxicity
from replenish.llm.near_duplicates import near_duplicates
from replenish.llm.packing import pack, token_pieces
from replenish.llm.personal_data import find_personal_data
from replenish.llm.tables import read_table, stored

_KEYS = ("doc_id", "text_hash")


def _with_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def _match(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on doc_id and text; a null id is a value like any other."""
    given = _with_hash(docs)
    same = [given[k].eqNullSafe(keys[k]) for k in _KEYS]
    return given.join(keys, same[0] & same[1], how)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the toxic documents; all stay if the labels tell none from another."""
    scores = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    rejected = scores.filter("toxic").select(*_KEYS)
    return _match(docs, rejected, "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents whose quality is below the threshold."""
    scores = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    rejected = scores.filter(F.col("score") < quality.THRESHOLD).select(*_KEYS)
    return _match(docs, rejected, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without words all stay,
    but for repeated rows."""
    found = near_duplicates(docs).filter("kept")
    first = (
        found.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min(F.struct(*_KEYS)).alias("first"))
        .select("first.*")
    )
    blank = found.filter(F.col("component").isNull()).select(*_KEYS)
    kept = _match(docs, first.union(blank), "left_semi")
    return kept.dropDuplicates(list(_KEYS)).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data replaced by its kind; n_chars follows the text."""
    masked = find_personal_data(docs).withColumn("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", n_chars)
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 1024 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
