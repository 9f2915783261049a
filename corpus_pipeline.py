"""Turns a table of documents into training sequences, one filter after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
before the next one reads it. ``data_dir`` holds the labels that the filters
learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.llm import duplicates, languages, packing, shingle_join, toxicity
from trigrove.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents without a letter or far from every known language."""
    return docs.where(~languages.language_of(F.col("text"), languages.fit(docs)).getField("rejected"))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are toxic more likely than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score()(F.col("text")).getField("score") < 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return duplicates.drop_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    # Ids can be missing or repeat, so each row gets a number, written once so that it stays.
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    rows = materialize(docs.select(whole, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row").alias("key")
    groups = shingle_join.similar_documents(rows.select(key, "document.text"), "key")
    others = groups.where("component_id.row <> key.row").select("key.row")
    return rows.join(others, "row", "left_anti").select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places all documents in sequences of 2048 tokens."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(packing.cut(docs, ranks))


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
