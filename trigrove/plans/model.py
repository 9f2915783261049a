"""The model folder: saved count tables a scoring run reads.

Layout (Parquet, each table possibly many files)::

    <model>/trigrams    w1, w2, w3, n
    <model>/unigrams    word, n
    <model>/bigrams     a, b, n
    <model>/total       c0            (one row; absent for an empty corpus)
    <model>/pair_index  a, b, w1, w2, w3, n   (optional)

The total is a table of its own, so no real word can collide with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigrove.plans.completions import CountTables
from trigrove.sources import storage

TABLES = ("trigrams", "unigrams", "bigrams", "total")
PAIR_INDEX = "pair_index"

SCHEMAS = {
    "trigrams": "w1 string, w2 string, w3 string, n bigint",
    "unigrams": "word string, n bigint",
    "bigrams": "a string, b string, n bigint",
    "total": "c0 bigint",
    PAIR_INDEX: "a string, b string, w1 string, w2 string, w3 string, n bigint",
}


def table_path(model_dir: str, name: str) -> str:
    return f"{model_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, model_dir: str, name: str) -> DataFrame:
    """One saved table, all of its part files."""
    path = table_path(model_dir, name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"model table missing: {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, model_dir: str) -> CountTables:
    """The four count tables of a complete model folder."""
    return CountTables(*(read_table(spark, model_dir, name) for name in TABLES))


def is_complete(spark: SparkSession, model_dir: str) -> bool:
    return all(storage.exists(spark, table_path(model_dir, name)) for name in TABLES)
