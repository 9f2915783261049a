"""The operators of this package over a folder of tables, one job each.

Each job takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole and
returns one row per document, page or query, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.llm import (
    duplicates, infilling, languages, licences, packing, quality, repeats, sampling, shingle_join, subwords, toxicity, vector_search,
)
from trigrove.llm.tasks import prepare


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return duplicates.duplicate_groups(_read(spark, data_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the test fold."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", languages.language_of(F.col("text"), languages.fit(docs)).alias("language"))
    return found.select("doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.rejected").alias("rejected"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and its toxic passages by word position."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _read(spark, data_dir, "labels"))
    found = docs.select("doc_id", model.score()(F.col("text")).alias("found"))
    return found.select("doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; below 0.3 it counts as junk."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score()(F.col("text")).alias("score"))
    return scored.select("doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    prepare(spark)
    model = subwords.read_model(_tokenizer("piece_bpe_32k.model"))
    ids = _read(spark, data_dir, "documents").select("doc_id", subwords.encode(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(subwords.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    ranks = packing.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    return packing.pack(packing.cut(_read(spark, data_dir, "documents").select("doc_id", "text"), ranks))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licences.find_notices(_read(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.integer_vectors(_read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text rebuilt from it."""
    made = infilling.fill_in_middle(_read(spark, data_dir, "documents").select("doc_id", "text"))
    found = infilling.digests(F.col("data"), F.col("ends"), F.col("form"))
    return made.withColumn("sha256", found).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sha256.output").alias("output_sha256"),
        F.col("sha256.restored").alias("restored_sha256"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    left = repeats.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return shingle_join.similar_documents(_read(spark, data_dir, "documents").select("doc_id", "text"))
