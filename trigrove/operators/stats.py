"""Joins that gather every number a trigram's score needs.

For a trigram ``(w1, w2, w3)``: ``n3 = T``, ``c2 = B(w1,w2)``, ``n2 = B(w2,w3)``,
``c1 = U(w2)``, ``n1 = U(w3)`` and the corpus total ``c0``.

Plan: the word count of a pair's second word is attached to the pair table
once (``B`` joined to ``U`` on ``b``). A trigram then needs only two pair
joins: on ``(w1, w2)`` it reads ``c2`` and ``c1 = U(w2)``, on ``(w2, w3)`` it
reads ``n2`` and ``n1 = U(w3)``. That is two shuffles of the trigram table
instead of four, on pair keys rather than single words, and AQE may turn
either side into a broadcast when its measured size is small, or split a hot
pair's partition. Only the one-row total is broadcast by hand.

A missing lookup (a pair or word absent from its table) raises an error
naming the key instead of counting as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize

STATS_COLUMNS = ["w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1", "c0"]


def required(value: Column, what: str, *key: Column) -> Column:
    """``value``, or a job failure naming the missing key when it is null."""
    message = F.concat(F.lit(f"missing {what}: "), F.concat_ws(" ", *key))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def pairs_with_second_word(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """``(a, b, nb, ub)``: each pair's count and the word count of its second word."""
    words = unigrams.select(F.col("word").alias("b"), F.col("n").alias("ub"))
    return bigrams.select("a", "b", F.col("n").alias("nb")).join(words, "b", "left")


def trigram_bigram_join(trigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n3, c2, n2)``; a missing pair count fails the job."""
    prefix = bigrams.select(F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("n").alias("c2"))
    suffix = bigrams.select(F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("n").alias("n2"))
    joined = (
        trigrams.select("w1", "w2", "w3", F.col("n").alias("n3"))
        .join(prefix, ["w1", "w2"], "left")
        .join(suffix, ["w2", "w3"], "left")
    )
    return joined.select(
        "w1",
        "w2",
        "w3",
        "n3",
        required(F.col("c2"), "pair count", F.col("w1"), F.col("w2")).alias("c2"),
        required(F.col("n2"), "pair count", F.col("w2"), F.col("w3")).alias("n2"),
    )


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attaches ``c0`` from the one-row total table (broadcast; its size is one row).

    A missing total fails the job rather than leaving ``c0`` null.
    """
    joined = df.join(F.broadcast(total.select("c0")), how="left")
    return joined.withColumn("c0", required(F.col("c0"), "corpus total", F.lit("c0")))


def trigram_stats(
    trigrams: DataFrame,
    bigrams: DataFrame,
    unigrams: DataFrame,
    total: DataFrame,
) -> DataFrame:
    """``(w1, w2, w3, n3, c2, n2, c1, n1, c0)`` for every trigram of ``trigrams``."""
    # Both pair joins read the enriched pair table: it is written once
    # rather than rebuilt (pair and word aggregates, and their join) per join.
    enriched = materialize(pairs_with_second_word(bigrams, unigrams), "pairs")
    suffix = enriched.select(
        F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("nb").alias("n2"), F.col("ub").alias("n1")
    )
    prefix = enriched.select(
        F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("nb").alias("c2"), F.col("ub").alias("c1")
    )
    joined = (
        trigrams.select("w1", "w2", "w3", F.col("n").alias("n3"))
        # The suffix last: joined by (w1, w2), all rows of a context would already
        # lie in one task when a ranking or an aggregate per context follows.
        .join(prefix, ["w1", "w2"], "left")
        .join(suffix, ["w2", "w3"], "left")
    )
    checked = joined.select(
        "w1",
        "w2",
        "w3",
        "n3",
        required(F.col("c2"), "pair count", F.col("w1"), F.col("w2")).alias("c2"),
        required(F.col("n2"), "pair count", F.col("w2"), F.col("w3")).alias("n2"),
        required(F.col("c1"), "word count", F.col("w2")).alias("c1"),
        required(F.col("n1"), "word count", F.col("w3")).alias("n1"),
    )
    return with_total(checked, total).select(*STATS_COLUMNS)
