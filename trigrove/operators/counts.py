"""Counting: trigram, word and pair totals, the corpus total and the pair index.

With ``T(x,y,z)`` the summed count of a trigram:

* ``U(w)   = T(w,.,.) + T(.,w,.) + T(.,.,w)`` -- a word weighted over all three
  positions, so a word inside running text counts up to three times;
* ``B(a,b) = T(a,b,.) + T(.,a,b)`` -- a pair weighted over both positions;
* ``c0     = 3 * sum(T)``.

Words and pairs are derived from the already aggregated trigram table rather
than from every record: the result is the same, and each trigram is expanded
once instead of once per delivered line. All sums are partial-then-final hash
aggregates, so a hot key (``the``, ``of the``) is combined map-side before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions.text import join_words


def unigram_explode(records: DataFrame, keep: tuple[str, ...] = ("shard", "line_no")) -> DataFrame:
    """Three rows per record: ``(*keep, position, word, n)``, repeats kept."""
    positions = F.array(
        *[F.struct(F.lit(i).alias("position"), F.col(f"w{i}").alias("word")) for i in (1, 2, 3)]
    )
    return records.select(*keep, F.inline(positions), "n")


def bigram_explode(records: DataFrame, keep: tuple[str, ...] = ("shard", "line_no")) -> DataFrame:
    """Two rows per record: ``(*keep, position, a, b, w1, w2, w3, n)``.

    Position 1 is the prefix pair ``(w1, w2)``, position 2 the suffix pair
    ``(w2, w3)``; both are emitted even when equal.
    """
    pairs = F.array(
        F.struct(F.lit(1).alias("position"), F.col("w1").alias("a"), F.col("w2").alias("b")),
        F.struct(F.lit(2).alias("position"), F.col("w2").alias("a"), F.col("w3").alias("b")),
    )
    return records.select(*keep, F.inline(pairs), "w1", "w2", "w3", "n")


def trigram_counts(records: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """``T``: ``(w1, w2, w3, n)``, one row per distinct trigram, 64-bit sums.

    A trigram whose records all count 0 keeps a row with ``n = 0``. Records that differ
    in the columns ``apart``, which follow ``w3``, are not summed up.
    """
    return records.groupBy("w1", "w2", "w3", *apart).agg(F.sum("n").cast("bigint").alias("n"))


def unigram_counts(trigrams: DataFrame) -> DataFrame:
    """``U``: ``(word, n)`` from a trigram count table."""
    words = F.array(F.col("w1"), F.col("w2"), F.col("w3"))
    return (
        trigrams.select(F.explode(words).alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def bigram_counts(trigrams: DataFrame) -> DataFrame:
    """``B``: ``(a, b, n)`` from a trigram count table; ``x x x`` adds twice to ``(x, x)``."""
    return (
        bigram_explode(trigrams, keep=())
        .groupBy("a", "b")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def token_total(trigrams: DataFrame) -> DataFrame:
    """``c0``: one row ``(c0)`` = 3 x the sum of counts; no row for empty input.

    Sums are exact 64-bit; with ANSI mode on, an overflow raises instead of
    wrapping.
    """
    total = trigrams.agg((F.sum("n") * 3).cast("bigint").alias("c0"))
    return total.where(F.col("c0").isNotNull())


def pair_index(trigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """``(a, b, w1, w2, w3, n)``: each pair with every trigram of a count table holding it.

    ``n`` is the pair's own total ``B(a,b)``. A trigram of three equal words
    has two equal pairs and gives one row; any other trigram gives two.
    """
    first = F.struct(F.col("w1").alias("a"), F.col("w2").alias("b"))
    second = F.struct(F.col("w2").alias("a"), F.col("w3").alias("b"))
    pairs = F.when(first == second, F.array(first)).otherwise(F.array(first, second))
    entries = trigrams.select("w1", "w2", "w3", F.inline(pairs))
    return entries.join(bigrams, ["a", "b"], "inner").select(
        "a", "b", "w1", "w2", "w3", "n"
    )


def word_position_profile(records: DataFrame) -> DataFrame:
    """``(word, as_w1, as_w2, as_w3, n)``: each word's count split by position."""
    exploded = unigram_explode(records, keep=())
    return (
        exploded.groupBy("word")
        .agg(
            F.sum(F.when(F.col("position") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("as_w1"),
            F.sum(F.when(F.col("position") == 2, F.col("n")).otherwise(0)).cast("bigint").alias("as_w2"),
            F.sum(F.when(F.col("position") == 3, F.col("n")).otherwise(0)).cast("bigint").alias("as_w3"),
        )
        .withColumn("n", F.col("as_w1") + F.col("as_w2") + F.col("as_w3"))
    )


def stacked_counts(
    trigrams: DataFrame, unigrams: DataFrame, bigrams: DataFrame, total: DataFrame
) -> DataFrame:
    """The four count tables as one ``(kind, gram, n)`` table."""
    return (
        trigrams.select(F.lit("trigram").alias("kind"), join_words("w1", "w2", "w3").alias("gram"), "n")
        .unionByName(unigrams.select(F.lit("unigram").alias("kind"), F.col("word").alias("gram"), "n"))
        .unionByName(bigrams.select(F.lit("bigram").alias("kind"), join_words("a", "b").alias("gram"), "n"))
        .unionByName(
            total.select(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("gram"), F.col("c0").alias("n"))
        )
    )
