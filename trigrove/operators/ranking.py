"""Ranking the candidate next words of each two-word context.

Rank rule: within a context ``(w1, w2)``, candidates are ordered by score
rounded half up to 9 decimals, descending with nulls last, then by ``w3``
ascending by code point; ranks run from 1 without gaps.

A context can hold a large share of all trigrams (``of the`` does), so the
full ranking never gives a context to one task. :func:`rank_within` deals the
rows out by ranges of contexts, which a window then numbers where they lie. A
context with more rows than a task should get is first cut into parts along its
rank order; each part starts at the number of rows in the parts before it. The
result keeps the sorted order, so writing it gives files in rank order without
another sort.

When only the best ``k`` per context are wanted, :func:`top_per_group` uses a
``row_number() <= k`` window; Spark then keeps the best ``k`` of each group in
every map task before the shuffle, so even a hot group ships only ``k`` rows
per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import scoring
from trigrove.functions.text import join_words
from trigrove.session import materialize

_BUCKETS = 1 << 16
_SAMPLES = 20  # sampled rows in each part of a large group
_LEAST = 100   # rows; smaller groups are never cut


def _matches(group_cols: Sequence[str], *more: Column) -> Column:
    """Equal group columns, nulls included, against a table that has them as ``_0``, ``_1`` and so on."""
    return reduce(Column.__and__, [*(F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(group_cols)), *more])


def _cuts(rows: DataFrame, group_cols: Sequence[str], key: Column) -> DataFrame | None:
    """``(_0, _1, ..., _cuts)``: where to cut each group that has more rows than a task should get; None without such groups.

    Rows are counted by a hash of their group first, so only groups that may be large are looked at.
    """
    most = max(rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _LEAST)
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_BUCKETS))
    full = [r[0] for r in rows.groupBy(bucket.alias("b")).count().where(F.col("count") > most).select("b").collect()]
    if not full:
        return None
    sampled = F.pmod(F.xxhash64(key), F.lit(max(most // _SAMPLES, 1))) == 0
    groups = rows.where(bucket.isin(full)).groupBy(*(F.col(c).alias(f"_{i}") for i, c in enumerate(group_cols))).agg(
        F.count("*").alias("_n"), F.sort_array(F.collect_list(F.when(sampled, key))).alias("_keys"))
    cuts = F.filter("_keys", lambda _, i: i % _SAMPLES == _SAMPLES - 1)
    found = materialize(groups.where(F.col("_n") > most).withColumn("_cuts", cuts).drop("_n", "_keys"), "cuts")
    return None if found.isEmpty() else found


def rank_within(df: DataFrame, group_cols: Sequence[str], tie_breakers: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col`` (1..n per group, in :func:`completion_order`); the result is sorted by group and rank.

    The rows are written once, as they are read for the sizes of groups, for the
    sample that the ranges come from, and for the ranking.
    """
    rows, key = materialize(df, "to-rank"), order_key(tie_breakers)
    cuts = _cuts(rows, group_cols, key)
    parts = [] if cuts is None else ["_part"]
    if cuts is not None:
        part = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < key)))
        rows = rows.join(F.broadcast(cuts), _matches(group_cols), "left").select(*df.columns, part.alias("_part"))
    numbers = Window.partitionBy(*group_cols, *parts).orderBy(*completion_order(tie_breakers))
    ranked = rows.repartitionByRange(*group_cols, *parts).withColumn(rank_col, F.row_number().over(numbers).cast("bigint"))
    if cuts is None:
        return ranked
    sizes = rows.where("_part is not null").groupBy(
        *(F.col(c).alias(f"_{i}") for i, c in enumerate(group_cols)), F.col("_part").alias("_p")).count()
    earlier = Window.partitionBy(*(f"_{i}" for i in range(len(group_cols)))).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_before", F.sum("count").over(earlier)).drop("count")
    return ranked.join(F.broadcast(before), _matches(group_cols, F.col("_part") == F.col("_p")), "left").select(
        *df.columns, (F.col(rank_col) + F.coalesce("_before", F.lit(0))).cast("bigint").alias(rank_col))


def completion_order(tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Rounded score descending (nulls last), then ``w3``, then any tie breakers."""
    return [
        scoring.rank_score(F.col("score")).desc_nulls_last(),
        F.col("w3").asc(),
        *[F.col(c).asc() for c in tie_breakers],
    ]


def ranked_completions(scores: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """``scores`` plus ``rank`` within each context, sorted by ``w1, w2, rank``."""
    return rank_within(scores, ["w1", "w2"], tie_breakers)


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)


def top_k_completions(scores: DataFrame, k: int = 3) -> DataFrame:
    """The best ``k`` candidates of each context, ranked as :func:`ranked_completions` ranks them."""
    return top_per_group(scores, ["w1", "w2"], completion_order(), k)


def order_key(tie_breakers: Sequence[str] = ()) -> Column:
    """A struct whose ascending order is the rank order (see :func:`completion_order`)."""
    rs = scoring.rank_score(F.col("score"))
    return F.struct(
        rs.isNull().alias("null_score"),
        F.coalesce(-rs, F.lit(0.0)).alias("neg_score"),
        F.col("w3"),
        *[F.col(c) for c in tie_breakers],
    )


def best_per_context(scores: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """``(w1, w2, w3, score)``: the rank-1 candidate of each context.

    A ``min_by`` aggregate over the rank-order key: it combines map-side, so a
    hot context costs one row per task before the shuffle.
    """
    best = scores.groupBy("w1", "w2").agg(
        F.min_by(F.struct("w3", "score"), order_key(tie_breakers)).alias("best")
    )
    return best.select("w1", "w2", F.col("best.w3").alias("w3"), F.col("best.score").alias("score"))


def context_projection(scores: DataFrame) -> DataFrame:
    """``(context, next_word, score)``: the form a context lookup reads."""
    return scores.select(join_words("w1", "w2").alias("context"), F.col("w3").alias("next_word"), "score")


def context_candidate_profile(scores: DataFrame) -> DataFrame:
    """Per context: candidates, rank-1 word and score, score mass and null count."""
    return scores.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min_by(F.struct("w3", "score"), order_key()).alias("best"),
        F.sum("score").alias("score_sum"),
        F.count_if(F.col("score").isNull()).cast("bigint").alias("null_scores"),
    ).select(
        "w1", "w2", "candidates",
        F.col("best.w3").alias("top_word"), F.col("best.score").alias("top_score"),
        "score_sum", "null_scores",
    )


def best_words(scores: DataFrame, k: int = 10) -> DataFrame:
    """``(w1, w2, words, scores)``: the best ``k`` words of each context and their scores, in rank order.

    The arrays hold at most ``k`` entries, so no context's full candidate list is
    ever gathered.
    """
    best = (
        top_k_completions(scores, k)
        .groupBy("w1", "w2")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "w3", "score"))).alias("best"))
    )
    return best.select(
        "w1",
        "w2",
        F.transform("best", lambda x: x["w3"]).alias("words"),
        F.transform("best", lambda x: x["score"]).alias("scores"),
    )


def serving_rows(scores: DataFrame, k: int = 10) -> DataFrame:
    """:func:`best_words` with the size of each context, ``candidates``.

    The scores are written once, as both parts read them.
    """
    scores = materialize(scores, "scores")
    sizes = scores.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("candidates"))
    return best_words(scores, k).join(sizes, ["w1", "w2"]).select("w1", "w2", "words", "scores", "candidates")


def top_word_by_decade(records: DataFrame) -> DataFrame:
    """``(w1, w2, decade, top_word, top_count, total_count)`` from records with a ``year``.

    The most counted next word of each context in each decade, the smaller one on a tie.
    """
    decade = F.col("year") - F.col("year") % 10
    counted = records.groupBy("w1", "w2", "w3", decade.alias("decade")).agg(F.sum("n").cast("bigint").alias("n"))
    return counted.groupBy("w1", "w2", "decade").agg(
        F.min_by("w3", F.struct(-F.col("n"), "w3")).alias("top_word"),
        F.max("n").alias("top_count"),
        F.sum("n").cast("bigint").alias("total_count"),
    )
