"""How well scores and suggestions do: ranks of held-out text and coverage of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions import scoring
from trigrove.operators import ranking, scores
from trigrove.operators.seek import first_at_or_after
from trigrove.sources.requests import distinct_requests, parse_requests

TRIGRAM_RATIO = "trigram_ratio"
SCORERS = (scores.INTERPOLATED, scores.TRUNCATED, TRIGRAM_RATIO)


def all_scores(stats: DataFrame) -> DataFrame:
    """``(scorer, w1, w2, w3, score)``: every trigram of a stats table by each of :data:`SCORERS`."""
    words, counts = ([F.col(c) for c in names] for names in (("w1", "w2", "w3"), ("n3", "c2", "n2", "c1", "n1", "c0")))
    found = (scoring.interpolated(*counts), scoring.truncated(*words, *counts), F.try_divide("n3", "c2"))
    each = [F.struct(F.lit(name).alias("scorer"), score.alias("score")) for name, score in zip(SCORERS, found, strict=True)]
    return stats.select(*words, F.inline(F.array(*each))).select("scorer", *words, "score")


def compare_scorers(scored: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(scorer, records, top1, top3, mrr)``: how high each scorer ranks held-out records.

    ``scored`` comes from :func:`all_scores`, ``held_out`` has ``w1, w2, w3`` and the
    number of ``records`` of each trigram. top1 and top3 are shares of all held-out
    records, mrr is their mean reciprocal rank; a trigram without a score counts as 0.
    There is a row for every scorer, with nulls if no record is held out.
    """
    ranked = ranking.rank_within(scored, ["scorer", "w1", "w2"])
    met = ranked.join(held_out, ["w1", "w2", "w3"])
    sums = met.groupBy("scorer").agg(
        F.sum(F.when(F.col("rank") == 1, F.col("records"))).alias("first"),
        F.sum(F.when(F.col("rank") <= 3, F.col("records"))).alias("near"),
        F.sum(F.col("records") / F.col("rank")).alias("reciprocal"),
    )
    total = held_out.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))
    names = total.select(F.explode(F.array(*map(F.lit, SCORERS))).alias("scorer"), "records")

    def share(column: str) -> F.Column:
        return F.try_divide(F.coalesce(column, F.lit(0)), F.col("records")).cast("double")

    return names.join(sums, "scorer", "left").select(
        "scorer", "records", share("first").alias("top1"), share("near").alias("top3"), share("reciprocal").alias("mrr"))


def coverage_by_prefix(requests: DataFrame, trigrams: DataFrame) -> DataFrame:
    """``(prefix_length, requests, known, matched, coverage)`` over requests with a two-word context.

    Known requests have a context that the corpus has; matched ones also a candidate
    that begins with the partly typed word.
    """
    parsed = parse_requests(distinct_requests(requests)).where(F.col("cw1").isNotNull())
    asked = parsed.groupBy(F.col("cw1").alias("w1"), F.col("cw2").alias("w2"), "partial").agg(F.count("*").alias("requests"))
    candidates = trigrams.select("w1", "w2", "w3").join(asked.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    known = candidates.select("w1", "w2").distinct().withColumn("known", F.lit(True))
    sought = first_at_or_after(candidates, asked, ["w1", "w2"], "w3", "partial").join(known, ["w1", "w2"], "left")
    counted = sought.groupBy(F.length("partial").alias("prefix_length")).agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("requests"))), F.lit(0)).cast("bigint").alias("known"),
        F.coalesce(F.sum(F.when(F.startswith("found", "partial"), F.col("requests"))), F.lit(0)).cast("bigint").alias("matched"),
    )
    return counted.withColumn("coverage", F.col("matched") / F.col("requests"))
