"""Learning from what users typed, and measuring what suggestions spare them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.operators.ranking import completion_order, top_per_group
from trigrove.sources.requests import distinct_requests, parse_requests

WORDS = ["w1", "w2", "w3"]


def _answered(requests: DataFrame) -> DataFrame:
    """Requests with a two-word context and a chosen word, as ``w1, w2, chosen``, ``k`` and ``request_id``."""
    parsed = parse_requests(distinct_requests(requests)).where(F.col("cw1").isNotNull() & (F.col("chosen") != ""))
    return parsed.select("request_id", "k", F.col("cw1").alias("w1"), F.col("cw2").alias("w2"), "chosen")


def typed_trigrams(requests: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n)``: how often users typed ``w3`` after a context.

    A chosen text with a space, tab or line end in it is no word and doesn't count.
    """
    words = _answered(requests).where(~F.col("chosen").rlike(r"[ \t\r\n]"))
    return words.groupBy("w1", "w2", F.col("chosen").alias("w3")).agg(F.count("*").alias("n"))


def counts_with_usage(trigrams: DataFrame, typed: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n, corpus_n, typed_n)`` for trigrams of either table; ``n`` is the sum of both."""
    zero = F.lit(0).cast("bigint")
    stacked = trigrams.select(*WORDS, F.col("n").alias("corpus_n"), zero.alias("typed_n")).unionByName(
        typed.select(*WORDS, zero.alias("corpus_n"), F.col("n").alias("typed_n")))
    summed = stacked.groupBy(*WORDS).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("corpus_n", "typed_n")))
    return summed.withColumn("n", F.col("corpus_n") + F.col("typed_n"))


def _beginnings(word: str, longest: Column) -> Column:
    """All beginnings of a word up to a length, from the empty one."""
    return F.transform(F.sequence(F.lit(0), F.least(F.length(word), longest)), lambda p: F.substring(F.col(word), F.lit(1), p))


def keystroke_savings(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """``(request_id, letters, typed_letters, saved)`` for each request with a context and a chosen word.

    The word is typed letter by letter until it is among the first ``k``
    candidates that begin as typed; ``typed_letters`` is null if it never is. Only the
    best candidates of each beginning meet the requests. ``completions`` needs
    ``w1, w2, w3, score``.
    """
    answered = _answered(requests)
    limit = answered.agg(F.max("k")).first()[0] or 1
    longest = answered.groupBy("w1", "w2").agg(F.max(F.length("chosen")).alias("longest"))
    begun = completions.select(*WORDS, "score").join(longest, ["w1", "w2"]).select(
        *WORDS, "score", F.explode(_beginnings("w3", F.col("longest"))).alias("begun"))
    # One struct as the key, so that a context's candidates spread over tasks.
    best = top_per_group(begun.select("w3", "score", F.struct("w1", "w2", "begun").alias("of")), ["of"], completion_order(),
                         max(limit, 1), "position")
    # A word is suggested from a number of typed letters on, which depends on k.
    suggested = best.groupBy("of.w1", "of.w2", F.col("w3").alias("chosen")).agg(
        F.collect_list(F.struct(F.length("of.begun").alias("typed"), "position")).alias("places"))
    met = answered.join(suggested, ["w1", "w2", "chosen"], "left")
    typed = F.array_min(F.transform(F.filter("places", lambda p: p["position"] <= F.col("k")), lambda p: p["typed"]))
    letters = F.length("chosen")
    return met.select("request_id", letters.alias("letters"), typed.alias("typed_letters"),
                      F.coalesce(letters - typed, F.lit(0)).alias("saved"))


def saved_share(savings: DataFrame) -> DataFrame:
    """One row ``(requests, letters, saved, share)`` over :func:`keystroke_savings`; no share without letters."""
    return savings.agg(F.count("*").alias("requests"), F.coalesce(F.sum("letters"), F.lit(0)).alias("letters"),
                       F.coalesce(F.sum("saved"), F.lit(0)).alias("saved")).withColumn(
        "share", F.try_divide(F.col("saved").cast("double"), F.col("letters")))
