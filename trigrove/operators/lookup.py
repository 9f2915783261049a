"""Answering completion requests from ranked completions, and measuring hits.

A request asks for up to ``k`` next words for its context whose spelling
starts with the partly typed word. Candidates are matched by prefix through
an equi-join: each candidate of a requested context is expanded into its
prefixes of the lengths asked for in that context. The best ``k`` per (context,
prefix) are kept with a ``row_number() <= k`` window, which Spark limits per
map task before the shuffle, so even a hot context ships only ``k`` rows per
task; only then do they meet the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.operators.ranking import completion_order, top_per_group
from trigrove.session import materialize
from trigrove.sources.requests import distinct_requests, parse_requests


CONTEXT_NAMES = 1 << 22  # hashed names of contexts, so that their table can be broadcast at any size


def near_requests(completions: DataFrame, requests: DataFrame) -> DataFrame:
    """``completions`` without most of the contexts that no request asks for.

    For few requests against a large table: what is left out is not shuffled to
    be joined with them.
    """
    def name(*context: str) -> Column:
        return F.pmod(F.xxhash64(*context), F.lit(CONTEXT_NAMES))

    asked = parse_requests(requests).where(F.col("cw1").isNotNull()).select(name("cw1", "cw2").alias("name")).distinct()
    return completions.join(F.broadcast(asked), name("w1", "w2") == F.col("name"), "left_semi")


def _asked(requests: DataFrame) -> DataFrame:
    """Distinct requested (context, partial) pairs with the largest k asked."""
    return (
        requests.where(F.col("cw1").isNotNull() & (F.col("k") > 0))
        .groupBy("cw1", "cw2", "partial")
        .agg(F.max("k").alias("max_k"))
    )


def suggestions_for(asked: DataFrame, completions: DataFrame) -> DataFrame:
    """``(cw1, cw2, partial, suggestion, score, position)`` for each asked pair.

    ``completions`` needs ``w1, w2, w3, score``. ``position`` numbers the
    matching candidates in rank order, up to the largest ``k`` asked for that
    pair. The largest ``k`` over all requests (a single number) fixes the window
    limit, so the per-task pre-limit applies.
    """
    # Distinct lengths of words typed in a context: a short array, however many requests.
    contexts = asked.groupBy(F.col("cw1").alias("w1"), F.col("cw2").alias("w2")).agg(
        F.collect_set(F.length("partial")).alias("lengths")
    )
    prefixes = (
        completions.select("w1", "w2", "w3", "score")
        .join(contexts, ["w1", "w2"])
        .select("w1", "w2", "w3", "score", F.explode("lengths").alias("length"))
        .where(F.col("length") <= F.length("w3"))
        # One struct as the key: the join by (w1, w2) has put a context's rows into one
        # task, and a window over those columns would leave them there.
        .select("w3", "score", F.struct("w1", "w2", F.expr("substring(w3, 1, length)").alias("partial")).alias("asked"))
    )
    limit = asked.agg(F.max("max_k")).first()[0] or 0
    best = top_per_group(prefixes, ["asked"], completion_order(), max(int(limit), 1), "position").select(
        F.col("asked.w1").alias("cw1"), F.col("asked.w2").alias("cw2"), "asked.partial",
        F.col("w3").alias("suggestion"), "score", F.col("position").cast("int").alias("position"),
    )
    return best.join(asked, ["cw1", "cw2", "partial"]).where(F.col("position") <= F.col("max_k")).drop("max_k")


def _answers(parsed: DataFrame, completions: DataFrame) -> DataFrame:
    """Each parsed request with its ``suggestion``, ``score`` and ``position``, in up to k rows."""
    suggestions = suggestions_for(_asked(parsed), completions)
    answerable = parsed.where(F.col("cw1").isNotNull() & (F.col("k") > 0))
    return answerable.join(suggestions, ["cw1", "cw2", "partial"]).where(F.col("position") <= F.col("k"))


def _parsed_once(requests: DataFrame, *columns: str) -> DataFrame:
    """Distinct parsed requests, written once, as several steps read them."""
    return materialize(parse_requests(distinct_requests(requests)).select("request_id", "cw1", "cw2", "partial", "k", *columns), "requests")


def completion_lookup(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """``(request_id, suggestion, score, position)``: up to k suggestions per request."""
    return _answers(_parsed_once(requests), completions).select("request_id", "suggestion", "score", "position")


def unanswered_requests(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """``(request_id, reason, context)`` for every request without a suggestion."""
    parsed = parse_requests(distinct_requests(requests))
    known = completions.select(F.col("w1").alias("cw1"), F.col("w2").alias("cw2")).distinct().withColumn(
        "known", F.lit(True)
    )
    answered = completion_lookup(requests, completions).select("request_id").distinct().withColumn(
        "answered", F.lit(True)
    )
    flagged = parsed.join(known, ["cw1", "cw2"], "left").join(answered, "request_id", "left")
    reason = (
        F.when(F.col("typed").isNull(), "no_text")
        .when(F.col("cw1").isNull(), "short_context")
        .when(F.col("k") == 0, "zero_k")
        .when(F.col("known").isNull(), "unseen_context")
        .when(F.col("answered").isNull(), "no_prefix_match")
    )
    return flagged.where(F.col("answered").isNull()).select("request_id", reason.alias("reason"), "context")


def _hits(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """Requests with a chosen word, each with ``hit`` = chosen among its suggestions."""
    parsed = _parsed_once(requests.where(F.col("chosen").isNotNull()), "chosen", "context")
    hits = (
        _answers(parsed, completions)
        .where(F.col("suggestion") == F.col("chosen"))
        .select("request_id")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return parsed.join(hits, "request_id", "left").withColumn("hit", F.coalesce("hit", F.lit(False)))


def completion_hit_rate(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """``(k, requests, hits, hit_rate)`` over requests with a chosen word."""
    return (
        _hits(requests, completions)
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("hit").cast("bigint").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def hit_rate_by_context(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """``(context, requests, hits, hit_rate)`` per requested context."""
    return (
        _hits(requests, completions)
        .where(F.col("context").isNotNull())
        .groupBy("context")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("hit").cast("bigint").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def request_context_popularity(requests: DataFrame) -> DataFrame:
    """``(context, requests, sessions, first_typed_at, last_typed_at)`` per typed context."""
    parsed = parse_requests(distinct_requests(requests)).where(F.col("context").isNotNull())
    return parsed.groupBy("context").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("typed_at").alias("first_typed_at"),
        F.max("typed_at").alias("last_typed_at"),
    )


def request_latency_profile(requests: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """``(hour, requests, late, max_delay_s)`` per UTC hour of typing time."""
    typed = F.unix_micros("typed_at")  # truncated as a number, whatever the session's time zone
    delay = (F.unix_micros("received_at") - typed) / F.lit(1_000_000.0)
    return (
        distinct_requests(requests)
        .select(F.timestamp_micros(typed - F.pmod(typed, F.lit(3_600_000_000))).alias("hour"), delay.alias("delay"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("delay") > late_after_s).cast("bigint").alias("late"),
            F.max("delay").alias("max_delay_s"),
        )
    )
