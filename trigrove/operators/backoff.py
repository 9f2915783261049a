"""Suggestions for every request: the words after its context, after its last word, or common ones.

A request first gets the ranked candidates of its two-word context. If these are
fewer than it asks for, the words that most often follow its last complete word
come next, and then the most common words of all. On every level only words that
begin with the partly typed word count.

The best words after each asked word, and overall, are found for each asked prefix
before they meet a request, at most ``k`` for each. That is enough: a list loses at
most as many words to the lists before it as those contribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators.lookup import suggestions_for
from trigrove.operators.ranking import top_per_group
from trigrove.session import materialize
from trigrove.sources.requests import distinct_requests, parse_open_requests


def best_by_prefix(words: DataFrame, asked: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """``(*keys, partial, words)``: up to ``k`` words for each prefix asked for, the most counted first.

    ``words`` needs the keys, ``word`` and ``n``; ``asked`` the keys and ``partial``.
    """
    # A short array for each key: the lengths that clients have typed.
    lengths = asked.groupBy(*keys).agg(F.collect_set(F.length("partial")).alias("lengths"))
    known = words.join(lengths, list(keys)) if keys else words.join(F.broadcast(lengths))  # without keys it is one row
    prefixes = known.select("word", "n", *keys, F.explode("lengths").alias("length")).where(F.col("length") <= F.length("word"))
    prefix = F.struct(*keys, F.expr("substring(word, 1, length)").alias("partial"))
    best = top_per_group(prefixes.select("word", "n", prefix.alias("of")), ["of"], [F.desc("n"), F.asc("word")], k)
    return _listed(best.select("of.*", "word", "rank"), [*keys, "partial"])


def _listed(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The words of each key in one array, by rank; there are at most ``k``."""
    listed = ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("listed"))
    return listed.select(*keys, F.col("listed.word").alias("words"))


def completions_with_backoff(
    requests: DataFrame, completions: DataFrame, bigrams: DataFrame, unigrams: DataFrame
) -> DataFrame:
    """``(request_id, position, suggestion, level)``: up to k suggestions for each request.

    Level 3 are words after the two-word context, in the order of
    :func:`trigrove.operators.lookup.completion_lookup`; level 2 words after its last
    word and level 1 all words, by count. No word comes twice. Requests without text or
    with ``k`` = 0 get none.
    """
    parsed = parse_open_requests(distinct_requests(requests)).where(F.col("typed").isNotNull() & (F.col("k") > 0))
    parsed = materialize(parsed.select("request_id", "k", "cw1", "cw2", "partial"), "open-requests")
    asked = parsed.groupBy("cw1", "cw2", "partial").agg(F.max("k").alias("max_k"))
    k = asked.agg(F.max("max_k")).first()[0] or 1

    after_context = suggestions_for(asked.where("cw1 <> ''"), completions).select(
        "cw1", "cw2", "partial", F.col("suggestion").alias("word"), F.col("position").alias("rank"))
    pairs = bigrams.select(F.col("a").alias("cw2"), F.col("b").alias("word"), "n")
    lists = {
        3: _listed(after_context, ["cw1", "cw2", "partial"]),
        2: best_by_prefix(pairs, asked.where("cw2 <> ''").select("cw2", "partial"), ["cw2"], k),
        1: best_by_prefix(unigrams, asked.select("partial"), [], k),
    }
    merged = asked
    for level, found in lists.items():
        keys = [c for c in found.columns if c != "words"]
        merged = merged.join(found.withColumnRenamed("words", f"level_{level}"), keys, "left")
    levels = [F.coalesce(f"level_{level}", F.array().cast("array<string>")) for level in lists]
    filled = F.slice(F.array_distinct(F.concat(*levels)), F.lit(1), F.col("max_k"))
    level = F.when(F.array_contains(levels[0], F.col("suggestion")), 3).when(F.array_contains(levels[1], F.col("suggestion")), 2)
    suggested = merged.select("*", F.posexplode(filled).alias("before", "suggestion")).select(
        "cw1", "cw2", "partial", "suggestion", (F.col("before") + 1).alias("position"), level.otherwise(1).alias("level"))
    return parsed.join(suggested, ["cw1", "cw2", "partial"]).where("position <= k").select(
        "request_id", "position", "suggestion", "level")
