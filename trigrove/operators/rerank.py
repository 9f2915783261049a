"""Reranking suggestions with what users chose.

Each candidate word ``w`` of a context gets three estimates of how likely
users are to pick it:

* ``p_score`` -- its interpolated score divided by the score mass of its
  context;
* ``p_user``  -- how often users typing that context chose ``w`` in the
  training requests, over the training requests of the context;
* ``p_word``  -- its word count ``U(w) / c0``.

The blend ``l_word*p_word + l_score*p_score + l_user*p_user`` orders the
candidates; its weights on the simplex maximise the likelihood of chosen words
(``trigrove.operators.fit``).

Every request is answered, and none from its own choice or its session's:
sessions fall into three groups, and the requests of one are answered with
``p_user`` learned from the second and weights fitted on the choices of the
third. Every step is a keyed join or grouped aggregate; no context's candidate
list is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators import fit, lookup
from trigrove.session import materialize
from trigrove.sources.requests import distinct_requests, parse_requests


def choices(train: DataFrame) -> DataFrame:
    """``(w1, w2, w3, p_user)`` from parsed training requests with a chosen word."""
    chosen = train.where(F.col("cw1").isNotNull() & F.col("chosen").isNotNull())
    per_word = chosen.groupBy(F.col("cw1").alias("w1"), F.col("cw2").alias("w2"), F.col("chosen").alias("w3")).agg(
        F.count(F.lit(1)).alias("picked")
    )
    per_context = chosen.groupBy(F.col("cw1").alias("w1"), F.col("cw2").alias("w2")).agg(
        F.count(F.lit(1)).alias("asked")
    )
    return per_word.join(per_context, ["w1", "w2"]).select(
        "w1", "w2", "w3", (F.col("picked") / F.col("asked")).alias("p_user")
    )


def candidate_features(scores: DataFrame, unigrams: DataFrame, total: DataFrame, user: DataFrame) -> DataFrame:
    """``(w1, w2, w3, p_score, p_user, p_word)`` for every scored candidate."""
    mass = scores.groupBy("w1", "w2").agg(F.sum("score").alias("mass"))
    words = unigrams.select(F.col("word").alias("w3"), F.col("n").alias("u"))
    return (
        scores.join(mass, ["w1", "w2"])
        .join(user, ["w1", "w2", "w3"], "left")
        .join(words, "w3", "left")
        .join(F.broadcast(total), how="left")
        .select(
            "w1", "w2", "w3",
            F.coalesce(F.try_divide("score", "mass"), F.lit(0.0)).alias("p_score"),
            F.coalesce("p_user", F.lit(0.0)).alias("p_user"),
            F.coalesce(F.try_divide("u", "c0"), F.lit(0.0)).alias("p_word"),
        )
    )


def fit_blend(held_out: DataFrame, features: DataFrame, unigrams: DataFrame, total: DataFrame) -> tuple[float, float, float]:
    """Weights ``(l_word, l_score, l_user)`` maximising the held-out chosen-word likelihood.

    Without a usable choice the score alone decides.
    """
    chosen = held_out.where(F.col("cw1").isNotNull() & F.col("chosen").isNotNull()).select(
        F.col("cw1").alias("w1"), F.col("cw2").alias("w2"), F.col("chosen").alias("w3")
    )
    words = unigrams.select(F.col("word").alias("w3"), F.col("n").alias("u"))
    rows = (
        chosen.join(features.drop("p_word"), ["w1", "w2", "w3"], "left")
        .join(words, "w3", "left")
        .join(F.broadcast(total), how="left")
        .select(
            F.coalesce("p_user", F.lit(0.0)).alias("p3"),
            F.coalesce("p_score", F.lit(0.0)).alias("p2"),
            F.coalesce(F.try_divide("u", "c0"), F.lit(0.0)).alias("p1"),
            F.lit(1).cast("bigint").alias("n"),
        )
    )
    l_word, l_score, l_user, choices_used = fit.fit_weights(rows)
    return (l_word, l_score, l_user) if choices_used else (0.0, 1.0, 0.0)


def reranked_lookup(requests: DataFrame, features: DataFrame, weights: tuple[float, float, float]) -> DataFrame:
    """Requests answered with candidates ordered by the fitted blend."""
    l_word, l_score, l_user = weights
    blended = features.select(
        "w1", "w2", "w3",
        (F.lit(l_word) * F.col("p_word") + F.lit(l_score) * F.col("p_score") + F.lit(l_user) * F.col("p_user")).alias("score"),
    )
    return lookup.completion_lookup(requests, blended)


def completion_reranker(requests: DataFrame, scores: DataFrame, unigrams: DataFrame, total: DataFrame) -> DataFrame:
    """``(request_id, suggestion, score, position)`` for every request, ``score`` being the blend."""
    group = F.pmod(F.xxhash64("session_id"), F.lit(3))
    grouped = materialize(distinct_requests(requests).withColumn("_group", group), "requests")
    parsed = parse_requests(grouped)
    contexts = parsed.select(F.col("cw1").alias("w1"), F.col("cw2").alias("w2")).distinct()
    candidates = materialize(scores.join(contexts, ["w1", "w2"], "left_semi"), "asked-candidates")
    answers = []
    for g in range(3):
        user = choices(parsed.where(F.col("_group") == (g + 1) % 3))
        features = materialize(candidate_features(candidates, unigrams, total, user), "features")
        weights = fit_blend(parsed.where(F.col("_group") == (g + 2) % 3), features, unigrams, total)
        answers.append(reranked_lookup(grouped.where(F.col("_group") == g), features, weights))
    return answers[0].union(answers[1]).union(answers[2])
