"""Phrase suggestions built by chaining next-word rankings.

Both operators walk from a context to the context formed by its last two
words, so each step is a join on a two-word key; no context's candidate list
is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators.ranking import best_per_context, top_per_group

MAX_ADDED = 4
CONTINUATIONS = 3


def greedy_phrases(completions: DataFrame, max_added: int = MAX_ADDED) -> DataFrame:
    """``(w1, w2, phrase, added)``: each context extended by its best next word, repeatedly.

    A step looks up the rank-1 word of the context made of the phrase's last
    two words and stops early where that context has no row or a null score.
    Cycles are followed. ``added`` is the number of words appended (1 to
    ``max_added``); a context whose own best score is null gets no row.
    """
    best = best_per_context(completions).select(
        F.col("w1").alias("a"), F.col("w2").alias("b"), F.col("w3").alias("next"), F.col("score").alias("s")
    )
    usable = best.where(F.col("s").isNotNull()).select("a", "b", "next")
    frontier = completions.select("w1", "w2").distinct().select(
        "w1", "w2",
        F.array(F.col("w1"), F.col("w2")).alias("words"),
        F.col("w1").alias("a"), F.col("w2").alias("b"),
        F.lit(True).alias("open"),
    )
    for _ in range(max_added):
        step = frontier.join(usable, ["a", "b"], "left")
        extend = F.col("open") & F.col("next").isNotNull()
        frontier = step.select(
            "w1", "w2",
            F.when(extend, F.array_append("words", F.col("next"))).otherwise(F.col("words")).alias("words"),
            F.when(extend, F.col("b")).otherwise(F.col("a")).alias("a"),
            F.when(extend, F.col("next")).otherwise(F.col("b")).alias("b"),
            extend.alias("open"),
        )
    added = F.size("words") - 2
    return frontier.where(added >= 1).select(
        "w1", "w2", F.array_join("words", " ").alias("phrase"), added.cast("int").alias("added")
    )


def phrase_continuations(completions: DataFrame, keep: int = CONTINUATIONS) -> DataFrame:
    """``(w1, w2, continuation, value, position)``: the best three-word continuations.

    The value of ``x1 x2 x3`` after ``(w1, w2)`` is the product of the scores
    of ``x1`` in ``(w1, w2)``, ``x2`` in ``(w2, x1)`` and ``x3`` in ``(x1, x2)``;
    steps with a null score are not allowed. Ties go to the continuation text
    ascending.

    Dynamic programming over suffixes: the best ``keep`` continuations
    starting with a given first word extend that word by the best ``keep``
    continuations of its next context, so each level keeps only ``keep`` rows
    per context and never enumerates every path.
    """
    steps = completions.where(F.col("score").isNotNull()).select("w1", "w2", "w3", "score")
    order = [F.col("value").desc(), F.col("continuation").asc()]

    def valued(df: DataFrame) -> DataFrame:
        # Product of the step scores, multiplied first step first.
        product = F.aggregate("scores", F.lit(1.0), lambda acc, x: acc * x)
        return top_per_group(df.withColumn("value", product), ["w1", "w2"], order, keep, "position")

    level = valued(steps.select("w1", "w2", F.col("w3").alias("continuation"), F.array("score").alias("scores")))
    for _ in range(2):
        nxt = level.select(
            F.col("w1").alias("x"), F.col("w2").alias("y"),
            F.col("continuation").alias("rest"), F.col("scores").alias("rest_scores"),
        )
        joined = steps.join(nxt, (steps["w2"] == nxt["x"]) & (steps["w3"] == nxt["y"]))
        level = valued(joined.select(
            "w1", "w2",
            F.concat_ws(" ", "w3", "rest").alias("continuation"),
            F.concat(F.array("score"), F.col("rest_scores")).alias("scores"),
        ))
    return level.select("w1", "w2", "continuation", "value", F.col("position").cast("int").alias("position"))
