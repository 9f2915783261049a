"""Scoring operators over a trigram-stats table (see ``trigrove.functions.scoring``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions import scoring

INTERPOLATED = "interpolated"
TRUNCATED = "truncated"


def interpolation_weights(stats: DataFrame) -> DataFrame:
    """``(w1, w2, w3, k2, k3)`` with ``k2 = k(n2)`` and ``k3 = k(n3)``."""
    return stats.select(
        "w1", "w2", "w3",
        scoring.weight(F.col("n2")).alias("k2"),
        scoring.weight(F.col("n3")).alias("k3"),
    )


def interpolated_score(stats: DataFrame) -> DataFrame:
    """``(w1, w2, w3, score)`` with real division; null when a divisor is 0."""
    c = F.col
    return stats.select(
        "w1", "w2", "w3",
        scoring.interpolated(c("n3"), c("c2"), c("n2"), c("c1"), c("n1"), c("c0")).alias("score"),
    )


def truncated_score(stats: DataFrame) -> DataFrame:
    """``(w1, w2, w3, score)`` with integer-quotient ratios (see ``scoring.truncated``)."""
    c = F.col
    return stats.select(
        "w1", "w2", "w3",
        scoring.truncated(
            c("w1"), c("w2"), c("w3"), c("n3"), c("c2"), c("n2"), c("c1"), c("n1"), c("c0")
        ).alias("score"),
    )


def score(stats: DataFrame, method: str = INTERPOLATED) -> DataFrame:
    """Scores ``stats`` with the chosen formula."""
    if method == INTERPOLATED:
        return interpolated_score(stats)
    if method == TRUNCATED:
        return truncated_score(stats)
    raise ValueError(f"unknown score method {method!r}")
