"""Score expressions over the columns of a trigram-stats table.

``k(x) = (log10(x + 1) + 1) / (log10(x + 1) + 2)`` weighs a ratio by how much
evidence stands behind it; ``k2 = k(n2)``, ``k3 = k(n3)``. The interpolated
score is::

    k3 * n3/c2 + (1 - k3) * k2 * n2/c1 + (1 - k3) * (1 - k2) * n1/c0

Scores are not normalised per context. Division by zero gives a null score.
The operation order above is kept as written, so results agree with other
engines to the last rounded digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranking compares scores rounded half up to this many decimals, so that
# engines differing in the last bits of a double rank the same way.
RANK_DECIMALS = 9


def weight(count: Column) -> Column:
    """``k(x)``: in [0.5, 1), exactly 0.5 for a count of 0, growing with the count."""
    lg = F.log10(count + F.lit(1))
    return (lg + F.lit(1.0)) / (lg + F.lit(2.0))


def interpolated(
    n3: Column, c2: Column, n2: Column, c1: Column, n1: Column, c0: Column
) -> Column:
    """The interpolated score with real division; null when a divisor is 0."""
    k2 = weight(n2)
    k3 = weight(n3)
    return (
        k3 * F.try_divide(n3, c2)
        + (F.lit(1.0) - k3) * k2 * F.try_divide(n2, c1)
        + (F.lit(1.0) - k3) * (F.lit(1.0) - k2) * F.try_divide(n1, c0)
    )


def quotient(p: Column, d: Column) -> Column:
    """``floor(p / d)`` in exact integer arithmetic for non-negative ``p``; null when ``d`` is 0."""
    return F.call_function("div", p, F.nullif(d, F.lit(0)))


def truncated(
    w1: Column, w2: Column, w3: Column,
    n3: Column, c2: Column, n2: Column, c1: Column, n1: Column, c0: Column,
) -> Column:
    """The score with each ratio replaced by its integer quotient.

    For a trigram of three equal words the suffix pair count is taken as 0,
    both in its ratio and in ``k2``. Since every numerator is at most its
    divisor, each quotient is 0 or 1, so most scores are exactly 0.
    """
    n2t = F.when((w1 == w2) & (w2 == w3), F.lit(0).cast("bigint")).otherwise(n2)
    k2 = weight(n2t)
    k3 = weight(n3)
    return (
        k3 * quotient(n3, c2)
        + (F.lit(1.0) - k3) * k2 * quotient(n2t, c1)
        + (F.lit(1.0) - k3) * (F.lit(1.0) - k2) * quotient(n1, c0)
    )


def rank_score(score: Column, decimals: int = RANK_DECIMALS) -> Column:
    """The score rounded half up to ``decimals`` places, the value ranks compare."""
    return F.round(score, decimals)
