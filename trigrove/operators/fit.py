"""Fitting fixed interpolation weights on held-out corpus records.

Training counts come from the records kept for training; each held-out
record gets the three ratios ``P3 = n3/c2``, ``P2 = n2/c1``, ``P1 = n1/c0``
of those counts (0 where undefined), and the weights ``lambda`` on the
simplex maximise the held-out log-likelihood

    sum over held-out records of n * log(lambda3 P3 + lambda2 P2 + lambda1 P1).

The objective is concave. Records with equal ratios are merged first, then
each Newton step costs one aggregation (gradient and Hessian) over that
table; the step solves the local quadratic model over the simplex exactly
(interior, edges, vertices), and a backtracking search on the true
objective keeps every step an ascent. Only a handful of numbers per step
reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators import counts, stats
from trigrove.session import materialize


def held_out_ratios(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(p3, p2, p1, n)`` per held-out record, with training-count ratios."""
    trigrams = materialize(counts.trigram_counts(train), "training-trigrams")
    unigrams = counts.unigram_counts(trigrams)
    bigrams = counts.bigram_counts(trigrams)
    total = counts.token_total(trigrams)
    pairs = materialize(stats.pairs_with_second_word(bigrams, unigrams), "training-pairs")
    words = unigrams.select(F.col("word").alias("w3"), F.col("n").alias("n1"))
    joined = (
        held_out.select("w1", "w2", "w3", "n")
        .join(trigrams.select("w1", "w2", "w3", F.col("n").alias("n3")), ["w1", "w2", "w3"], "left")
        .join(pairs.select(F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("nb").alias("c2")), ["w1", "w2"], "left")
        .join(pairs.select(F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("nb").alias("n2"),
                           F.col("ub").alias("c1_of_w3")), ["w2", "w3"], "left")
        .join(unigrams.select(F.col("word").alias("w2"), F.col("n").alias("c1")), "w2", "left")
        .join(words, "w3", "left")
        .join(F.broadcast(total), how="left")
    )

    def ratio(p: str, d: str):
        return F.coalesce(F.try_divide(F.col(p), F.col(d)), F.lit(0.0))

    return joined.select(ratio("n3", "c2").alias("p3"), ratio("n2", "c1").alias("p2"),
                         ratio("n1", "c0").alias("p1"), "n")


def _model_step(g: np.ndarray, h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Best step of the quadratic model g.d + d'Hd/2 with x + d in the triangle."""
    def value(d):
        return float(g @ d + 0.5 * d @ h @ d)

    candidates = []
    try:
        d = -np.linalg.solve(h, g)
        candidates.append(d)
    except np.linalg.LinAlgError:
        pass
    vertices = [np.array([0.0, 0.0]), np.array([1.0, 0.0]), np.array([0.0, 1.0])]
    for v in vertices:
        candidates.append(v - x)
    for a, b in ((0, 1), (1, 2), (2, 0)):
        p, q = vertices[a], vertices[b]
        e = q - p
        curvature = float(e @ h @ e)
        if curvature < 0:
            # Maximise along the edge p + t e, t in [0, 1].
            base = p - x
            t = -float((g + h @ base) @ e) / curvature
            if 0.0 <= t <= 1.0:
                candidates.append(base + t * e)

    def feasible(d):
        y = x + d
        return y[0] >= -1e-12 and y[1] >= -1e-12 and y[0] + y[1] <= 1 + 1e-12

    best = max((d for d in candidates if feasible(d)), key=value)
    return best


def fit_weights(ratios: DataFrame, max_steps: int = 60, tolerance: float = 1e-9) -> tuple[float, float, float, int]:
    """``(lambda1, lambda2, lambda3, held_out_tokens)`` maximising the held-out likelihood.

    ``ratios`` has ``p3, p2, p1, n``; rows with ``p1 = 0`` are left out. Raises
    when the weights still move after ``max_steps`` steps.
    """
    used = ratios.where(F.col("p1") > 0)
    condensed = materialize(used.groupBy("p3", "p2", "p1").agg(F.sum("n").alias("n")))
    tokens = condensed.agg(F.sum("n")).first()[0] or 0
    if tokens == 0:
        return (float("nan"),) * 3 + (0,)

    d2 = F.col("p2") - F.col("p1")
    d3 = F.col("p3") - F.col("p1")

    def evaluate(x: np.ndarray, with_derivatives: bool):
        v = F.col("p1") + F.lit(float(x[0])) * d2 + F.lit(float(x[1])) * d3
        aggs = [F.sum(F.col("n") * F.when(v > 0, F.log(v)).otherwise(F.lit(-math.inf))).alias("f")]
        if with_derivatives:
            w = F.col("n") / v
            w2 = F.col("n") / (v * v)
            aggs += [
                F.sum(w * d2).alias("g2"), F.sum(w * d3).alias("g3"),
                F.sum(w2 * d2 * d2).alias("h22"), F.sum(w2 * d2 * d3).alias("h23"), F.sum(w2 * d3 * d3).alias("h33"),
            ]
        return condensed.where(v > 0).agg(*aggs).first() if with_derivatives else condensed.agg(*aggs).first()

    x = np.array([1 / 3, 1 / 3])
    f_x = evaluate(x, False)["f"]
    for _ in range(max_steps):
        r = evaluate(x, True)
        g = np.array([r["g2"], r["g3"]])
        h = -np.array([[r["h22"], r["h23"]], [r["h23"], r["h33"]]])
        d = _model_step(g, h, x)
        predicted = float(g @ d + 0.5 * d @ h @ d)
        if float(np.abs(d).max()) < tolerance or predicted <= 1e-12 * max(1.0, abs(f_x)):
            break
        step, moved = 1.0, False
        for _ in range(30):
            y = x + step * d
            f_y = evaluate(y, False)["f"]
            if f_y >= f_x:
                x, f_x, moved = y, f_y, True
                break
            step /= 2
        if not moved:
            break
    else:
        raise RuntimeError(f"the weights have not converged after {max_steps} steps")
    lambda2, lambda3 = float(max(x[0], 0.0)), float(max(x[1], 0.0))
    lambda1 = max(1.0 - lambda2 - lambda3, 0.0)
    return lambda1, lambda2, lambda3, int(tokens)


def fit_interpolation_weights(records: DataFrame, held_out_every: int = 10) -> DataFrame:
    """One row ``(lambda1, lambda2, lambda3, held_out_tokens)``.

    Records whose ``line_no`` is divisible by ``held_out_every`` are held
    out; the rest train.
    """
    spark = records.sparkSession
    held = F.col("line_no") % held_out_every == 0
    ratios = held_out_ratios(records.where(~held), records.where(held))
    l1, l2, l3, tokens = fit_weights(ratios)
    return spark.createDataFrame(
        [(l1, l2, l3, tokens)], "lambda1 double, lambda2 double, lambda3 double, held_out_tokens bigint"
    )
