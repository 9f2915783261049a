"""The weight fit against a dense grid search of the same objective."""

import math

import numpy as np
import pytest

from trigrove.operators import fit


def objective(rows, l1, l2, l3):
    total = 0.0
    for p3, p2, p1, n in rows:
        v = l3 * p3 + l2 * p2 + l1 * p1
        if v <= 0:
            return -math.inf
        total += n * math.log(v)
    return total


@pytest.mark.parametrize("rows", [
    [(0.5, 0.2, 0.01, 3), (0.0, 0.3, 0.02, 5), (0.9, 0.1, 0.05, 2), (0.0, 0.0, 0.03, 4)],
    [(0.9, 0.8, 0.1, 10), (0.8, 0.7, 0.2, 10)],
    [(0.0, 0.0, 0.3, 5), (0.0, 0.1, 0.2, 1)],
])
def test_fit_matches_grid(spark, rows):
    df = spark.createDataFrame(rows, "p3 double, p2 double, p1 double, n bigint")
    l1, l2, l3, tokens = fit.fit_weights(df)
    assert tokens == sum(r[3] for r in rows)
    assert abs(l1 + l2 + l3 - 1) < 1e-9
    best = max(((objective(rows, 1 - a - b, a, b), a, b) for a in np.linspace(0, 1, 201)
                for b in np.linspace(0, 1, 201) if a + b <= 1 + 1e-12))
    assert objective(rows, l1, l2, l3) >= best[0] - 1e-9


def test_ratios_of_held_out_records(spark):
    """Ratios come from the training counts alone; what these lack counts as 0."""
    schema = "w1 string, w2 string, w3 string, n bigint"
    train = spark.createDataFrame([("a", "b", "c", 3), ("a", "b", "d", 1), ("b", "c", "a", 2)], schema)
    held_out = spark.createDataFrame([("a", "b", "c", 5), ("a", "b", "a", 1), ("x", "b", "c", 1), ("a", "b", "x", 1)], schema)
    got = sorted(tuple(r) for r in fit.held_out_ratios(train, held_out).collect())
    # All words: a 6, b 6, c 5, d 1; pairs: a b 4, b c 5, b d 1, c a 2; total 18.
    assert got == sorted([(3 / 4, 5 / 6, 5 / 18, 5), (0.0, 0.0, 6 / 18, 1), (0.0, 5 / 6, 5 / 18, 1), (0.0, 0.0, 0.0, 1)])
