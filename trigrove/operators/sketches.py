"""Approximate summaries with stated error bounds.

* distinct trigrams -- a HyperLogLog sketch per shard; their union gives the
  whole corpus;
* heavy words -- Misra-Gries summaries of ``k`` counters per task, merged;
  memory per task is ``O(k)`` and only ``k`` rows per task are shuffled;
* pair counts -- a count-min sketch built as a grouped sum over
  ``(row, bucket)`` cells, never underestimating;
* per-context score quantiles -- ``percentile_approx``, which merges partial
  digests, so a hot context is summarised map-side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trigrove.functions.text import join_words
from trigrove.operators.counts import bigram_explode, unigram_explode


def approx_distinct_trigrams(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(shard, estimate)`` per shard plus a ``shard = null`` row for the whole corpus.

    With ``rsd = 0.005`` the relative standard error is 0.5%, so estimates
    fall within 2% of the exact count far more often than 95% of the time.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    sketches = records.groupBy("shard").agg(
        F.hll_sketch_agg(join_words("w1", "w2", "w3"), registers).alias("sketch")
    )
    return (
        sketches.rollup("shard")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate"))
        .select("shard", "estimate")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries over one task's ``(word, n)`` rows.

    Keeps at most ``k`` counters; each estimate undercounts by at most the
    task's total weight / (k + 1).
    """
    counters = pd.Series(dtype="int64")
    for pdf in batches:
        if pdf.empty:
            continue
        batch = pdf.groupby("word", sort=False)["n"].sum()
        counters = pd.concat([counters, batch.astype("int64")]).groupby(level=0, sort=False).sum()
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    if len(counters):
        yield pd.DataFrame({"word": counters.index.astype(object), "n": counters.values.astype("int64")})


def approx_heavy_words(records: DataFrame, total: DataFrame, share: float = 0.001,
                       tolerance: float = 0.0001) -> DataFrame:
    """``(word, estimate)`` for every word with ``U(w) >= share * c0``.

    Summaries use ``k = ceil(1 / tolerance)`` counters, so every estimate is
    at most ``tolerance * c0`` below ``U(w)`` and never above it. Words are
    returned when the estimate reaches ``(share - tolerance) * c0``: every
    heavy word qualifies, and no word below that bound can.
    """
    k = math.ceil(1 / tolerance)
    weighted = unigram_explode(records, keep=()).select("word", "n")
    summary = weighted.mapInPandas(
        lambda it: _misra_gries(it, k), T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    )
    merged = summary.groupBy("word").agg(F.sum("n").alias("n"))
    # The (k+1)-th largest merged counter: a single number from a top-(k+1) reduction.
    cut_row = merged.orderBy(F.col("n").desc()).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0)).alias("cut")
    )
    estimates = merged.crossJoin(F.broadcast(cut_row)).select(
        "word", (F.col("n") - F.col("cut")).alias("estimate")
    )
    threshold = total.select(((share - tolerance) * F.col("c0")).alias("threshold"))
    return (
        estimates.crossJoin(F.broadcast(threshold))
        .where((F.col("estimate") > 0) & (F.col("estimate") >= F.col("threshold")))
        .select("word", F.col("estimate").cast("bigint").alias("estimate"))
    )


def approx_bigram_counts(records: DataFrame, tolerance: float = 0.0001, failure: float = 0.01) -> DataFrame:
    """``(a, b, estimate)`` for every adjacent pair: estimate >= B(a,b) always.

    A count-min sketch of ``depth x width`` cells with ``width = ceil(e /
    eps)`` and ``depth = ceil(ln(1 / failure))``, where ``eps`` relates the
    allowed overestimate ``tolerance * c0`` to the pair weight ``2/3 c0``.
    The sketch is a grouped sum over cells, kept as one array of fixed length
    that every task holds; each pair's estimate is the smallest of its
    ``depth`` cells.
    """
    eps = tolerance * 1.5
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1 / failure))
    pairs = bigram_explode(records, keep=()).select("a", "b", "n")
    cells = [F.pmod(F.xxhash64(F.lit(row), "a", "b"), F.lit(width)) + row * width for row in range(depth)]
    sums = pairs.select(F.explode(F.array(*cells)).alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
    # depth * width cells in order: bounded by the error parameters, not by the data.
    numbered = records.sparkSession.range(depth * width).join(sums, "id", "left").select("id", F.coalesce("n", F.lit(0)).alias("n"))
    sketch = numbered.agg(F.sort_array(F.collect_list(F.struct("id", "n"))).getField("n").alias("sketch"))
    estimate = F.least(*[F.get("sketch", cell.cast("int")) for cell in cells])
    return (pairs.select("a", "b").distinct().crossJoin(F.broadcast(sketch))
            .select("a", "b", estimate.cast("bigint").alias("estimate")))


def approx_context_score_quantiles(completions: DataFrame, min_scores: int = 20,
                                   accuracy: int = 10000) -> DataFrame:
    """``(w1, w2, candidates, p50, p90)`` for contexts with at least ``min_scores`` scores."""
    scored = completions.where(F.col("score").isNotNull())
    q = scored.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.where(F.col("candidates") >= min_scores).select(
        "w1", "w2", "candidates", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
