"""The skew-safe ranking against a plain sort, with one context holding most rows."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trigrove.operators import ranking


def brute_ranks(rows):
    by_ctx = {}
    for w1, w2, w3, score in rows:
        by_ctx.setdefault((w1, w2), []).append((w3, score))
    out = {}
    for (w1, w2), cands in by_ctx.items():
        cands.sort(key=lambda c: (c[1] is None, -(round(c[1], 9) if c[1] is not None else 0), c[0]))
        for i, (w3, _) in enumerate(cands, start=1):
            out[(w1, w2, w3)] = i
    return out


def test_hot_context_spans_partitions(spark, tmp_path):
    rnd = random.Random(7)
    rows = []
    # One hot context with most rows, ties in score, nulls, and many small contexts.
    for i in range(3000):
        score = None if i % 97 == 0 else rnd.choice([0.5, 0.25, rnd.random()])
        rows.append(("of", "the", f"w{i:05d}", score))
    for c in range(400):
        for j in range(rnd.randint(1, 4)):
            rows.append((f"c{c}", "x", f"v{j}", rnd.random()))
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = ranking.ranked_completions(df)
        hot = ranked.where("w1 = 'of'").select(F.spark_partition_id().alias("p"))
        assert hot.distinct().count() > 1
        got = {(r.w1, r.w2, r.w3): r.rank for r in ranked.collect()}
        out = str(tmp_path / "ranked")
        ranked.write.parquet(out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == brute_ranks(rows)
    # The files, read in name order, hold the rows in rank order.
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    written = [r for f in files for r in pq.read_table(f"{out}/{f}").to_pylist()]
    places = [(r["w1"], r["w2"], r["rank"]) for r in written]
    assert len(files) > 1 and len(places) == len(rows) and places == sorted(places)


def test_null_and_repeated_rows_are_numbered(spark):
    rows = [(None, "x", "a", 0.5), (None, "x", "a", 0.5), (None, "x", "b", None), ("c", None, "a", 0.1)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")
    got = sorted((str(r.w1), str(r.w3), r["rank"]) for r in ranking.ranked_completions(df).collect())
    assert got == [("None", "a", 1), ("None", "a", 2), ("None", "b", 3), ("c", "a", 1)]
    assert ranking.ranked_completions(df.limit(0)).count() == 0


def test_top_k_and_best_agree_with_full_ranking(spark):
    rnd = random.Random(3)
    rows = [(f"c{i % 7}", "x", f"w{i}", rnd.choice([0.1, 0.2, rnd.random()])) for i in range(300)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")
    full = {(r.w1, r.w2, r.w3): r.rank for r in ranking.ranked_completions(df).collect()}
    top = {(r.w1, r.w2, r.w3): r.rank for r in ranking.top_k_completions(df, 3).collect()}
    assert top == {k: v for k, v in full.items() if v <= 3}
    best = {(r.w1, r.w2, r.w3) for r in ranking.best_per_context(df).collect()}
    assert best == {k for k, v in full.items() if v == 1}


def test_ranking_reads_a_table_of_its_rows(spark):
    """The rows to rank are written once, as a compressed table and not as a checkpoint."""
    df = spark.createDataFrame([("a", "b", f"w{i}", 0.5) for i in range(50)], "w1 string, w2 string, w3 string, score double")
    ranked = ranking.ranked_completions(df)
    files = ranked.inputFiles()
    assert files and all("/to-rank-" in f and f.endswith(".zstd.parquet") for f in files)
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 51))
