"""Physical-plan properties the jobs rely on at scale."""

import random

from conftest import GOLDEN, lines_df

from trigrove.operators import counts, lookup, ranking
from trigrove.plans import completions
from trigrove.sources import corpus


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def scores_df(spark, n=2000):
    rnd = random.Random(1)
    rows = [(f"c{i % 3}", "x", f"w{i}", rnd.random()) for i in range(n)]
    return spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")


def test_top_k_limits_before_the_shuffle(spark):
    plan = executed(ranking.top_k_completions(scores_df(spark), 3))
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit")  # partial and final


def test_counts_combine_map_side(spark):
    records = corpus.scan_records(lines_df(spark, GOLDEN * 3))
    plan = executed(counts.trigram_counts(records))
    assert "partial_sum" in plan
    assert "SortAggregate" not in plan


def test_lookup_uses_equi_joins(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    # Made-up typing requests for the test.
    requests = spark.createDataFrame(
        [(1, 1, t0, t0, "c0 x w1", 2, None), (2, 1, t0, t0, "c1 x ", 3, None)],
        "request_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, typed string, k int, chosen string")
    plan = executed(lookup.completion_lookup(requests, scores_df(spark)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Read from the top: the final limit, a shuffle, and the limit of each task below it.
    final, partial = plan.index("WindowGroupLimit"), plan.rindex("WindowGroupLimit")
    assert "Exchange hashpartitioning(asked" in plan[final:partial]


def test_top_k_of_corpus_scores_limits_before_the_shuffle(spark):
    tables = completions.count_records(corpus.scan_records(lines_df(spark, GOLDEN)))
    plan = executed(ranking.top_k_completions(completions.score_tables(tables), 3))
    final, partial = plan.index("WindowGroupLimit"), plan.rindex("WindowGroupLimit")
    assert "Exchange hashpartitioning(w1" in plan[final:partial]


def test_statistics_stay_out_of_python(spark):
    tables = completions.count_records(corpus.scan_records(lines_df(spark, GOLDEN)))
    stats_plan = executed(tables.stats())
    assert "Python" not in stats_plan
