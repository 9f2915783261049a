"""Hand-made cases of backoff, seeking, prefix coverage, scorer comparison and decades."""

import random

import pytest
from conftest import lines_df
from test_lookup import CANDIDATES, requests_df, scores_df

from trigrove.operators import backoff, evaluation, lookup, ranking, seek
from trigrove.plans import completions
from trigrove.sources import corpus


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_backoff_fills_up_without_repeats(spark):
    pairs = spark.createDataFrame([("the", "end", 9), ("the", "elk", 8), ("the", "ant", 8), ("The", "x", 99)], "a string, b string, n bigint")
    words = spark.createDataFrame([("of", 50), ("end", 40), ("egg", 30), ("eel", 30), ("q", 1)], "word string, n bigint")
    got = {}
    for r in backoff.completions_with_backoff(requests_df(spark), scores_df(spark), pairs, words).orderBy("position").collect():
        got.setdefault(r.request_id, []).append((r.suggestion, r.level))
    assert got == {
        1: [("end", 3), ("eve", 3), ("east", 3)],
        2: [("end", 3), ("eve", 3)],
        3: [("end", 3), ("eve", 3), ("east", 3), ("best", 3), ("e", 3)],
        6: [("of", 1), ("end", 1), ("eel", 1)],  # empty text
        7: [("end", 2), ("ant", 2), ("elk", 2)],  # an unknown context: the capital counts
        9: [("of", 1), ("end", 1)],
        10: [("q", 1)],
    }
    third = {(i, p, w) for i, found in got.items() for p, (w, level) in enumerate(found, 1) if level == 3}
    plain = lookup.completion_lookup(requests_df(spark), scores_df(spark))
    assert third == {(r.request_id, r.position, r.suggestion) for r in plain.collect()}


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_seek_over_partitions(spark, monkeypatch, partitions):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé𝄞", k=rng.randint(0, 4))) for _ in range(300)]
    words = {(k, w) for k, w in zip(rng.choices("xxxxxy", k=300), texts) if w}
    sought = [(rng.choice("xxxyz"), t, i) for i, t in enumerate(rng.choices(texts, k=200))] + [("x", "zz", 200), ("x", "zz", 200)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = seek.first_at_or_after(spark.createDataFrame(sorted(words), "k string, w string"),
                                       spark.createDataFrame(sought, "k string, t string, i int"), ["k"], "w", "t")
        want = [(k, t, i, min((w for g, w in words if g == k and w >= t), default=None)) for k, t, i in sought]
        assert found.columns == ["k", "t", "i", "found"] and rows(found) == sorted(want, key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_coverage_by_prefix(spark):
    trigrams = spark.createDataFrame([(a, b, w, 1) for a, b, w, _ in CANDIDATES], "w1 string, w2 string, w3 string, n bigint")
    got = rows(evaluation.coverage_by_prefix(requests_df(spark), trigrams))
    # Requests 1, 3, 7, 8 (which wants no words) and 9 have typed no part of the next word; 7 and 9 have unknown contexts.
    assert got == [(0, 5, 3, 3, 0.6), (1, 2, 2, 1, 0.5)]
    assert rows(evaluation.coverage_by_prefix(requests_df(spark), trigrams.limit(0))) == [(0, 5, 0, 0, 0.0), (1, 2, 0, 0, 0.0)]


def test_scorers_on_held_out_lines(spark):
    train = ["a b c\t1\t5", "a b d\t1\t3", "a b e\t1\t2", "a b f\t1\t1"] + ["z z z\t1\t0"] * 5
    held_out = ["a b d\t1\t9"]  # the tenth line
    tables, held = completions.split_records(corpus.scan_records(lines_df(spark, train + held_out)))
    got = {r.scorer: tuple(r)[1:] for r in evaluation.compare_scorers(evaluation.all_scores(tables.of_contexts(held).stats()), held).collect()}
    assert got["trigram_ratio"] == got["interpolated"] == (1, 0.0, 1.0, 0.5)
    assert set(got) == set(evaluation.SCORERS)
    tables, held = completions.split_records(corpus.scan_records(lines_df(spark, train)))
    none = evaluation.compare_scorers(evaluation.all_scores(tables.of_contexts(held).stats()), held)
    assert rows(none) == [(s, 0, None, None, None) for s in sorted(evaluation.SCORERS)]


def test_top_word_of_each_decade(spark):
    lines = ["a b y\t1990\t2", "a b x\t1999\t1", "a b x\t1991\t1", "a b y\t2000\t0", "a b z\t990\t5", "a b z\tx\t5", "a b z\t２０００\t5",
             "a b z\t+1990\t5", "a b z\t1990 \t5", "a b c d\t1990\t9"]
    got = ranking.top_word_by_decade(corpus.dated_records(lines_df(spark, lines)))
    assert rows(got) == [("a", "b", 1990, "x", 2, 4), ("a", "b", 2000, "y", 0, 0)]
