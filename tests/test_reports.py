"""Small tables, reports and request figures against rows worked out by hand."""

import datetime as dt

import pytest
from conftest import lines_df

from trigrove.operators import counts, lookup, ranking, reports
from trigrove.plans import completions
from trigrove.sources import corpus

SCORES = "w1 string, w2 string, w3 string, score double"
COUNTS = "w1 string, w2 string, w3 string, n bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def records(spark):
    return corpus.scan_records(lines_df(spark, ["a b c\t1\t2", "a a a\t1\t3"]))


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(
        [("a", "b", "x", 0.25), ("a", "b", "y", 0.5), ("a", "b", "z", None), ("c", "d", "x", 0.5)], SCORES)


def test_words_and_pairs_keep_line_and_position(records):
    assert rows(counts.unigram_explode(records)) == [
        ("s1", 1, 1, "a", 2), ("s1", 1, 2, "b", 2), ("s1", 1, 3, "c", 2),
        ("s1", 2, 1, "a", 3), ("s1", 2, 2, "a", 3), ("s1", 2, 3, "a", 3)]
    assert rows(counts.bigram_explode(records)) == [
        ("s1", 1, 1, "a", "b", "a", "b", "c", 2), ("s1", 1, 2, "b", "c", "a", "b", "c", 2),
        ("s1", 2, 1, "a", "a", "a", "a", "a", 3), ("s1", 2, 2, "a", "a", "a", "a", "a", 3)]


def test_word_positions(records):
    assert rows(counts.word_position_profile(records)) == [("a", 5, 3, 3, 11), ("b", 0, 2, 0, 2), ("c", 0, 0, 2, 2)]


def test_contexts(scores):
    assert rows(ranking.context_projection(scores)) == [
        ("a b", "x", 0.25), ("a b", "y", 0.5), ("a b", "z", None), ("c d", "x", 0.5)]
    assert rows(ranking.context_candidate_profile(scores)) == [("a", "b", 3, "y", 0.5, 0.75, 1), ("c", "d", 1, "x", 0.5, 0.5, 0)]
    assert rows(ranking.serving_rows(scores, 2)) == [("a", "b", ["y", "x"], [0.5, 0.25], 3), ("c", "d", ["x"], [0.5], 1)]


def test_count_reports(spark):
    saved = spark.createDataFrame([("a", "b", "c", 2), ("a", "b", "d", 1), ("e", "f", "g", 1)], COUNTS)
    fresh = spark.createDataFrame([("a", "b", "c", 2), ("a", "b", "d", 4), ("h", "i", "j", 1)], COUNTS)
    assert rows(reports.trigram_count_diff(saved, fresh)) == [
        ("a", "b", "d", 1, 4, 3), ("e", "f", "g", 1, None, -1), ("h", "i", "j", None, 1, 1)]
    assert rows(reports.context_fanout_distribution(saved)) == [(1, 1), (2, 1)]
    assert rows(reports.count_of_counts(saved)) == [(1, 2), (2, 1)]


def test_score_reports(spark, scores):
    saved = spark.createDataFrame([("a", "b", "x", 0.1), ("a", "b", "x", 0.2), ("q", "r", "s", 0.3)], SCORES)
    assert rows(reports.score_drift(saved, scores)) == [
        ("a", "b", "x", 0.2, 0.25, "both"), ("a", "b", "y", None, 0.5, "new_only"), ("a", "b", "z", None, None, "new_only"),
        ("c", "d", "x", None, 0.5, "new_only"), ("q", "r", "s", 0.3, None, "saved_only")]
    changed = reports.top1_change(ranking.best_per_context(saved), ranking.best_per_context(scores))
    assert rows(changed) == [("a", "b", "x", "y", True), ("c", "d", None, "x", True), ("q", "r", "s", None, True)]


def test_repeated_lines(spark):
    day, next_day = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)
    lines = spark.createDataFrame(
        [("s", 1, "x", day), ("s", 1, "x", day), ("s", 2, "y", day), ("s", 3, "z", day), ("s", 3, "z", next_day)],
        "shard string, line_no bigint, line string, landed_at timestamp")
    assert rows(reports.repeated_lines(lines)) == [("s", 1, 2, False), ("s", 3, 2, True)]


def test_request_figures(spark, scores):
    t = [dt.datetime(2026, 3, 1, 8, m) for m in range(4)]
    # Made-up typing requests for the test; the first is sent twice.
    requests = spark.createDataFrame(
        [(1, 7, t[0], t[0], "a b ", 1, "y"), (1, 7, t[0], t[0], "a b ", 1, "y"), (2, 7, t[1], t[1], "a b ", 1, "x"),
         (3, 8, t[2], t[2], "a b ", 2, None), (4, 8, t[3], t[3], "c d x", 1, "x")],
        "request_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, typed string, k int, chosen string")
    assert rows(lookup.request_context_popularity(requests)) == [("a b", 3, 2, t[0], t[2]), ("c d", 1, 1, t[3], t[3])]
    assert rows(lookup.hit_rate_by_context(requests, scores)) == [("a b", 2, 1, 0.5), ("c d", 1, 1, 1.0)]


def test_summary_needs_each_line_once(spark):
    lines = lines_df(spark, ["a b c\t1\t2", "a b c\t2\t0", "a a a\t1\t3", "no key\t1\t9", ""])
    counted = reports.lines_by_trigram(lines.union(lines))
    assert rows(counted) == [("a", "a", "a", 3, 1), ("a", "b", "c", 2, 2), (None, None, None, None, 2)]
    t = completions.count_tables(counted.where("w1 is not null").drop("lines"))
    summary = reports.corpus_summary(counted, t.trigrams, t.unigrams, t.bigrams, t.total)
    assert rows(summary) == [(5, 3, 2, 2, 3, 3, 2, 15)]
