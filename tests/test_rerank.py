"""The reranker learns to promote the word users keep choosing."""

import datetime as dt

from conftest import lines_df

from trigrove.operators import rerank
from trigrove.plans import catalog

T0 = dt.datetime(2026, 3, 1)
REQUESTS = ("request_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, "
            "typed string, k int, chosen string")


def test_users_choice_is_promoted(spark):
    # Made-up requests: after "of the", users always pick "cat", which the score ranks second.
    rows = [(i, i, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=1), "of the ", 1, "cat")
            for i in range(50)]
    requests = spark.createDataFrame(rows, REQUESTS)
    scores = spark.createDataFrame([("of", "the", "dog", 0.6), ("of", "the", "cat", 0.4)],
                                   "w1 string, w2 string, w3 string, score double")
    unigrams = spark.createDataFrame([("dog", 10), ("cat", 5), ("of", 20), ("the", 20)], "word string, n bigint")
    total = spark.createDataFrame([(55,)], "c0 bigint")
    answers = rerank.completion_reranker(requests, scores, unigrams, total).collect()
    assert {r.request_id for r in answers} == set(range(50))
    assert {r.suggestion for r in answers} == {"cat"}


def test_without_choices_the_score_decides(spark):
    # Made-up requests in which nobody chose a word.
    rows = [(i, i, T0, T0, "of the ", 2, None) for i in range(6)]
    requests = spark.createDataFrame(rows, REQUESTS)
    scores = spark.createDataFrame([("of", "the", "dog", 0.6), ("of", "the", "cat", 0.4)],
                                   "w1 string, w2 string, w3 string, score double")
    unigrams = spark.createDataFrame([("dog", 10), ("cat", 50)], "word string, n bigint")
    total = spark.createDataFrame([(60,)], "c0 bigint")
    answers = rerank.completion_reranker(requests, scores, unigrams, total).collect()
    assert len(answers) == 12 and {r.suggestion for r in answers if r.position == 1} == {"dog"}


def test_only_asked_contexts_are_scored(spark, tmp_path, monkeypatch):
    # One made-up request, which asks for "a b".
    spark.createDataFrame([(1, 1, T0, T0, "a b ", 1, "c")], REQUESTS).write.parquet(f"{tmp_path}/completion_requests.parquet")
    lines_df(spark, ["a b c\t1\t2", "a b d\t1\t1", "x y z\t1\t5"]).write.parquet(f"{tmp_path}/ngram_lines.parquet")
    monkeypatch.setattr(rerank, "completion_reranker", lambda requests, scores, unigrams, total: scores)
    assert {(r.w1, r.w2, r.w3) for r in catalog.completion_reranker(spark, str(tmp_path)).collect()} == {
        ("a", "b", "c"), ("a", "b", "d")}
