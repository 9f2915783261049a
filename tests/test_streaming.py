"""Streaming jobs on made-up shard files landed one at a time, with a restart."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from trigrove.streaming import batch_tables, corpus_streams, request_streams


def land(folder, name, rows):
    pdf = pd.DataFrame(rows, columns=["shard", "line_no", "line", "landed_at"])
    pdf["landed_at"] = pd.to_datetime(pdf["landed_at"])
    pdf.to_parquet(os.path.join(folder, name), index=False)


SHARDS = [
    ("a.tsv", [("a.tsv", 1, "x y z\t1\t2", "2026-02-01"), ("a.tsv", 2, "x y w\t1\t3", "2026-02-01")]),
    # Shard b: one of two lines malformed, far above one percent.
    ("b.tsv", [("b.tsv", 1, "x y z\t1\t5", "2026-02-02"), ("b.tsv", 2, "broken", "2026-02-02")]),
    # A retried delivery of shard a's first line, landing again later.
    ("a-retry", [("a.tsv", 1, "x y z\t1\t2", "2026-02-01")]),
    ("c.tsv", [("c.tsv", 1, "y z q\t1\t1", "2026-02-03")]),
]


@pytest.mark.parametrize("job", ["counts", "completions", "alerts"])
def test_stream_with_restart(spark, tmp_path, job, monkeypatch):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)  # totals of two batches, and deltas after them
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)

    def start():
        stream = corpus_streams.corpus_stream(spark, landing)
        if job == "counts":
            return corpus_streams.start_trigram_counts(stream, out, ckpt)
        if job == "completions":
            return corpus_streams.start_completions(stream, out, ckpt)
        return corpus_streams.start_malformed_alerts(stream, out, ckpt)

    query = start()
    for i, (name, rows) in enumerate(SHARDS):
        land(landing, f"{i:03d}-{name}.parquet", rows)
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = start()
    query.stop()
    if job == "counts":
        got = {(r.w1, r.w2, r.w3): r.n for r in corpus_streams.read_trigram_counts(spark, out).collect()}
        assert got == {("x", "y", "z"): 7, ("x", "y", "w"): 3, ("y", "z", "q"): 1}
        bad = corpus_streams.read_quarantine(spark, out).collect()
        assert [(r.shard, r.reason) for r in bad] == [("b.tsv", "too_few_fields")]
        assert os.path.isdir(f"{out}/deltas_totals/v-{1:012d}")
    elif job == "completions":
        got = {(r.w1, r.w2, r.w3): r.rank for r in corpus_streams.read_completions(spark, out).collect()}
        assert got == {("x", "y", "z"): 1, ("x", "y", "w"): 2, ("y", "z", "q"): 1}
    else:
        got = [tuple(r) for r in corpus_streams.read_malformed_alerts(spark, out).collect()]
        assert got == [("b.tsv", 2, 1, 0.5)]


def test_waiting_shards_share_a_batch(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for i, (name, rows) in enumerate(SHARDS):
        land(landing, f"{i:03d}-{name}.parquet", rows)
    query = corpus_streams.start_trigram_counts(corpus_streams.corpus_stream(spark, landing), out, ckpt)
    query.processAllAvailable()
    query.stop()
    assert [f for f in os.listdir(f"{out}/deltas") if f.startswith("batch_id=")] == ["batch_id=0"]
    got = {(r.w1, r.w2, r.w3): r.n for r in corpus_streams.read_trigram_counts(spark, out).collect()}
    assert got == {("x", "y", "z"): 7, ("x", "y", "w"): 3, ("y", "z", "q"): 1}


def test_running_max_equals_a_plain_scan(spark):
    """Times within one second, in other seconds and equal ones, with a maximum carried from before."""
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 1, 12)
    rows = [(i, t0 + dt.timedelta(microseconds=250_000 * rnd.randrange(60)), t0 + dt.timedelta(seconds=rnd.randrange(900)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "id int, received_at timestamp, typed_at timestamp")
    for carried in (None, t0 + dt.timedelta(seconds=600)):
        table = None if carried is None else spark.createDataFrame([(carried,)], "prior_max timestamp")
        got = batch_tables.running_max_before(df, "received_at", "typed_at", table).collect()
        want = {i: max([typed for _, other, typed in rows if other < at] + ([carried] if carried else []), default=None)
                for i, at, _ in rows}
        assert {r.id: r.prior_max for r in got} == want


def test_a_refresh_is_adaptive_and_keeps_totals(spark, tmp_path, monkeypatch):
    """Every refresh ranks with adaptive execution, from totals that the next one adds to."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    adaptive, rank = [], corpus_streams.ranking.ranked_completions

    def watched(scores):
        adaptive.append(scores.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return rank(scores)

    monkeypatch.setattr(corpus_streams.ranking, "ranked_completions", watched)
    query = corpus_streams.start_completions(corpus_streams.corpus_stream(spark, landing), out, ckpt)
    for name, rows in SHARDS[:2]:
        land(landing, f"{name}.parquet", rows)
        query.processAllAvailable()
    query.stop()
    assert adaptive == ["true", "true"]
    assert sorted(n for n in os.listdir(f"{out}/deltas_totals") if n.startswith("v-")) == [f"v-{i:012d}" for i in range(2)]
    totals = batch_tables.read_totals(spark, f"{out}/deltas", corpus_streams.COUNT_SCHEMA)
    assert sorted(map(tuple, totals.collect())) == [("x", "y", "w", 3), ("x", "y", "z", 7)]


def test_live_answers_are_adaptive(spark, tmp_path, monkeypatch):
    """Requests without text get no answer, and a retry in a later batch is not answered again."""
    adaptive, answer = [], request_streams.lookup.completion_lookup

    def watched(requests, completions):
        adaptive.append(requests.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return answer(requests, completions)

    monkeypatch.setattr(request_streams.lookup, "completion_lookup", watched)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    table = spark.createDataFrame([("of", "the", "end", 0.5), ("of", "the", "eve", None)], "w1 string, w2 string, w3 string, score double")
    at = dt.datetime(2026, 3, 1)
    # Made-up typing requests for the test.
    batches = [[(1, 1, at, at, "of the ", 2, None), (2, 1, at, at, None, 2, None)],
               [(1, 1, at, at, "of the ", 2, None), (3, 1, at, at, "of the ev", 2, None)]]
    os.makedirs(landing)
    query = request_streams.start_lookup(request_streams.request_stream(spark, landing), table, out, ckpt)
    for rows in batches:
        spark.createDataFrame(rows, request_streams.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    query.stop()
    assert adaptive and set(adaptive) == {"true"}
    got = sorted(map(tuple, request_streams.read_answers(spark, out).collect()))
    assert got == [(1, "end", 0.5, 1), (1, "eve", None, 2), (3, "eve", None, 1)]
