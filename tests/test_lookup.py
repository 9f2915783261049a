"""Request parsing and completion lookup against a brute-force answer."""

import datetime as dt
import re

from trigrove.operators import lookup, phrases, ranking
from trigrove.sources.requests import parsed_requests

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# Made-up typing requests for the test.
REQUESTS = [
    (1, 10, "of the ", 3, "end"),
    (2, 10, "of the e", 2, "end"),
    (3, 11, "  of\tthe  ", 5, None),
    (4, 11, "the", 3, "x"),
    (5, 12, None, 3, None),
    (6, 12, "", 3, None),
    (7, 13, "Of the ", 3, "end"),
    (8, 13, "of the ", 0, "end"),
    (9, 14, "zzz yyy ", 2, "q"),
    (10, 14, "of the q", 4, "q"),
    (1, 10, "of the ", 3, "end"),
]

CANDIDATES = [("of", "the", w, s) for w, s in
              [("end", 0.5), ("eve", 0.5), ("east", 0.4), ("best", 0.3), ("ex", None), ("e", 0.2)]]


def requests_df(spark):
    rows = [(rid, sid, T0 + dt.timedelta(seconds=rid), T0 + dt.timedelta(seconds=rid, milliseconds=200), typed, k, chosen)
            for rid, sid, typed, k, chosen in REQUESTS]
    return spark.createDataFrame(
        rows, "request_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, typed string, k int, chosen string")


def scores_df(spark):
    return spark.createDataFrame(CANDIDATES, "w1 string, w2 string, w3 string, score double")


def brute(typed, k):
    if typed is None or k == 0:
        return []
    toks = re.findall(r"[^ \t\r\n]+", typed)
    complete = bool(re.search(r"[ \t\r\n]$", typed))
    ctx, partial = (toks[-2:], "") if complete else (toks[-3:-1], toks[-1] if toks else "")
    if len(ctx) < 2 or (not complete and len(toks) < 3):
        return []
    order = sorted((c for c in CANDIDATES if (c[0], c[1]) == tuple(ctx) and c[2].startswith(partial)),
                   key=lambda c: (c[3] is None, -(c[3] or 0), c[2]))
    return [c[2] for c in order[:k]]


def test_parsed_requests(spark):
    got = {r.request_id: (r.context, r.partial) for r in parsed_requests(requests_df(spark)).collect()}
    assert got[1] == ("of the", "") and got[2] == ("of the", "e") and got[3] == ("of the", "")
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)
    assert got[7] == ("Of the", "") and len(got) == 10


def test_lookup_matches_brute_force(spark):
    got = {}
    for r in lookup.completion_lookup(requests_df(spark), scores_df(spark)).collect():
        got.setdefault(r.request_id, []).append((r.position, r.suggestion))
    got = {k: [s for _, s in sorted(v)] for k, v in got.items()}
    expected = {rid: brute(typed, k) for rid, _, typed, k, _ in REQUESTS}
    assert got == {k: v for k, v in expected.items() if v}


def test_unanswered_reasons(spark):
    got = {r.request_id: r.reason for r in lookup.unanswered_requests(requests_df(spark), scores_df(spark)).collect()}
    assert got == {4: "short_context", 5: "no_text", 6: "short_context", 7: "unseen_context",
                   8: "zero_k", 9: "unseen_context", 10: "no_prefix_match"}


def test_hit_rate(spark):
    rows = {r.k: (r.requests, r.hits) for r in lookup.completion_hit_rate(requests_df(spark), scores_df(spark)).collect()}
    assert rows[3] == (3, 1)  # requests 1, 4 and 7 chose a word; only 1 hit
    assert rows[2] == (2, 1)  # request 2 hits, request 9 misses


def test_greedy_and_continuations(spark):
    rows = [("a", "b", "c", 0.9), ("b", "c", "a", 0.8), ("c", "a", "b", 0.7), ("a", "b", "d", 0.1),
            ("b", "d", "e", 0.5), ("x", "y", "z", None)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")
    greedy = {(r.w1, r.w2): (r.phrase, r.added) for r in phrases.greedy_phrases(df).collect()}
    assert greedy[("a", "b")] == ("a b c a b c", 4)
    assert greedy[("b", "d")] == ("b d e", 1)
    assert ("x", "y") not in greedy
    cont = [(r.continuation, round(r.value, 6)) for r in phrases.phrase_continuations(df).where("w1 = 'a'").orderBy("position").collect()]
    assert cont == [("c a b", round(0.9 * 0.8 * 0.7, 6))]
    assert ranking.best_per_context(df).where("w1 = 'x'").collect()[0].w3 == "z"


def test_hits_parse_the_requests_once(spark):
    hits = lookup.hit_rate_by_context(requests_df(spark), scores_df(spark))
    assert "regexp_extract_all" not in hits._jdf.queryExecution().optimizedPlan().toString()


def test_near_requests_leaves_out_other_contexts(spark):
    others = spark.range(500).selectExpr("concat('c', id) as w1", "'x' as w2", "'y' as w3", "0.5D as score")
    near = lookup.near_requests(scores_df(spark).unionByName(others), requests_df(spark)).collect()
    assert {tuple(r) for r in near} >= set(CANDIDATES) and len(near) < 100
