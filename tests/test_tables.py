"""Catalog jobs over the table folder, against their reference SQL (DuckDB)."""

import math
import os

import duckdb
import pandas as pd
import pytest

from trigrove.plans import catalog
from trigrove.plans import reference_sql as sql

CASES = {
    "ngram_scan": sql.NGRAM_SCAN_SQL,
    "malformed_line_quarantine": sql.MALFORMED_LINE_QUARANTINE_SQL,
    "trigram_stats": sql.TRIGRAM_STATS_SQL,
    "bigram_trigram_index": sql.BIGRAM_TRIGRAM_INDEX_SQL,
    "corpus_completions": sql.CORPUS_COMPLETIONS_SQL,
    "corpus_completions_truncated": sql.CORPUS_COMPLETIONS_TRUNCATED_SQL,
    "document_completions": sql.DOCUMENT_COMPLETIONS_SQL,
    "score_count_lines": sql.SCORE_COUNT_LINES_SQL,
    "rank_saved_scores": sql.RANK_SAVED_SCORES_SQL,
    "saved_counts_audit": sql.SAVED_COUNTS_AUDIT_SQL,
    "completion_lookup": sql.COMPLETION_LOOKUP_SQL,
    "unanswered_requests": sql.UNANSWERED_REQUESTS_SQL,
    "phrase_continuations_top3": sql.PHRASE_CONTINUATIONS_TOP3_SQL,
    "shard_quality_report": sql.SHARD_QUALITY_REPORT_SQL,
    "corpus_summary": sql.CORPUS_SUMMARY_SQL,
    "top_words": sql.TOP_WORDS_SQL,
    "build_counts": sql.BUILD_COUNTS_SQL,
    "text_model_run": sql.CORPUS_COMPLETIONS_SQL,
    "usage_trained_completions": sql.USAGE_TRAINED_COMPLETIONS_SQL,
    "keystroke_savings": sql.KEYSTROKE_SAVINGS_SQL,
    "completions_by_decade": sql.COMPLETIONS_BY_DECADE_SQL,
    "scorer_comparison": sql.SCORER_COMPARISON_SQL,
    "context_coverage_by_prefix": sql.CONTEXT_COVERAGE_BY_PREFIX_SQL,
    "completions_with_backoff": sql.COMPLETIONS_WITH_BACKOFF_SQL,
    "revised_corpus_build": sql.REVISED_CORPUS_BUILD_SQL,
    "merge_corpus_into_saved_counts": sql.MERGE_CORPUS_INTO_SAVED_COUNTS_SQL,
    "pair_index_sink": sql.PAIR_INDEX_SINK_SQL,
}


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows(pdf):
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)), key=str)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("ngram_lines", "ngram_revisions", "count_lines", "score_lines", "completion_requests", "documents"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    got = getattr(catalog, name)(spark, folder).toPandas()
    want = con.sql(CASES[name]).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)


def test_document_completions_size(spark, folder):
    assert catalog.document_completions(spark, folder).count() == 64870
    assert catalog.document_trigram_records(spark, folder).count() == 78647


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, folder):
    df = catalog.corpus_scores(spark, folder)
    df.count()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    scan = catalog.corpus_lines(spark, folder).where("shard = 'x'").select("line")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(shard), EqualTo(shard,x)]" in text


def test_greedy_phrases_match_a_plain_walk(spark, folder):
    ranked = catalog.corpus_completions(spark, folder).collect()
    best = {(r.w1, r.w2): (r.w3, r.score) for r in ranked if r.rank == 1}
    expected = {}
    for w1, w2 in {(r.w1, r.w2) for r in ranked}:
        words = [w1, w2]
        for _ in range(4):
            step = best.get((words[-2], words[-1]))
            if step is None or step[1] is None:
                break
            words.append(step[0])
        if len(words) > 2:
            expected[(w1, w2)] = (" ".join(words), len(words) - 2)
    got = {(r.w1, r.w2): (r.phrase, r.added) for r in catalog.greedy_phrase_completion(spark, folder).collect()}
    assert got == expected


def test_sketches_hold_their_bounds(spark, folder):
    t = catalog.corpus_tables(spark, folder)
    c0 = t.total.collect()[0].c0
    words = {r.word: r.n for r in t.unigrams.collect()}
    heavy = {r.word: r.estimate for r in catalog.approx_heavy_words(spark, folder).collect()}
    assert {w for w, n in words.items() if n >= 0.001 * c0} <= set(heavy)
    assert all(words[w] >= 0.0009 * c0 and abs(e - words[w]) <= 0.0001 * c0 for w, e in heavy.items())
    pairs = {(r.a, r.b): r.n for r in t.bigrams.collect()}
    est = {(r.a, r.b): r.estimate for r in catalog.approx_bigram_counts(spark, folder).collect()}
    assert set(est) == set(pairs) and all(est[k] >= n for k, n in pairs.items())
    distinct = {r.shard: r.estimate for r in catalog.approx_distinct_trigrams(spark, folder).collect()}
    exact = t.trigrams.count()
    assert abs(distinct[None] - exact) <= 0.02 * exact
