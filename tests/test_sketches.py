"""Sketch error bounds against exact counts."""

import random

from conftest import lines_df

from trigrove.operators import counts, sketches
from trigrove.plans import completions
from trigrove.sources import corpus


def zipf_corpus(n_lines=4000, vocab=3000, seed=5):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(vocab)]
    weights = [1.0 / (i + 1) for i in range(vocab)]
    texts = []
    for _ in range(n_lines):
        a, b, c = rnd.choices(words, weights, k=3)
        texts.append(f"{a} {b} {c}\t1900\t{rnd.randint(1, 50)}")
    return texts


def test_heavy_words_bounds(spark):
    records = corpus.scan_records(lines_df(spark, zipf_corpus()))
    t = completions.count_records(records)
    c0 = t.total.collect()[0].c0
    exact = {r.word: r.n for r in t.unigrams.collect()}
    got = {r.word: r.estimate for r in sketches.approx_heavy_words(records, t.total).collect()}
    for word, n in exact.items():
        if n >= 0.001 * c0:
            assert word in got
        if n < 0.0009 * c0:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0001 * c0


def test_heavy_words_with_more_words_than_counters(spark):
    """Two heavy words among 30,000 rare ones, so every summary drops counters."""
    texts = [f"the a{i} b{i}\t1\t1" for i in range(15000)] + ["of the of\t1\t500"]
    records = corpus.scan_records(lines_df(spark, texts)).coalesce(1)
    total = counts.token_total(records)
    exact, c0 = {"the": 15500, "of": 1000}, 46500
    got = {r.word: r.estimate for r in sketches.approx_heavy_words(records, total).collect()}
    assert set(got) == set(exact)
    assert all(exact[w] - 0.0001 * c0 <= n <= exact[w] for w, n in got.items())


def test_bigram_sketch_never_underestimates(spark):
    records = corpus.scan_records(lines_df(spark, zipf_corpus()))
    t = completions.count_records(records)
    c0 = t.total.collect()[0].c0
    exact = {(r.a, r.b): r.n for r in t.bigrams.collect()}
    got = {(r.a, r.b): r.estimate for r in sketches.approx_bigram_counts(records).collect()}
    assert set(got) == set(exact)
    assert all(got[k] >= exact[k] for k in exact)
    close = sum(got[k] <= exact[k] + 0.0001 * c0 for k in exact)
    assert close >= 0.99 * len(exact)


def test_distinct_trigrams_estimate(spark):
    texts = [f"a{i} b{i % 50} c{i % 7}\t1\t1" for i in range(20000)]
    records = corpus.scan_records(lines_df(spark, texts))
    rows = {r.shard: r.estimate for r in sketches.approx_distinct_trigrams(records).collect()}
    assert abs(rows[None] - 20000) <= 0.02 * 20000
    assert abs(rows["s1"] - 20000) <= 0.02 * 20000


def test_context_quantiles(spark):
    rows = [("a", "b", f"x{i}", i / 100.0) for i in range(1, 101)] + [("c", "d", "y", 0.5)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, score double")
    got = sketches.approx_context_score_quantiles(df).collect()
    assert len(got) == 1 and got[0].candidates == 100
    assert abs(got[0].p50 - 0.5) <= 0.011 and abs(got[0].p90 - 0.9) <= 0.011
