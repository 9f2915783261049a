"""Edge cases of counting and scoring."""

import pytest
from conftest import GOLDEN, lines_df

from trigrove.operators import scores, stats
from trigrove.plans import completions
from trigrove.sources import corpus


def tables_of(spark, texts):
    return completions.count_records(corpus.scan_records(lines_df(spark, texts)))


def test_three_equal_words(spark):
    t = tables_of(spark, ["a a a\t1\t1"])
    s = t.stats().collect()[0]
    assert (s.n3, s.c2, s.n2, s.c1, s.n1, s.c0) == (1, 2, 2, 3, 3, 3)
    assert round(scores.interpolated_score(t.stats()).collect()[0].score, 9) == 0.630911579
    assert round(scores.truncated_score(t.stats()).collect()[0].score, 9) == 0.217293995


def test_capital_t_and_total_word_are_ordinary(spark):
    t = tables_of(spark, ["The Tall Tree\t1\t1", "sumOfALLWords b c\t1\t1"])
    words = {r.word: r.n for r in t.unigrams.collect()}
    assert words["Tall"] == 1 and words["sumOfALLWords"] == 1
    assert t.total.collect()[0].c0 == 6


def test_large_counts_do_not_wrap(spark):
    t = tables_of(spark, ["a b c\t1\t2000000000", "a b c\t2\t2000000000"])
    assert t.trigrams.collect()[0].n == 4_000_000_000
    assert t.total.collect()[0].c0 == 12_000_000_000


def test_zero_count_gives_null_score(spark):
    ranked = completions.complete_tables(tables_of(spark, ["a b c\t1\t0"])).collect()
    assert len(ranked) == 1 and ranked[0].score is None and ranked[0].rank == 1


def test_missing_word_fails(spark):
    t = tables_of(spark, GOLDEN)
    broken = completions.CountTables(t.trigrams, t.unigrams.where("word <> 'home'"), t.bigrams, t.total)
    with pytest.raises(Exception, match="missing word count: home"):
        broken.stats().collect()


def test_missing_pair_fails(spark):
    t = tables_of(spark, GOLDEN)
    with pytest.raises(Exception, match="missing pair count"):
        stats.trigram_bigram_join(t.trigrams, t.bigrams.where("a <> 'went'")).collect()


def test_empty_corpus(spark):
    t = tables_of(spark, [])
    assert t.trigrams.count() == 0 and t.unigrams.count() == 0 and t.total.count() == 0
    assert completions.complete_tables(t).count() == 0


def test_invariants(spark):
    t = tables_of(spark, GOLDEN + ["x y x\t1\t3", "y x y\t1\t5"])
    tri = sum(r.n for r in t.trigrams.collect())
    assert sum(r.n for r in t.unigrams.collect()) == t.total.collect()[0].c0 == 3 * tri
    assert sum(r.n for r in t.bigrams.collect()) == 2 * tri
    for r in t.stats().collect():
        assert r.n3 <= r.c2 and r.n3 <= r.n2 <= r.c1 and r.n1 <= r.c0
    for r in scores.interpolated_score(t.stats()).collect():
        assert 0 < r.score <= 1
