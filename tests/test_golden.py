"""The golden corpus through every count table, both scores and the ranking."""

import pytest
from conftest import GOLDEN, lines_df

from trigrove.operators import counts, scores
from trigrove.plans import completions
from trigrove.sources import corpus


@pytest.fixture(scope="module")
def tables(spark):
    records = corpus.scan_records(lines_df(spark, GOLDEN))
    return completions.count_records(records)


def as_dict(df, key_cols, value="n"):
    return {tuple(r[c] for c in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r[value] for r in df.collect()}


def test_total(tables):
    assert [r.c0 for r in tables.total.collect()] == [69]


def test_unigrams(tables):
    assert as_dict(tables.unigrams, ["word"]) == {
        "away": 2, "comió": 7, "danny": 9, "early": 1, "ha": 6, "home": 10,
        "out": 2, "pan": 7, "she": 4, "went": 14, "él": 7,
    }


def test_bigrams(tables):
    assert as_dict(tables.bigrams, ["a", "b"]) == {
        ("comió", "pan"): 7, ("danny", "went"): 9, ("ha", "ha"): 4, ("home", "early"): 1,
        ("she", "went"): 4, ("went", "away"): 2, ("went", "home"): 10, ("went", "out"): 2,
        ("él", "comió"): 7,
    }


def test_pair_index_rows(tables):
    index = counts.pair_index(tables.trigrams, tables.bigrams)
    assert index.count() == 13
    row = index.where("a = 'ha' and b = 'ha'").collect()
    assert len(row) == 1 and row[0].n == 4


EXPECTED = {
    # trigram: (n3, c2, n2, c1, n1, k2, k3, score, truncated, rank)
    ("danny", "went", "home"): (5, 9, 10, 14, 10, 0.671203260, 0.640048396, 0.545306670, 0.0, 1),
    ("danny", "went", "away"): (2, 9, 2, 14, 2, 0.596305591, 0.596305591, 0.171625417, 0.0, 2),
    ("danny", "went", "out"): (2, 9, 2, 14, 2, 0.596305591, 0.596305591, 0.171625417, 0.0, 3),
    ("ha", "ha", "ha"): (2, 4, 4, 6, 6, 0.629488287, 0.596305591, 0.480573122, 0.0, 1),
    ("she", "went", "home"): (4, 4, 10, 14, 10, 0.671203260, 0.629488287, 0.824778564, 0.629488287, 1),
    ("went", "home", "early"): (1, 10, 1, 10, 1, 0.565412010, 0.565412010, 0.083850527, 0.0, 1),
    ("él", "comió", "pan"): (7, 7, 7, 7, 7, 0.655539441, 0.655539441, 0.893384192, 0.881346923, 1),
}


def test_stats_weights_and_scores(tables):
    stats = {(r.w1, r.w2, r.w3): r for r in tables.stats().collect()}
    weights = {(r.w1, r.w2, r.w3): r for r in scores.interpolation_weights(tables.stats()).collect()}
    interp = {(r.w1, r.w2, r.w3): r.score for r in scores.interpolated_score(tables.stats()).collect()}
    trunc = {(r.w1, r.w2, r.w3): r.score for r in scores.truncated_score(tables.stats()).collect()}
    assert set(stats) == set(EXPECTED)
    for key, (n3, c2, n2, c1, n1, k2, k3, score, truncated, _) in EXPECTED.items():
        s = stats[key]
        assert (s.n3, s.c2, s.n2, s.c1, s.n1, s.c0) == (n3, c2, n2, c1, n1, 69)
        assert round(weights[key].k2, 9) == pytest.approx(k2, abs=1e-9)
        assert round(weights[key].k3, 9) == pytest.approx(k3, abs=1e-9)
        assert round(interp[key], 9) == pytest.approx(score, abs=1e-9)
        assert round(trunc[key], 9) == pytest.approx(truncated, abs=1e-9)


def test_ranks(tables):
    ranked = {(r.w1, r.w2, r.w3): r.rank for r in completions.complete_tables(tables).collect()}
    assert ranked == {key: v[-1] for key, v in EXPECTED.items()}


def test_context_candidates(tables):
    ranked = completions.complete_tables(tables).where("w1 = 'danny' and w2 = 'went'").orderBy("rank")
    assert [r.w3 for r in ranked.collect()] == ["home", "away", "out"]


def test_split_counts_and_order_change_nothing(spark, tables):
    # The same counts split over more lines and in another order.
    split = [
        "él comió pan\t1990\t3\t0\t0", "él comió pan\t1991\t4\t0\t0",
        *reversed(GOLDEN[:-1]),
    ]
    other = completions.complete_tables(completions.count_records(corpus.scan_records(lines_df(spark, split))))
    base = completions.complete_tables(tables)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, base.collect()))
