"""Deliveries that replace shards, and the refresh of the serving table that follows."""

import os

import duckdb
import pytest
from conftest import GOLDEN, lines_df

from trigrove.operators import ranking, serving
from trigrove.plans import build, catalog, completions, revisions
from trigrove.plans import reference_sql as sql


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def store(spark, tmp_path):
    root = str(tmp_path / "store")
    first = lines_df(spark, GOLDEN[:5], "s1").unionByName(lines_df(spark, [*GOLDEN[5:], "gone for good\t1\t0"], "s2"))
    revisions.start(first, root)
    return root


def test_a_delivery_replaces_its_shard(spark, store, tmp_path):
    # Made-up deliveries: s2 anew, s3 for the first time, s1 with one of 99 lines malformed.
    good = [*GOLDEN[5:7], "danny went home\t1\t100"]
    bad = ["danny went home\t1\t7"] * 98 + ["broken"]
    delivered = (lines_df(spark, good, "s2").unionByName(lines_df(spark, GOLDEN[:2], "s3")).unionByName(lines_df(spark, bad, "s1")))
    report = revisions.revise(delivered.unionByName(delivered), store, str(tmp_path / "r1"))
    assert rows(report) == [("s1", 99, 1, 1 / 99)]
    want = lines_df(spark, GOLDEN[:5], "s1").unionByName(lines_df(spark, good, "s2")).unionByName(lines_df(spark, GOLDEN[:2], "s3"))
    clean = build.build_counts(want, str(tmp_path / "clean")).stacked()
    assert rows(revisions.read(spark, store).stacked()) == rows(clean)
    assert "gone" in {r.word for r in revisions.read(spark, store, 0).unigrams.collect()}  # counted as 0, and kept

    assert rows(revisions.revise(delivered, store, str(tmp_path / "r2"))) == rows(report)
    assert revisions.latest(spark, store) == 1  # the same deliveries change nothing
    back = lines_df(spark, [*GOLDEN[5:], "gone for good\t1\t0"], "s2").unionByName(lines_df(spark, ["a b c\t1\t1"], "s3"))
    revisions.revise(back, store, str(tmp_path / "r3"))
    want = lines_df(spark, GOLDEN[:5], "s1").unionByName(back)
    assert rows(revisions.read(spark, store).stacked()) == rows(build.build_counts(want, str(tmp_path / "again")).stacked())


def test_the_share_of_malformed_lines(spark, store, tmp_path):
    one_in_a_hundred = lines_df(spark, ["x y z\t1\t1"] * 99 + ["broken"], "s1")
    assert rows(revisions.revise(one_in_a_hundred, store, str(tmp_path / "r1"))) == []
    assert revisions.latest(spark, store) == 1
    only_bad = lines_df(spark, ["broken"], "s2")
    assert rows(revisions.revise(only_bad, store, str(tmp_path / "r2"))) == [("s2", 1, 1, 1.0)]
    assert revisions.latest(spark, store) == 1
    with pytest.raises(FileNotFoundError, match="no store"):
        revisions.revise(only_bad, str(tmp_path / "nowhere"), str(tmp_path / "r3"))
    with pytest.raises(FileExistsError):
        revisions.revise(only_bad, store, str(tmp_path / "r2"))


def test_shards_that_exchange_lines(spark, store, tmp_path):
    swapped = lines_df(spark, GOLDEN[:5], "s2").unionByName(lines_df(spark, [*GOLDEN[5:], "gone for good\t1\t0"], "s1"))
    before = rows(revisions.read(spark, store).stacked())
    revisions.revise(swapped, store, str(tmp_path / "r1"))
    assert rows(revisions.read(spark, store).stacked()) == before
    revisions.revise(lines_df(spark, ["a b c\t1\t1"], "s2"), store, str(tmp_path / "r2"))
    assert [tuple(r) for r in revisions.read(spark, store).trigrams.where("w1 = 'danny'").collect()] == []


def test_changes_lead_from_the_old_table_to_the_new(spark):
    schema = "w1 string, w2 string, words array<string>, scores array<double>, candidates bigint"
    before = spark.createDataFrame([("a", "b", ["x", "y"], [.2, .1], 2), ("a", "c", ["x"], [.2], 1), ("a", "d", ["x"], [.2], 9)], schema)
    after = spark.createDataFrame([("a", "b", ["y", "x"], [.2, .1], 2), ("A", "b", ["x"], [None], 1), ("a", "d", ["x"], [.3], 8)], schema)
    found = serving.changes(before, after)
    assert rows(found) == rows(spark.createDataFrame(
        [("a", "b", "update", ["y", "x"], [.2, .1]), ("a", "c", "delete", None, None), ("A", "b", "insert", ["x"], [None])],
        found.schema))
    assert rows(serving.apply_changes(before, found).select("w1", "w2", "words")) == rows(after.select("w1", "w2", "words"))


def test_refresh_matches_both_exports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for table in ("ngram_lines", "ngram_revisions"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    before, after = ({(r[0], r[1]): r[2] for r in con.sql(s).fetchall()}
                     for s in (sql.COMPLETIONS_SERVING_EXPORT_SQL, sql.REVISED_SERVING_EXPORT_SQL))
    want = {k: ("insert" if k not in before else "delete" if k not in after else "update", after.get(k))
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    got = catalog.serving_table_refresh(spark, folder)
    assert got.columns == ["w1", "w2", "action", "words", "scores"]
    assert {(r.w1, r.w2): (r.action, r.words) for r in got.collect()} == want and want


def test_no_change_no_rows(spark, store):
    table = ranking.serving_rows(completions.score_tables(revisions.read(spark, store)), 10)
    assert serving.changes(table, table).collect() == []


def test_refresh_scores_each_version_once(spark, tmp_path, capsys):
    """The sizes of contexts, which take a second pass over all scores, are not computed for it."""
    schema = "shard string, line_no bigint, line string, landed_at timestamp"
    for table, line in (("ngram_lines", "a b c\t1990\t2"), ("ngram_revisions", "a b d\t1990\t2")):
        spark.createDataFrame([("s", 1, line, None)], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    found = catalog.serving_table_refresh(spark, str(tmp_path))
    found.explain()
    assert "count(1)" not in capsys.readouterr().out
    assert [(r.w1, r.w2, r.action, r.words) for r in found.collect()] == [("a", "b", "update", ["d"])]
