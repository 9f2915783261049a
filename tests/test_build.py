"""Builds, saved-table scoring, restarts, merges and per-shard upserts."""

import pytest
from conftest import GOLDEN, lines_df

from pyspark.sql import functions as F

from trigrove.plans import build, completions, model
from trigrove.sources import corpus, storage


def two_shards(spark):
    return lines_df(spark, GOLDEN[:4], "s1").unionByName(lines_df(spark, GOLDEN[4:], "s2"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_build_then_score_equals_direct(spark, tmp_path):
    lines = two_shards(spark)
    model_dir = str(tmp_path / "model")
    build.build_counts(lines.repartition(3), model_dir)
    direct = completions.complete_corpus(lines)
    assert rows(build.score_saved_counts(spark, model_dir)) == rows(direct)
    with pytest.raises(FileExistsError):
        build.build_counts(lines, model_dir)


def test_score_fails_on_missing_word(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    build.build_counts(two_shards(spark), model_dir)
    broken = str(tmp_path / "broken")
    for name in ("trigrams", "bigrams", "total"):
        model.read_table(spark, model_dir, name).write.parquet(f"{broken}/{name}")
    model.read_table(spark, model_dir, "unigrams").where("word <> 'home'").write.parquet(f"{broken}/unigrams")
    with pytest.raises(Exception, match="missing word count: home"):
        build.score_saved_counts(spark, broken).collect()


def test_restart_equals_clean_run(spark, tmp_path, monkeypatch):
    lines = two_shards(spark).unionByName(two_shards(spark))  # every line delivered twice
    clean = rows(build.restartable_build_counts(lines, str(tmp_path / "clean"), steps=3).stacked())
    rename, left = storage.rename, 0

    def stop_when_none_left(spark, src, dst):
        nonlocal left
        left -= 1
        if left < 0:
            raise InterruptedError("stopped after the write, before it was published")
        rename(spark, src, dst)

    monkeypatch.setattr(storage, "rename", stop_when_none_left)
    for stop_after in (0, 2, 1):
        left = stop_after
        with pytest.raises(InterruptedError):
            build.restartable_build_counts(lines, str(tmp_path / "resumed"), steps=3)
    monkeypatch.undo()
    assert rows(build.restartable_build_counts(lines, str(tmp_path / "resumed"), steps=3).stacked()) == clean
    assert clean == rows(build.build_counts(two_shards(spark), str(tmp_path / "direct")).stacked())


def test_merge_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "saved")
    saved_lines = spark.createDataFrame(
        [(1, "/b/output1/part-r-00000", 1, "home\t5"), (2, "/b/output1/part-r-00000", 2, "sumOfALLWords\t15"),
         (3, "/b/output3/part-r-00000", 1, "danny went home\t5")],
        "line_id bigint, path string, line_no bigint, line string")
    build.init_saved_counts(saved_lines, root)
    lines = two_shards(spark)
    first = rows(build.merge_corpus(lines, root, corpus.STRICT))
    again = rows(build.merge_corpus(lines, root, corpus.STRICT))
    assert first == again
    merged = {(k, g): n for k, g, n in first}
    assert merged[("trigram", "danny went home")] == 10
    assert merged[("unigram", "home")] == 15
    assert merged[("total", None)] == 15 + 69


def test_shard_upsert_replaces(spark, tmp_path):
    path = str(tmp_path / "per-shard")
    lines = two_shards(spark)
    build.upsert_shard_counts(lines, path, corpus.STRICT)
    corrected = lines_df(spark, ["new words here\t1\t3"], "s1")
    build.upsert_shard_counts(corrected, path, corpus.STRICT)
    build.upsert_shard_counts(corrected, path, corpus.STRICT)
    table = build.read_shard_counts(spark, path)
    s1 = rows(table.where(F.col("shard") == "s1").select("w1", "w2", "w3", "n"))
    assert s1 == [("new", "words", "here", 3)]
    assert table.where(F.col("shard") == "s2").count() == 4
    # Delivered again with no valid line left, a shard has no rows.
    build.upsert_shard_counts(lines_df(spark, ["malformed"], "s1"), path, corpus.DROP)
    assert {r.shard for r in build.read_shard_counts(spark, path).collect()} == {"s2"}
