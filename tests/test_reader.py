"""Corpus line validation, key trimming and compressed shard folders."""

import bz2
import gzip
import os
import zlib

import pytest
from conftest import GOLDEN, lines_df

from trigrove.sources import corpus
from trigrove.sources.shard_files import may_repeat, read_shard_folder

CASES = [
    ("a b c\tx\t5", ("a", "b", "c", 5)),
    ("a b c \t1990\t5", ("a", "b", "c", 5)),
    ('" b c\t1990\t5', ('"', "b", "c", 5)),
    ("a b c\t1990\t+5", ("a", "b", "c", 5)),
    ("a b c\t1990\t3000000000", ("a", "b", "c", 3000000000)),
    ("a b c\t1990\t0", ("a", "b", "c", 0)),
    ("a b c\t1990\t5\textra\tfields", ("a", "b", "c", 5)),
    ("﻿a b c\t1990\t5\r", ("a", "b", "c", 5)),
    ("a x b c\t1990\t5", ("a x", "b", "c", 5)),
    ("a b c  \t1990\t5", "bad_key"),
    ("a  b c\t1990\t5", "bad_key"),
    ("a b c d\t1990\t5", "bad_key"),
    ("a b\t1990\t5", "bad_key"),
    ("\t1990\t5", "bad_key"),
    ("a b c\t1990\t-5", "bad_count"),
    ("a b c\t1990\t5.0", "bad_count"),
    ("a b c\t1990\t 5", "bad_count"),
    ("a b c\t1990\t9223372036854775808", "bad_count"),
    ("a b c\t1990", "too_few_fields"),
    ("", "too_few_fields"),
]


def test_reader_cases(spark):
    lines = lines_df(spark, [text for text, _ in CASES])
    good = {r.line_no: (r.w1, r.w2, r.w3, r.n) for r in corpus.scan_records(lines, corpus.DROP).collect()}
    bad = {r.line_no: r.reason for r in corpus.quarantine(lines).collect()}
    for i, (_, expected) in enumerate(CASES, start=1):
        if isinstance(expected, tuple):
            assert good.get(i) == expected, CASES[i - 1]
        else:
            assert bad.get(i) == expected, CASES[i - 1]
    assert len(good) + len(bad) == len(CASES)


def test_strict_mode_names_the_line(spark):
    lines = lines_df(spark, ["a b c\t1990\t5", "a b\t1990\t5"], shard="shard-7")
    with pytest.raises(Exception, match="shard=shard-7 line_no=2"):
        corpus.scan_records(lines).collect()


def test_repeated_rows_count_once(spark):
    rows = [("s", 1, "a b c\t1\t5"), ("s", 1, "a b c\t1\t5"), ("s", 2, "a b c\t2\t1")]
    lines = spark.createDataFrame(rows, "shard string, line_no bigint, line string")
    assert sorted(r.n for r in corpus.scan_records(lines).collect()) == [1, 5]


def test_key_trim_removes_one_space(spark):
    lines = lines_df(spark, ["a b c \t1\t1", "a b c  \t1\t1", "a b c", "x "])
    keys = {r.line_no: r.key for r in corpus.trimmed_keys(lines).collect()}
    assert keys == {1: "a b c", 2: "a b c ", 3: "a b c", 4: "x "}
    split = {r.line_no for r in corpus.split_keys(corpus.trimmed_keys(lines)).collect()}
    assert split == {1, 3}


def _write(path, data: bytes, codec: str):
    if codec == "gz":
        with gzip.open(path, "wb") as f:
            f.write(data)
    elif codec == "bz2":
        with bz2.open(path, "wb") as f:
            f.write(data)
    elif codec == "deflate":
        with open(path, "wb") as f:
            f.write(zlib.compress(data))
    else:
        with open(path, "wb") as f:
            f.write(data)


@pytest.mark.parametrize("codec,suffix", [("plain", ""), ("gz", ".gz"), ("bz2", ".bz2"), ("deflate", ".deflate")])
def test_shard_folder_matches_plain_scan(spark, tmp_path, codec, suffix):
    # Two shards: one with a byte-order mark and CRLF ends, one without a final newline.
    first = ("﻿" + "\r\n".join(GOLDEN[:4]) + "\r\n").encode("utf-8")
    second = "\n".join(GOLDEN[4:]).encode("utf-8")
    folder = tmp_path / "shards"
    folder.mkdir()
    _write(folder / f"part-a.tsv{suffix}", first, codec)
    _write(folder / f"part-b.tsv{suffix}", second, codec)
    lines = read_shard_folder(spark, str(folder))
    got = sorted(map(tuple, corpus.scan_records(lines).collect()))
    expected_shard = "part-a.tsv" + (suffix if codec == "gz" else "")
    other_shard = "part-b.tsv" + (suffix if codec == "gz" else "")
    direct = lines_df(spark, GOLDEN[:4], expected_shard).unionByName(
        spark.createDataFrame([(other_shard, i + 1, t) for i, t in enumerate(GOLDEN[4:])],
                              "shard string, line_no bigint, line string"))
    assert got == sorted(map(tuple, corpus.scan_records(direct).collect()))


def test_line_numbers_across_splits(spark, tmp_path):
    # A plain file large enough to be read in several splits.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        folder = tmp_path / "big"
        folder.mkdir()
        texts = [f"w{i} x{i} y{i}\t1\t{i}" for i in range(1, 3001)]
        (folder / "one.tsv").write_text("\n".join(texts) + "\n", encoding="utf-8")
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 1
        lines = read_shard_folder(spark, str(folder))
        got = {r.line_no: r.line for r in lines.collect()}
        assert got == {i + 1: t for i, t in enumerate(texts)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_shards_are_named_once_for_each_split(spark, tmp_path):
    """No line repeats the work on its file's path; odd names and an empty file stay as they are."""
    for name, text in (("a b.tsv.bz2.txt", "x\n\n"), ("c.tsv", "y"), ("empty.tsv", "")):
        (tmp_path / name).write_text(text, encoding="utf-8")
    lines = read_shard_folder(spark, str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == [("a%20b.tsv.bz2.txt", 1, "x"), ("a%20b.tsv.bz2.txt", 2, ""), ("c.tsv", 1, "y")]
    of_lines, _, _ = lines._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")
    assert "Join" in of_lines and "regexp" not in of_lines.partition("Join")[0]


def test_copies_are_looked_for_where_files_share_a_shard(spark, tmp_path, monkeypatch):
    looked, distinct = [], corpus.distinct_lines
    monkeypatch.setattr(corpus, "distinct_lines", lambda lines: looked.append(1) or distinct(lines))

    def scanned():
        lines = read_shard_folder(spark, str(tmp_path))
        return sorted(map(tuple, corpus.scan_records(lines, copies=may_repeat(lines)).collect()))

    (tmp_path / "a.tsv").write_text("x y z\t1\t2\nx y z\t1\t2\n", encoding="utf-8")
    _write(tmp_path / "b.tsv.bz2", b"x y z\t1\t2\n", "bz2")
    once = scanned()
    assert not looked and [r[:2] for r in once] == [("a.tsv", 1), ("a.tsv", 2), ("b.tsv", 1)]
    # The first shard comes again, compressed: its lines still count once.
    _write(tmp_path / "a.tsv.deflate", (tmp_path / "a.tsv").read_bytes(), "deflate")
    assert scanned() == once and looked


def test_only_stretches_with_copies_are_compared(spark):
    # Made-up lines; the numbers 5000 to 5099 of one shard are delivered twice, one of another three times.
    lines = spark.range(1, 20001).selectExpr("concat('s', id % 2) as shard", "id as line_no", "concat('a b ', id) as line")
    assert "Exchange" not in corpus.distinct_lines(lines)._jdf.queryExecution().executedPlan().toString()
    again = lines.where("line_no between 5000 and 5099 and shard = 's0'")
    one = lines.where("line_no = 64 + 1 and shard = 's1'")
    repeated = lines.unionByName(again).unionByName(one).unionByName(one)
    assert sorted(corpus.distinct_lines(repeated).collect()) == sorted(lines.collect())
