"""Runs that pass everything between their stages in text files."""

import pytest
from conftest import GOLDEN, lines_df

from trigrove.plans import cli, completions, text_model
from trigrove.sources import saved_files, storage

# Words that packed keys, quoting readers or a total stored among the words would spoil.
ODD = ['"quoted The T', "sumOfALLWords sumOfALLWords T", "no\u00a0break a\u2028b \u0085", "a\rb c d", "' \\ \\n", "nought nought nought"]
LINES = [*GOLDEN, *(f"{gram}\t1990\t{i + 1}" for i, gram in enumerate(ODD[:-1])), f"{ODD[-1]}\t1990\t0"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_text_run_equals_a_direct_one(spark, tmp_path):
    lines = lines_df(spark, LINES)
    direct = rows(completions.complete_corpus(lines))
    assert rows(text_model.run(spark, str(tmp_path / "run"), lines)) == direct
    assert any(r[3] is None for r in direct)
    words = saved_files.parse_word_lines(saved_files.read_lines(spark, str(tmp_path / "run/counts/words")))
    assert {r.word: r.n for r in words.collect()}["sumOfALLWords"] == 4

    # The same counts in another number of files.
    for name in text_model.TABLES:
        text = spark.read.option("lineSep", "\n").text(str(tmp_path / f"run/counts/{name}"))
        text.repartition(3).write.text(str(tmp_path / f"again/counts/{name}"))
    assert rows(text_model.run(spark, str(tmp_path / "again"))) == direct


def test_a_missing_table_stops_the_run_before_scores(spark, tmp_path):
    run = str(tmp_path / "run")
    text_model.write_counts(lines_df(spark, GOLDEN), run)
    storage.rename(spark, f"{run}/counts/pairs", f"{run}/elsewhere")
    with pytest.raises(FileNotFoundError, match="pairs"):
        text_model.run(spark, run)
    assert not storage.exists(spark, f"{run}/scores")


def test_an_empty_corpus(spark, tmp_path):
    assert rows(text_model.run(spark, str(tmp_path / "run"), lines_df(spark, []))) == []


def test_the_command_line(spark, tmp_path, capsys):
    lines_df(spark, LINES).write.parquet(str(tmp_path / "corpus"))
    direct = rows(completions.complete_corpus(lines_df(spark, LINES)))

    def run(*args):
        return cli.main([a if a.startswith("--") else str(tmp_path / a) for a in args])

    assert run("--text-run", "run", "--out", "early") == 1 and "missing" in capsys.readouterr().err
    assert run("--text-run", "run", "--out", "early", "--build") == 1 and "needs a corpus" in capsys.readouterr().err
    assert run("--text-run", "run", "--out", "text", "--build", "--corpus", "corpus") == 0
    assert run("--model", "model", "--out", "table", "--build", "--pair-index", "--corpus", "corpus") == 0
    assert run("--model", "model", "--out", "table-again") == 0
    for out in ("text", "table", "table-again"):
        assert rows(spark.read.parquet(str(tmp_path / out / "completions"))) == direct
    assert run("--model", "model", "--out", "text") == 1  # never writes over results


def test_pair_index_lines(spark):
    lines = ["a b\tx a b\t3", '" T\t" T \u00a0\t9223372036854775807', "a b\tx a b\t+3", "a b\tx a b\t9223372036854775808", "a b\tx a",
             "a  b\tx a b\t3", " b\tx a b\t3", "a b\tx a b\t3\t", "a b c\ta b\t3", ""]
    got = saved_files.parse_pair_index_lines(spark.createDataFrame([(t,) for t in lines], "line string"))
    assert rows(got) == sorted([("a", "b", "x", "a", "b", 3), ('"', "T", '"', "T", "\u00a0", 2**63 - 1)], key=str)


def test_saved_lines_are_split_once(spark, tmp_path, capsys):
    (tmp_path / "lines").write_text("a b\ta b c\t3\n")
    lines = saved_files.read_lines(spark, str(tmp_path / "lines"))
    for parse in (saved_files.parse_pair_index_lines, saved_files.parse_trigram_lines):
        parse(lines).explain()
        assert capsys.readouterr().out.count("split(line#") == 1
