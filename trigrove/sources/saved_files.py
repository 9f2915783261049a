"""Saved count and score files -> typed tables.

Count files hold ``key<TAB>count`` lines. Word files (paths containing
``/output1/``) hold one word per line plus a total line keyed
``sumOfALLWords``; trigram files (``/output3/``) hold ``w1 w2 w3`` keys. The
same key may appear in several files and builds; its counts add up. A line
cut short by a killed writer has no tab and is dropped as malformed.

Score files hold ``w1 w2 w3<TAB>score`` lines with the score printed as Java
prints a double. Pair index files hold ``a b<TAB>w1 w2 w3<TAB>pair count``.
:func:`read_lines` gives the lines of a folder of such files to the parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions.text import SCORE_TEXT, THREE_WORDS, parse_count, trim_one_space
from trigrove.sources.corpus import once

# The key under which word-count files store the corpus total.
TOTAL_KEY = "sumOfALLWords"

WORD_FILES = "/output1/"
TRIGRAM_FILES = "/output3/"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, path, line)`` for every line of every file in ``folder`` and below.

    ``line_id`` tells the lines of one read apart and rises within a file.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
    )


def parse_count_lines(count_lines: DataFrame, total_key: str = TOTAL_KEY) -> DataFrame:
    """``(path, kind, gram, n)`` per valid line; malformed lines dropped.

    ``kind`` is 'unigram', 'trigram' or 'total' (``gram`` null for totals).
    """
    fields = F.split(F.col("line"), "\t", -1)
    key = F.get(fields, 0)
    n = parse_count(F.get(fields, 1))
    path = F.col("path")
    kind = (
        F.when(path.contains(WORD_FILES), F.when(key == total_key, "total").otherwise("unigram"))
        .when(path.contains(TRIGRAM_FILES) & key.rlike(THREE_WORDS), "trigram")
    )
    parsed = count_lines.select(
        "path",
        kind.alias("kind"),
        F.when(kind != "total", key).alias("gram"),
        n.alias("n"),
    )
    return parsed.where(F.col("kind").isNotNull() & F.col("n").isNotNull())


def count_table(count_lines: DataFrame, total_key: str = TOTAL_KEY) -> DataFrame:
    """``(kind, gram, n)``: saved counts summed over repeated keys."""
    return (
        parse_count_lines(count_lines, total_key)
        .groupBy("kind", "gram")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def saved_trigrams(table: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n)`` from a stacked count table."""
    words = F.split(F.col("gram"), " ", -1)
    return table.where(F.col("kind") == "trigram").select(
        F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"), F.get(words, 2).alias("w3"), "n"
    )


def saved_unigrams(table: DataFrame) -> DataFrame:
    """``(word, n)`` from a stacked count table."""
    return table.where(F.col("kind") == "unigram").select(F.col("gram").alias("word"), "n")


def saved_total(table: DataFrame) -> DataFrame:
    """``(c0)``, one row when the table holds a total."""
    return table.where(F.col("kind") == "total").select(F.col("n").alias("c0"))


def _are_words(column: str, count: int) -> Column:
    """Whether an array holds ``count`` words, none of them empty."""
    return (F.size(column) == count) & ~F.array_contains(column, "")


def parse_word_lines(lines: DataFrame) -> DataFrame:
    """``(word, n)`` per valid ``word<TAB>count`` line; every word is one, whatever its spelling."""
    fields = once(lines, [], f=F.split(F.col("line"), "\t", -1)).where(F.size("f") == 2)
    parsed = once(fields, [], word=F.get("f", 0), n=parse_count(F.get("f", 1)))
    return parsed.where((F.col("word") != "") & F.col("n").isNotNull())


def parse_trigram_lines(lines: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n)`` per valid ``w1 w2 w3<TAB>count`` line."""
    grams = once(parse_word_lines(lines), ["n"], words=F.split("word", " ", -1))
    return grams.where(_are_words("words", 3)).select(*(F.get("words", i).alias(f"w{i + 1}") for i in range(3)), "n")


def parse_total_lines(lines: DataFrame) -> DataFrame:
    """``(c0)`` from the line that holds the corpus total alone."""
    return lines.select(parse_count(F.col("line")).alias("c0")).where("c0 is not null")


def parse_score_lines(score_lines: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """``(line_id, w1, w2, w3, score)`` per valid saved score line.

    A valid line has exactly two fields; the key, after removing one
    trailing space, is three words; the score is a finite, non-negative
    decimal in Java's notation. With ``keep_unscored`` an empty score is valid,
    too, and null.
    """
    fields = F.split(F.col("line"), "\t", -1)
    key = trim_one_space(F.get(fields, 0))
    text = F.get(fields, 1)
    words = F.split(key, " ", -1)
    score = F.when(text.rlike(SCORE_TEXT), text.try_cast("double"))
    parsed = score_lines.select(
        "line_id",
        (F.size(fields) == 2).alias("two_fields"),
        key.rlike(THREE_WORDS).alias("key_ok"),
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
        score.alias("score"),
        (text == "").alias("unscored"),
    )
    known = F.col("score").isNotNull() & (F.col("score") < F.lit(float("inf")))
    return parsed.where(
        F.col("two_fields") & F.col("key_ok") & (known | F.col("unscored") if keep_unscored else known)
    ).select("line_id", "w1", "w2", "w3", "score")


def parse_pair_index_lines(lines: DataFrame) -> DataFrame:
    """``(a, b, w1, w2, w3, n)`` per valid line of a saved pair index; malformed lines dropped.

    A valid line has two words, three words and a count of digits, at most 2^63-1.
    """
    fields = once(lines, [], f=F.split("line", "\t", -1)).where(F.size("f") == 3)
    count = F.get("f", 2)
    parsed = once(fields, [], pair=F.split(F.get("f", 0), " ", -1), words=F.split(F.get("f", 1), " ", -1),
                  n=F.when(~count.startswith("+"), parse_count(count)))
    return parsed.where(_are_words("pair", 2) & _are_words("words", 3) & F.col("n").isNotNull()).select(
        *(F.get("pair", i).alias(name) for i, name in enumerate("ab")), *(F.get("words", i).alias(f"w{i + 1}") for i in range(3)), "n")
