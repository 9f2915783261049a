"""A whole run through text files, each stage reading what earlier ones wrote.

Layout below the run's folder; every folder may hold any number of files::

    counts/words      word<TAB>count
    counts/total      the corpus total alone, so a word of any spelling stays apart from it
    counts/trigrams   w1 w2 w3<TAB>count
    counts/pairs      a b<TAB>w1 w2 w3<TAB>count of the pair a b, once for each trigram with it
    scores            w1 w2 w3<TAB>score, in no order; no score where a divisor is 0

The count folders appear by one rename, and the scores by another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.operators import counts, ranking, sinks
from trigrove.plans.completions import CountTables, count_records, score_tables
from trigrove.sources import corpus, saved_files, storage

TABLES = ("words", "total", "trigrams", "pairs")


def write_counts(lines: DataFrame, run_dir: str, on_malformed: str = corpus.STRICT) -> None:
    """Counts a corpus and saves all count tables as text, with the pair index."""
    spark, folder = lines.sparkSession, f"{run_dir}/counts"
    storage.refuse_existing(spark, folder, "count files")
    tables = count_records(corpus.scan_records(lines, on_malformed))
    staging = storage.staging_path(folder)
    sinks.write_word_counts(tables.unigrams, f"{staging}/words")
    sinks.write_total(tables.total, f"{staging}/total")
    sinks.write_count_table(tables.trigrams, f"{staging}/trigrams")
    sinks.write_pair_index(counts.pair_index(tables.trigrams, tables.bigrams), f"{staging}/pairs")
    storage.rename(spark, staging, folder)


def read_counts(spark: SparkSession, run_dir: str) -> CountTables:
    """The count tables as the text files have them, pair counts from the pair index."""
    folders = {name: f"{run_dir}/counts/{name}" for name in TABLES}
    for name, folder in folders.items():
        if not storage.exists(spark, folder):
            raise FileNotFoundError(f"count files of {name} are missing: {folder}")
    text = {name: saved_files.read_lines(spark, folder) for name, folder in folders.items()}
    index = saved_files.parse_pair_index_lines(text["pairs"])
    return CountTables(
        trigrams=saved_files.parse_trigram_lines(text["trigrams"]),
        unigrams=saved_files.parse_word_lines(text["words"]),
        # The lines of a pair follow each other, so nearly all repeats go before the shuffle.
        bigrams=index.groupBy("a", "b").agg(F.max("n").alias("n")),
        total=saved_files.parse_total_lines(text["total"]),
    )


def run(spark: SparkSession, run_dir: str, lines: DataFrame | None = None, on_malformed: str = corpus.STRICT) -> DataFrame:
    """Ranked completions from the run's score files, after building its counts if ``lines`` are given.

    A missing count folder fails the run before any score is written.
    """
    if lines is not None:
        write_counts(lines, run_dir, on_malformed)
    tables, folder = read_counts(spark, run_dir), f"{run_dir}/scores"
    storage.refuse_existing(spark, folder, "score files")
    staging = storage.staging_path(folder)
    sinks.write_score_table(score_tables(tables), staging, presorted=True)
    storage.rename(spark, staging, folder)
    scored = saved_files.parse_score_lines(saved_files.read_lines(spark, folder), keep_unscored=True)
    return ranking.ranked_completions(scored.drop("line_id"))
