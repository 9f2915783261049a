"""Command-line entry: optionally build the count tables, then score and rank.

Usage::

    spark-submit --py-files trigrove.zip trigrove/plans/cli.py \\
        --corpus PATH --model DIR --out DIR [--build [--pair-index]] [--drop-malformed]
    spark-submit --py-files trigrove.zip trigrove/plans/cli.py --saved-counts DIR --out DIR
    spark-submit --py-files trigrove.zip trigrove/plans/cli.py --text-run DIR --out DIR \\
        [--build --corpus PATH] [--drop-malformed]

``--corpus`` is a folder of corpus shard files (plain or compressed) or a
Parquet table with ``shard, line_no, line`` columns. With ``--build`` the
count tables are first built into the model folder; the completions are then
scored from the saved tables only and written as score lines in rank order
to the output folder. ``--pair-index`` also saves the trigrams of each pair.
``--saved-counts`` scores a folder of saved count text files instead.
``--text-run`` passes everything between its stages in text files: with ``--build``
it first saves word, total, trigram and pair index files in that folder.

Any failing stage exits with status 1, and without a complete model folder
nothing is written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from trigrove.operators import sinks
from trigrove.plans import build, model, text_model
from trigrove.sources import corpus, saved_files, storage
from trigrove.sources.shard_files import read_shard_folder


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Corpus lines ``(shard, line_no, line)`` from Parquet or from shard text files."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("shard", "line_no", "line")
    return read_shard_folder(spark, path)


def run(
    spark: SparkSession,
    lines: DataFrame | None,
    model_dir: str,
    out_dir: str,
    do_build: bool,
    on_malformed: str = corpus.STRICT,
    with_pair_index: bool = False,
) -> DataFrame:
    """Runs the entry's stages and returns the written completions.

    Raises when a stage fails; then no output folder is published.
    """
    if do_build:
        if lines is None:
            raise ValueError("building needs a corpus")
        build.build_counts(lines, model_dir, on_malformed, with_pair_index)
    if not model.is_complete(spark, model_dir):
        raise FileNotFoundError(f"model folder is missing or incomplete: {model_dir}")
    storage.refuse_existing(spark, out_dir)
    return publish(build.score_saved_counts(spark, model_dir), out_dir)


def publish(completions: DataFrame, out_dir: str) -> DataFrame:
    """Writes ranked completions, as a table and as score lines, to a new folder."""
    spark = completions.sparkSession
    storage.refuse_existing(spark, out_dir)
    staging = storage.staging_path(out_dir)
    completions.write.mode("errorifexists").parquet(f"{staging}/completions")
    sinks.write_score_table(completions, f"{staging}/scores", presorted=True)
    storage.rename(spark, staging, out_dir)
    return spark.read.parquet(f"{out_dir}/completions")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("--corpus")
    parser.add_argument("--corpus-format", default="parquet", choices=["parquet", "text"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--model")
    source.add_argument("--saved-counts")
    source.add_argument("--text-run")
    parser.add_argument("--out", required=True)
    parser.add_argument("--build", action="store_true")
    parser.add_argument("--pair-index", action="store_true")
    parser.add_argument("--drop-malformed", action="store_true")
    args = parser.parse_args(argv)
    from trigrove.session import build_session

    spark = build_session("trigrove-completions")
    try:
        if args.saved_counts:
            publish(build.score_count_lines(saved_files.read_lines(spark, args.saved_counts)), args.out)
            return 0
        lines = read_corpus(spark, args.corpus, args.corpus_format) if args.corpus else None
        mode = corpus.DROP if args.drop_malformed else corpus.STRICT
        if args.build and lines is None:
            raise ValueError("building needs a corpus")
        if args.text_run:
            storage.refuse_existing(spark, args.out)
            publish(text_model.run(spark, args.text_run, lines if args.build else None, mode), args.out)
            return 0
        run(spark, lines, args.model, args.out, args.build, mode, args.pair_index)
    except Exception as exc:  # report any failing stage as the exit status
        print(f"completion run failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
