"""Building, scoring and maintaining saved count tables.

* :func:`build_counts` -- corpus lines -> model folder (the first half of a run).
* :func:`score_saved_counts` -- model folder -> ranked completions, without
  reading the corpus (the second half).
* :func:`restartable_build_counts` -- the build in steps, each published when
  complete, so a stopped run resumes without counting a line twice.
* :func:`merge_corpus` -- upsert a corpus into versioned saved counts,
  skipping shards merged before.
* :func:`upsert_shard_counts` -- per-shard trigram counts where a re-delivered
  shard replaces its earlier rows.

The corpus is scanned once per build: the trigram table is written first
and the word, pair and total tables are derived from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.operators import counts
from trigrove.plans import model
from trigrove.plans.completions import CountTables, complete_tables, count_tables
from trigrove.session import materialize
from trigrove.sources import corpus, saved_files, storage


def _write_derived(spark: SparkSession, trigrams_path: str, model_dir: str, with_pair_index: bool) -> None:
    trigrams = spark.read.schema(model.SCHEMAS["trigrams"]).parquet(trigrams_path)
    tables = count_tables(trigrams)
    for name, df in (("unigrams", tables.unigrams), ("bigrams", tables.bigrams), ("total", tables.total)):
        path = model.table_path(model_dir, name)
        if not storage.exists(spark, path):
            storage.publish(df, path)
    if with_pair_index:
        path = model.table_path(model_dir, model.PAIR_INDEX)
        if not storage.exists(spark, path):
            bigrams = model.read_table(spark, model_dir, "bigrams")
            storage.publish(counts.pair_index(trigrams, bigrams), path)


def build_counts(
    lines: DataFrame,
    model_dir: str,
    on_malformed: str = corpus.STRICT,
    with_pair_index: bool = False,
) -> CountTables:
    """Counts a corpus into a new model folder and returns the saved tables.

    Refuses a model folder that already exists. In strict mode the first
    malformed line fails the build before any table is published.
    """
    spark = lines.sparkSession
    storage.refuse_existing(spark, model_dir, "model folder")
    records = corpus.scan_records(lines, on_malformed)
    storage.publish(counts.trigram_counts(records), model.table_path(model_dir, "trigrams"))
    _write_derived(spark, model.table_path(model_dir, "trigrams"), model_dir, with_pair_index)
    return model.read_tables(spark, model_dir)


def score_saved_counts(spark: SparkSession, model_dir: str, method: str = "interpolated") -> DataFrame:
    """Ranked completions from a saved model folder; any missing lookup fails the job."""
    return complete_tables(model.read_tables(spark, model_dir), method)


def score_count_lines(count_lines: DataFrame) -> DataFrame:
    """Ranked completions from the lines ``(path, line)`` of saved count files.

    Word counts and the total are taken as saved; pair counts come from the
    trigrams. A missing word count or total fails the job.
    """
    table = materialize(saved_files.count_table(count_lines), "saved-counts")
    trigrams = saved_files.saved_trigrams(table)
    return complete_tables(CountTables(
        trigrams=trigrams,
        unigrams=saved_files.saved_unigrams(table),
        bigrams=counts.bigram_counts(trigrams),
        total=saved_files.saved_total(table),
    ))


# --- restartable build -----------------------------------------------------

def restartable_build_counts(
    lines: DataFrame, model_dir: str, on_malformed: str = corpus.DROP, steps: int = 16
) -> CountTables:
    """Builds the count tables in steps; safe to stop at any moment and run again.

    The corpus is read once and staged in ``steps`` parts by a hash of
    ``(shard, line_no)``, so every delivery of a line lies in one part and a
    large shard is spread over all. Each part's trigram counts, and at last the
    tables, are published by one rename: a rerun finds them complete or absent
    and does only what is missing.
    """
    spark = lines.sparkSession
    if model.is_complete(spark, model_dir):
        return model.read_tables(spark, model_dir)
    staged, counted = f"{model_dir}/_progress/lines", f"{model_dir}/_progress/counts"
    if not storage.exists(spark, staged):
        step = F.pmod(F.xxhash64("shard", "line_no"), F.lit(steps))
        storage.publish(lines.select("shard", "line_no", "line", step.alias("step")), staged, partition_by=["step"])
    parts = [name for name in storage.list_names(spark, staged) if name.startswith("step=")]
    for name in parts:
        if not storage.exists(spark, f"{counted}/{name}"):
            part = spark.read.schema("shard string, line_no bigint, line string").parquet(f"{staged}/{name}")
            storage.publish(counts.trigram_counts(corpus.scan_records(part, on_malformed)), f"{counted}/{name}")
    trigrams_path = model.table_path(model_dir, "trigrams")
    if not storage.exists(spark, trigrams_path):
        schema = model.SCHEMAS["trigrams"]
        saved = [f"{counted}/{name}" for name in parts]
        read = spark.read.schema(schema).parquet(*saved) if saved else spark.createDataFrame([], schema)
        storage.publish(counts.trigram_counts(read), trigrams_path)
    _write_derived(spark, trigrams_path, model_dir, with_pair_index=False)
    return model.read_tables(spark, model_dir)


# --- merging a corpus into saved counts --------------------------------------

def current_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """The latest complete version: stacked counts, merged shards ``(shard)``, version number."""
    versions = [int(name[2:]) for name in storage.list_names(spark, root) if name.startswith("v-")]
    if not versions:
        raise FileNotFoundError(f"no saved counts under {root}")
    folder = f"{root}/v-{max(versions)}"
    table = spark.read.schema("kind string, gram string, n bigint").parquet(f"{folder}/counts")
    return table, spark.read.schema("shard string").parquet(f"{folder}/shards"), max(versions)


def _publish_version(spark: SparkSession, root: str, version: int, table: DataFrame, shards: DataFrame) -> None:
    staging = storage.staging_path(f"{root}/v-{version}")
    table.write.mode("errorifexists").parquet(f"{staging}/counts")
    shards.write.mode("errorifexists").parquet(f"{staging}/shards")
    storage.rename(spark, staging, f"{root}/v-{version}")


def init_saved_counts(count_lines: DataFrame, root: str) -> None:
    """Version 0 of a saved-count store, from saved count files (word, trigram and total rows)."""
    spark = count_lines.sparkSession
    storage.refuse_existing(spark, root, "saved counts")
    _publish_version(spark, root, 0, saved_files.count_table(count_lines), spark.createDataFrame([], "shard string"))


def merge_corpus(lines: DataFrame, root: str, on_malformed: str = corpus.DROP) -> DataFrame:
    """Adds the corpus counts of shards not merged before to the saved counts.

    Word and trigram counts add to existing keys or insert new ones; the
    total adds the corpus ``c0``. Saved counts are kept as they are, not
    repaired. The result is published as a new version, so readers see the
    old or the new tables, never a mix. Returns the current stacked table.
    """
    spark = lines.sparkSession
    saved, merged, version = current_counts(spark, root)
    new_lines = lines.join(merged, "shard", "left_anti")
    if new_lines.isEmpty():
        return saved
    trigrams = materialize(counts.trigram_counts(corpus.scan_records(new_lines, on_malformed)), "new-trigrams")
    tables = count_tables(trigrams)
    new = counts.stacked_counts(tables.trigrams, tables.unigrams, tables.bigrams, tables.total).where(
        F.col("kind") != "bigram"
    )
    merged_table = (
        saved.unionByName(new)
        .groupBy("kind", "gram")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    shards = merged.union(lines.select("shard")).distinct()
    _publish_version(spark, root, version + 1, merged_table, shards)
    return current_counts(spark, root)[0]


# --- per-shard upserts -------------------------------------------------------

def upsert_shard_counts(lines: DataFrame, table_path: str, on_malformed: str = corpus.DROP) -> None:
    """Replaces the per-shard trigram counts of every shard present in ``lines``.

    Each call adds one load: its counts, then the list of its shards, with or
    without valid lines. Readers take each shard from the latest load that
    lists it, so a shard's new rows replace all its old ones, also when it has
    none left. One call at a time may write to a table.
    """
    spark = lines.sparkSession
    loads = [int(name[5:]) for name in storage.list_names(spark, f"{table_path}/counts") if name.startswith("load=")]
    load = f"load={max(loads, default=0) + 1}"
    records = corpus.scan_records(lines, on_malformed)
    per_shard = records.groupBy("shard", "w1", "w2", "w3").agg(F.sum("n").cast("bigint").alias("n"))
    storage.publish(per_shard, f"{table_path}/counts/{load}")
    storage.publish(lines.select("shard").distinct(), f"{table_path}/shards/{load}")


def read_shard_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(shard, w1, w2, w3, n)`` from a per-shard count table."""
    shards = spark.read.schema("shard string, load int").parquet(f"{table_path}/shards")
    latest = shards.groupBy("shard").agg(F.max("load").alias("load"))
    schema = "shard string, w1 string, w2 string, w3 string, n bigint, load int"
    return spark.read.schema(schema).parquet(f"{table_path}/counts").join(latest, ["shard", "load"]).drop("load")
