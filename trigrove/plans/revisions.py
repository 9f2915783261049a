"""Count tables of a corpus whose shards are delivered again.

A new delivery replaces its shard whole. The tables don't start anew for that:
what the shard held before is subtracted and what it holds now is added, as signed
changes of the counts. Each count carries the number of records behind it, so a
trigram, pair or word whose last record goes leaves the tables, while one that
was counted as 0 stays.

Layout below the store's folder, one folder for each version::

    v-<k>/trigrams | unigrams | bigrams | total   the tables, with n and records
    v-<k>/shard_counts                            trigram counts of the shards loaded by this version
    v-<k>/shards                                  their names

A version appears by one rename, so readers see old or new tables, never a mix,
and a stopped revision leaves nothing behind that they would read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.operators import counts
from trigrove.plans.completions import CountTables
from trigrove.session import materialize
from trigrove.sources import corpus, storage

MOST_MALFORMED = 0.01

KEYS = {"trigrams": ("w1", "w2", "w3"), "unigrams": ("word",), "bigrams": ("a", "b"), "total": ()}
SHARD_COUNTS = "shard string, w1 string, w2 string, w3 string, n bigint, records bigint"


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n", "records")))


def _shard_counts(records: DataFrame) -> DataFrame:
    return _summed(records.withColumn("records", F.lit(1)), ["shard", *KEYS["trigrams"]])


def _all_tables(trigrams: DataFrame) -> dict[str, DataFrame]:
    """The rows that trigram counts, or changes of them, add to each table."""
    words = trigrams.select(F.explode(F.array("w1", "w2", "w3")).alias("word"), "n", "records")
    pairs = counts.bigram_explode(trigrams, keep=("records",)).select("a", "b", "n", "records")
    return {"trigrams": trigrams, "unigrams": words, "bigrams": pairs,
            "total": trigrams.select((3 * F.col("n")).alias("n"), "records")}


def latest(spark: SparkSession, root: str) -> int:
    """The number of the newest version of a store."""
    versions = [int(name[2:]) for name in storage.list_names(spark, root) if name.startswith("v-")]
    if not versions:
        raise FileNotFoundError(f"no store of revisions: {root}")
    return max(versions)


def _table(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    columns = [*(f"{key} string" for key in KEYS[name]), "n bigint", "records bigint"]
    return spark.read.schema(", ".join(columns)).parquet(f"{root}/v-{version}/{name}")


def read(spark: SparkSession, root: str, version: int | None = None) -> CountTables:
    """The count tables of a version, by default the newest."""
    version = latest(spark, root) if version is None else version
    tables = {name: _table(spark, root, version, name).drop("records") for name in KEYS}
    return CountTables(**{**tables, "total": tables["total"].withColumnRenamed("n", "c0")})


def _loaded(spark: SparkSession, root: str, shards: DataFrame) -> DataFrame:
    """The trigram counts of ``shards`` as the newest version that loaded each has them."""
    folders = [f"{root}/v-{version}" for version in range(latest(spark, root) + 1)]
    names = None
    for version, folder in enumerate(folders):
        own = spark.read.schema("shard string").parquet(f"{folder}/shards").withColumn("version", F.lit(version))
        names = own if names is None else names.unionByName(own)
    owner = names.join(shards, "shard", "left_semi").groupBy("shard").agg(F.max("version").alias("version"))
    rows = spark.read.schema(SHARD_COUNTS).parquet(*(f"{folder}/shard_counts" for folder in folders))
    version = F.regexp_extract("_metadata.file_path", r"/v-(\d+)/shard_counts/", 1).cast("int")
    return rows.withColumn("version", version).join(owner, ["shard", "version"]).drop("version")


def _staged(table: DataFrame, staging: str, name: str) -> DataFrame:
    """Writes a table of a version to come; the other tables can be made from what is returned."""
    table.write.mode("errorifexists").parquet(f"{staging}/{name}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{staging}/{name}")


def start(lines: DataFrame, root: str, on_malformed: str = corpus.DROP) -> None:
    """Version 0 of a new store: the counts of a first corpus."""
    spark = lines.sparkSession
    storage.refuse_existing(spark, root, "store of revisions")
    staging = storage.staging_path(f"{root}/v-0")
    loaded = _staged(_shard_counts(corpus.scan_records(lines, on_malformed)), staging, "shard_counts")
    _staged(loaded.select("shard").distinct(), staging, "shards")
    trigrams = _staged(_summed(loaded, KEYS["trigrams"]), staging, "trigrams")
    for name, rows in _all_tables(trigrams).items():
        if name != "trigrams":
            _staged(_summed(rows, KEYS[name]).where("records > 0"), staging, name)
    storage.rename(spark, staging, f"{root}/v-0")


def delivery_shares(checked: DataFrame) -> DataFrame:
    """(shard, lines, malformed, share) of every delivery, from ``corpus.checked_lines``."""
    return (checked.groupBy("shard")
            .agg(F.count("*").alias("lines"), F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("malformed"))
            .withColumn("share", F.col("malformed") / F.col("lines")))


def revise(deliveries: DataFrame, root: str, report_path: str, most_malformed: float = MOST_MALFORMED) -> DataFrame:
    """Replaces the shards that ``deliveries`` (shard, line_no, line) hold, and returns the report of those rejected.

    A delivery with a greater share of malformed lines than ``most_malformed`` is
    rejected whole. The report (shard, lines, malformed, share) is written to
    ``report_path``, a new folder. Deliveries that change no count publish no
    version, so the same ones can come any number of times.
    """
    spark = deliveries.sparkSession
    version = latest(spark, root)
    checked = materialize(corpus.checked_lines(deliveries).drop("line_no", "line"), "deliveries")
    shares = materialize(delivery_shares(checked), "delivery-shares")
    storage.publish(shares.where(F.col("share") > most_malformed), report_path)

    accepted = shares.where(F.col("share") <= most_malformed).select("shard")
    new = materialize(_shard_counts(checked.where("reason is null").join(accepted, "shard", "left_semi")), "new-counts")
    old = _loaded(spark, root, accepted)
    less = old.withColumns({"n": -F.col("n"), "records": -F.col("records")})
    # By shard, as two shards may exchange lines without a change of the sums.
    changes = materialize(_summed(new.unionByName(less), ["shard", *KEYS["trigrams"]]).where("n <> 0 or records <> 0"), "changes")
    if not changes.isEmpty():
        changed = changes.select("shard").distinct()
        trigrams = materialize(_summed(changes, KEYS["trigrams"]).where("n <> 0 or records <> 0"), "trigram-changes")
        staging = storage.staging_path(f"{root}/v-{version + 1}")
        for name, rows in _all_tables(trigrams).items():
            _staged(_summed(_table(spark, root, version, name).unionByName(rows), KEYS[name]).where("records > 0"), staging, name)
        _staged(new.join(changed, "shard", "left_semi"), staging, "shard_counts")
        _staged(changed, staging, "shards")
        storage.rename(spark, staging, f"{root}/v-{version + 1}")
    return spark.read.schema("shard string, lines bigint, malformed bigint, share double").parquet(report_path)
