"""Streaming jobs over corpus lines arriving as shard files.

Lines count once for each ``(shard, line_no)``, however late they are delivered
again; :mod:`trigrove.streaming.seen_lines` keeps track of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigrove.operators import counts, ranking
from trigrove.plans import completions
from trigrove.sources import corpus, storage
from trigrove.streaming import batch_tables
from trigrove.streaming.seen_lines import new_line_counts, new_lines

LINES_SCHEMA = "shard string, line_no bigint, line string, landed_at timestamp"
COUNT_SCHEMA = "w1 string, w2 string, w3 string, n bigint"
WORDS = ["w1", "w2", "w3"]
QUARANTINE_SCHEMA = "shard string, line_no bigint, line string, reason string"


def corpus_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Corpus lines from Parquet shard files landing in ``landing_dir``, oldest file first.

    A batch takes all files that wait, up to ``bytes_per_batch``. Each batch has
    a fixed cost, so a stream that took them one by one would fall behind for good
    once shards land faster than batches end.
    """
    return spark.readStream.schema(LINES_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing_dir)


def _count_batch(batch: DataFrame, batch_id: int, out_dir: str, totals_every: int | None = None) -> None:
    checked = corpus.checked_lines(batch, copies=False)
    # One pass counts the trigrams and keeps malformed lines, each a group of its own.
    valid = F.col("reason").isNull()
    malformed = F.when(~valid, F.struct("shard", "line_no", "line", "reason")).alias("malformed")
    counted = counts.trigram_counts(checked.select(*(F.when(valid, F.col(c)).alias(c) for c in [*WORDS, "n"]), malformed),
                                    ["malformed"]).persist()
    try:
        batch_tables.write_batch(counted.where("malformed is not null").select("malformed.*"), f"{out_dir}/quarantine", batch_id)
        batch_tables.write_batch(counted.where("malformed is null").drop("malformed"), f"{out_dir}/deltas", batch_id)
    finally:
        counted.unpersist()
    batch_tables.compact(batch.sparkSession, f"{out_dir}/deltas", batch_id, COUNT_SCHEMA, WORDS, "n", totals_every)


def start_trigram_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keeps running trigram counts of the lines received so far.

    Each batch adds its counts as a delta and quarantines its malformed
    lines; :func:`read_trigram_counts` gives the table.
    """
    return (
        new_lines(stream)
        .writeStream.foreachBatch(batch_tables.adaptively(lambda df, bid: _count_batch(df, bid, out_dir)))
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_trigram_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trigram count table: every delta summed."""
    return batch_tables.summed(spark, f"{out_dir}/deltas", COUNT_SCHEMA, WORDS, "n")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_tables.read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def _refresh_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    _count_batch(batch, batch_id, out_dir, totals_every=1)
    spark = batch.sparkSession
    published = f"{out_dir}/completions/v-{batch_id:012d}"
    if storage.exists(spark, published):
        return
    tables = completions.count_tables(batch_tables.read_totals(spark, f"{out_dir}/deltas", COUNT_SCHEMA))
    ranked = ranking.ranked_completions(completions.score_tables(tables))
    storage.publish(ranked, published)


def start_completions(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Republishes the whole ranking after every batch, as a new complete version.

    The total ``c0`` changes with every batch, so every score may change;
    each version is published by one rename and readers take the newest.
    """
    return (
        new_lines(stream)
        .writeStream.foreachBatch(batch_tables.adaptively(lambda df, bid: _refresh_batch(df, bid, out_dir)))
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_completions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published ranking."""
    versions = [n for n in storage.list_names(spark, f"{out_dir}/completions") if n.startswith("v-")]
    if not versions:
        return spark.createDataFrame([], "w1 string, w2 string, w3 string, score double, rank bigint")
    return spark.read.parquet(f"{out_dir}/completions/{max(versions)}")


def _alert_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    per_shard = batch.groupBy("shard").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("lines", "malformed")))
    batch_tables.write_batch(per_shard, f"{out_dir}/shards", batch_id)


def start_malformed_alerts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keeps per-shard line and malformed counts, a row for each shard in a batch; the alert view filters by share."""
    malformed = corpus.malformed_reason(F.col("line")).isNotNull()
    return (
        new_line_counts(stream.select("shard", "line_no", malformed.alias("malformed")))
        .writeStream.foreachBatch(lambda df, bid: _alert_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_malformed_alerts(spark: SparkSession, out_dir: str, threshold: float = 0.01) -> DataFrame:
    """``(shard, lines, malformed, share)`` for shards whose malformed share exceeds ``threshold``."""
    batches = batch_tables.read_batches(spark, f"{out_dir}/shards", "shard string, lines bigint, malformed bigint")
    current = batches.groupBy("shard").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("lines", "malformed")))
    return (
        current.withColumn("share", F.col("malformed") / F.col("lines"))
        .where(F.col("share") > threshold)
        .select("shard", "lines", "malformed", "share")
    )
