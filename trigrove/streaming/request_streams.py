"""Streaming jobs over completion requests arriving in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigrove.operators import lookup
from trigrove.sources.requests import parse_requests
from trigrove.streaming import batch_tables

REQUEST_SCHEMA = (
    "request_id bigint, session_id bigint, typed_at timestamp, received_at timestamp, "
    "typed string, k int, chosen string"
)
ANSWER_SCHEMA = "request_id bigint, suggestion string, score double, position int"
WINDOW_SCHEMA = "window_start timestamp, context string, requests bigint"
WINDOW_KEYS = ["window_start", "context"]
WINDOW = "10 minutes"
LATENESS_S = 3600


def request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_lookup(stream: DataFrame, completions: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Answers each new request id once, from a fixed completions table.

    Request ids are deduplicated in checkpointed state, so a retry arriving
    in a later batch, or replayed after a restart, is not answered again.
    ``completions`` needs ``w1, w2, w3, score``.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read several times; otherwise each read removes the duplicates again
        try:
            near = lookup.near_requests(completions, batch)
            batch_tables.write_batch(lookup.completion_lookup(batch, near), out_dir, batch_id)
        finally:
            batch.unpersist()

    return (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(batch_tables.adaptively(answer))
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_tables.read_batches(spark, out_dir, ANSWER_SCHEMA).drop("batch_id")


def start_windows(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Counts kept requests per context and ten-minute window of typing time.

    Requests without a two-word context are left out. A remaining row is
    late, and dropped, when its ``typed_at`` is more than an hour before the
    greatest ``typed_at`` among remaining rows received earlier. The
    greatest ``typed_at`` so far is carried from batch to batch in a
    one-row table written under the batch id, so a replayed batch reads the
    same carried value. Window counts are added as per-batch deltas;
    windows older than the lateness bound receive no more rows.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = batch_tables.read_batches(spark, f"{out_dir}/_max_typed", "prior_max timestamp")
        carried = previous.where(F.col("batch_id") < batch_id).agg(F.max("prior_max").alias("prior_max"))
        rows = parse_requests(batch).where(F.col("context").isNotNull()).persist()
        flagged = batch_tables.running_max_before(rows, "received_at", "typed_at", carried)
        late = (F.unix_micros("typed_at") < F.unix_micros("prior_max") - F.lit(LATENESS_S * 1_000_000))
        kept = flagged.where(F.col("prior_max").isNull() | ~late)
        windows = kept.groupBy(F.window("typed_at", WINDOW).start.alias("window_start"), "context").agg(
            F.count(F.lit(1)).alias("requests")
        )
        batch_tables.write_batch(windows, f"{out_dir}/windows", batch_id)
        batch_tables.compact(spark, f"{out_dir}/windows", batch_id, WINDOW_SCHEMA, WINDOW_KEYS, "requests")
        newest = rows.agg(F.max("typed_at").alias("m")).crossJoin(carried).select(
            F.greatest("m", "prior_max").alias("prior_max")
        )
        batch_tables.write_batch(newest, f"{out_dir}/_max_typed", batch_id)
        rows.unpersist()

    return (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_tables.summed(spark, f"{out_dir}/windows", WINDOW_SCHEMA, WINDOW_KEYS, "requests")
