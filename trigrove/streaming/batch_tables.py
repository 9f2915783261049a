"""Tables written one micro-batch at a time.

A batch writes ``<table>/batch_id=<id>`` with dynamic partition overwrite,
so replaying a batch replaces exactly its own rows. Readers combine the
batches by summing. Deltas are summed into
``<table>_totals`` every :data:`COMPACT_EVERY` batches; readers then take the
newest totals and only the deltas after them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigrove.sources import storage

COMPACT_EVERY = 20
ADAPTIVE = "spark.sql.adaptive.enabled"


def adaptively(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with adaptive execution of the queries that it runs.

    Spark turns that off in the session of a stream with state, whose own plan must keep
    its partitions. That plan is made before ``write`` is called, and the setting is
    put back for the next one.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            write(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    return run


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_dir)
    )


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batch rows with their ``batch_id`` (empty when nothing was written)."""
    full = f"{schema}, batch_id bigint"
    if not storage.exists(spark, table_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_dir)


def _newest_totals(spark: SparkSession, table_dir: str) -> str | None:
    return max((n for n in storage.list_names(spark, f"{table_dir}_totals") if n.startswith("v-")), default=None)


def read_totals(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest totals alone, for tables that publish them with every batch."""
    return spark.read.schema(schema).parquet(f"{table_dir}_totals/{_newest_totals(spark, table_dir)}")


def summed(spark: SparkSession, table_dir: str, schema: str, keys: list[str], value: str) -> DataFrame:
    """The sum of ``value`` per key over every batch delta."""
    rows = read_batches(spark, table_dir, schema)
    newest = _newest_totals(spark, table_dir)
    if newest:
        totals = spark.read.schema(schema).parquet(f"{table_dir}_totals/{newest}")
        rows = rows.where(F.col("batch_id") > int(newest[2:])).drop("batch_id").unionByName(totals)
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def compact(
    spark: SparkSession, table_dir: str, batch_id: int, schema: str, keys: list[str], value: str, every: int | None = None
) -> None:
    """Publishes the sum of all deltas after every ``every``-th batch, by default :data:`COMPACT_EVERY`.

    A replayed batch finds its totals published and leaves them: its delta is the same.
    """
    target = f"{table_dir}_totals/v-{batch_id:012d}"
    if (batch_id + 1) % (every or COMPACT_EVERY) == 0 and not storage.exists(spark, target):
        storage.publish(summed(spark, table_dir, schema, keys, value), target)


def running_max_before(df: DataFrame, order_col: str, value_col: str, carried: DataFrame | None = None) -> DataFrame:
    """Adds ``prior_max``: the greatest ``value_col`` over rows with a smaller ``order_col``, a timestamp.

    The maximum of each second is taken first. One window runs over the seconds
    of the batch, and another within each second over its distinct times, so no
    task sorts the times of a whole batch. ``carried`` is a one-row
    ``(prior_max)`` table from earlier batches.
    """
    per_value = df.groupBy(order_col).agg(F.max(value_col).alias("_m")).withColumn("_s", F.unix_seconds(order_col))
    seconds = per_value.groupBy("_s").agg(F.max("_m").alias("_m"))
    before = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_s").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_value.withColumn("_w", F.max("_m").over(within)).join(
        seconds.select("_s", F.max("_m").over(before).alias("_b")), "_s"
    )
    found = [F.col("_w"), F.col("_b")]
    if carried is not None:
        prior = prior.crossJoin(F.broadcast(carried.select(F.col("prior_max").alias("_c"))))
        found.append(F.col("_c"))
    return df.join(prior.select(order_col, F.greatest(*found).alias("prior_max")), order_col)
