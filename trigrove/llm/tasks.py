"""What the Python steps of this package need of a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trigrove.session import ship_package

BATCH_BYTES = "16MB"


def prepare(spark: SparkSession) -> None:
    """Ships the package to the executors and sends texts to Python in batches of ``BATCH_BYTES``.

    A task holds a batch several times over, as text, tokens and results, and a
    stage with two Python steps runs two workers for each core.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
