"""Spark session settings and the shared working folder.

Jobs that materialise intermediate tables (checkpoints, staged outputs) write
them under the folder named by ``spark.checkpoint.dir``, which on a cluster is
a shared file system every executor can reach.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions;
# UTC keeps timestamps stable; ANSI mode turns overflow into an error.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Broadcast a join side only on its measured size: static estimates miss
    # the expansion of tokenising and exploding, so they are switched off and
    # adaptive execution decides from the sizes of finished stages.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "128MB",
    # A task's rows take many times the size of the text or count table that it
    # reads. With small inputs its hash table stays in memory instead of spilling.
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # Count tables are mostly words; zstd keeps them a third smaller than the default.
    "spark.sql.parquet.compression.codec": "zstd",
}
SIZES = (
    "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.parquet.compression.codec",
)


def apply_size_policy(spark: SparkSession) -> None:
    """Sets what :data:`RECOMMENDED_CONF` says of broadcasts, task inputs and files on a running session."""
    for key in SIZES:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def build_session(app_name: str = "trigrove", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    A session on a ``local`` master without one gets a fresh temporary folder,
    since driver and executors are then one process. On a cluster the call
    raises instead: the jobs need a folder that all executors share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="trigrove-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Computes ``df`` once, writes it as Parquet under the checkpoint folder and reads it back.

    This cuts the lineage (a lost executor never recomputes the plan before
    this point) and lets several consumers read one copy instead of each
    recomputing it. Row order and partitioning are not kept.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    # With its schema given, Spark runs no job to find it in the files.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def prepare_session(spark: SparkSession) -> None:
    """Gives a running session what the jobs over a table folder need: the size policy and this package."""
    apply_size_policy(spark)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Makes ``trigrove`` importable on executors for the Python steps.

    Zips the package next to the driver and registers it with
    ``addPyFile``, which Spark serves to every executor -- the same route as
    ``--py-files``. Calling it again in the same application is a no-op.
    """
    sc = spark.sparkContext
    if getattr(sc, "_trigrove_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="trigrove-pkg-"), "trigrove.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    sc._trigrove_shipped = True
