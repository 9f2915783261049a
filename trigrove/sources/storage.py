"""Folder operations on the cluster file system (HDFS, object stores, local).

Tables are published by writing them to a staging folder and renaming it to
its final name, so readers find a table absent or complete, never half
written. All operations go through Hadoop's ``FileSystem`` of the session,
so paths work the same for every scheme Spark reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


def refuse_existing(spark: SparkSession, path: str, what: str = "output folder") -> None:
    if exists(spark, path):
        raise FileExistsError(f"{what} already exists: {path}")


def staging_path(final_path: str) -> str:
    """A fresh staging folder beside ``final_path``'s parent."""
    parent, _, name = final_path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex}"


def publish(df: DataFrame, final_path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` to ``final_path`` through a staging folder and one rename."""
    spark = df.sparkSession
    refuse_existing(spark, final_path, "table")
    staging = staging_path(final_path)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    rename(spark, staging, final_path)
