"""A folder of corpus shard files -> corpus lines ``(shard, line_no, line)``.

Each file is one shard, plain or compressed; Spark picks the codec from the
file suffix. The shard name is the file name, less a codec suffix that was
added to a plain shard's name for delivery (by default ``.bz2`` and
``.deflate``; a shard whose own name ends in ``.gz`` keeps it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.sources.text_files import file_name, numbered_lines

ADDED_SUFFIXES = (".bz2", ".deflate")


def read_shard_folder(spark: SparkSession, path: str, added_suffixes: Sequence[str] = ADDED_SUFFIXES) -> DataFrame:
    """Corpus lines of every file under ``path``, numbered from 1 per decompressed file."""
    return numbered_lines(spark, path, _shard(added_suffixes)).withColumnRenamed("file", "shard")


def may_repeat(lines: DataFrame, added_suffixes: Sequence[str] = ADDED_SUFFIXES) -> bool:
    """Whether a line of :func:`read_shard_folder` can come again.

    Numbers are counted in each file, so it can only where several files are one
    shard, such as a plain and a compressed copy. Their names alone show that.
    """
    files = lines.sparkSession.createDataFrame([(f,) for f in lines.inputFiles()], "file string")
    return not files.groupBy(_shard(added_suffixes)).count().where("count > 1").isEmpty()


def _shard(added_suffixes: Sequence[str]) -> Column:
    """The shard's name, from ``file``."""
    name = file_name()
    pattern = "(" + "|".join(s.replace(".", r"\.") for s in added_suffixes) + r")\z"
    return F.regexp_replace(name, pattern, "") if added_suffixes else name
