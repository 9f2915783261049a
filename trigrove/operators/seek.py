"""Seeking in sorted words: the first word at or after a text, within a group.

Whether any word of a group begins with a text is then one comparison, since the
first word at or after the text has that beginning if any has. No word is paired
with more than one text, nor cut into its prefixes.

Words and texts are sorted together. The range partitioner splits a large group
over as many partitions as it needs, and each partition hands its last word on to
the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.session import materialize


def first_at_or_after(words: DataFrame, texts: DataFrame, keys: Sequence[str], word: str, text: str) -> DataFrame:
    """``texts`` with ``found``: the smallest ``word`` of the same ``keys`` that is not below ``text``, or null.

    Words compare by code point. No key may be null.
    """
    place = F.struct(*keys, F.col("at"))
    rows = words.select(*keys, F.col(word).alias("at"), F.lit(True).alias("is_word")).unionByName(
        texts.select(*keys, F.col(text).alias("at"), F.lit(False).alias("is_word"), F.struct(*texts.columns).alias("row")),
        allowMissingColumns=True)
    # From the greatest down, so that the word sought comes before its text; equal ones, too.
    order = [F.desc(c) for c in (*keys, "at", "is_word")]
    ordered = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "seek")
    passed = F.when(F.col("is_word"), place)
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each partition of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ordered.groupBy("part").agg(F.min(passed).alias("lowest")).select(
        "part", F.last("lowest", ignorenulls=True).over(earlier).alias("handed"))
    seen = ordered.withColumn("seen", F.last(passed, ignorenulls=True).over(so_far)).where(~F.col("is_word"))
    last = seen.join(F.broadcast(handed_on), "part").withColumn("last", F.coalesce("seen", "handed"))
    same = F.struct(*(F.col(f"last.{key}").alias(key) for key in keys)) == F.struct(*keys)
    return last.select("row.*", F.when(same, F.col("last.at")).alias("found"))
