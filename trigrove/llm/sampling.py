"""Training rows: the fold that models never see, and bounded samples of the others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_column: Column) -> Column:
    """Whether a row is kept for testing: the CRC-32 of its id as text is a multiple of 5."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % FOLDS == 0


def bounded_sample(rows: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows for each value of ``label``: those with the lowest hashes of their ids.

    Give it distinct ids and labels only, and join texts afterwards. The number of
    rows with a label tells below which hash the sample surely lies, so only a few
    more rows than it holds are ranked, however many there are.
    """
    share = (per_label + 10 * math.sqrt(per_label) + 100) / F.count("*")
    limits = rows.groupBy(label).agg(share.alias("share"))
    place = F.xxhash64(id_col) / F.lit(2.0**64) + 0.5  # evenly spread from 0 to 1
    rows = rows.join(limits, label).where(place <= F.col("share")).drop("share")
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col)
    return rows.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= per_label).drop("pick")


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str,
                  per_label: int) -> DataFrame:
    """Texts and labels (id, text, label) of a bounded sample of the labelled rows outside the test fold."""
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col(label).alias("label"))
    picked = bounded_sample(known.distinct(), "label", "id", per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(picked), "id")  # per_label rows for each label at most
