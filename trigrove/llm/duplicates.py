"""Exact duplicate removal that shuffles only the rows that may have a twin.

Two texts are equal when they are identical after lower-casing A-Z. The first
pass marks in a Bloom filter every bit that at least two rows hash to; the
second finds the rows whose bits are all marked. All other rows are certainly
unique and pass straight through; the marked ones are grouped by their SHA-256,
so a false positive costs a shuffled row and never a wrong answer.

The filter has a fixed size (``BLOCKS`` bitmaps of 4 KB, 16 MB in all), so it
can be broadcast at any input size. Beyond some hundred million rows it fills
up, and a growing share of rows takes the grouped path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize

BLOCKS = 4096
BLOCK_BITS = 32768  # what one bitmap of bitmap_construct_agg holds
PROBES = 3

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.sha2(folded, 256)


def _block(digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(BLOCKS))


def _bits(digest: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def repeat_filter(digests: DataFrame) -> DataFrame:
    """Bitmaps (block, bits) of the filter bits that two or more rows of ``digests`` (digest) share."""
    hits = digests.select(_block(F.col("digest")).alias("block"),
                          F.explode(F.array_distinct(F.array(*_bits(F.col("digest"))))).alias("bit"))
    shared = hits.groupBy("block", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return shared.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _flag(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """``rows`` with ``may_repeat``: whether all filter bits of ``digest`` are marked."""
    def is_set(bit: Column) -> Column:
        byte = F.substring(F.col("bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.getbit(value, (bit % 8).cast("int")) == 1

    found = F.lit(True)
    for bit in _bits(F.col("digest")):
        found = found & is_set(bit)
    return (rows.withColumn("block", _block(F.col("digest")))
            .join(F.broadcast(marked), "block", "left")  # at most BLOCKS rows of 4 KB
            .withColumn("may_repeat", F.coalesce(found, F.lit(False)))
            .drop("block", "bits"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its group of equal texts and whether it stays.

    Returns (id_col, keep_id, group_size, kept, text_sha256). Of equal texts
    the row with the largest id stays. Null ids rank lowest; of fully repeated
    rows exactly one is kept. An empty table gives an empty result.
    """
    # Written once: the row number is then stable, and neither pass hashes again.
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                   text_digest(F.col(text_col)).alias("digest")), "digests")
    flagged = _flag(rows, repeat_filter(rows))
    single = flagged.where(~F.col("may_repeat")).select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    repeated = flagged.where("may_repeat").select("id", "row", "digest")
    # Written so that the join below shuffles both sides itself, which lets
    # adaptive execution split the partition of a group with very many copies.
    groups = materialize(repeated.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"),
                                                        F.count("*").alias("group_size")), "groups")
    grouped = repeated.join(groups, "digest").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    return single.unionByName(grouped)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id; columns unchanged."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"),
                        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    narrow = materialize(whole.select("id", "digest"), "digests")
    marked = materialize(repeat_filter(narrow), "repeat-filter")
    keepers = (_flag(narrow, marked).where("may_repeat")
               .groupBy("digest").agg(F.max("id").alias("keep_id")))
    flagged = _flag(whole, marked)
    single = flagged.where(~F.col("may_repeat")).select("whole")
    # One row for each digest and id first: repeated rows meet in the map tasks.
    repeated = flagged.where("may_repeat").groupBy("digest", "id").agg(F.first("whole").alias("whole"))
    kept = repeated.join(keepers, (repeated["digest"] == keepers["digest"])
                         & repeated["id"].eqNullSafe(keepers["keep_id"]), "left_semi").select("whole")
    return single.unionByName(kept).select("whole.*")
