"""Reports for accepting deliveries, sizing tables and reviewing changes.

Every report is a grouped aggregate or a keyed join over the count and
completion tables; group sizes never reach one task whole, because each
aggregate combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.sources import corpus


def shard_quality(lines: DataFrame) -> DataFrame:
    """Per shard: delivered rows, distinct lines, valid and malformed lines, count sum, landing time."""
    delivered = lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.min("landed_at").alias("landed_at")
    )
    validity = corpus.line_validity(lines).groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("count_sum"),
    )
    return delivered.join(validity, "shard", "left").select(
        "shard",
        "delivered_rows",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        (F.coalesce("lines", F.lit(0)) - F.coalesce("valid", F.lit(0))).cast("bigint").alias("malformed"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"),
        "landed_at",
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(shard, line_no, copies, differing)`` for lines delivered more than once.

    ``differing`` compares the copies' text and landing time by hashing each
    row's content: equal rows give one distinct value.
    """
    content = F.struct("line", "landed_at")
    return (
        lines.groupBy("shard", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(content).alias("lo"), F.max(content).alias("hi"))
        .where(F.col("copies") > 1)
        .select("shard", "line_no", "copies", (F.col("lo") != F.col("hi")).alias("differing"))
    )


def lines_by_trigram(lines: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n, lines)``: distinct lines and their counts by trigram; malformed lines in one row without words."""
    valid = F.col("reason").isNull()
    words = [F.when(valid, F.col(w)).alias(w) for w in ("w1", "w2", "w3")]
    return corpus.checked_lines(lines).select(*words, F.when(valid, F.col("n")).alias("n")).groupBy("w1", "w2", "w3").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("lines")
    )


def corpus_summary(counted: DataFrame, trigrams: DataFrame, unigrams: DataFrame, bigrams: DataFrame,
                   total: DataFrame) -> DataFrame:
    """One row of corpus size figures, from :func:`lines_by_trigram` and the count tables."""
    validity = counted.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("w1").isNotNull(), F.col("lines"))), F.lit(0)).cast("bigint").alias("valid_lines"),
    )
    tri = trigrams.agg(
        F.count(F.lit(1)).alias("trigrams"),
    )
    contexts = trigrams.select("w1", "w2").distinct().agg(F.count(F.lit(1)).alias("contexts"))
    words = unigrams.agg(F.count(F.lit(1)).alias("words"))
    pairs = bigrams.agg(F.count(F.lit(1)).alias("pairs"))
    c0 = total.agg(F.coalesce(F.max("c0"), F.lit(0)).cast("bigint").alias("c0"))
    row = validity.crossJoin(tri).crossJoin(words).crossJoin(pairs).crossJoin(contexts).crossJoin(c0)
    return row.select(
        "distinct_lines",
        "valid_lines",
        (F.col("distinct_lines") - F.col("valid_lines")).alias("malformed_lines"),
        "trigrams",
        "words",
        "pairs",
        "contexts",
        "c0",
    )


def context_fanout_distribution(trigrams: DataFrame) -> DataFrame:
    """``(candidates, contexts)``: how many contexts have each number of next words."""
    fanout = trigrams.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("candidates"))
    return fanout.groupBy("candidates").agg(F.count(F.lit(1)).alias("contexts"))


def count_of_counts(trigrams: DataFrame) -> DataFrame:
    """``(r, trigrams)``: how many distinct trigrams have each total count."""
    return trigrams.groupBy(F.col("n").alias("r")).agg(F.count(F.lit(1)).alias("trigrams"))


def top_words(unigrams: DataFrame, limit: int = 100) -> DataFrame:
    """Words whose rank (1 + words with a strictly greater count) is at most ``limit``.

    Ties at the cut are all kept. The distinct counts are few compared with
    the words, so ranks are computed on the table of distinct counts: the
    ``limit`` greatest counts decide the cut, and every word at or above it
    is kept.
    """
    per_count = unigrams.groupBy("n").agg(F.count(F.lit(1)).alias("words_with_n"))
    w = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # At most `limit` distinct counts can have a rank within the limit.
    best_counts = per_count.orderBy(F.col("n").desc()).limit(limit)
    ranked_counts = best_counts.withColumn(
        "rank", (F.coalesce(F.sum("words_with_n").over(w), F.lit(0)) + 1).cast("bigint")
    ).where(F.col("rank") <= limit)
    return unigrams.join(F.broadcast(ranked_counts.select("n", "rank")), "n").select("word", "n", "rank")


def saved_counts_audit(saved: DataFrame) -> DataFrame:
    """Saved word counts and total versus a recount from the saved trigram counts.

    ``saved`` is a stacked ``(kind, gram, n)`` table of unigram, trigram and
    total rows.
    """
    trigram_rows = saved.where(F.col("kind") == "trigram")
    words = F.split(F.col("gram"), " ", -1)
    recount = (
        trigram_rows.select(F.explode(words).alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("recount_n"))
    )
    saved_words = saved.where(F.col("kind") == "unigram").select(F.col("gram").alias("word"), F.col("n").alias("saved_n"))
    word_rows = (
        saved_words.join(recount, "word", "full")
        .where(~F.col("saved_n").eqNullSafe(F.col("recount_n")))
        .select(F.lit("word").alias("kind"), "word", "saved_n", "recount_n")
    )
    saved_total = saved.where(F.col("kind") == "total").agg(F.max("n").alias("saved_n"))
    recount_total = trigram_rows.agg((F.sum("n") * 3).cast("bigint").alias("recount_n"))
    total_row = (
        saved_total.crossJoin(recount_total)
        .where(F.col("saved_n").isNull() | ~F.col("saved_n").eqNullSafe(F.col("recount_n")))
        .select(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("word"), "saved_n", "recount_n")
    )
    return word_rows.unionByName(total_row)


def trigram_count_diff(saved_trigrams: DataFrame, corpus_trigrams: DataFrame) -> DataFrame:
    """Trigrams whose saved count differs from the corpus count, or that one side lacks."""
    s = saved_trigrams.select("w1", "w2", "w3", F.col("n").alias("saved_n"))
    c = corpus_trigrams.select("w1", "w2", "w3", F.col("n").alias("corpus_n"))
    return (
        s.join(c, ["w1", "w2", "w3"], "full")
        .where(~F.col("saved_n").eqNullSafe(F.col("corpus_n")))
        .select(
            "w1", "w2", "w3", "saved_n", "corpus_n",
            (F.coalesce("corpus_n", F.lit(0)) - F.coalesce("saved_n", F.lit(0))).cast("bigint").alias("delta"),
        )
    )


def score_drift(saved_scores: DataFrame, new_completions: DataFrame) -> DataFrame:
    """Saved versus fresh score per trigram; a trigram saved twice keeps its greatest score."""
    saved = saved_scores.groupBy("w1", "w2", "w3").agg(
        F.max("score").alias("saved_score"), F.lit(True).alias("in_saved")
    )
    new = new_completions.select("w1", "w2", "w3", F.col("score").alias("new_score"), F.lit(True).alias("in_new"))
    return saved.join(new, ["w1", "w2", "w3"], "full").select(
        "w1", "w2", "w3", "saved_score", "new_score",
        F.when(F.col("in_saved") & F.col("in_new"), "both")
        .when(F.col("in_saved"), "saved_only")
        .otherwise("new_only")
        .alias("status"),
    )


def top1_change(saved_best: DataFrame, new_best: DataFrame) -> DataFrame:
    """Per context: the rank-1 word of the saved and of the fresh ranking, and whether it changed.

    Both inputs hold one ``(w1, w2, w3)`` row per context, its rank-1 word.
    """
    saved = saved_best.select("w1", "w2", F.col("w3").alias("saved_top"))
    new = new_best.select("w1", "w2", F.col("w3").alias("new_top"))
    return saved.join(new, ["w1", "w2"], "full").select(
        "w1", "w2", "saved_top", "new_top",
        F.coalesce(F.col("saved_top") != F.col("new_top"), F.lit(True)).alias("changed"),
    )
