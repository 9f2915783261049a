"""A normalised trigram model with back-off weights, and its text in the ARPA layout.

After a history of one or two words, each word seen there has the probability
``n / (N + D)``, with N the counts and D the number of the words seen. The rest,
``D / (N + D)``, is shared among the unseen words in proportion to their
probability after the shorter history; the factor is the history's back-off
weight. So after every history with a weight the probabilities of all words sum to
1. A history that all words follow has none, and keeps the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions.text import join_words
from trigrove.session import materialize


def _probabilities(grams: DataFrame, history: Sequence[str]) -> DataFrame:
    """``grams`` with ``p``; sums per history are taken apart from the rows, so no history lies in one task."""
    sums = grams.groupBy(*history).agg(F.sum("n").alias("total"), F.count("*").alias("seen"))
    return grams.join(sums, list(history)).withColumn("p", F.col("n") / (F.col("total") + F.col("seen"))).drop("n")


def _backoff(grams: DataFrame, shorter: DataFrame, history: Sequence[str], last: Sequence[str], words: DataFrame) -> DataFrame:
    """``(*history, left, lower, mass)`` of every history that words follow.

    ``left`` is what remains for the unseen words, null if there is none, and ``lower``
    what the seen ones have after the shorter history, which ``shorter`` gives. All words
    together have the probability ``mass``.
    """
    lower = grams.join(shorter.withColumnRenamed("p", "lower"), list(last))
    sums = lower.groupBy(*history).agg(F.sum("lower").alias("lower"), F.max("total").alias("total"), F.max("seen").alias("seen"))
    left, unseen = F.col("seen") / (F.col("total") + F.col("seen")), F.col("seen") < F.col("words")
    # ``words`` is one row, the number of all words.
    return sums.join(F.broadcast(words)).select(
        *history, F.when(unseen, left).alias("left"), "lower", F.when(unseen, 1.0).otherwise(1 - left).alias("mass"))


def backoff_model(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """``(gram_order, gram, p, backoff)`` for every counted word, pair and trigram; ``backoff`` is null for trigrams.

    It is null, too, after a history that all words follow.
    """
    known = unigrams.where("n > 0")
    total = known.agg(F.sum("n").alias("total"), F.count("*").alias("words"))
    one = materialize(known.join(F.broadcast(total)).select(F.col("word").alias("w3"), (F.col("n") / F.col("total")).alias("p")), "words")
    pairs = bigrams.where("n > 0").select(F.col("a").alias("w2"), F.col("b").alias("w3"), "n")
    two = materialize(_probabilities(pairs, ["w2"]), "pairs")
    three = materialize(_probabilities(trigrams.where("n > 0"), ["w1", "w2"]), "trigrams")
    words = total.select("words")

    after_word = materialize(_backoff(two, one, ["w2"], ["w3"], words).withColumnRenamed("w2", "w3"), "after-words")
    after_pair = _backoff(three, two.select("w2", "w3", "p"), ["w1", "w2"], ["w2", "w3"], words).select(
        F.col("w1").alias("w2"), F.col("w2").alias("w3"), "left", "lower")

    def with_backoff(grams: DataFrame, keys: list[str], mass: F.Column) -> DataFrame:
        # After a history that no word follows, all is left for the shorter one.
        weight = F.when(F.col("lower").isNull(), 1 / mass).otherwise(F.col("left") / (mass - F.col("lower")))
        return grams.select(*keys, "p", weight.alias("backoff"))

    words_known = with_backoff(one.join(after_word, ["w3"], "left"), ["w3"], F.lit(1.0))
    pairs_known = with_backoff(two.select("w2", "w3", "p").join(after_pair, ["w2", "w3"], "left")
                               .join(after_word.select("w3", "mass"), ["w3"], "left"), ["w2", "w3"], F.coalesce("mass", F.lit(1.0)))
    return (words_known.select(F.lit(1).alias("gram_order"), F.col("w3").alias("gram"), "p", "backoff")
            .unionByName(pairs_known.select(
                F.lit(2).alias("gram_order"), join_words("w2", "w3").alias("gram"), "p", "backoff"))
            .unionByName(three.select(F.lit(3).alias("gram_order"), join_words("w1", "w2", "w3").alias("gram"), "p",
                                      F.lit(None).cast("double").alias("backoff"))))


def write_arpa(model: DataFrame, path: str) -> None:
    """Writes a model as ARPA text to a new folder; its files in the order of their names are one ARPA file.

    The text has the number of grams of each order, then log10 p, gram and log10 back-off
    weight of each, sorted by gram; a missing weight is left out.
    """
    def number(column: str) -> F.Column:
        return F.format_string("%.7f", F.log10(column))

    weight = F.when(F.col("backoff").isNull(), "").otherwise(F.concat(F.lit("\t"), number("backoff")))
    grams = model.select("gram_order", F.lit(1).alias("part"), "gram", F.concat(number("p"), F.lit("\t"), "gram", weight).alias("line"))
    orders = model.sparkSession.range(1, 4).select(F.col("id").cast("int").alias("gram_order"))
    sizes = orders.join(model.groupBy("gram_order").agg(F.count("*").alias("n")), "gram_order", "left")
    counts = sizes.select(F.lit(0).alias("gram_order"), F.lit(1).alias("part"), F.col("gram_order").cast("string").alias("gram"),
                          F.format_string("ngram %d=%d", "gram_order", F.coalesce("n", F.lit(0))).alias("line"))
    heads = orders.select("gram_order", F.lit(0).alias("part"), F.lit("").alias("gram"),
                          F.format_string("\n\\%d-grams:", "gram_order").alias("line"))
    edges = model.sparkSession.createDataFrame([(0, 0, "", "\\data\\"), (4, 0, "", "\n\\end\\")], "gram_order int, part int, gram string, line string")
    text = edges.unionByName(counts).unionByName(heads).unionByName(grams)
    text.orderBy("gram_order", "part", "gram").select("line").write.mode("errorifexists").text(path)
