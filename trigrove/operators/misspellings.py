"""Candidate words that look like misspellings of a more common candidate.

Two words are one error apart when one character is inserted, left out or
replaced, or two different neighbours are swapped. Such words have a common form
once each gives up at most one character, so they are found by joining on these
forms, never by comparing every two words. Only a correction that is counted more
often and in at least as many contexts can pass, which leaves few pairs whose
contexts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize


def _forms(word: str) -> Column:
    """A word, and the word without each of its characters."""
    w, places = F.col(word), F.sequence(F.lit(1), F.length(word))
    shorter = F.transform(places, lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
    return F.array_distinct(F.concat(F.array(w), shorter))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether two different words are one inserted, missing, replaced or swapped character apart."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b

    errors = F.levenshtein(a, b, 2)
    # Only words of at least two characters can be two replacements apart.
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return (errors == 1) | ((errors == 2) & (F.length(a) == F.length(b)) & F.exists(places, swapped))


def likely_misspellings(trigrams: DataFrame) -> DataFrame:
    """``(word, correction, contexts, word_n, correction_n)`` for every word with a correction.

    A correction is one error away and, in every context that has the word as
    a candidate, a candidate with a greater count. The one with the greatest sum of
    these counts is reported, the smaller one on a tie. Zero counts don't matter.
    """
    counted = trigrams.where("n > 0")
    words = materialize(counted.groupBy(F.col("w3").alias("word")).agg(
        F.count("*").alias("contexts"), F.sum("n").cast("bigint").alias("total")), "candidate-words")
    # Hashes stand for the forms in the join; the words themselves are compared after it.
    formed = words.select("*", F.explode(_forms("word")).alias("form")).withColumn("form", F.xxhash64("form"))
    better = formed.select("form", *(F.col(c).alias(f"c_{c}") for c in words.columns))
    pairs = (formed.join(better, "form")
             .where((F.col("c_contexts") >= F.col("contexts")) & (F.col("c_total") > F.col("total")))
             .select("word", "contexts", F.col("c_word").alias("correction")).distinct()
             .where(one_error_apart(F.col("word"), F.col("correction"))))
    own = counted.select("w1", "w2", F.col("w3").alias("word"), F.col("n").alias("word_n"))
    other = counted.select("w1", "w2", F.col("w3").alias("correction"), F.col("n").alias("correction_n"))
    together = own.join(pairs, "word").join(other, ["w1", "w2", "correction"]).where("correction_n > word_n")
    always = (together.groupBy("word", "contexts", "correction")
              .agg(F.count("*").alias("met"), F.sum("word_n").alias("word_n"), F.sum("correction_n").alias("correction_n"))
              .where("met = contexts"))
    best = always.groupBy("word", "contexts", "word_n").agg(
        F.min_by("correction", F.struct(-F.col("correction_n"), "correction")).alias("correction"),
        F.max("correction_n").alias("correction_n"))
    return best.select("word", "correction", "contexts", "word_n", "correction_n")
