"""Keeping a completion service current: what changed between two versions of its table.

The service loads one row per context, with its best words in order
(:func:`trigrove.operators.ranking.best_words`). A revised corpus moves nearly
every score a little, as all scores divide by the corpus total, but leaves most
lists of words as they are. So a change set compares the words alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = ["w1", "w2"]


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(w1, w2, action, words, scores) for every context whose list of words differs.

    The action is 'insert', 'update' or 'delete'; words and scores are the new
    ones, null for 'delete'.
    """
    old = before.select(*CONTEXT, F.col("words").alias("old_words"))
    both = old.join(after.select(*CONTEXT, "words", "scores"), CONTEXT, "full")
    action = (F.when(F.col("old_words").isNull(), "insert").when(F.col("words").isNull(), "delete")
              .when(F.col("old_words") != F.col("words"), "update"))
    return both.select(*CONTEXT, action.alias("action"), "words", "scores").where("action is not null")


def apply_changes(table: DataFrame, change_set: DataFrame) -> DataFrame:
    """The table (w1, w2, words, scores) after a change set; unchanged contexts keep their old scores."""
    new = change_set.where("action <> 'delete'").select(*CONTEXT, "words", "scores")
    return table.select(*CONTEXT, "words", "scores").join(change_set, CONTEXT, "left_anti").unionByName(new)
