"""Completion requests -> one clean row per request.

Tokens of the typed text are maximal runs of characters other than space,
tab, CR and LF. When the text ends in one of those, the last word is
complete: the partial word is empty and the context is the last two tokens.
Otherwise the last token is a partly typed word and the context is the two
tokens before it. No case or Unicode folding is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.functions.text import ENDS_WITH_SEPARATOR, TOKEN


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: client retries resend identical rows."""
    return requests.dropDuplicates(["request_id"])


def _context_parts(typed: Column) -> tuple[Column, Column, Column, Column]:
    tokens = F.regexp_extract_all(typed, F.lit(TOKEN), 0)
    complete = typed.rlike(ENDS_WITH_SEPARATOR)
    # Index (1-based) of the first context token.
    first = F.when(complete, F.size(tokens) - 1).otherwise(F.size(tokens) - 2)
    has_context = typed.isNotNull() & (first >= 1)
    w1 = F.when(has_context, F.element_at(tokens, first))
    w2 = F.when(has_context, F.element_at(tokens, first + 1))
    partial = F.when(has_context, F.when(complete, F.lit("")).otherwise(F.element_at(tokens, -1)))
    return w1, w2, partial, has_context


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds ``cw1``, ``cw2`` (the context words), ``context`` and ``partial``.

    All three are null when the text is null or has too few tokens.
    """
    w1, w2, partial, _ = _context_parts(F.col("typed"))
    return requests.select(
        "*",
        w1.alias("cw1"),
        w2.alias("cw2"),
        F.concat_ws(" ", w1, w2).alias("_ctx"),
        partial.alias("partial"),
    ).withColumn("context", F.when(F.col("cw1").isNotNull(), F.col("_ctx"))).drop("_ctx")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, session_id, typed_at, received_at, k, chosen, context, partial)``."""
    return parse_requests(distinct_requests(requests)).select(
        "request_id", "session_id", "typed_at", "received_at", "k", "chosen", "context", "partial"
    )


def parse_open_requests(requests: DataFrame) -> DataFrame:
    """Adds ``cw1``, ``cw2`` and ``partial`` for text of any length.

    The context is the last two complete words, or as many as there are; a
    missing one is empty. Text without a word has an empty partial word. All
    three are null when the text is null.
    """
    typed = F.col("typed")
    tokens = F.regexp_extract_all(typed, F.lit(TOKEN), 0)
    complete = typed.rlike(ENDS_WITH_SEPARATOR) | (F.size(tokens) == 0)
    words = F.when(complete, tokens).otherwise(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))))
    padded = F.concat(F.array(F.lit(""), F.lit("")), words)
    return requests.select(
        "*",
        F.element_at(padded, -2).alias("cw1"),
        F.element_at(padded, -1).alias("cw2"),
        F.when(complete, F.lit("")).otherwise(F.try_element_at(tokens, F.lit(-1))).alias("partial"),
    )
