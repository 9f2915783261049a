"""From trigram records to ranked next-word completions.

``complete_records`` is the flagship chain: count trigrams, derive word and
pair counts and the total from them, gather each trigram's statistics,
score, and rank every context's candidates. Variants start from raw corpus
lines, from documents, or use the truncated score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators import counts, ranking, scores, stats
from trigrove.session import materialize
from trigrove.sources import corpus
from trigrove.sources.documents import document_records


@dataclass(frozen=True)
class CountTables:
    """The four count tables of a corpus."""

    trigrams: DataFrame
    unigrams: DataFrame
    bigrams: DataFrame
    total: DataFrame

    def stats(self) -> DataFrame:
        return stats.trigram_stats(self.trigrams, self.bigrams, self.unigrams, self.total)

    def of_contexts(self, contexts: DataFrame) -> CountTables:
        """The same tables for scoring only the trigrams of ``contexts`` (w1, w2)."""
        return replace(self, trigrams=self.trigrams.join(contexts.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi"))

    def stacked(self) -> DataFrame:
        return counts.stacked_counts(self.trigrams, self.unigrams, self.bigrams, self.total)


def count_tables(trigrams: DataFrame) -> CountTables:
    """Word, pair and total tables derived from one trigram count table."""
    return CountTables(
        trigrams=trigrams,
        unigrams=counts.unigram_counts(trigrams),
        bigrams=counts.bigram_counts(trigrams),
        total=counts.token_total(trigrams),
    )


def count_records(records: DataFrame) -> CountTables:
    """All count tables of a set of trigram records ``(w1, w2, w3, n, ...)``.

    The trigram table feeds the word, pair and total tables and both pair
    joins, so it is computed once and checkpointed: the input is scanned
    once instead of once per consumer.
    """
    return count_tables(materialize(counts.trigram_counts(records)))


def split_records(records: DataFrame, every: int = 10) -> tuple[CountTables, DataFrame]:
    """Count tables of the records to learn from, and the held-out ones as ``(w1, w2, w3, records)``.

    Held out are records whose line number is divisible by ``every``. One pass counts both.
    """
    held = F.col("line_no") % every == 0
    counted = materialize(records.groupBy("w1", "w2", "w3").agg(
        F.sum(F.when(~held, F.col("n"))).cast("bigint").alias("n"), F.count_if(held).cast("bigint").alias("records")), "split")
    return (count_tables(counted.where("n is not null").drop("records")),
            counted.where("records > 0").drop("n"))


def score_tables(tables: CountTables, method: str = scores.INTERPOLATED) -> DataFrame:
    """``(w1, w2, w3, score)`` for every trigram of ``tables``."""
    return scores.score(tables.stats(), method)


def complete_tables(tables: CountTables, method: str = scores.INTERPOLATED) -> DataFrame:
    """``(w1, w2, w3, score, rank)``, sorted by ``w1, w2, rank``."""
    return ranking.ranked_completions(score_tables(tables, method))


def complete_records(records: DataFrame, method: str = scores.INTERPOLATED) -> DataFrame:
    """Ranked completions of trigram records."""
    return complete_tables(count_records(records), method)


def complete_corpus(
    lines: DataFrame, on_malformed: str = corpus.STRICT, method: str = scores.INTERPOLATED
) -> DataFrame:
    """Ranked completions of raw corpus lines ``(shard, line_no, line)``."""
    return complete_records(corpus.scan_records(lines, on_malformed), method)


def complete_documents(documents: DataFrame, method: str = scores.INTERPOLATED) -> DataFrame:
    """Ranked completions learned from a documents table ``(doc_id, text)``."""
    return complete_records(document_records(documents), method)


# Reference SQL (DuckDB) for the counting, scoring and ranking chain over a
# CTE ``records (w1, w2, w3, n)``. The names t, u, b, tot, stats, scored and
# ranked follow the symbols T, U, B, c0 of the score.
COMPLETION_CHAIN_SQL = r"""
t AS (SELECT w1, w2, w3, sum(n)::BIGINT AS n FROM records GROUP BY w1, w2, w3),
u AS (SELECT word, sum(n)::BIGINT AS n FROM (
        SELECT w1 AS word, n FROM t UNION ALL SELECT w2, n FROM t UNION ALL SELECT w3, n FROM t)
      GROUP BY word),
b AS (SELECT a, b, sum(n)::BIGINT AS n FROM (
        SELECT w1 AS a, w2 AS b, n FROM t UNION ALL SELECT w2, w3, n FROM t)
      GROUP BY a, b),
tot AS (SELECT (3 * sum(n))::BIGINT AS c0 FROM t HAVING count(*) > 0),
stats AS (
  SELECT t.w1, t.w2, t.w3, t.n AS n3, bp.n AS c2, bs.n AS n2, u2.n AS c1, u3.n AS n1, tot.c0
  FROM t
  JOIN b bp ON bp.a = t.w1 AND bp.b = t.w2
  JOIN b bs ON bs.a = t.w2 AND bs.b = t.w3
  JOIN u u2 ON u2.word = t.w2
  JOIN u u3 ON u3.word = t.w3
  CROSS JOIN tot
),
weights AS (
  SELECT *, (log10(n2 + 1) + 1) / (log10(n2 + 1) + 2) AS k2,
            (log10(n3 + 1) + 1) / (log10(n3 + 1) + 2) AS k3
  FROM stats
),
scored AS (
  SELECT w1, w2, w3,
         k3 * (n3 / nullif(c2, 0)) + (1 - k3) * k2 * (n2 / nullif(c1, 0))
           + (1 - k3) * (1 - k2) * (n1 / nullif(c0, 0)) AS score
  FROM weights
),
truncated_weights AS (
  SELECT *, CASE WHEN w1 = w2 AND w2 = w3 THEN 0 ELSE n2 END AS n2t FROM stats
),
truncated_scored AS (
  SELECT w1, w2, w3,
         ((log10(n3 + 1) + 1) / (log10(n3 + 1) + 2)) * (n3 // nullif(c2, 0))
         + (1 - (log10(n3 + 1) + 1) / (log10(n3 + 1) + 2)) * ((log10(n2t + 1) + 1) / (log10(n2t + 1) + 2)) * (n2t // nullif(c1, 0))
         + (1 - (log10(n3 + 1) + 1) / (log10(n3 + 1) + 2)) * (1 - (log10(n2t + 1) + 1) / (log10(n2t + 1) + 2)) * (n1 // nullif(c0, 0)) AS score
  FROM truncated_weights
),
ranked AS (
  SELECT w1, w2, w3, score,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY round(score, 9) DESC NULLS LAST, w3) AS rank
  FROM scored
),
truncated_ranked AS (
  SELECT w1, w2, w3, score,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY round(score, 9) DESC NULLS LAST, w3) AS rank
  FROM truncated_scored
)"""

# Records of the documents: every three consecutive tokens, count 1.
DOCUMENT_RECORDS_SQL = r"""
doc_tokens AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS a FROM documents WHERE len(regexp_extract_all(text, '[^ \t\r\n]+')) >= 3),
doc_records AS (
  SELECT doc_id, (i + 1)::BIGINT AS pos, a[i + 1] AS w1, a[i + 2] AS w2, a[i + 3] AS w3, 1::BIGINT AS n
  FROM doc_tokens, range(0, len(a) - 2) AS r(i)
)"""
