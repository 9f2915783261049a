"""Reference SQL (DuckDB) stating what the catalog jobs return.

Each constant is one statement over the tables registered as views under
their names (``ngram_lines``, ``count_lines``, ``score_lines``,
``completion_requests``, ``documents``). The statements are written
independently of the Spark plans, straight from the definitions, and the
tests compare each job with its statement.
"""

import re

from trigrove.plans.completions import COMPLETION_CHAIN_SQL, DOCUMENT_RECORDS_SQL
from trigrove.sources.corpus import CHECKED_LINES_SQL

# Valid corpus records, then the counting, scoring and ranking chain.
_CORPUS = "WITH " + CHECKED_LINES_SQL + ",\nrecords AS (SELECT w1, w2, w3, n FROM valid_records)," + COMPLETION_CHAIN_SQL

# Requests: one per request_id, with context words and the partial word.
_REQUESTS = r"""
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM completion_requests)
  WHERE rn = 1
),
req_tokens AS (
  SELECT *, regexp_extract_all(coalesce(typed, ''), '[^ \t\r\n]+') AS toks,
         regexp_matches(coalesce(typed, ''), '[ \t\r\n]$') AS complete
  FROM req
),
req_first AS (
  SELECT *, CASE WHEN typed IS NULL THEN NULL WHEN complete THEN len(toks) - 1 ELSE len(toks) - 2 END AS first
  FROM req_tokens
),
parsed AS (
  SELECT request_id, session_id, typed_at, received_at, k, chosen, typed,
         CASE WHEN first >= 1 THEN toks[first] END AS cw1,
         CASE WHEN first >= 1 THEN toks[first + 1] END AS cw2,
         CASE WHEN first >= 1 THEN CASE WHEN complete THEN '' ELSE toks[-1] END END AS partial
  FROM req_first
)"""

_LOOKUP = r"""
lookup AS (
  SELECT request_id, suggestion, score, position::INTEGER AS position FROM (
    SELECT p.request_id, r.w3 AS suggestion, r.score, p.k,
           row_number() OVER (PARTITION BY p.request_id ORDER BY r.rank) AS position
    FROM parsed p JOIN ranked r ON r.w1 = p.cw1 AND r.w2 = p.cw2 AND starts_with(r.w3, p.partial)
    WHERE p.k > 0)
  WHERE position <= k
),
hits AS (
  SELECT p.request_id, p.k, p.cw1, p.cw2,
         EXISTS (SELECT 1 FROM lookup l WHERE l.request_id = p.request_id AND l.suggestion = p.chosen) AS hit
  FROM parsed p WHERE p.chosen IS NOT NULL
)"""

_SAVED_COUNTS = r"""
count_fields AS (
  SELECT path, string_split(line, chr(9)) AS f FROM count_lines
),
count_parsed AS (
  SELECT path, f[1] AS key,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '\+?[0-9]+') THEN TRY_CAST(ltrim(f[2], '+') AS BIGINT) END AS n
  FROM count_fields
),
saved AS (
  SELECT kind, gram, sum(n)::BIGINT AS n FROM (
    SELECT CASE WHEN key = 'sumOfALLWords' THEN 'total' ELSE 'unigram' END AS kind,
           CASE WHEN key = 'sumOfALLWords' THEN NULL ELSE key END AS gram, n
    FROM count_parsed WHERE contains(path, '/output1/') AND n IS NOT NULL
    UNION ALL
    SELECT 'trigram', key, n FROM count_parsed
    WHERE contains(path, '/output3/') AND n IS NOT NULL AND regexp_full_match(key, '[^ ]+ [^ ]+ [^ ]+'))
  GROUP BY kind, gram
)"""

_SAVED_SCORES = r"""
score_fields AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM score_lines
),
saved_scores AS (
  SELECT line_id, string_split(key, ' ')[1] AS w1, string_split(key, ' ')[2] AS w2,
         string_split(key, ' ')[3] AS w3, CAST(f[2] AS DOUBLE) AS score
  FROM (SELECT line_id, f, regexp_replace(f[1], ' $', '') AS key FROM score_fields WHERE len(f) = 2)
  WHERE regexp_full_match(key, '[^ ]+ [^ ]+ [^ ]+')
    AND regexp_full_match(f[2], '[0-9]+\.[0-9]+(E[+-]?[0-9]+)?')
    AND isfinite(CAST(f[2] AS DOUBLE))
),
saved_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(score, 9) DESC, w3, line_id) AS rank
  FROM saved_scores
)"""

# The corpus once later deliveries with at most one malformed line in a hundred have replaced their shards.
_REVISED = "WITH " + CHECKED_LINES_SQL + ",\n" + re.sub(
    r"\b(raw_lines|split_lines|parsed_lines|checked_lines|valid_records)\b", r"new_\1",
    CHECKED_LINES_SQL.replace("ngram_lines", "ngram_revisions")) + r""",
accepted AS (
  SELECT shard FROM new_checked_lines GROUP BY shard
  HAVING 100 * count(*) FILTER (WHERE reason IS NOT NULL) <= count(*)
),
records AS (
  SELECT w1, w2, w3, n FROM valid_records WHERE shard NOT IN (SELECT shard FROM accepted)
  UNION ALL SELECT w1, w2, w3, n FROM new_valid_records WHERE shard IN (SELECT shard FROM accepted)
),""" + COMPLETION_CHAIN_SQL

NGRAM_SCAN_SQL = "WITH " + CHECKED_LINES_SQL + "\nSELECT * FROM valid_records"
NGRAM_KEY_TRIM_SQL = "WITH " + CHECKED_LINES_SQL + "\nSELECT shard, line_no, key FROM parsed_lines"
TRIGRAM_SPLIT_SQL = (
    "WITH " + CHECKED_LINES_SQL + "\nSELECT shard, line_no, string_split(key, ' ')[1] AS w1, "
    "string_split(key, ' ')[2] AS w2, string_split(key, ' ')[3] AS w3 FROM parsed_lines "
    "WHERE regexp_full_match(key, '[^ ]+ [^ ]+ [^ ]+')"
)
MALFORMED_LINE_QUARANTINE_SQL = (
    "WITH " + CHECKED_LINES_SQL + "\nSELECT shard, line_no, line, reason FROM checked_lines WHERE reason IS NOT NULL"
)
UNIGRAM_EXPLODE_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT shard, line_no, 1 AS position, w1 AS word, n FROM valid_records
UNION ALL SELECT shard, line_no, 2, w2, n FROM valid_records
UNION ALL SELECT shard, line_no, 3, w3, n FROM valid_records"""
BIGRAM_EXPLODE_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT shard, line_no, 1 AS position, w1 AS a, w2 AS b, w1, w2, w3, n FROM valid_records
UNION ALL SELECT shard, line_no, 2, w2, w3, w1, w2, w3, n FROM valid_records"""
WORD_POSITION_PROFILE_SQL = "WITH " + CHECKED_LINES_SQL + """,
pos AS (
  SELECT w1 AS word, n AS as_w1, 0 AS as_w2, 0 AS as_w3 FROM valid_records
  UNION ALL SELECT w2, 0, n, 0 FROM valid_records
  UNION ALL SELECT w3, 0, 0, n FROM valid_records)
SELECT word, sum(as_w1)::BIGINT AS as_w1, sum(as_w2)::BIGINT AS as_w2, sum(as_w3)::BIGINT AS as_w3,
       (sum(as_w1) + sum(as_w2) + sum(as_w3))::BIGINT AS n
FROM pos GROUP BY word"""

TRIGRAM_COUNTS_SQL = _CORPUS + "\nSELECT * FROM t"
UNIGRAM_COUNTS_SQL = _CORPUS + "\nSELECT word, n FROM u"
BIGRAM_COUNTS_SQL = _CORPUS + "\nSELECT a, b, n FROM b"
TOKEN_TOTAL_SQL = _CORPUS + "\nSELECT c0 FROM tot"
BIGRAM_TRIGRAM_INDEX_SQL = _CORPUS + """
SELECT p.a, p.b, p.w1, p.w2, p.w3, b.n
FROM (SELECT w1 AS a, w2 AS b, w1, w2, w3 FROM t UNION SELECT w2, w3, w1, w2, w3 FROM t) p
JOIN b ON b.a = p.a AND b.b = p.b"""
TRIGRAM_BIGRAM_JOIN_SQL = _CORPUS + "\nSELECT w1, w2, w3, n3, c2, n2 FROM stats"
TRIGRAM_STATS_SQL = _CORPUS + "\nSELECT * FROM stats"
INTERPOLATION_WEIGHTS_SQL = _CORPUS + "\nSELECT w1, w2, w3, k2, k3 FROM weights"
INTERPOLATED_SCORE_SQL = _CORPUS + "\nSELECT * FROM scored"
TRUNCATED_SCORE_SQL = _CORPUS + "\nSELECT * FROM truncated_scored"
CORPUS_COMPLETIONS_SQL = _CORPUS + "\nSELECT * FROM ranked"
CORPUS_COMPLETIONS_TRUNCATED_SQL = _CORPUS + "\nSELECT * FROM truncated_ranked"
CONTEXT_PROJECTION_SQL = _CORPUS + "\nSELECT w1 || ' ' || w2 AS context, w3 AS next_word, score FROM scored"
TOP_K_COMPLETIONS_SQL = _CORPUS + "\nSELECT * FROM ranked WHERE rank <= 3"
CONTEXT_CANDIDATE_PROFILE_SQL = _CORPUS + """
SELECT w1, w2, count(*) AS candidates, arg_min(w3, rank) AS top_word, arg_min(score, rank) AS top_score,
       sum(score) AS score_sum, count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM ranked GROUP BY w1, w2"""
_SERVING_ROWS = """
SELECT w1, w2, list(w3 ORDER BY rank) FILTER (WHERE rank <= 10) AS words,
       list(score ORDER BY rank) FILTER (WHERE rank <= 10) AS scores, count(*) AS candidates
FROM ranked GROUP BY w1, w2"""
COMPLETIONS_SERVING_EXPORT_SQL = _CORPUS + _SERVING_ROWS
REVISED_SERVING_EXPORT_SQL = _REVISED + _SERVING_ROWS
PHRASE_CONTINUATIONS_TOP3_SQL = _CORPUS + """,
ok AS (SELECT * FROM scored WHERE score IS NOT NULL),
paths AS (
  SELECT s1.w1, s1.w2, s1.w3 || ' ' || s2.w3 || ' ' || s3.w3 AS continuation, s1.score * s2.score * s3.score AS value
  FROM ok s1 JOIN ok s2 ON s2.w1 = s1.w2 AND s2.w2 = s1.w3 JOIN ok s3 ON s3.w1 = s2.w2 AND s3.w2 = s2.w3)
SELECT * FROM (
  SELECT w1, w2, continuation, value,
         (row_number() OVER (PARTITION BY w1, w2 ORDER BY value DESC, continuation))::INTEGER AS position
  FROM paths) WHERE position <= 3"""
COUNT_OF_COUNTS_SQL = _CORPUS + "\nSELECT n AS r, count(*) AS trigrams FROM t GROUP BY n"
CONTEXT_FANOUT_DISTRIBUTION_SQL = _CORPUS + """
SELECT candidates, count(*) AS contexts FROM (SELECT w1, w2, count(*) AS candidates FROM t GROUP BY w1, w2)
GROUP BY candidates"""
TOP_WORDS_SQL = _CORPUS + """
SELECT word, n, rank FROM (SELECT word, n, rank() OVER (ORDER BY n DESC) AS rank FROM u) WHERE rank <= 100"""
CORPUS_SUMMARY_SQL = _CORPUS + """
SELECT (SELECT count(*) FROM checked_lines) AS distinct_lines,
       (SELECT count(*) FROM checked_lines WHERE reason IS NULL) AS valid_lines,
       (SELECT count(*) FROM checked_lines WHERE reason IS NOT NULL) AS malformed_lines,
       (SELECT count(*) FROM t) AS trigrams, (SELECT count(*) FROM u) AS words,
       (SELECT count(*) FROM b) AS pairs, (SELECT count(*) FROM (SELECT DISTINCT w1, w2 FROM t)) AS contexts,
       coalesce((SELECT c0 FROM tot), 0)::BIGINT AS c0"""
SHARD_QUALITY_REPORT_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT d.shard, d.delivered_rows, c.lines, c.valid, c.lines - c.valid AS malformed, c.count_sum, d.landed_at
FROM (SELECT shard, count(*) AS delivered_rows, min(landed_at) AS landed_at FROM ngram_lines GROUP BY shard) d
JOIN (SELECT shard, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
             coalesce(sum(cnt) FILTER (WHERE reason IS NULL), 0)::BIGINT AS count_sum
      FROM checked_lines GROUP BY shard) c ON c.shard = d.shard"""
REPEATED_LINE_REPORT_SQL = """
SELECT shard, line_no, count(*) AS copies, count(DISTINCT (line, landed_at)) > 1 AS differing
FROM ngram_lines GROUP BY shard, line_no HAVING count(*) > 1"""

DOCUMENT_TRIGRAM_RECORDS_SQL = "WITH " + DOCUMENT_RECORDS_SQL + "\nSELECT * FROM doc_records"
DOCUMENT_COMPLETIONS_SQL = (
    "WITH " + DOCUMENT_RECORDS_SQL + ",\nrecords AS (SELECT w1, w2, w3, n FROM doc_records)," + COMPLETION_CHAIN_SQL
    + "\nSELECT * FROM ranked"
)

COUNT_TABLE_SCAN_SQL = "WITH " + _SAVED_COUNTS + "\nSELECT * FROM saved"
SCORE_TABLE_SCAN_SQL = "WITH " + _SAVED_SCORES + "\nSELECT * FROM saved_scores"
RANK_SAVED_SCORES_SQL = "WITH " + _SAVED_SCORES + "\nSELECT line_id, w1, w2, w3, score, rank FROM saved_ranked"
SAVED_COUNTS_AUDIT_SQL = "WITH " + _SAVED_COUNTS + """,
recount AS (
  SELECT word, sum(n)::BIGINT AS recount_n FROM (
    SELECT unnest(string_split(gram, ' ')) AS word, n FROM saved WHERE kind = 'trigram')
  GROUP BY word),
words AS (SELECT gram AS word, n AS saved_n FROM saved WHERE kind = 'unigram')
SELECT 'word' AS kind, coalesce(w.word, r.word) AS word, w.saved_n, r.recount_n
FROM words w FULL JOIN recount r ON r.word = w.word
WHERE w.saved_n IS DISTINCT FROM r.recount_n
UNION ALL
SELECT 'total', NULL, s.saved_n, r.recount_n
FROM (SELECT max(n) AS saved_n FROM saved WHERE kind = 'total') s,
     (SELECT (3 * sum(n))::BIGINT AS recount_n FROM saved WHERE kind = 'trigram') r
WHERE s.saved_n IS NULL OR s.saved_n IS DISTINCT FROM r.recount_n"""
SAVED_VS_CORPUS_TRIGRAM_DIFF_SQL = _CORPUS + "," + _SAVED_COUNTS + """,
st AS (SELECT string_split(gram, ' ')[1] AS w1, string_split(gram, ' ')[2] AS w2,
              string_split(gram, ' ')[3] AS w3, n AS saved_n FROM saved WHERE kind = 'trigram')
SELECT coalesce(st.w1, t.w1) AS w1, coalesce(st.w2, t.w2) AS w2, coalesce(st.w3, t.w3) AS w3,
       st.saved_n, t.n AS corpus_n, (coalesce(t.n, 0) - coalesce(st.saved_n, 0))::BIGINT AS delta
FROM st FULL JOIN t ON t.w1 = st.w1 AND t.w2 = st.w2 AND t.w3 = st.w3
WHERE st.saved_n IS DISTINCT FROM t.n"""
SCORE_COUNT_LINES_SQL = "WITH " + _SAVED_COUNTS + """,
records AS (SELECT string_split(gram, ' ')[1] AS w1, string_split(gram, ' ')[2] AS w2,
                   string_split(gram, ' ')[3] AS w3, n FROM saved WHERE kind = 'trigram'),""" + COMPLETION_CHAIN_SQL.replace(
    "u AS (SELECT word, sum(n)::BIGINT AS n FROM (\n        SELECT w1 AS word, n FROM t UNION ALL SELECT w2, n FROM t UNION ALL SELECT w3, n FROM t)\n      GROUP BY word),",
    "u AS (SELECT gram AS word, n FROM saved WHERE kind = 'unigram'),",
).replace(
    "tot AS (SELECT (3 * sum(n))::BIGINT AS c0 FROM t HAVING count(*) > 0),",
    "tot AS (SELECT n AS c0 FROM saved WHERE kind = 'total'),",
) + "\nSELECT * FROM ranked"
SCORE_DRIFT_REPORT_SQL = _CORPUS + "," + _SAVED_SCORES + """,
s AS (SELECT w1, w2, w3, max(score) AS saved_score FROM saved_scores GROUP BY w1, w2, w3)
SELECT coalesce(s.w1, n.w1) AS w1, coalesce(s.w2, n.w2) AS w2, coalesce(s.w3, n.w3) AS w3,
       s.saved_score, n.score AS new_score,
       CASE WHEN s.w1 IS NOT NULL AND n.w1 IS NOT NULL THEN 'both' WHEN s.w1 IS NOT NULL THEN 'saved_only'
            ELSE 'new_only' END AS status
FROM s FULL JOIN scored n ON n.w1 = s.w1 AND n.w2 = s.w2 AND n.w3 = s.w3"""
TOP1_CHANGE_REPORT_SQL = _CORPUS + "," + _SAVED_SCORES + """,
s AS (SELECT w1, w2, w3 AS saved_top FROM saved_ranked WHERE rank = 1),
n AS (SELECT w1, w2, w3 AS new_top FROM ranked WHERE rank = 1)
SELECT coalesce(s.w1, n.w1) AS w1, coalesce(s.w2, n.w2) AS w2, s.saved_top, n.new_top,
       coalesce(s.saved_top <> n.new_top, true) AS changed
FROM s FULL JOIN n ON n.w1 = s.w1 AND n.w2 = s.w2"""

PARSED_REQUESTS_SQL = "WITH " + _REQUESTS + """
SELECT request_id, session_id, typed_at, received_at, k, chosen,
       CASE WHEN cw1 IS NOT NULL THEN cw1 || ' ' || cw2 END AS context, partial
FROM parsed"""
REQUEST_LATENCY_PROFILE_SQL = "WITH " + _REQUESTS + """
SELECT date_trunc('hour', typed_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(typed_at)) / 1e6 > 60) AS late,
       max((epoch_us(received_at) - epoch_us(typed_at)) / 1e6) AS max_delay_s
FROM req GROUP BY 1"""
REQUEST_CONTEXT_POPULARITY_SQL = "WITH " + _REQUESTS + """
SELECT cw1 || ' ' || cw2 AS context, count(*) AS requests, count(DISTINCT session_id) AS sessions,
       min(typed_at) AS first_typed_at, max(typed_at) AS last_typed_at
FROM parsed WHERE cw1 IS NOT NULL GROUP BY 1"""
COMPLETION_LOOKUP_SQL = _CORPUS + "," + _REQUESTS + "," + _LOOKUP + "\nSELECT * FROM lookup"
UNANSWERED_REQUESTS_SQL = _CORPUS + "," + _REQUESTS + "," + _LOOKUP + """
SELECT p.request_id,
       CASE WHEN p.typed IS NULL THEN 'no_text' WHEN p.cw1 IS NULL THEN 'short_context'
            WHEN p.k = 0 THEN 'zero_k'
            WHEN NOT EXISTS (SELECT 1 FROM ranked r WHERE r.w1 = p.cw1 AND r.w2 = p.cw2) THEN 'unseen_context'
            ELSE 'no_prefix_match' END AS reason,
       CASE WHEN p.cw1 IS NOT NULL THEN p.cw1 || ' ' || p.cw2 END AS context
FROM parsed p WHERE p.request_id NOT IN (SELECT request_id FROM lookup)"""
COMPLETION_HIT_RATE_SQL = _CORPUS + "," + _REQUESTS + "," + _LOOKUP + """
SELECT k, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM hits GROUP BY k"""
HIT_RATE_BY_CONTEXT_SQL = _CORPUS + "," + _REQUESTS + "," + _LOOKUP + """
SELECT cw1 || ' ' || cw2 AS context, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM hits WHERE cw1 IS NOT NULL GROUP BY 1"""

_STACKED_COUNTS = """
SELECT 'trigram' AS kind, w1 || ' ' || w2 || ' ' || w3 AS gram, n FROM t
UNION ALL SELECT 'unigram', word, n FROM u
UNION ALL SELECT 'bigram', a || ' ' || b, n FROM b
UNION ALL SELECT 'total', NULL, c0 FROM tot"""
BUILD_COUNTS_SQL = _CORPUS + _STACKED_COUNTS
REVISED_CORPUS_BUILD_SQL = _REVISED + _STACKED_COUNTS
MERGE_CORPUS_INTO_SAVED_COUNTS_SQL = _CORPUS + "," + _SAVED_COUNTS + """
SELECT kind, gram, sum(n)::BIGINT AS n FROM (
  SELECT * FROM saved
  UNION ALL SELECT 'trigram', w1 || ' ' || w2 || ' ' || w3, n FROM t
  UNION ALL SELECT 'unigram', word, n FROM u
  UNION ALL SELECT 'total', NULL, c0 FROM tot)
GROUP BY kind, gram"""
SHARD_UPSERT_COUNTS_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT shard, w1, w2, w3, sum(n)::BIGINT AS n FROM valid_records GROUP BY shard, w1, w2, w3"""
COUNT_TABLE_SINK_SQL = _CORPUS + """
SELECT row_number() OVER (ORDER BY key) AS line_no, key || chr(9) || n::VARCHAR AS line
FROM (SELECT w1 || ' ' || w2 || ' ' || w3 AS key, n FROM t)"""
PAIR_INDEX_SINK_SQL = _CORPUS + """
SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM (
  SELECT p.a || ' ' || p.b || chr(9) || p.w1 || ' ' || p.w2 || ' ' || p.w3 || chr(9) || b.n::VARCHAR AS line
  FROM (SELECT w1 AS a, w2 AS b, w1, w2, w3 FROM t UNION SELECT w2, w3, w1, w2, w3 FROM t) p
  JOIN b ON b.a = p.a AND b.b = p.b)"""
COMPLETIONS_BY_DECADE_SQL = "WITH " + CHECKED_LINES_SQL + r""",
dated AS (
  SELECT string_split(key, ' ') AS w, cnt AS n, f[2]::INTEGER // 10 * 10 AS decade
  FROM checked_lines WHERE reason IS NULL AND regexp_full_match(f[2], '[0-9]{4}')),
summed AS (SELECT w[1] AS w1, w[2] AS w2, decade, w[3] AS w3, sum(n)::BIGINT AS n FROM dated GROUP BY ALL)
SELECT w1, w2, decade, first(w3 ORDER BY n DESC, w3) AS top_word, max(n) AS top_count, sum(n)::BIGINT AS total_count
FROM summed GROUP BY w1, w2, decade"""
SCORER_COMPARISON_SQL = "WITH " + CHECKED_LINES_SQL + """,
records AS (SELECT w1, w2, w3, n FROM valid_records WHERE line_no % 10 <> 0),
held AS (SELECT w1, w2, w3 FROM valid_records WHERE line_no % 10 = 0),""" + COMPLETION_CHAIN_SQL + """,
all_ranked AS (
  SELECT 'interpolated' AS scorer, w1, w2, w3, rank FROM ranked
  UNION ALL SELECT 'truncated', w1, w2, w3, rank FROM truncated_ranked
  UNION ALL SELECT 'trigram_ratio', w1, w2, w3,
    row_number() OVER (PARTITION BY w1, w2 ORDER BY round(n3 / nullif(c2, 0), 9) DESC NULLS LAST, w3) FROM stats),
met AS (
  SELECT s.scorer, r.rank FROM held h CROSS JOIN (SELECT unnest(['interpolated', 'truncated', 'trigram_ratio']) AS scorer) s
  LEFT JOIN all_ranked r ON r.scorer = s.scorer AND r.w1 = h.w1 AND r.w2 = h.w2 AND r.w3 = h.w3)
SELECT scorer, count(*) AS records, count(*) FILTER (WHERE rank = 1) / count(*) AS top1,
       count(*) FILTER (WHERE rank <= 3) / count(*) AS top3, sum(coalesce(1 / rank, 0)) / count(*) AS mrr
FROM met GROUP BY scorer"""
CONTEXT_COVERAGE_BY_PREFIX_SQL = _CORPUS + "," + _REQUESTS + """,
seen AS (
  SELECT length(partial) AS prefix_length,
         EXISTS (SELECT 1 FROM t WHERE t.w1 = p.cw1 AND t.w2 = p.cw2) AS known,
         EXISTS (SELECT 1 FROM t WHERE t.w1 = p.cw1 AND t.w2 = p.cw2 AND starts_with(t.w3, p.partial)) AS matched
  FROM parsed p WHERE cw1 IS NOT NULL)
SELECT prefix_length::INTEGER AS prefix_length, count(*) AS requests, count(*) FILTER (WHERE known) AS known,
       count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE matched) / count(*) AS coverage
FROM seen GROUP BY prefix_length"""
COMPLETIONS_WITH_BACKOFF_SQL = _CORPUS + "," + _REQUESTS + """,
open_requests AS (
  SELECT request_id, k, CASE WHEN complete OR len(toks) = 0 THEN '' ELSE toks[-1] END AS partial,
         CASE WHEN complete OR len(toks) = 0 THEN toks ELSE toks[:-2] END AS context
  FROM req_tokens WHERE typed IS NOT NULL AND k > 0),
after_word AS (
  SELECT o.request_id, b.b AS word, row_number() OVER (PARTITION BY o.request_id ORDER BY b.n DESC, b.b) AS place
  FROM open_requests o JOIN b ON b.a = o.context[-1] AND starts_with(b.b, o.partial)),
partials AS (SELECT DISTINCT partial FROM open_requests),
common AS (
  SELECT * FROM (SELECT p.partial, u.word, row_number() OVER (PARTITION BY p.partial ORDER BY u.n DESC, u.word) AS place
                 FROM partials p JOIN u ON starts_with(u.word, p.partial)) WHERE place <= 20),
every AS (
  SELECT o.request_id, r.w3 AS word, 3 AS level, r.rank AS place
  FROM open_requests o JOIN ranked r ON r.w1 = o.context[-2] AND r.w2 = o.context[-1] AND starts_with(r.w3, o.partial)
  UNION ALL SELECT request_id, word, 2, place FROM after_word
  UNION ALL SELECT o.request_id, c.word, 1, c.place FROM open_requests o JOIN common c ON c.partial = o.partial),
once AS (SELECT request_id, word, max(level) AS level, arg_max(place, level) AS place FROM every GROUP BY request_id, word),
placed AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY level DESC, place) AS position FROM once)
SELECT p.request_id, position::INTEGER AS position, word AS suggestion, level
FROM placed p JOIN open_requests o ON o.request_id = p.request_id WHERE position <= o.k"""
USAGE_TRAINED_COMPLETIONS_SQL = "WITH " + CHECKED_LINES_SQL + "," + _REQUESTS + r""",
typed AS (
  SELECT cw1 AS w1, cw2 AS w2, chosen AS w3 FROM parsed
  WHERE cw1 IS NOT NULL AND chosen <> '' AND NOT regexp_matches(chosen, '[ \t\r\n]')),
records AS (SELECT w1, w2, w3, n FROM valid_records UNION ALL SELECT w1, w2, w3, 1 FROM typed),""" + COMPLETION_CHAIN_SQL + """
SELECT r.w1, r.w2, r.w3, coalesce(c.n, 0)::BIGINT AS corpus_n, coalesce(u.n, 0)::BIGINT AS typed_n, r.score, r.rank
FROM ranked r
LEFT JOIN (SELECT w1, w2, w3, sum(n) AS n FROM valid_records GROUP BY ALL) c ON c.w1 = r.w1 AND c.w2 = r.w2 AND c.w3 = r.w3
LEFT JOIN (SELECT w1, w2, w3, count(*) AS n FROM typed GROUP BY ALL) u ON u.w1 = r.w1 AND u.w2 = r.w2 AND u.w3 = r.w3"""
KEYSTROKE_SAVINGS_SQL = _CORPUS + "," + _REQUESTS + """,
chosen AS (
  SELECT request_id, k, cw1, cw2, chosen, length(chosen) AS letters FROM parsed WHERE cw1 IS NOT NULL AND chosen <> ''),
places AS (
  SELECT c.request_id, p, k, (
    SELECT count(*) FROM ranked b WHERE b.w1 = r.w1 AND b.w2 = r.w2 AND b.rank <= r.rank AND b.w3[:p] = c.chosen[:p]) AS place
  FROM chosen c JOIN ranked r ON r.w1 = c.cw1 AND r.w2 = c.cw2 AND r.w3 = c.chosen, range(0, c.letters + 1) AS t(p))
SELECT c.request_id, letters::INTEGER AS letters, min(p)::INTEGER AS typed_letters, coalesce(letters - min(p), 0)::INTEGER AS saved
FROM chosen c LEFT JOIN places s ON s.request_id = c.request_id AND s.place <= s.k GROUP BY c.request_id, letters"""
