"""Corpus lines -> validated trigram records.

A corpus line is ``w1 w2 w3<TAB>year<TAB>count[<TAB>...]`` as delivered in text
shards. Lines are identified by ``(shard, line_no)``; a retried delivery repeats
rows exactly, so each identifier counts once.

Validation, in order (the first failing rule is the reason):

* ``too_few_fields`` -- fewer than three tab-separated fields (blank lines too);
* ``bad_key``        -- after removing one trailing space, the key is not exactly
  three non-empty words separated by single spaces;
* ``bad_count``      -- field 2 is not an optional '+' and ASCII digits, or is
  above 2^63-1.

Field 1 (the year) plays no part in this. Strict mode (the default) fails the job on
the first malformed line, naming it; drop mode skips malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.functions.text import (
    THREE_WORDS,
    drop_last_char,
    parse_count,
    trim_one_space,
)
from trigrove.session import materialize

STRICT = "fail"
DROP = "drop"

RECORD_COLUMNS = ["shard", "line_no", "w1", "w2", "w3", "n"]

STRETCH_BITS = 12        # copies are looked for in stretches of 4096 line numbers
STRETCH_NAMES = 1 << 18  # hashed names of stretches, so that their table can be broadcast at any size


def _fields(line: Column) -> Column:
    """The tab-separated fields, without one leading BOM and one trailing CR."""
    text = F.when(line.startswith("\ufeff"), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.split(F.when(text.endswith("\r"), drop_last_char(text)).otherwise(text), "\t", -1)


def once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Adds ``columns``, each evaluated once per row.

    A one-element generator materialises the values, so later filters on
    them cannot be pushed below this point (and re-evaluate the parse) and
    later expressions reuse the values instead of repeating them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _parsed(lines: DataFrame, with_year: bool = False, copies: bool = True) -> DataFrame:
    """Each distinct line with its words, count and malformed reason.

    Lines are parsed where they are read, except for those near a copy (see
    :func:`distinct_lines`). Without ``copies``, each line is known to come once.
    """
    ids = ["shard", "line_no", "line"]
    distinct = distinct_lines(lines.select(*ids)) if copies else lines
    split = once(distinct, ids, f=_fields(F.col("line")))
    fields = once(
        split, ids,
        nf=F.size("f"),
        words=F.split(trim_one_space(F.get(F.col("f"), 0)), " ", -1),
        n=parse_count(F.get(F.col("f"), 2)),
        **({"year": F.get(F.col("f"), 1)} if with_year else {}),
    )
    words = F.col("words")
    reason = (
        F.when(F.col("nf") < 3, F.lit("too_few_fields"))
        .when((F.size(words) != 3) | F.array_contains(words, ""), F.lit("bad_key"))
        .when(F.col("n").isNull(), F.lit("bad_count"))
    )
    return fields.select(
        *ids,
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
        "n",
        *(["year"] if with_year else []),
        reason.alias("reason"),
    )


def checked_lines(lines: DataFrame, copies: bool = True) -> DataFrame:
    """Each distinct line with its parts: ``(shard, line_no, line, w1, w2, w3, n, reason)``; valid ones have no reason.

    ``copies=False`` is for lines that are known to come once.
    """
    return _parsed(lines, copies=copies)


def malformed_reason(line: Column) -> Column:
    """The malformed reason of one line as a plain column expression (null when valid).

    For row-wise use where the line cannot pass through :func:`_parsed`,
    such as inside a streaming aggregation.
    """
    fields = _fields(line)
    key = trim_one_space(F.get(fields, 0))
    return (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~key.rlike(THREE_WORDS), F.lit("bad_key"))
        .when(parse_count(F.get(fields, 2)).isNull(), F.lit("bad_count"))
    )


def _stretch() -> Column:
    return F.pmod(F.xxhash64("shard", F.shiftright("line_no", STRETCH_BITS)), F.lit(STRETCH_NAMES))


def _repeated_stretches(lines: DataFrame) -> DataFrame:
    """``(stretch)``: where a line number comes more than once.

    Each 64 numbers of a shard are one word of bits. With fewer bits set than there are rows, one came again.
    """
    bits = F.expr("bit_count(bit_or(shiftleft(1L, cast(line_no & 63 as int))))")
    words = lines.groupBy("shard", F.shiftright("line_no", 6).alias("word")).agg(
        F.count("*").alias("rows"), F.coalesce(bits, F.lit(0)).alias("numbers"), F.min("line_no").alias("line_no"))
    return words.where("rows > numbers").select(_stretch().alias("stretch")).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(shard, line_no)``.

    Repeated rows are exact copies of one delivered line, and come in runs, as
    deliveries are retried. So the line numbers alone first show which stretches
    of a shard hold copies; only their lines are shuffled to be compared. All
    others stay where they are read, in the order of their file, which often has
    the lines of a trigram together: a sum that follows combines them there.
    """
    repeated = materialize(_repeated_stretches(lines), "repeated-stretches")
    if repeated.isEmpty():
        return lines
    repeated = F.broadcast(repeated)
    single = lines.join(repeated, _stretch() == F.col("stretch"), "left_anti")
    return single.unionByName(lines.join(repeated, _stretch() == F.col("stretch"), "left_semi").distinct())


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in (STRICT, DROP):
        raise ValueError(f"on_malformed must be '{STRICT}' or '{DROP}', not {on_malformed!r}")


def scan_records(lines: DataFrame, on_malformed: str = STRICT, copies: bool = True) -> DataFrame:
    """Valid trigram records ``(shard, line_no, w1, w2, w3, n)``, one per line.

    ``lines`` needs ``shard``, ``line_no`` and ``line``. In strict mode the
    first malformed line raises an error naming its shard, line number and
    reason; the check sits in a filter so column pruning cannot drop it.
    ``copies=False`` is for lines that are known to come once.
    """
    _check_mode(on_malformed)
    parsed = _parsed(lines.select("shard", "line_no", "line"), copies=copies)
    if on_malformed == STRICT:
        failure = F.raise_error(
            F.concat(
                F.lit("malformed corpus line: shard="),
                F.col("shard"),
                F.lit(" line_no="),
                F.col("line_no").cast("string"),
                F.lit(" reason="),
                F.col("reason"),
            )
        )
        valid = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure))
    else:
        valid = parsed.where(F.col("reason").isNull())
    return valid.select(*RECORD_COLUMNS)


def dated_records(lines: DataFrame) -> DataFrame:
    """Valid records with their year: ``(w1, w2, w3, n, year)``.

    Records whose year is not exactly four ASCII digits are left out.
    """
    parsed = _parsed(lines, with_year=True).where(F.col("reason").isNull() & F.col("year").rlike(r"^[0-9]{4}\z"))
    return parsed.select("w1", "w2", "w3", "n", F.col("year").cast("int").alias("year"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed line once: ``(shard, line_no, line, reason)``."""
    parsed = _parsed(lines.select("shard", "line_no", "line"))
    return parsed.where(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")


def line_validity(lines: DataFrame) -> DataFrame:
    """Each distinct line with its count when valid: ``(shard, line_no, valid, n)``."""
    parsed = _parsed(lines.select("shard", "line_no", "line"))
    return parsed.select("shard", "line_no", F.col("reason").isNull().alias("valid"), F.col("n"))


def trimmed_keys(lines: DataFrame) -> DataFrame:
    """``(shard, line_no, key)``: the text before the first tab, one trailing space removed."""
    key = trim_one_space(F.get(_fields(F.col("line")), 0))
    return distinct_lines(lines.select("shard", "line_no", "line")).select("shard", "line_no", key.alias("key"))


def split_keys(keys: DataFrame) -> DataFrame:
    """``(shard, line_no, w1, w2, w3)`` for keys of exactly three words; others dropped.

    Counts are not read here, so a line with a bad count still splits.
    """
    words = F.split(F.col("key"), " ", -1)
    return keys.where(F.col("key").rlike(THREE_WORDS)).select(
        "shard",
        "line_no",
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
    )


# Reference SQL (DuckDB) for the corpus reader, used by the tests as an
# independent statement of the parsing rules. ``valid_records`` holds one row
# per valid distinct line; ``checked_lines`` every distinct line with its
# malformed reason (null when valid).
CHECKED_LINES_SQL = r"""
raw_lines AS (
  SELECT shard, line_no, any_value(line) AS line FROM ngram_lines GROUP BY shard, line_no
),
split_lines AS (
  SELECT shard, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), chr(9)) AS f
  FROM raw_lines
),
parsed_lines AS (
  SELECT shard, line_no, line, f,
         regexp_replace(f[1], ' $', '') AS key,
         CASE WHEN regexp_full_match(coalesce(f[3], ''), '\+?[0-9]+')
              THEN TRY_CAST(ltrim(f[3], '+') AS BIGINT) END AS cnt
  FROM split_lines
),
checked_lines AS (
  SELECT *,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(key, '[^ ]+ [^ ]+ [^ ]+') THEN 'bad_key'
              WHEN cnt IS NULL THEN 'bad_count' END AS reason
  FROM parsed_lines
),
valid_records AS (
  SELECT shard, line_no,
         string_split(key, ' ')[1] AS w1, string_split(key, ' ')[2] AS w2,
         string_split(key, ' ')[3] AS w3, cnt AS n
  FROM checked_lines WHERE reason IS NULL
)"""
