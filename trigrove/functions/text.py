"""Text handling for corpus lines, saved files and typed requests.

Words are opaque: case, punctuation and Unicode form are kept as given, and
strings compare by code point (Spark's default binary collation orders UTF-8
bytes, which is code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key of exactly three non-empty words separated by single U+0020 spaces.
# Words may hold any character but a space; \z anchors at the true end, since
# $ would also accept a key followed by a final line terminator.
THREE_WORDS = r"^[^ ]+ [^ ]+ [^ ]+\z"

# A count: an optional '+' and ASCII digits only.
COUNT_DIGITS = r"^\+?[0-9]+\z"

# A saved score: digits, a point, digits, optionally 'E' and a signed exponent.
SCORE_TEXT = r"^[0-9]+\.[0-9]+(E[+-]?[0-9]+)?\z"

# A token of typed text or document text: a maximal run of characters other
# than space, tab, CR and LF.
TOKEN = r"[^ \t\r\n]+"
ENDS_WITH_SEPARATOR = r"[ \t\r\n]\z"


def drop_last_char(text: Column) -> Column:
    return F.substring(text, F.lit(1), F.length(text) - F.lit(1))


def trim_one_space(key: Column) -> Column:
    """Remove exactly one trailing U+0020, leaving any further space in place."""
    return F.when(key.endswith(" "), drop_last_char(key)).otherwise(key)


def parse_count(text: Column) -> Column:
    """A validated count as a 64-bit integer, or null.

    Accepts an optional '+' followed by ASCII digits up to 2^63-1; everything
    else (signs, points, spaces, overflow) gives null.
    """
    return F.when(text.rlike(COUNT_DIGITS), F.ltrim(text, F.lit("+")).try_cast("bigint"))


def join_words(*cols: str | Column) -> Column:
    """Words joined by single spaces: unambiguous, since words hold no space."""
    return F.concat_ws(" ", *cols)
