"""Column expressions for cleaning landed survey text.

Every function takes and returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no answer" once surrounding spaces are trimmed (case-sensitive).
NULL_SENTINELS = ("", "NA")

# Left and right single quotation marks, folded to the ASCII apostrophe.
CURLY_QUOTES = "‘’"

# Characters with the Unicode White_Space property, stripped from both ends of a value.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL when the space-trimmed text is empty or 'NA'; other values come back untrimmed."""
    c = col_of(c)
    return F.when(~F.trim(c).isin(*NULL_SENTINELS), c)


def fold_quotes(c) -> Column:
    """Replace curly single quotes with the ASCII apostrophe."""
    return F.translate(col_of(c), CURLY_QUOTES, "''")


def clean_answer(c) -> Column:
    """Sentinel text to NULL, then curly quotes folded: the cleaning every answer gets."""
    return fold_quotes(blank_to_null(c))


def is_filled(c) -> Column:
    """True when an answer is present: not NULL, not empty and not 'NA' after trimming spaces."""
    c = col_of(c)
    return F.coalesce(~F.trim(c).isin(*NULL_SENTINELS), F.lit(False))


def strip_all(c) -> Column:
    """Remove all white space (tabs and Unicode spaces included) at both ends, without a regex."""
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def strip_to_null(c) -> Column:
    """Stripped value, or NULL when it is empty or 'NA' after stripping all white space."""
    s = strip_all(c)
    return F.when(~s.isin(*NULL_SENTINELS), s)


def first_item(c, sep: str = ";") -> Column:
    """First item of a delimited multi-select answer, trimmed."""
    return F.trim(F.substring_index(col_of(c), sep, 1))


def any_item(c, predicate, sep: str = ";") -> Column:
    """True when some item of a delimited answer satisfies ``predicate`` (leading spaces ignored).

    NULL answers give false.
    """
    items = F.split(col_of(c), sep)
    return F.coalesce(F.exists(items, lambda x: predicate(F.ltrim(x))), F.lit(False))


def markup_strip(c) -> Column:
    """Tags become spaces, runs of white space collapse to one, ends trimmed; NULL becomes ''."""
    no_tags = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"<[^>]*>", " ")
    return F.trim(F.regexp_replace(no_tags, r"\s+", " "))


def sql_literal(text: str) -> str:
    """A text as a string literal of Spark SQL, for statements that take no parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
