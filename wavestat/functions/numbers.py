"""Column expressions for turning landed text into validated numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavestat.functions.text import col_of

# A plain decimal number with an optional sign and exponent; NaN, infinity and
# type suffixes such as '1d' are deliberately not numbers.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer with an optional sign and surrounding spaces.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# Censored labels for coding experience and the cap applied to long careers.
LOW_CENSOR_LABEL = "Less than 1 year"
HIGH_CENSOR_LABEL = "More than 50 years"
YEARS_CAP = 50

# Upper-inclusive experience cuts and their band labels (the dash is U+2013).
EXPERIENCE_CUTS = (2, 5, 10, 20)
EXPERIENCE_BANDS = ("0–2", "3–5", "6–10", "11–20", "21+")
NOT_INFORMED = "Not informed"


def parse_decimal(c) -> Column:
    """Text as DOUBLE when it is a plain decimal number, else NULL (never raises under ANSI)."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def is_integer_text(c) -> Column:
    return col_of(c).rlike(INTEGER_PATTERN)


def censored_years(c, cap: int = YEARS_CAP) -> Column:
    """Coding-experience text to capped integer years.

    The low label gives 0 and the high label the cap; an integer text is capped
    at ``cap``; negatives, decimals, words and NULL give NULL.
    """
    c = col_of(c)
    as_number = F.regexp_replace(c, r"\s", "").try_cast("decimal(38,0)")
    return (
        F.when(c == LOW_CENSOR_LABEL, F.lit(0))
        .when(c == HIGH_CENSOR_LABEL, F.lit(cap))
        .when(is_integer_text(c) & (as_number > cap), F.lit(cap))
        .when(is_integer_text(c) & (as_number >= 0), as_number.cast("int"))
        .cast("int")
    )


def ordinal_band(c, cuts=EXPERIENCE_CUTS, labels=EXPERIENCE_BANDS) -> Column:
    """Upper-inclusive bands from a cut list; the last label is the open band. NULL stays NULL."""
    c = col_of(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(c <= cut, label) if expr is None else expr.when(c <= cut, label)
    return expr.when(c.isNotNull(), labels[len(cuts)])


def outside_range(c, low: float, high: float) -> Column:
    """True outside [low, high]; NULL gives false. Rows are marked, never dropped."""
    return F.coalesce(~col_of(c).between(low, high), F.lit(False))


def within_range_or_null(c, low: float, high: float) -> Column:
    """The value when inside [low, high], else NULL."""
    c = col_of(c)
    return F.when(c.between(low, high), c)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as DOUBLE; division by zero or NULL gives NULL."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def pct(numerator, denominator) -> Column:
    """100 x numerator / denominator; division by zero gives NULL."""
    return F.lit(100.0) * ratio(numerator, denominator)
