"""Column expressions for survey statistics: intervals, grades and published-cell decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavestat.functions.text import col_of

# Two-sided 95% normal quantile used by every interval.
Z95 = 1.96

# Coefficient-of-variation grades: (upper bound inclusive, grade); 0 is exact.
CV_GRADES = ((5.0, "excellent"), (15.0, "good"), (30.0, "fair"), (50.0, "poor"))
CV_EXACT = "exact"
CV_WORST = "imprecise"
RELIABLE_CV = 15.0

# How far a graded estimate may be used.
GRADE_USE = {
    "exact": "supports conclusion",
    "excellent": "supports conclusion",
    "good": "supports conclusion",
    "fair": "use with caveat",
    "poor": "disclosure only",
    "imprecise": "disclosure only",
}
CV_NOT_PUBLISHED = "CV not published"

# Conventional symbols printed in place of a number in published tables.
ZERO_SYMBOL = "-"
EMPTY_SYMBOLS = ("..", "...")
SUPPRESSED_SYMBOLS = ("x", "X")
OTHER_SYMBOL = "other"
KNOWN_SYMBOLS = (ZERO_SYMBOL, "..", "...", "x", "X")

# A published number: digits with an optional decimal point or decimal comma.
PUBLISHED_NUMBER = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)$"


def wilson_interval(k, n, z: float = Z95) -> tuple[Column, Column, Column]:
    """95% Wilson score interval of k successes out of n, in percent.

    Returns (share, low, high); any division by zero gives NULL.
    """
    k = col_of(k).cast("double")
    n = col_of(n).cast("double")
    p = F.try_divide(k, n)
    z2 = z * z
    center = p + F.try_divide(F.lit(z2), 2.0 * n)
    margin = F.lit(z) * F.sqrt(F.try_divide(p * (1.0 - p), n) + F.try_divide(F.lit(z2), 4.0 * n * n))
    denom = 1.0 + F.try_divide(F.lit(z2), n)
    low = F.lit(100.0) * F.try_divide(center - margin, denom)
    high = F.lit(100.0) * F.try_divide(center + margin, denom)
    return F.lit(100.0) * p, low, high


def cv_bounds(value, cv, z: float = Z95, floor_at_zero: bool = True) -> tuple[Column, Column]:
    """Interval value x (1 -/+ z cv/100); NULL when value or cv is NULL.

    The lower bound is floored at 0 unless ``floor_at_zero`` is false; the upper
    bound is never capped.
    """
    value = col_of(value)
    cv = col_of(cv)
    known = value.isNotNull() & cv.isNotNull()
    low = value * (1.0 - z * cv / 100.0)
    if floor_at_zero:
        low = F.greatest(F.lit(0.0), low)
    high = value * (1.0 + z * cv / 100.0)
    return F.when(known, low), F.when(known, high)


def precision_grade(cv) -> Column:
    """Grade of a coefficient of variation in percent; NULL stays NULL."""
    cv = col_of(cv)
    expr = F.when(cv == 0, CV_EXACT)
    for bound, grade in CV_GRADES:
        expr = expr.when(cv <= bound, grade)
    return expr.when(cv.isNotNull(), CV_WORST)


def is_reliable(cv) -> Column:
    """CV at most 15%; NULL when the CV is NULL."""
    return col_of(cv) <= RELIABLE_CV


def grade_use(grade) -> Column:
    grade = col_of(grade)
    expr = F.when(grade.isNull(), CV_NOT_PUBLISHED)
    for g, use in GRADE_USE.items():
        expr = expr.when(grade == g, use)
    return expr


def decode_symbol(v) -> Column:
    """Conventional symbol of a published cell: '-', '..', '...', 'x', 'other', or NULL for a number."""
    s = F.trim(col_of(v))
    return (
        F.when(s == ZERO_SYMBOL, ZERO_SYMBOL)
        .when(s.isin(*EMPTY_SYMBOLS), s)
        .when(s.isin(*SUPPRESSED_SYMBOLS), F.lit("x"))
        .when(s.rlike(PUBLISHED_NUMBER), F.lit(None).cast("string"))
        .otherwise(F.lit(OTHER_SYMBOL))
    )


def decode_value(v) -> Column:
    """Numeric value of a published cell: the number (decimal comma accepted), 0 for '-', else NULL."""
    s = F.trim(col_of(v))
    return (
        F.when(s == ZERO_SYMBOL, F.lit(0.0))
        .when(s.rlike(PUBLISHED_NUMBER), F.regexp_replace(s, ",", ".").try_cast("double"))
        .cast("double")
    )


def is_published_number(v) -> Column:
    return F.trim(col_of(v)).rlike(PUBLISHED_NUMBER)


def is_label_text(v) -> Column:
    """A cube value that is neither a number nor a known symbol: the label row's text."""
    s = F.trim(col_of(v))
    return F.coalesce(~(s.rlike(PUBLISHED_NUMBER) | s.isin(*KNOWN_SYMBOLS)), F.lit(True))
