"""Column functions on small hand-made inputs: cleaning, flags, bands, decoding and intervals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wavestat.functions.numbers import censored_years, ordinal_band, parse_decimal
from wavestat.functions.stats import cv_bounds, decode_symbol, decode_value, precision_grade, wilson_interval
from wavestat.functions.text import blank_to_null, clean_answer, fold_quotes
from wavestat.operators.harmonize import employed_flag, self_employed_flag


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_sentinels_become_null_and_others_stay_untrimmed(spark):
    got = [r[0] for r in one_col(spark, ["NA", "", "  NA  ", None, " Remote", "na"]).select(blank_to_null("x")).collect()]
    assert got == [None, None, None, None, " Remote", "na"]


def test_curly_quotes_fold_to_apostrophe(spark):
    got = [r[0] for r in one_col(spark, ["don’t", "‘x’"]).select(fold_quotes("x")).collect()]
    assert got == ["don't", "'x'"]


@pytest.mark.parametrize("text,employed,self_employed", [
    ("Employed", True, False),
    ("Employed, full-time", True, False),
    ("Student, full-time;Employed, part-time", True, False),
    (" Employed, full-time; Independent contractor or self-employed", True, True),
    ("Independent contractor or self-employed", False, True),
    ("Not employed, looking for work", False, False),
    ("Student, part-time", False, False),
    ("NA", False, False),
    (None, False, False),
])
def test_employment_flags(spark, text, employed, self_employed):
    row = one_col(spark, [text]).select(employed_flag("x"), self_employed_flag("x")).first()
    assert (row[0], row[1]) == (employed, self_employed)


@pytest.mark.parametrize("text,years,band", [
    ("Less than 1 year", 0, "0–2"), ("More than 50 years", 50, "21+"), ("7", 7, "6–10"), ("63", 50, "21+"),
    (" 12 ", 12, "11–20"), ("+3", 3, "3–5"), ("2", 2, "0–2"), ("5", 5, "3–5"), ("20", 20, "11–20"),
    ("NA", None, None), ("abc", None, None), ("-1", None, None), ("4.5", None, None), (None, None, None),
])
def test_censored_years_and_bands(spark, text, years, band):
    y = censored_years(blank_to_null("x"))
    row = one_col(spark, [text]).select(y.alias("y"), ordinal_band(y).alias("b")).first()
    assert (row["y"], row["b"]) == (years, band)


def test_decimal_parsing_rejects_non_finite_and_suffixes(spark):
    got = [r[0] for r in one_col(spark, ["12.5", " 7 ", "NaN", "inf", "1d", "1e3", "abc"]).select(parse_decimal("x")).collect()]
    assert got == [12.5, 7.0, None, None, None, 1000.0, None]


@pytest.mark.parametrize("cell,value,symbol", [
    ("-", 0.0, "-"), ("..", None, ".."), ("...", None, "..."), ("X", None, "x"), ("x", None, "x"),
    ("12,5", 12.5, None), ("0", 0.0, None), ("0,0", 0.0, None), ("abc", None, "other"),
])
def test_symbol_decoding(spark, cell, value, symbol):
    row = one_col(spark, [cell]).select(decode_value("x"), decode_symbol("x")).first()
    assert (row[0], row[1]) == (value, symbol)


@pytest.mark.parametrize("cv,grade", [
    (None, None), (0.0, "exact"), (5.0, "excellent"), (5.1, "good"), (15.0, "good"), (15.1, "fair"),
    (30.0, "fair"), (30.1, "poor"), (50.0, "poor"), (50.1, "imprecise"),
])
def test_precision_grades(spark, cv, grade):
    assert one_col(spark, [cv], "double").select(precision_grade("x")).first()[0] == grade


@pytest.mark.parametrize("k,n,expected", [(25341, 58958, (43.0, 42.6, 43.4)), (1248, 1869, (66.8, 64.6, 68.9))])
def test_wilson_interval_matches_published_vectors(spark, k, n, expected):
    df = spark.createDataFrame([(k, n)], "k bigint, n bigint")
    share, low, high = wilson_interval("k", "n")
    row = df.select(share, low, high).first()
    assert tuple(round(v, 1) for v in row) == expected


def test_wilson_interval_is_null_on_empty_base(spark):
    df = spark.createDataFrame([(0, 0)], "k bigint, n bigint")
    assert tuple(df.select(*wilson_interval("k", "n")).first()) == (None, None, None)


def test_cv_interval_vector_and_floor(spark):
    df = spark.createDataFrame([(4.1, 8.3), (1.0, 80.0), (None, 3.0)], "x double, cv double")
    low, high = cv_bounds("x", "cv")
    rows = df.select(low, high).collect()
    assert (round(rows[0][0], 2), round(rows[0][1], 2)) == (3.43, 4.77)
    assert rows[1][0] == 0.0 and math.isclose(rows[1][1], 1.0 * (1 + 1.96 * 0.8))
    assert tuple(rows[2]) == (None, None)


def test_clean_answer_combines_null_and_quote_rules(spark):
    got = [r[0] for r in one_col(spark, ["I don’t know", "NA"]).select(clean_answer("x")).collect()]
    assert got == ["I don't know", None]
