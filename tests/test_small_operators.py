"""Small operators: column backfill, markup stripping, upsert and ordered sorting of bands."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavestat.functions.text import markup_strip
from wavestat.operators import store


def test_column_backfill_adds_at_position_and_fills_matching_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    out = store.column_backfill(df, "flag", F.col("id") == 2, F.lit("yes"), position=1)
    assert out.columns == ["id", "flag", "v"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, None, "a"), (2, "yes", "b")]
    again = store.column_backfill(out, "flag", F.col("id") == 1, F.lit("no"))
    assert [r["flag"] for r in again.orderBy("id").collect()] == ["no", "yes"]


def test_markup_strip_removes_tags_and_collapses_space(spark):
    # Made-up page fragments.
    df = spark.createDataFrame([("<p>Hello <b>there</b></p>\n\n  world ",), (None,)], "html string")
    assert [r[0] for r in df.select(markup_strip("html")).collect()] == ["Hello there world", ""]


def test_upsert_replaces_and_adds_by_key(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (3, "added")], "k int, v string")
    got = sorted(tuple(r) for r in store.upsert(target, source, ["k"]).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "added")]
