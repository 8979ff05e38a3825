"""Landed CSV exports: header parsing, file acceptance and the all-text scan."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wavestat.plans import checks
from wavestat.sources.tables import Tables

CSV_SCHEMA = "file_id bigint, path string, content binary, modified_at timestamp"


def landed(spark, files):
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, p, bytearray(c.encode("utf-8")), now) for i, p, c in files], CSV_SCHEMA)


def test_ingest_keeps_every_row_of_the_accepted_exports(spark, small_dir):
    rows = checks.survey_csv_ingest(spark, small_dir)
    headers = checks.survey_csv_headers(spark, small_dir).select("file_id").distinct().count()
    assert headers >= 1
    assert rows.count() > 0
    assert rows.filter("wave IS NULL").count() == 0
    assert {"_source_system", "_loaded_at", "_source_file", "_batch_id"} <= set(rows.columns)


def test_ingest_equals_the_plain_reader(spark, small_dir):
    """Every accepted file, written out and read by Spark's own CSV reader, gives the same rows."""
    files = Tables(spark, small_dir).landing_files
    rows = checks.survey_csv_ingest(spark, small_dir)
    paths = {r["_source_file"] for r in rows.select("_source_file").distinct().collect()}
    assert paths
    for path, content in files.where(F.col("path").isin(*paths)).select("path", "content").collect():
        copy = os.path.join(tempfile.mkdtemp(prefix="export-"), "a.csv")
        with open(copy, "wb") as f:
            f.write(bytes(content))
        plain = spark.read.csv(copy, header=True, multiLine=True, escape='"')
        own = rows.where(F.col("_source_file") == path)
        names = [f"`{c}`" for c in plain.columns]
        assert sorted(map(str, own.select(*names).collect())) == sorted(map(str, plain.select(*names).collect()))
        assert own.select(*[F.count(F.col(f"`{c}`")).alias(f"n{k}") for k, c in enumerate(own.columns) if c not in plain.columns and c != "wave" and c[0] != "_"]
                          or [F.lit(0)]).first()[0] == 0
