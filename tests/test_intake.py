"""New responses for a standing table, and a new column for one: each load adds its own rows or nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wavestat.operators import store
from wavestat.operators.quality import RuleViolation
from wavestat.session import new_run_folder

RESPONSE_SCHEMA = ("wave int, response_id bigint, employment string, work_mode string, country string, org_size string, "
                   "dev_type string, years_code string, comp_usd string, job_sat string")
RULE_SCHEMA = "wave int, source_label string, canonical_label string, comparable boolean, note string"
SIZE_SCHEMA = "source_label string, band string, band_rank int, min_staff int, max_staff int"


def responses(spark, *rows):
    """Made-up answers: (wave, response id, work mode, pay)."""
    return spark.createDataFrame([(w, i, "Employed", mode, "Veridia", "10 to 19", "Tester", "5", pay, None) for w, i, mode, pay in rows], RESPONSE_SCHEMA)


def log_of(spark, *rows):
    return spark.createDataFrame(rows, "event_id bigint, check_id string, dimension string, verdict string")


def test_broken_upgrade_leaves_the_old_layout(spark):
    path = new_run_folder(spark, "log-test")
    store.table_overwrite(log_of(spark, (1, "C01", "d", "pass")), path)
    with pytest.raises(Exception, match="stopped"):
        store.add_column(spark, path, "rule_type", "dimension", F.lit(True), F.raise_error(F.lit("stopped")).cast("string"))
    assert store.read_current(spark, path).columns == ["event_id", "check_id", "dimension", "verdict"]
