"""Valid input is never refused or read differently because of its size or because an answer is missing."""

from __future__ import annotations

import json

from wavestat.operators import quality
from wavestat.operators.harmonize import distinct_responses
from wavestat.sources.cube_json import cube_records


def test_more_options_than_ten_thousand(spark):
    rows = [(2024, str(i), f"option {i:05}", None) for i in range(10_050)] + [(2025, "1", None, "x"), (2023, "1", "option 00001", "x")]
    df = spark.createDataFrame(rows, "wave int, response_id string, work_mode string, org_size string")
    found = {(r["column_name"], r["wave"]): r for r in quality.check_option_drift(df).collect()}
    assert len(found) == 6
    assert len(found["work_mode", 2024]["options"]) == 10_050 and len(found["work_mode", 2024]["added"]) == 10_049
    assert found["work_mode", 2025]["options"] == [] and len(found["work_mode", 2025]["removed"]) == 10_050
    assert found["org_size", 2025]["added"] == ["x"]


def test_more_cube_keys_than_a_thousand(spark):
    body = json.dumps([{f"K{i}": "v" for i in range(1_010)}])
    files = spark.createDataFrame([(1, "c", "p", body)], "file_id long, cube_name string, path string, body string")
    assert len(cube_records(files).columns) == 4 + 1_010


def test_copies_are_removed_without_sorting(spark):
    df = spark.createDataFrame([(2024, "1", "a"), (2024, "1", "a"), (2025, "1", "a")], "wave int, response_id string, work_mode string")
    one = distinct_responses(df, ["work_mode"])
    assert one.count() == 2 and "Sort" not in one._jdf.queryExecution().executedPlan().toString()
