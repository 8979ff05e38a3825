"""The whole job is a sequence of full replaces: reruns and resumed runs give identical tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import tables_dir
from wavestat.operators import store
from wavestat.plans import pipeline


def fingerprints(spark, root: str, names) -> dict:
    out = {}
    for name in names:
        if name in pipeline.VIEWS:
            continue
        row = store.table_fingerprint(name, store.read_current(spark, os.path.join(root, name))).first()
        out[name] = (row["row_count"], row["fingerprint"])
    return out


def test_rerun_and_resume_give_the_same_tables(spark, small_dir):
    root = tempfile.mkdtemp(prefix="wavestat-pipeline-")
    first = {r["table_name"]: r["rows"] for r in pipeline.full_refresh(spark, small_dir, "run-1", root=root).collect()}
    assert {"respondent_clean", "telework_estimates_clean", "occupation_series_clean", "check_ledger",
            "quality_gate"} <= set(first)
    before = fingerprints(spark, root, first)

    # A run stopped after the clean stage, then a full rerun of the same run id.
    partial = pipeline.Warehouse(spark, root)
    pipeline.run_pipeline(spark, small_dir, "run-1", wh=partial, stages=("raw", "clean"))
    second = {r["table_name"]: r["rows"] for r in pipeline.full_refresh(spark, small_dir, "run-1", root=root).collect()}
    assert second == first
    assert fingerprints(spark, root, first) == before


def test_gate_decision_is_recorded_for_the_run(spark, small_dir):
    root = tempfile.mkdtemp(prefix="wavestat-pipeline-")
    pipeline.full_refresh(spark, small_dir, "run-2", root=root)
    gate = store.read_current(spark, os.path.join(root, "quality_gate")).collect()
    assert [r["run_id"] for r in gate] == ["run-2"]
    assert gate[0]["decision"] in ("stop", "continue")
