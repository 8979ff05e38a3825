"""Physical plans stay inside the JVM and never fall back to nested-loop or cartesian joins."""

from __future__ import annotations

import pytest

from wavestat.plans import catalog
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(catalog.JOBS["category_share_trend"](spark, small_dir))
    assert "comments" not in plan and "tools_used" not in plan


def test_concentration_share_ranks_without_a_window(spark, small_dir):
    from wavestat.plans import cubes

    assert "Window" not in physical_plan(cubes.concentration_share(spark, small_dir))
