"""Jobs stay whole and even when a table grows: no group meets in one task, and nothing is cleaned or shuffled twice."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest

from wavestat.operators import  store
from wavestat.plans import star
from wavestat.sources.cube_json import cube_records, require_valid_shape


@contextmanager
def large_tables(spark):
    """Plans as for tables too large to be broadcast unasked."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cube_files(spark, levels: list[str]):
    """Telework files, made up for the test, each with a label row and one cell at a level."""
    rows = [(i, "telework", f"part_{i}.json", json.dumps([{"NC": "Level", "V": "Value"}, {"NC": level, "V": "1"}]))
            for i, level in enumerate(levels)]
    return cube_records(spark.createDataFrame(rows, "file_id long, cube_name string, path string, body string"))


def test_one_file_of_a_cube_holds_the_country(spark):
    require_valid_shape(cube_files(spark, ["1", "3", "3"]))
    with pytest.raises(ValueError, match="part_1.json"):
        require_valid_shape(cube_files(spark, ["3", "3"]))


def test_rows_that_two_snapshots_share_are_left_out_before_the_comparison(spark):
    old = spark.range(2_000).selectExpr("id", "if(id % 7 = 0, null, cast(id as string)) as text")
    new = old.where("id != 5").unionByName(spark.createDataFrame([(3, "3"), (9_000, None)], old.schema))
    tagged = new.selectExpr("*", "1 as _new", "0 as _old").unionByName(old.selectExpr("*", "0 as _new", "1 as _old"))
    kept = {r["id"] for r in store._maybe_different(tagged, old.columns).collect()}
    assert {3, 5, 9_000} <= kept and len(kept) < 10
    assert sorted((r["side"], r["id"]) for r in store.snapshot_diff(old, new).collect()) == [("added", 3), ("added", 9_000), ("removed", 5)]


def test_the_star_cleans_the_responses_once(spark, small_dir):
    tables = star.star_tables(spark, small_dir)
    for name in ("fact_response", "dim_profile", "dim_geography", "dim_period"):
        assert not any("survey_responses" in f for f in tables[name].inputFiles())


def test_facts_of_a_frequent_member_do_not_meet_in_one_task(spark, small_dir):
    with large_tables(spark):
        plan = plan_of(star.star_join(spark, small_dir))
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "_key" in line]
