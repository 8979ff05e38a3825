"""Write rules, guarded writes, the check history, the gate and the scoped merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wavestat.operators import quality as q
from wavestat.operators import store


def test_rule_violations_counts_each_rule_and_repeated_keys(spark):
    df = spark.createDataFrame([(2024, 1), (2025, 1), (2021, 2), (None, 3), (2024, 1)], "wave int, response_id bigint")
    rules = [q.not_null("wave"), q.check("wave_domain", F.col("wave").between(2022, 2025))]
    got = {r["rule"]: r["violations"] for r in q.rule_violations(df, rules, ["wave", "response_id"]).collect()}
    assert got == {"not_null_wave": 1, "wave_domain": 1, "key_repeats": 1}


def test_check_rule_with_null_condition_passes(spark):
    df = spark.createDataFrame([(None,)], "x double")
    got = q.rule_violations(df, [q.check("x_pos", F.col("x") > 0)], ["x"]).collect()
    assert {r["rule"]: r["violations"] for r in got}["x_pos"] == 0


def test_guarded_write_refuses_and_keeps_previous_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="guard-"), "t")
    rules = [q.check("id_positive", F.col("id") > 0)]
    store.guarded_write(spark.createDataFrame([(1,), (2,)], "id int"), path, rules, ["id"])
    store.guarded_write(spark.createDataFrame([(3,)], "id int"), path, rules, ["id"])
    with pytest.raises(q.RuleViolation) as refused:
        store.guarded_write(spark.createDataFrame([(-1,)], "id int"), path, rules, ["id"])
    assert "id_positive" in refused.value.broken
    assert [r[0] for r in store.read_current(spark, path).collect()] == [3]


def test_interrupted_replace_keeps_the_table_and_earlier_results_stay_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="replace-"), "t")
    first = store.table_overwrite(spark.range(3), path)
    breaks = F.when(F.col("id") == 99, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stopped"):
        store.table_overwrite(spark.range(100).select(breaks.alias("id")), path)
    assert store.read_current(spark, path).count() == 3
    # A table may be replaced by rows computed from itself.
    store.table_overwrite(store.read_current(spark, path).filter("id > 0"), path)
    assert (store.read_current(spark, path).count(), first.count()) == (2, 3)


EVENT_SCHEMA = ("event_id bigint, run_id string, check_id string, layer string, table_name string, attribute string, "
                "dimension string, verdict string, measured string, expected string, rows_affected bigint, "
                "severity string, executed_at timestamp")


def events(spark, rows):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    full = [(i, run, check, "clean", "t", None, "validity", verdict, None, None, 0, "error", base + dt.timedelta(minutes=i))
            for i, run, check, verdict in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_history_retry_replaces_only_its_own_run(spark):
    ev = events(spark, [(1, "r1", "C01", "pass"), (2, "r1", "C15.1", "pass"), (3, "r1", "C01", "fail"),
                        (4, "r2", "C02", "pass")])
    hist = {(r["run_id"], r["check_id"]): (r["verdict"], r["attempts"]) for r in q.history_upsert(ev).collect()}
    assert hist == {("r1", "C01"): ("fail", 2), ("r1", "C15.1"): ("pass", 1), ("r2", "C02"): ("pass", 1)}


def test_manual_runs_get_distinct_ids_and_templates_are_rejected(spark):
    ev = events(spark, [(1, "manual", "C01", "pass"), (2, " ", "C01", "pass"), (3, "{{job.run_id}}", "C01", "pass")])
    runs = [r["run_id"] for r in q.history_upsert(ev).collect()]
    assert len(runs) == 2 and len(set(runs)) == 2 and all(r.startswith("manual-") for r in runs)
    assert q.rejected_template_runs(ev).first()["events"] == 1


def test_history_is_idempotent_on_replayed_events(spark):
    ev = events(spark, [(1, "r1", "C01", "pass"), (2, "r1", "C01", "fail")])
    once = sorted(tuple(r) for r in q.history_upsert(ev).collect())
    twice = sorted(tuple(r) for r in q.history_upsert(ev.unionByName(ev).dropDuplicates(["event_id"])).collect())
    assert once == twice


def test_gate_stops_on_missing_ids_failures_and_bad_verdicts(spark):
    ok = [(i, "good", cid, "pass") for i, cid in enumerate(q.DECLARED_CHECKS)]
    bad = [(100 + i, "bad", cid, "fail" if cid == "C01" else "Pass ") for i, cid in enumerate(q.DECLARED_CHECKS[:5])]
    gate = {r["run_id"]: r for r in q.quality_gate(q.history_upsert(events(spark, ok + bad))).collect()}
    assert gate["good"]["decision"] == "continue"
    assert gate["bad"]["decision"] == "stop"
    assert gate["bad"]["missing_ids"] == len(q.DECLARED_CHECKS) - 5
    assert gate["bad"]["fails"] == 1 and gate["bad"]["bad_verdicts"] == 4


def test_scoped_merge_deletes_only_inside_scope_and_is_idempotent(spark):
    cols = "check_id string, layer string, verdict string"
    target = spark.createDataFrame([("C01", "clean", "pass"), ("C02", "clean", "pass"), ("C03", "raw", "pass")], cols)
    source = spark.createDataFrame([("C01", "clean", "fail")], cols)
    scope = F.col("layer") == "clean"
    once = q.scoped_sync_merge(target, source, scope)
    assert sorted(tuple(r) for r in once.collect()) == [("C01", "clean", "fail"), ("C03", "raw", "pass")]
    twice = q.scoped_sync_merge(once, source, scope)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_fingerprint_ignores_order_and_tells_null_from_value(spark):
    a = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    b = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    c = spark.createDataFrame([("a", None), ("a", None)], "x string, y string")
    fa, fb, fc = (store.table_fingerprint("t", d).first()["fingerprint"] for d in (a, b, c))
    assert fa == fb and fa != fc


def test_snapshot_diff_is_a_two_way_multiset_difference(spark):
    old = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    new = spark.createDataFrame([(1,), (3,), (3,)], "x int")
    got = sorted(tuple(r) for r in store.snapshot_diff(old, new).collect())
    assert got == [("added", 3), ("added", 3), ("removed", 1), ("removed", 2)]


def test_csv_export_round_trip_keeps_nulls_commas_and_quotes(spark):
    # Made-up text with separators and quotes, to exercise CSV quoting.
    df = spark.createDataFrame([("a, \"quoted\" b", None, 1.25), (None, True, None)], "t string, f boolean, v double")
    back = store.export_csv(df, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
