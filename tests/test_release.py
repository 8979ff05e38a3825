"""A release of the star schema goes live as a whole, or the last one stays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wavestat.operators.quality import RuleViolation
from wavestat.plans import star
from wavestat.plans.pipeline import Warehouse, save_facts
from wavestat.session import new_run_folder

KEYS = "period_key bigint, geo_key bigint, "


@pytest.fixture
def tables(spark):
    """Made-up facts of one or two rows and a dimension."""
    return {
        "dim_period": spark.range(2),
        "fact_response": spark.createDataFrame([(2024, 1, 5, 5, 5, 5, 5, 1, 10.0, 50, 0.0), (2024, 2, 5, 5, 5, -2, 5, 1, None, None, None)],
                                               "wave int, response_id bigint, " + KEYS + "category_key bigint, size_key bigint, profile_key bigint, "
                                               "respondents int, job_satisfaction double, years_coding int, pay_usd double"),
        "fact_estimate": spark.createDataFrame([("1", "8803", 5, 5, 5, 100.0, None)],
                                               "territory_code string, modality_code string, " + KEYS + "modality_key bigint, share_pct double, persons_k double"),
        "fact_series": spark.createDataFrame([("1", "202401", "7100", 5, 5, 5, 0.0)],
                                             "territory_code string, period_code string, activity_code string, " + KEYS + "activity_key bigint, persons_k double"),
    }


def test_a_load_with_negative_workforce_is_refused(spark, small_dir):
    rows = star.star_publish(spark, small_dir).collect()
    assert len(rows) == 26 and {(r["release"], r["published"]) for r in rows} == {(1, True), (2, False)}
    broken = {(r["release"], r["fact"], r["rule"]): r["violations"] for r in rows if r["violations"]}
    assert broken == {(2, "fact_series", "persons_nonnegative"): star.fact_series(spark, small_dir).count()}


def test_one_bad_fact_leaves_all_standing_facts(spark, tables):
    wh = Warehouse(spark, new_run_folder(spark, "facts-test"))
    facts = {name: table for name, table in tables.items() if name.startswith("fact_")}
    save_facts(wh, facts)
    more = facts["fact_response"].unionByName(facts["fact_response"].withColumn("wave", F.lit(2025)))
    bad = facts["fact_series"].unionByName(facts["fact_series"]).withColumn("period_key", F.lit(None).cast("bigint"))
    with pytest.raises(RuleViolation) as refused:
        save_facts(wh, {"fact_response": more, "fact_series": bad})
    assert refused.value.broken == {"null_keys": 2, "key_repeats": 1}
    assert wh.read("fact_response").count() == 2 and wh.read("fact_series").count() == 1
    save_facts(wh, {"fact_response": more})
    assert wh.read("fact_response").count() == 4
