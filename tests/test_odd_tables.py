"""Jobs over the small odd tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from wavestat.plans import catalog


def test_a_crosswalk_with_repeated_rules_stops_the_load(spark, odd_dir):
    # The odd crosswalk repeats rules, which the load must reject rather than double count.
    with pytest.raises(ValueError, match="crosswalk"):
        catalog.JOBS["crosswalk_load"](spark, odd_dir)


def test_repeated_landed_rows_count_once(spark, odd_dir):
    flags = catalog.JOBS["multiselect_flags"](spark, odd_dir)
    total = flags.groupBy().sum("responses").first()[0]
    distinct = spark.read.parquet(f"{odd_dir}/survey_responses.parquet").select("wave", "response_id").distinct().count()
    assert total == distinct
