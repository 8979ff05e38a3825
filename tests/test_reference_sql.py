"""Every job that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from wavestat.plans import catalog
from wavestat.plans.reference_sql import reference_queries

from tests.conftest import compare_with_sql

REFERENCE = reference_queries()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    job = catalog.JOBS[name]
    compare_with_sql(job(spark, small_dir), duck, REFERENCE[name])
