"""Configuration is validated anew by every job."""

from __future__ import annotations

import os
import tempfile

import pytest

from wavestat.plans import survey
from wavestat.sources.tables import table_path

from tests.conftest import tables_dir


def test_a_changed_crosswalk_is_revalidated(spark):
    source = tables_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="wavestat-memo-")
    for name in ("survey_responses", "mode_crosswalk", "org_size_labels"):
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(folder, name))
    assert survey.mode_rules(spark, folder).count() >= 18

    # Replace the crosswalk with one that lacks a rule: the next job must stop, not reuse the old rules.
    shorter = spark.read.parquet(table_path(source, "mode_crosswalk")).limit(17)
    shorter.write.mode("overwrite").parquet(table_path(folder, "mode_crosswalk"))
    with pytest.raises(ValueError, match="18 rules"):
        survey.mode_rules(spark, folder)
    assert os.path.isdir(table_path(folder, "mode_crosswalk"))
