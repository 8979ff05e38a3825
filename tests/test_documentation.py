"""Comments and tags that the session catalogue gives back as they were stored."""

from __future__ import annotations

import uuid

import pytest
from wavestat.plans import pipeline
from wavestat.sources.tables import Tables


def test_every_entry_of_a_written_table_is_read_back(spark, small_dir):
    found = pipeline.catalog_refresh(spark, small_dir, database=f"db_{uuid.uuid4().hex}").collect()
    columns = {f"{r['table_name']}.{r['column_name']}": (r["comment"], r["tags"]) for r in found}
    tables = {r["table_name"]: (r["table_comment"], r["table_tags"]) for r in found}
    entries = {r["object_name"]: (r["comment"], {t["name"]: t["value"] for t in r["tags"]}) for r in Tables(spark, small_dir).catalog_entries.collect()}
    assert len(tables) == 22 and set(pipeline.DOCUMENTED) < set(tables)
    assert {k: v for k, v in entries.items() if "." not in k} == tables
    missing = {k for k, v in entries.items() if "." in k and columns.get(k) != v}
    assert not missing
