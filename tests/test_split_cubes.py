"""Every job takes a cube that comes in several files, of which only one has the country."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from wavestat.operators import quality as q
from wavestat.plans import cubes, pipeline


@pytest.fixture(scope="module")
def split_dir() -> str:
    """The smallest tables, with the telework cube cut into a file of the country and one of the states."""
    source, folder = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="wavestat-split-")
    for name in os.listdir(source):
        if name != "cube_files.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    files = pq.read_table(os.path.join(source, "cube_files.parquet"))
    rows = []
    for row in files.to_pylist():
        labels, *cells = json.loads(row["body"])
        if row["cube_name"] != "telework":
            rows.append(row)
            continue
        for part, level in enumerate(("1", "3")):
            body = json.dumps([labels, *(c for c in cells if c["NC"] == level)])
            rows.append(row | {"file_id": row["file_id"] + 1_000_000 * part, "path": f"{row['path']}.{part}", "body": body})
    pq.write_table(pa.Table.from_pylist(rows, schema=files.schema), os.path.join(folder, "cube_files.parquet"))
    return folder


@pytest.fixture(scope="module")
def loaded(spark, split_dir):
    wh = pipeline.Warehouse(spark, tempfile.mkdtemp(prefix="wavestat-split-"))
    return pipeline.run_pipeline(spark, split_dir, "split", wh=wh, stages=("raw", "clean"))


def test_views_cover_all_files_of_a_cube(spark, split_dir, loaded):
    pipeline.run_pipeline(spark, split_dir, "split", wh=loaded, stages=("views",))
    assert set(pipeline.VIEWS) <= set(loaded.rows)
    assert loaded.rows["cv_interval"] == cubes.cv_interval(spark, tables_dir("sf0.001")).count()


def test_the_catalogue_counts_all_files_of_a_cube(spark, split_dir):
    root = tempfile.mkdtemp(prefix="wavestat-split-")
    found = pipeline.catalog_refresh(spark, split_dir, root=root, database="split_cubes").where("column_name = 'territory_code'")
    rows = {r["table_name"]: r["rows"] for r in found.collect()}
    assert rows["telework_estimates_clean"] == cubes.telework_estimates_clean(spark, tables_dir("sf0.001")).count()


@pytest.fixture(scope="module")
def checked(spark, split_dir, loaded):
    return pipeline.run_pipeline(spark, split_dir, "split", wh=loaded, stages=("quality", "star"), enforce_gate=False)


def test_the_ledger_has_every_check_of_a_split_cube(checked):
    verdicts = {r["check_id"]: r["verdict"] for r in checked.read("check_ledger").collect()}
    assert set(verdicts) == set(q.DECLARED_CHECKS)
    assert verdicts["C14"] == "pass"


def test_a_split_cube_gives_the_same_clean_table(spark, loaded):
    whole = cubes.telework_estimates_clean(spark, tables_dir("sf0.001"))
    split = loaded.read("telework_estimates_clean").select(whole.columns)
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_the_gate_decides_over_a_split_cube(checked):
    assert [r["run_id"] for r in checked.read("quality_gate").collect()] == ["split"]


def test_the_facts_have_all_files_of_a_cube(checked):
    assert checked.read("fact_estimate").count() == checked.read("telework_estimates_clean").count()
    report = {r["fact"]: r["verdict"] for r in checked.read("check_fact_integrity").collect()}
    assert report["fact_estimate"] == "pass"
