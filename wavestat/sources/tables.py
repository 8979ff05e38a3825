"""Reading the landed input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed inputs this library reads, with the columns each job may need.
INPUT_TABLES = (
    "survey_responses",
    "landing_files",
    "landing_manifest",
    "survey_questions",
    "mode_crosswalk",
    "org_size_labels",
    "cube_files",
    "control_totals",
    "check_events",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one landed table; projections and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named access to the landed tables of one folder: ``Tables(spark, d).survey_responses``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
