"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.session import new_run_folder


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a fresh folder in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files that every
    other executor can reach, not a recomputation. The folder stays, because
    the caller's lazy result still reads it.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame with ``row_key``, a number that no other row has, and read it back.

    Results joined on it reach each row once, also where ids are null or rows repeat.
    """
    return materialise(df.withColumn("row_key", F.monotonically_increasing_id()), purpose)


def keyed(df: DataFrame, purpose: str) -> DataFrame:
    """Every row as ``key``, a binary value that no other row has, and ``row``, the row's own columns in one.

    A row of Parquet files is named by its file and its place there, so the key is the same
    however often the files are read; any other DataFrame is written first. Results joined on
    ``key`` reach each row once, also where ids are null or rows repeat, and ``row.*`` gives the
    columns back, whatever their names.
    """
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        df = materialise(df, purpose)
    place = df.metadataColumn("_metadata")
    key = F.unhex(F.md5(F.concat_ws(":", place["file_path"], place["row_index"])))
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def without(rows: DataFrame, dropped: DataFrame, purpose: str, many: bool = False) -> DataFrame:
    """The columns of ``row`` of all rows whose ``key`` is not in ``dropped``.

    The list is written first: where its known size is small, the rows stay where they are. A
    list that holds a fair share of all rows (``many``) never counts on that, so that the
    plan is the same for every size of the table.
    """
    keys = materialise(dropped.select("key"), purpose)
    return rows.join(keys.hint("merge") if many else keys, "key", "left_anti").select("row.*")
