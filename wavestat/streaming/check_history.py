"""Upserting check results into the history as they are emitted.

Each micro-batch of check events is reduced to one row for each (run, check) that
it touches: the batch's last event of the key and the ids of all its events. A
batch reads nothing but itself, so a late one costs no more than an early one, and
it writes only folders of its own, so one that is replayed after a stop gives what
it gave or would have given. The history joins these rows: the last event of the
key wins and ``attempts`` counts its distinct events. Events with an unresolved
template run id are rejected into their own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.operators.quality import HISTORY_COLUMNS, is_template_run, resolved_events
from wavestat.session import path_exists

KEY = ["run_id", "check_id"]
CHOSEN = [c for c in HISTORY_COLUMNS if c not in (*KEY, "attempts")]


def _paths(folder: str) -> dict[str, str]:
    return {k: os.path.join(folder, k) for k in ("progress", "rejected", "history")}


def apply_events(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Merge one micro-batch into the history under ``folder``; applying it again changes nothing."""
    paths = _paths(folder)
    batch.filter(is_template_run(F.col("run_id"))).write.mode("overwrite").parquet(
        os.path.join(paths["rejected"], f"batch={batch_id}"))
    at = F.struct("executed_at", "event_id")
    merged = resolved_events(batch).groupBy(*KEY).agg(
        F.max_by(F.struct(*CHOSEN), at).alias("chosen"), F.max(at).alias("at"), F.collect_set("event_id").alias("events"))
    merged.write.mode("overwrite").parquet(os.path.join(paths["history"], f"v={batch_id:012d}"))


def start_history_stream(spark: SparkSession, source_dir: str, schema, folder: str, files_per_batch: int = 1,
                         available_now: bool = True):
    """Start (or resume) the stream that keeps the check history up to date."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_events(batch, batch_id, folder))
    writer = writer.option("checkpointLocation", _paths(folder)["progress"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row for every (run, check) of all micro-batches so far, or None before the first."""
    root = _paths(folder)["history"]
    if not path_exists(spark, root):
        return None
    parts = spark.read.parquet(root)
    newest = parts.groupBy(*KEY).agg(F.max_by("chosen", "at").alias("chosen"))
    # Events that landed in several batches count once.
    attempts = parts.select(*KEY, F.explode("events").alias("event_id")).distinct().groupBy(*KEY).agg(F.count("*").cast("int").alias("attempts"))
    return newest.join(attempts, KEY).select(*KEY, "chosen.*", "attempts").select(*HISTORY_COLUMNS)
