"""Running respondent counts by wave and canonical work mode while responses land.

Responses are read as a file stream. Exact repeats of an earlier
(wave, response_id) are dropped by Spark's streaming de-duplication state, so
a copy arriving in a later micro-batch adds nothing; no watermark is used,
because a late batch of an older wave must still count in its own wave. Each
micro-batch writes its counts into its own batch folder (overwritten if the
batch is replayed after a failure), and unmapped answers go to a quarantine
folder; the running totals are the sum over batch folders.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.operators.harmonize import RESPONSE_KEY, attach_mode_rules, employed_flag, mode_label, self_employed_flag

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# What the stream reads of a response.
ANSWERS = (*RESPONSE_KEY, "employment", "work_mode")


def use_disk_backed_state(spark: SparkSession) -> None:
    """The de-duplication state holds every key seen, so keep it in RocksDB (on disk) rather than the JVM heap.

    An explicitly chosen provider is left alone; only the in-memory default is replaced.
    """
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def _paths(folder: str) -> dict[str, str]:
    return {k: os.path.join(folder, k) for k in ("progress", "counts", "quarantine")}


def start_mode_counts(spark: SparkSession, source_dir: str, schema, rules: DataFrame, folder: str,
                      files_per_batch: int = 1, available_now: bool = True):
    """Start (or resume, from the progress saved in ``folder``) the running-count stream."""
    paths = _paths(folder)
    use_disk_backed_state(spark)
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        .select(*ANSWERS)
        .dropDuplicates(RESPONSE_KEY)
    )
    labelled = stream.select(
        F.col("wave").cast("int").alias("wave"), "response_id",
        (employed_flag("employment") | self_employed_flag("employment")).alias("working"),
        mode_label("work_mode").alias("mode_label"),
    )
    joined = attach_mode_rules(labelled, rules)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch, and reading it anew would go through the de-duplication state again.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        mapped = batch.filter(F.col("rule_wave").isNotNull())
        counts = mapped.groupBy("wave", F.col("work_mode_canonical").alias("work_mode")).agg(
            F.count(F.lit(1)).alias("responses"), F.count_if("working").alias("working_responses"))
        counts.write.mode("overwrite").parquet(os.path.join(paths["counts"], f"batch={batch_id}"))
        unmapped = batch.filter(F.col("rule_wave").isNull()).select("wave", "response_id", "mode_label")
        unmapped.write.mode("overwrite").parquet(os.path.join(paths["quarantine"], f"batch={batch_id}"))
        batch.unpersist()

    writer = joined.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths["progress"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals so far: counts summed over every completed micro-batch."""
    counts = spark.read.parquet(_paths(folder)["counts"])
    return counts.groupBy("wave", "work_mode").agg(
        F.sum("responses").cast("bigint").alias("responses"),
        F.sum("working_responses").cast("bigint").alias("working_responses"),
    )


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_paths(folder)["quarantine"])
