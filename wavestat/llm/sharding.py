"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are ordered by the hash of their text, so equal texts stand together and
sources mix. Every partition of that order reports one total; sums of the
totals give each partition, and so each row, its global position in bytes. The
byte range is then cut at equal targets.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavestat.llm.tables import materialise


def balanced_shards(documents: DataFrame, shards: int = 8, id: str = "doc_id", text: str = "text",
                    group_tolerance: float = 0.01) -> DataFrame:
    """Assign every row to one of ``shards`` shards of near-equal bytes.

    Returns ``id``, ``size`` (UTF-8 bytes plus 1; a null text has no bytes),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the row's gapless place in its
    shard from 0. A cut that would part a group of equal texts moves to the
    group's nearer end if the group holds at most ``group_tolerance`` of a
    shard; larger groups are split. An empty table gives an empty result.
    """
    sized = documents.select(
        F.col(id).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("group"))
    ordered = materialise(sized.repartitionByRange("group", "id").withColumn("part", F.spark_partition_id()), "shards")
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect()
    spark = documents.sparkSession
    before = zip(totals, accumulate((r["bytes"] for r in totals), initial=0), accumulate((r["rows"] for r in totals), initial=0))
    offsets = spark.createDataFrame([(r["part"], b, n) for r, b, n in before], "part int, bytes_before long, rows_before long")

    # One row for each partition: the table of offsets is as small as the list of tasks.
    within = Window.partitionBy("part").orderBy("group", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(F.broadcast(offsets), "part").select(
        "id", "size", "text_crc32", "group",
        (F.col("bytes_before") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"),
        (F.col("rows_before") + F.count("*").over(within)).alias("place"))

    target = sum(r["bytes"] for r in totals) / shards
    cuts = _cuts(placed, [target * k for k in range(1, shards)], group_tolerance * target) if totals else []
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    sharded = placed.withColumn("shard", shard)
    firsts = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def _cuts(placed: DataFrame, targets: list[float], tolerance: float) -> list[float]:
    """The byte positions at which shards begin, moved out of small groups of equal texts."""
    end = F.col("start") + F.col("size")
    crossed = None
    for t in targets:
        hit = (F.col("start") < t) & (end >= t)
        crossed = hit if crossed is None else crossed | hit
    if crossed is None:
        return []
    hashes = [r["group"] for r in placed.where(crossed).select("group").distinct().collect()]
    groups = placed.where(F.col("group").isin(hashes)).groupBy("group").agg(F.min("start").alias("start"), F.max(end).alias("end")).collect()
    cuts = []
    for t in targets:
        own = next((g for g in groups if g["start"] < t <= g["end"] and g["end"] - g["start"] <= tolerance), None)
        cuts.append(t if own is None else float(min(own["start"], own["end"], key=lambda x: abs(x - t))))
    return cuts
