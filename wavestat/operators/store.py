"""Writing and comparing tables: full replaces, guarded writes, upserts, exports and fingerprints.

A table is a folder of numbered versions. A full replace writes a new version,
which readers see once it is complete; so an interrupted write changes nothing, a
table may be computed from its own last version, and results read earlier stay
readable. Old versions are kept for whoever owns the folder to remove. Rows added
to a version lie in folders beside it, which count once complete, so a load costs
what it brings and not what stands. A table has one writer at a time. A guarded
write validates first and writes only when every rule holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.functions.keys import row_hash
from wavestat.operators.quality import Rule, require_no_violations
from wavestat.session import names_in, new_run_folder, path_exists

AUDIT_COLUMNS = {"survey_responses": ("source_file", "batch_id", "ingested_at")}


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as field metadata, so they travel with the written data."""
    out = df
    for name, text in comments.items():
        if name in df.columns:
            out = out.withMetadata(name, {"comment": text})
    return out


VERSION = "version-"
ADDITION = "added-to-"


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [n for n in names_in(spark, path) if n.startswith(VERSION)]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    for name in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its last complete write left it."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    added = [f"{path}/{name}" for name in _additions(spark, path, folder)]
    return spark.read.parquet(folder, *(f for f in added if path_exists(spark, f"{f}/_SUCCESS")))


def _additions(spark: SparkSession, path: str, version: str) -> list[str]:
    """Names of the folders with rows added to a version, complete or not."""
    return [n for n in names_in(spark, path) if n.startswith(_addition(version))]


def _addition(version: str) -> str:
    return f"{ADDITION}{version.rsplit(VERSION, 1)[1]}-"


def table_overwrite(df: DataFrame, path: str, comments: dict[str, str] | None = None) -> DataFrame:
    """Idempotent full replace of the table at ``path``; returns the table read back."""
    if comments:
        df = with_comments(df, comments)
    folder = _next_version(df.sparkSession, path)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _next_version(spark: SparkSession, path: str) -> str:
    taken = _versions(spark, path)
    number = int(taken[-1].removeprefix(VERSION)) + 1 if taken else 1
    return f"{path}/{VERSION}{number:010d}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, for checks that must precede a write to a table."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def missing_rows(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """The rows of ``df`` whose key the table at ``path`` lacks.

    Of the table only the key columns are read, and only keys that ``df`` has are kept for the comparison.
    """
    standing = read_current(df.sparkSession, path).select(*key).join(df.select(*key), key, "left_semi")
    return df.join(standing, key, "left_anti").select(df.columns)


def add_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path`` without touching those that stand; none of them is seen before all are written."""
    spark = df.sparkSession
    columns = read_current(spark, path).columns
    if set(columns) != set(df.columns):
        raise ValueError(f"the table has the columns {columns}, the new rows {df.columns}")
    version = current_version(spark, path)
    taken = _additions(spark, path, version)
    number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
    df.select(*columns).write.parquet(f"{path}/{_addition(version)}{number:010d}")


def column_backfill(df: DataFrame, name: str, predicate: Column, value: Column, position: int | None = None) -> DataFrame:
    """Add ``name`` if absent (at ``position``), and fill ``value`` on rows where ``predicate`` holds."""
    if name in df.columns:
        return df.withColumn(name, F.when(predicate, value).otherwise(F.col(name)))
    cols = list(df.columns)
    at = len(cols) if position is None else max(0, min(position, len(cols)))
    return df.select(*cols[:at], F.when(predicate, value).alias(name), *cols[at:])


def add_column(spark: SparkSession, path: str, name: str, after: str, predicate: Column, value: Column) -> None:
    """Give the table at ``path`` a column next to ``after``, filled where ``predicate`` holds; a table that has it stays as it is."""
    table = read_current(spark, path)
    if name not in table.columns:
        table_overwrite(column_backfill(table, name, predicate, value, table.columns.index(after) + 1), path)


def guarded_write(df: DataFrame, path: str, rules: list[Rule], key: list[str]) -> DataFrame:
    """Write only if no rule is violated; otherwise raise and leave the old table as it was."""
    require_no_violations(df, rules, key)
    return table_overwrite(df, path)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace or add their keys; other target rows stay. Source keys must be unique."""
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write headed CSV files as the new version of an export and read them back with the same schema."""
    version = _next_version(df.sparkSession, folder)
    df.write.option("header", True).option("escape", '"').csv(version)
    return df.sparkSession.read.option("header", True).option("escape", '"').schema(df.schema).csv(version)


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write one JSON record a line as the new version of an export and read them back with the same schema.

    NULLs are written out, so every record has all fields, and lists keep their order.
    """
    version = _next_version(df.sparkSession, folder)
    df.write.option("ignoreNullFields", False).json(version)
    return df.sparkSession.read.schema(df.schema).json(version)


# Rows of two snapshots are told apart in so many hash buckets before they are compared; a bit for each makes 16 MB.
DIFF_BUCKETS = 1 << 27


def _maybe_different(tagged: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a tagged union whose hash bucket does not hold the same rows on both sides.

    Only two 64-bit hashes of each row are shuffled. The buckets that differ go to
    the rows as a bitmap, whose size does not depend on the snapshots.
    """
    values = [F.col(c) for c in cols]
    bucket = F.pmod(row_hash(*values), F.lit(DIFF_BUCKETS)) + 1
    hashed = tagged.select(row_hash(*values).alias("_h1"), row_hash(F.lit(1), *values).alias("_h2"), bucket.alias("_bucket"),
                           (F.col("_new") - F.col("_old")).alias("_surplus"))
    differing = hashed.groupBy("_h1", "_h2", "_bucket").agg(F.sum("_surplus").alias("_surplus")).filter("_surplus != 0")
    bitmap = differing.groupBy(F.bitmap_bucket_number("_bucket").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bucket")).alias("_bits"))
    placed = tagged.withColumns({"_part": F.bitmap_bucket_number(bucket), "_bit": F.bitmap_bit_position(bucket)})
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = placed.join(F.broadcast(bitmap), "_part").filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return found.select(tagged.columns)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two-way multiset difference: rows in surplus on each side, repeated as often as they are.

    Rows are compared by hash first. Those that may differ are tagged and grouped by
    the whole row (NULL equal to NULL), so what both snapshots share is not shuffled.
    """
    cols = list(new.columns)
    tagged = new.select(*cols, F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        old.select(*cols, F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    counts = _maybe_different(tagged, cols).groupBy(*cols).agg(F.sum("_new").alias("_n"), F.sum("_old").alias("_o"))
    surplus = counts.filter(F.col("_n") != F.col("_o")).select(
        F.when(F.col("_n") > F.col("_o"), "added").otherwise("removed").alias("side"), *cols,
        F.abs(F.col("_n") - F.col("_o")).cast("int").alias("_copies"),
    )
    return surplus.select("side", *cols, F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_k")).drop("_k")


def table_fingerprint(name: str, df: DataFrame, ignore: tuple = ()) -> DataFrame:
    """Row count and an order-free sum of 64-bit row hashes (exact DECIMAL(38,0))."""
    cols = [c for c in df.columns if c not in ignore]
    h = row_hash(*[F.col(f"`{c}`") for c in cols]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h).cast("decimal(38,0)").alias("fingerprint")).select(
        F.lit(name).alias("table_name"), "row_count", F.coalesce("fingerprint", F.lit(0).cast("decimal(38,0)")).alias("fingerprint"))


def fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        f = table_fingerprint(name, df, AUDIT_COLUMNS.get(name, ()))
        out = f if out is None else out.unionByName(f)
    return out


def stamp_audit(df: DataFrame, source_system: str, loaded_at_epoch: float, batch_id: str,
                source_file: Column | None = None) -> DataFrame:
    """Landing audit columns: source system, load time, source file and batch id."""
    return df.withColumns({
        "_source_system": F.lit(source_system),
        "_loaded_at": F.timestamp_seconds(F.lit(loaded_at_epoch)),
        "_source_file": source_file if source_file is not None else F.col("_metadata.file_path"),
        "_batch_id": F.lit(batch_id),
    })
