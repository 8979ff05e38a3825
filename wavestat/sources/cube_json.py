"""Statistics-cube API responses: one JSON array of flat string objects per file.

Each file body is parsed by Spark's JSON reader inside the task that holds it,
and exploded with its 0-based array position. Element 0 of every file is the
label row naming each field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavestat.functions.stats import is_published_number

# Fields of a cube element, in their published order.
CUBE_FIELDS = ["NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "D4C", "D4N"]
DIMENSIONS = ["D1", "D2", "D3", "D4"]

COUNTRY_LEVEL = "1"
STATE_LEVEL = "3"


def explode_cube_files(files: DataFrame) -> DataFrame:
    """(file_id, cube_name, path, position, element map) for every array element."""
    parsed = files.select(
        "file_id", "cube_name", "path",
        F.from_json("body", "array<map<string,string>>").alias("elements"),
    )
    return parsed.select("file_id", "cube_name", "path", F.posexplode("elements").alias("position", "element"))


def element_keys(exploded: DataFrame) -> list[str]:
    """Union of keys over all elements: the known fields in order, then any others sorted."""
    keys = [r[0] for r in exploded.select(F.explode(F.map_keys("element"))).distinct().collect()]
    known = [k for k in CUBE_FIELDS if k in keys]
    return known + sorted(k for k in keys if k not in CUBE_FIELDS)


def cube_records(files: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Long all-text records: file columns, position, and one STRING column per key."""
    exploded = explode_cube_files(files)
    if keys is None:
        keys = element_keys(exploded)
    return exploded.select(
        "file_id", "cube_name", "path", F.col("position").cast("int").alias("position"),
        *[F.col("element").getItem(k).alias(k) for k in keys],
    )


def file_shape(records: DataFrame, national_cube: str = "telework") -> DataFrame:
    """Per file: elements, whether element 0 is a label row, whether its cube has country-level elements, and a verdict.

    A cube may be spread over many files, of which only one has the country.
    """
    agg = records.groupBy("file_id", "cube_name", "path").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.when(F.col("position") == 0, F.coalesce(~is_published_number("V"), F.lit(True)))).alias("label_first"),
        F.max(F.coalesce(F.col("NC") == COUNTRY_LEVEL, F.lit(False))).alias("has_country"),
    )
    agg = agg.withColumn("has_country", F.max("has_country").over(Window.partitionBy("cube_name")))
    ok = (F.col("records") >= 2) & F.coalesce(F.col("label_first"), F.lit(False)) & (
        (F.col("cube_name") != national_cube) | F.col("has_country")
    )
    return agg.withColumn("ok", ok)


def require_valid_shape(records: DataFrame, national_cube: str = "telework") -> None:
    bad = file_shape(records, national_cube).filter(~F.col("ok")).select("file_id", "path").collect()
    if bad:
        raise ValueError(f"cube files with a bad shape: {[(r['file_id'], r['path']) for r in bad]}")
