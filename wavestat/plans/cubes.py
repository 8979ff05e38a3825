"""Statistics-cube jobs: raw load, clean tables, series and telework estimates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.operators import cube as cb
from wavestat.operators import series as sr
from wavestat.operators.store import export_csv
from wavestat.plans.survey import respondents
from wavestat.session import new_run_folder
from wavestat.sources.cube_json import cube_records, require_valid_shape
from wavestat.sources.tables import Tables


def cube_raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every cube file as all-text columns with its array position."""
    records = cube_records(Tables(spark, tables_dir).cube_files).persist(StorageLevel.MEMORY_AND_DISK)
    require_valid_shape(records)
    return records


def _cells(spark: SparkSession, tables_dir: str, cube_name: str) -> DataFrame:
    """Validated cells of one cube; parsed once and kept for the validations that follow."""
    records = cube_records(Tables(spark, tables_dir).cube_files).filter(F.col("cube_name") == cube_name)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    roles = cb.file_roles(records)
    cb.require_complete_roles(roles)
    cells = cb.cube_cells(records, roles).persist(StorageLevel.MEMORY_AND_DISK)
    cb.require_decodable(cells)
    return cells


def telework_estimates_clean(spark: SparkSession, tables_dir: str, check_totals: bool = True) -> DataFrame:
    """Validated telework estimates."""
    cells = _cells(spark, tables_dir, cb.TELEWORK)
    cb.require_telework_cells(cells)
    estimates = cb.telework_estimates(cells).persist(StorageLevel.MEMORY_AND_DISK)
    if check_totals:
        cb.require_control_totals(estimates, Tables(spark, tables_dir).control_totals)
    return estimates


def occupation_series_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated occupation series."""
    cells = _cells(spark, tables_dir, cb.OCCUPATION)
    cb.require_occupation_cells(cells)
    return cb.occupation_series(cells).persist(StorageLevel.MEMORY_AND_DISK)


def symbol_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cb.symbol_decode(cube_records(Tables(spark, tables_dir).cube_files))


def moving_average_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.moving_average_full(occupation_series_clean(spark, tables_dir))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.year_over_year(moving_average_full(spark, tables_dir))


def latest_period_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.latest_period_snapshot(year_over_year(spark, tables_dir))


def territory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's lines, exported as headed CSV in their order and read back."""
    report = sr.territory_report(telework_estimates_clean(spark, tables_dir), year_over_year(spark, tables_dir))
    return export_csv(report.orderBy("position"), new_run_folder(spark, "exports/territory_report"))


def series_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = occupation_series_clean(spark, tables_dir)
    states = series.agg(F.count_distinct("territory_code")).first()[0]
    return sr.series_total(sr.moving_average_full(series), states)


def cv_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.cv_interval(telework_estimates_clean(spark, tables_dir))


def rate_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.rate_transfer(occupation_series_clean(spark, tables_dir), telework_estimates_clean(spark, tables_dir))


def scenario_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    estimates = telework_estimates_clean(spark, tables_dir)
    transfer = sr.rate_transfer(occupation_series_clean(spark, tables_dir), estimates)
    return sr.scenario_sizing(transfer, estimates, sr.survey_rate(respondents(spark, tables_dir)))


def concentration_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.concentration_share(telework_estimates_clean(spark, tables_dir))
