"""Star-schema jobs: dimensions, facts, surrogate keys and integrity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.operators import estimate as est
from wavestat.operators import release
from wavestat.operators import star as st
from wavestat.operators import store
from wavestat.plans import cubes, survey
from wavestat.plans.checks import _rc_with_raw
from wavestat.session import new_run_folder


def _inputs(spark: SparkSession, tables_dir: str):
    """Clean respondent, telework and occupation tables, validated once for one job."""
    return (survey.respondents(spark, tables_dir), cubes.telework_estimates_clean(spark, tables_dir),
            cubes.occupation_series_clean(spark, tables_dir))


def _written_inputs(spark: SparkSession, tables_dir: str):
    """The same for jobs that read the respondents several times: they are cleaned once, with ``raw_org_size``, and read as written."""
    return (store.staged(_rc_with_raw(spark, tables_dir, ("org_size",)), "respondents"),
            cubes.telework_estimates_clean(spark, tables_dir), cubes.occupation_series_clean(spark, tables_dir))


def _states(tw: DataFrame, occ: DataFrame) -> DataFrame:
    return tw.filter("level = 'state'").select("territory_code", "territory_name").unionByName(
        occ.select("territory_code", "territory_name"))


def _dims(spark: SparkSession, tables_dir: str, rc: DataFrame, tw: DataFrame, occ: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_period": st.dim_period(rc.select("wave"), tw.select("year"), occ),
        "dim_geography": st.dim_geography(rc.select("country"), _states(tw, occ)),
        "dim_category": st.dim_category(survey.mode_rules(spark, tables_dir)),
        "dim_size_band": st.dim_size_band(survey.size_labels(spark, tables_dir)),
        "dim_profile": st.dim_profile(rc),
        "dim_modality": st.dim_modality(tw),
        "dim_activity": st.dim_activity(occ),
    }


def dim_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    rc = survey.respondents(spark, tables_dir)
    return st.dim_period(rc.select("wave"), cubes.telework_estimates_clean(spark, tables_dir).select("year"),
                         cubes.occupation_series_clean(spark, tables_dir))


def dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    tw, occ = cubes.telework_estimates_clean(spark, tables_dir), cubes.occupation_series_clean(spark, tables_dir)
    return st.dim_geography(survey.respondents(spark, tables_dir).select("country"), _states(tw, occ))


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dim_category(survey.mode_rules(spark, tables_dir))


def dim_size_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dim_size_band(survey.size_labels(spark, tables_dir))


def dim_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dim_profile(survey.respondents(spark, tables_dir))


def dim_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dim_modality(cubes.telework_estimates_clean(spark, tables_dir))


def dim_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dim_activity(cubes.occupation_series_clean(spark, tables_dir))


def all_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _dims(spark, tables_dir, *_written_inputs(spark, tables_dir))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = all_dimensions(spark, tables_dir)
    return st.surrogate_keys(d["dim_geography"], d["dim_profile"], d["dim_modality"], d["dim_activity"])


def dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dimension_integrity(all_dimensions(spark, tables_dir))


def fact_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.fact_response(_rc_with_raw(spark, tables_dir, ("org_size",)), dim_category(spark, tables_dir))


def fact_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    rc, tw, occ = _inputs(spark, tables_dir)
    return st.fact_estimate(tw, st.dim_geography(rc.select("country"), _states(tw, occ)), st.dim_modality(tw))


def fact_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    rc, tw, occ = _inputs(spark, tables_dir)
    return st.fact_series(occ, st.dim_period(rc.select("wave"), tw.select("year"), occ),
                          st.dim_geography(rc.select("country"), _states(tw, occ)), st.dim_activity(occ))


def check_fact_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    rc, tw, occ = _written_inputs(spark, tables_dir)
    d = _dims(spark, tables_dir, rc, tw, occ)
    facts = {
        "fact_response": (rc, st.fact_response(rc, d["dim_category"])),
        "fact_estimate": (tw, st.fact_estimate(tw, d["dim_geography"], d["dim_modality"])),
        "fact_series": (occ, st.fact_series(occ, d["dim_period"], d["dim_geography"], d["dim_activity"])),
    }
    out = None
    for name, (source, fact) in facts.items():
        r = st.fact_integrity(name, source, fact)
        out = r if out is None else out.unionByName(r)
    return out


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working people with a known country and work mode, read from the response fact through its dimensions."""
    rc, tw, occ = _written_inputs(spark, tables_dir)
    dims = _dims(spark, tables_dir, rc, tw, occ)
    fact = st.fact_response(rc, dims["dim_category"])
    return st.star_join(fact, dims)


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven dimensions and three facts."""
    rc, tw, occ = _written_inputs(spark, tables_dir)
    dims = _dims(spark, tables_dir, rc, tw, occ)
    return dims | {
        "fact_response": st.fact_response(rc, dims["dim_category"]),
        "fact_estimate": st.fact_estimate(tw, dims["dim_geography"], dims["dim_modality"]),
        "fact_series": st.fact_series(occ, dims["dim_period"], dims["dim_geography"], dims["dim_activity"]),
    }


def star_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of two releases of the star: the tables as they are, and a load whose workforce figures are all negative."""
    path = new_run_folder(spark, "star_releases")
    tables = star_tables(spark, tables_dir)
    first = release.publish(tables, path, 1)
    spoilt = tables["fact_series"].withColumn("persons_k", F.lit(-1.0))
    return first.unionByName(release.publish(tables | {"fact_series": spoilt}, path, 2))


def technology_remote_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tools and languages go with remote work, per wave."""
    return est.technology_remote_gap(_rc_with_raw(spark, tables_dir, ("tools_used", "languages")))
