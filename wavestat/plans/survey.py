"""Survey jobs: harmonisation and the survey estimates, each from the landed tables.

Each job takes a session and the folder holding the landed Parquet tables and
returns a lazy DataFrame; nothing runs until the caller acts on it, except the
small validations a job must pass first (crosswalk shape, unmapped labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavestat.operators import anonymize
from wavestat.operators import estimate as est
from wavestat.operators import harmonize as hz
from wavestat.operators import linear, raking
from wavestat.session import new_run_folder
from wavestat.sources.crosswalk import load_crosswalk, load_size_labels, survey_waves
from wavestat.sources.tables import Tables


def mode_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated crosswalk; the survey's wave column tells which waves get the wildcard rules."""
    t = Tables(spark, tables_dir)
    return load_crosswalk(t.mode_crosswalk, survey_waves(t.survey_responses))


def size_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_size_labels(Tables(spark, tables_dir).org_size_labels)


def respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean respondent table as a lazy plan (validated crosswalk, no write)."""
    t = Tables(spark, tables_dir)
    return hz.respondent_clean(t.survey_responses, mode_rules(spark, tables_dir), size_labels(spark, tables_dir))


# --- harmonisation ---------------------------------------------------------

def crosswalk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mode_rules(spark, tables_dir)


def unmapped_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hz.unmapped_labels(t.survey_responses, mode_rules(spark, tables_dir))


def multiselect_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.multiselect_flags(Tables(spark, tables_dir).survey_responses)


def ordinal_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hz.ordinal_bands(Tables(spark, tables_dir).survey_responses)


# --- estimates -------------------------------------------------------------

def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.category_share_trend(respondents(spark, tables_dir))


def ambiguous_category_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.ambiguous_category_bounds(category_share_trend(spark, tables_dir))


def stratum_scenario_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.stratum_scenario_rates(respondents(spark, tables_dir))


def standardized_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.standardized_rate(stratum_scenario_rates(spark, tables_dir))


def nonresponse_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.nonresponse_bounds(stratum_scenario_rates(spark, tables_dir))


def share_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.share_within_group(respondents(spark, tables_dir))


def focus_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.focus_vs_rest(respondents(spark, tables_dir))


def pooled_wave_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.pooled_wave_rate(focus_vs_rest(spark, tables_dir))


def segment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.segment_rates(respondents(spark, tables_dir))


def min_base_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.min_base_ranking(segment_rates(spark, tables_dir))


def top_bottom_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.top_bottom_k(segment_rates(spark, tables_dir))


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.score_summary(respondents(spark, tables_dir))


def standardized_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.standardized_mean(respondents(spark, tables_dir))


def effect_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark import StorageLevel

    rc = respondents(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return est.effect_size(est.score_moments(rc), est.standardized_mean(rc))


def raked_remote_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote rate of every wave as if its respondents had the employment, country and experience mix of the reference wave."""
    return raking.raked_remote_rate(respondents(spark, tables_dir))


def remote_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more remote and hybrid workers earn than on-site workers of the same country, role, experience and company size."""
    return linear.remote_pay_premium(respondents(spark, tables_dir))


def public_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey's answers as open data, written as a table of their own."""
    return anonymize.public_release(respondents(spark, tables_dir), new_run_folder(spark, "public_release"))


def quantile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return est.quantile_summary(respondents(spark, tables_dir))


def respondent_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean respondent table after its load guards: every answer mapped, no rule broken.

    The table is computed once and kept; the unmapped-label guard and the rule
    check both read that kept result instead of re-reading the landed rows.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    from wavestat.functions.text import blank_to_null
    from wavestat.operators.quality import require_no_violations, respondent_rules

    t = Tables(spark, tables_dir)
    rules = mode_rules(spark, tables_dir)
    rc = hz.respondent_clean(t.survey_responses, rules, size_labels(spark, tables_dir), carry=("work_mode",))
    rc = rc.persist(StorageLevel.MEMORY_AND_DISK)
    unmapped = (
        rc.filter(F.col("work_mode").isNull())
        .groupBy("wave", blank_to_null("raw_work_mode").alias("label")).count()
        .orderBy("wave", "label").collect()
    )
    if unmapped:
        listed = "; ".join(f"{r['wave']}: {r['label']!r} x{r['count']}" for r in unmapped)
        raise ValueError(f"work-mode answers without a crosswalk rule: {listed}")
    clean = rc.drop("raw_work_mode")
    require_no_violations(clean, respondent_rules())
    return clean
