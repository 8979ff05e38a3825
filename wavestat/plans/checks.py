"""Quality-check, questionnaire, landing and check-history jobs over the landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.operators import cube as cb
from wavestat.operators import harmonize as hz
from wavestat.operators import quality as q
from wavestat.operators import questionnaire as qn
from wavestat.plans import cubes, survey
from wavestat.sources import landing
from wavestat.sources.cube_json import cube_records
from wavestat.sources.tables import Tables

# Instant splitting the check events into the current state and one writer's new results.
SYNC_CUTOFF_EPOCH = 1764547200  # 2025-12-01 00:00:00 UTC
SYNC_SCOPE_LAYER = "clean"


def _rc_with_raw(spark: SparkSession, tables_dir: str, carry: tuple) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hz.respondent_clean(t.survey_responses, survey.mode_rules(spark, tables_dir),
                               survey.size_labels(spark, tables_dir), carry=carry)


# --- questionnaire and landing ------------------------------------------------

def question_presence_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qn.question_presence_grid(Tables(spark, tables_dir).survey_questions)


def multiselect_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qn.multiselect_detection(Tables(spark, tables_dir).survey_questions)


def survey_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.accepted_csv_headers(Tables(spark, tables_dir).landing_files)


def column_question_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qn.column_question_match(survey_csv_headers(spark, tables_dir), Tables(spark, tables_dir).survey_questions)


def check_column_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.check_column_presence(survey_csv_headers(spark, tables_dir))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landing.landing_file_audit(t.landing_files, t.landing_manifest)


# --- write rules ---------------------------------------------------------------

def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.rule_violations(survey.respondents(spark, tables_dir), q.respondent_rules())


# --- survey checks --------------------------------------------------------------

def check_null_rate(spark, tables_dir):
    return q.check_null_rate(survey.respondents(spark, tables_dir))


def check_conditional_nulls(spark, tables_dir):
    return q.check_conditional_nulls(survey.respondents(spark, tables_dir))


def check_structural_absence(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return q.check_structural_absence(t.survey_responses, qn.question_presence_grid(t.survey_questions))


def check_option_drift(spark, tables_dir):
    return q.check_option_drift(Tables(spark, tables_dir).survey_responses)


def check_category_coverage(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return q.check_category_coverage(t.survey_responses, hz.unmapped_labels(t.survey_responses, survey.mode_rules(spark, tables_dir)))


def check_encoding(spark, tables_dir):
    return q.check_encoding(_rc_with_raw(spark, tables_dir, ("org_size",)))


def check_format(spark, tables_dir):
    return q.check_format(Tables(spark, tables_dir).survey_responses)


def check_key_scope(spark, tables_dir):
    return q.check_key_scope(Tables(spark, tables_dir).survey_responses)


def check_summary_stats(spark, tables_dir):
    return q.check_summary_stats(survey.respondents(spark, tables_dir))


def check_subsample_size(spark, tables_dir):
    return q.check_subsample_size(survey.respondents(spark, tables_dir))


def check_domain(spark, tables_dir):
    return q.check_domain(survey.respondents(spark, tables_dir))


def check_tails(spark, tables_dir):
    return q.check_tails(survey.respondents(spark, tables_dir))


def check_censoring(spark, tables_dir):
    return q.check_censoring(Tables(spark, tables_dir).survey_responses)


def check_nonresponse_pattern(spark, tables_dir):
    return q.check_nonresponse_pattern(_rc_with_raw(spark, tables_dir, ("tools_used", "languages")))


def check_gap_hypotheses(spark, tables_dir):
    return q.check_gap_hypotheses(Tables(spark, tables_dir).survey_responses)


def check_multiselect_loss(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return q.check_multiselect_loss(t.survey_responses, t.survey_questions)


def check_published_count(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return q.check_published_count(t.survey_responses, t.published_counts)


# --- cube checks ------------------------------------------------------------------

def _all_cells(spark, tables_dir) -> DataFrame:
    records = cube_records(Tables(spark, tables_dir).cube_files)
    return cb.cube_cells(records, cb.file_roles(records))


def check_duplicate_cells(spark, tables_dir):
    return q.check_duplicate_cells(_all_cells(spark, tables_dir))


def check_precision_mix(spark, tables_dir):
    return q.check_precision_mix(cubes.telework_estimates_clean(spark, tables_dir))


def check_control_totals(spark, tables_dir):
    estimates = cubes.telework_estimates_clean(spark, tables_dir, check_totals=False)
    return cb.control_total_check(estimates, Tables(spark, tables_dir).control_totals)


def check_ranges(spark, tables_dir):
    return q.check_ranges(cubes.telework_estimates_clean(spark, tables_dir), cubes.occupation_series_clean(spark, tables_dir))


def check_suppression(spark, tables_dir):
    return q.check_suppression(cubes.telework_estimates_clean(spark, tables_dir),
                               cubes.occupation_series_clean(spark, tables_dir))


def check_header_row(spark, tables_dir):
    return q.check_header_row(cube_records(Tables(spark, tables_dir).cube_files))


def check_freshness(spark, tables_dir):
    return q.check_freshness(Tables(spark, tables_dir).survey_responses, cubes.telework_estimates_clean(spark, tables_dir),
                             cubes.occupation_series_clean(spark, tables_dir))


def check_inclusion_exclusion(spark, tables_dir):
    return q.check_inclusion_exclusion(cubes.telework_estimates_clean(spark, tables_dir))


def check_hierarchy_sum(spark, tables_dir):
    return q.check_hierarchy_sum(cubes.occupation_series_clean(spark, tables_dir))


def check_cross_source_gap(spark, tables_dir):
    return q.check_cross_source_gap(cubes.telework_estimates_clean(spark, tables_dir),
                                    cubes.occupation_series_clean(spark, tables_dir))


def check_availability(spark, tables_dir):
    return q.check_availability(cubes.telework_estimates_clean(spark, tables_dir))


# --- history, state and gate ---------------------------------------------------------

def history_upsert(spark, tables_dir):
    """The check history; run ids that are unresolved templates are left out and logged with their number of events."""
    events = Tables(spark, tables_dir).check_events
    for row in q.rejected_template_runs(events).orderBy("run_id").toLocalIterator():
        logging.getLogger(__name__).warning("run id %s is an unresolved template: %d events rejected", row["run_id"], row["events"])
    return q.history_upsert(events)


def run_history_summary(spark, tables_dir):
    return q.run_history_summary(q.history_upsert(Tables(spark, tables_dir).check_events))


def quality_gate(spark, tables_dir):
    return q.quality_gate(q.history_upsert(Tables(spark, tables_dir).check_events))


def scoped_sync_merge(spark, tables_dir):
    events = Tables(spark, tables_dir).check_events
    cutoff = F.timestamp_seconds(F.lit(SYNC_CUTOFF_EPOCH))
    target = q.latest_per_check(events.filter(F.col("executed_at") < cutoff))
    source = q.latest_per_check(events.filter((F.col("executed_at") >= cutoff) & (F.col("layer") == SYNC_SCOPE_LAYER)))
    return q.scoped_sync_merge(target, source, F.col("layer") == SYNC_SCOPE_LAYER)


# Header names of the CSV exports and the survey field each one answers.
EXPORT_FIELDS = {
    "RespId": "response_id", "Branch": "main_branch", "EmployStatus": "employment", "WorkMode": "work_mode",
    "Nation": "country", "CompanySize": "org_size", "RoleType": "dev_type", "CodingYears": "years_code",
    "PayUSD": "comp_usd", "JobScore": "job_sat", "ToolsHaveUsed": "tools_used", "Comments": "comments",
}


def survey_csv_ingest(spark, tables_dir, loaded_at_epoch: float = 0.0, batch_id: str = "csv-ingest"):
    """Scan the accepted landed CSV exports as all-text rows, tagged with wave and landing audit columns."""
    from wavestat.operators.store import staged, stamp_audit

    t = Tables(spark, tables_dir)
    headers = staged(landing.accepted_csv_headers(t.landing_files), "csv_headers")
    # The columns of the result: every header name once, in the order of the headers.
    names = [r[0] for r in headers.groupBy("column_name").agg(F.min("position").alias("at")).orderBy("at", "column_name").collect()]
    accepted = headers.select("file_id", "path", "wave").distinct()
    rows = landing.scan_csv_files(t.landing_files.join(accepted, "file_id", "left_semi")).join(accepted, "file_id")
    named = rows.select(*[F.col("fields")[n].alias(n) for n in names], "wave", F.col("path").alias("landed_path"))
    return stamp_audit(named, "survey_export", loaded_at_epoch, batch_id, F.col("landed_path")).drop("landed_path")


def wave_union(spark, tables_dir):
    """The CSV exports of every wave projected onto the survey fields; a field a wave lacks is NULL."""
    rows = survey_csv_ingest(spark, tables_dir)
    cols = [F.col(f"`{src}`").alias(dst) if src in rows.columns else F.lit(None).cast("string").alias(dst)
            for src, dst in EXPORT_FIELDS.items()]
    return rows.select("wave", *cols, F.col("_source_file").alias("source_file"))
