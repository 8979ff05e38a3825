"""The whole job: raw loads, clean tables, quality run and gate, star schema, views, model, dictionary.

Every stage writes its tables as full replaces under one warehouse folder and
later stages read those written tables, so each stage starts from a short
lineage, a retried stage recomputes only itself, and a rerun after a stop at
any point yields the same tables as an uninterrupted run. A failed stage or a
gate decision to stop halts every stage after it and leaves their tables as they
were. The checks of the facts follow the facts; a failure there halts the rest.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wavestat.functions.text import sql_literal
from wavestat.operators import cube as cb
from wavestat.operators import estimate as est
from wavestat.operators import harmonize as hz
from wavestat.operators import model as md
from wavestat.operators import profile as pf
from wavestat.operators import quality as q
from wavestat.operators import questionnaire as qn
from wavestat.operators import series as sr
from wavestat.operators import star as st
from wavestat.operators import store
from wavestat.operators.documentation import documented, register_table
from wavestat.operators.release import write_rules
from wavestat.plans import checks
from wavestat.session import new_run_folder
from wavestat.sources import landing
from wavestat.sources.crosswalk import load_crosswalk, load_size_labels, survey_waves
from wavestat.sources.cube_json import cube_records, require_valid_shape
from wavestat.sources.tables import INPUT_TABLES, Tables, table_path


def cube_rules() -> dict:
    """NOT NULL, range and key rules checked before a clean cube table is written."""
    return {
        "telework_estimates_clean": (
            [q.not_null("territory_code"), q.not_null("modality_code"), q.not_null("level"), q.not_null("year"),
             q.check("share_range", F.col("share_pct").isNull() | F.col("share_pct").between(0, 100)),
             q.check("persons_nonnegative", F.col("persons_k").isNull() | (F.col("persons_k") >= 0))],
            ["territory_code", "modality_code"],
        ),
        "occupation_series_clean": (
            [q.not_null("territory_code"), q.not_null("period_code"), q.not_null("activity_code"), q.not_null("year"),
             q.not_null("quarter"), q.check("quarter_range", F.col("quarter").between(1, 4)),
             q.check("persons_nonnegative", F.col("persons_k").isNull() | (F.col("persons_k") >= 0))],
            ["territory_code", "period_code", "activity_code"],
        ),
    }


class Warehouse:
    """Named Parquet tables under one folder, written as full replaces and read back by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def save(self, name: str, df: DataFrame, comments: dict | None = None) -> DataFrame:
        out = store.table_overwrite(df, self.path(name), comments)
        self.rows[name] = out.count()
        return out

    def read(self, name: str) -> DataFrame:
        return store.read_current(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return store.current_version(self.spark, self.path(name)) is not None

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(sorted(self.rows.items()), "table_name string, rows bigint")


def default_root(spark: SparkSession) -> str:
    """A folder of its own for every run whose caller names none, so that runs do not meet."""
    return new_run_folder(spark, "warehouse")


# --- stages ---------------------------------------------------------------------

def stage_raw(wh: Warehouse, t: Tables, run_id: str = "local-run", loaded_at_epoch: float = 0.0, strict_landing: bool = False) -> None:
    """Load the raw tables; missing, unresolved or wrong files stop a strict load before any table changes, and are logged otherwise."""
    try:
        landing.require_clean_landing(landing.landing_file_audit(t.landing_files, t.landing_manifest))
    except landing.LandingProblems as problems:
        if strict_landing:
            raise
        logging.getLogger(__name__).error("%s", problems)
    records = cube_records(t.cube_files)
    require_valid_shape(records)
    wh.save("cube_raw_load", store.stamp_audit(records, "statistics_api", loaded_at_epoch, run_id, F.col("path")))
    wh.save("survey_csv_headers", landing.accepted_csv_headers(t.landing_files))
    wh.save("survey_csv_ingest", checks.survey_csv_ingest(wh.spark, t.tables_dir, loaded_at_epoch, run_id))


def stage_clean(wh: Warehouse, t: Tables, crosswalk: DataFrame) -> None:
    responses = t.survey_responses
    rules = wh.save("crosswalk_load", load_crosswalk(crosswalk, survey_waves(responses)))
    sizes = load_size_labels(t.org_size_labels)
    hz.require_all_mapped(responses, rules)
    rc = hz.respondent_clean(responses, rules, sizes)
    store.guarded_write(rc, wh.path("respondent_clean"), q.respondent_rules(), hz.RESPONSE_KEY)
    wh.rows["respondent_clean"] = wh.read("respondent_clean").count()
    records = wh.read("cube_raw_load")
    for cube_name, build, checks in (
        (cb.TELEWORK, cb.telework_estimates, cb.require_telework_cells),
        (cb.OCCUPATION, cb.occupation_series, cb.require_occupation_cells),
    ):
        part = records.filter(F.col("cube_name") == cube_name)
        roles = cb.file_roles(part)
        cb.require_complete_roles(roles)
        cells = cb.cube_cells(part, roles)
        cb.require_decodable(cells)
        checks(cells)
        name = "telework_estimates_clean" if cube_name == cb.TELEWORK else "occupation_series_clean"
        rules, key = cube_rules()[name]
        built = store.staged(build(cells), name)
        if cube_name == cb.TELEWORK:
            cb.require_control_totals(built, t.control_totals)
        store.guarded_write(built, wh.path(name), rules, key)
        wh.rows[name] = wh.read(name).count()


def declared_checks(t: Tables) -> dict[str, Row]:
    """What each check of a run is declared to cover, expect and lead to, by check id."""
    return {r["check_id"]: r for r in t.check_declarations.collect()}


def _ledger_row(declared: Row, df: DataFrame, verdict: F.Column | None, measured: F.Column, run_id: str,
                executed_at_epoch: float) -> DataFrame:
    """One ledger row summarising a check's result rows as its declaration says.

    ``rows_affected`` adds up the declared columns that count affected rows; it is NULL where a check counts none.
    """
    found = F.lit(declared["clear_verdict"])
    if verdict is not None:
        found = (F.when(F.count_if(verdict == "fail") > 0, "fail").when(F.count_if(verdict == "review") > 0, "review")
                 .otherwise(found))
    counts = [F.coalesce(F.sum(F.abs(F.col(c).cast("bigint"))), F.lit(0)) for c in declared["affected_columns"]]
    affected = sum(counts[1:], counts[0]) if counts else F.lit(None)
    told = [F.lit(declared[c]).cast("string").alias(c) for c in ("check_id", "layer", "table_name", "attribute", "dimension")]
    return df.agg(found.alias("verdict"), measured.cast("string").alias("measured"), affected.cast("bigint").alias("rows_affected")).select(
        F.lit(run_id).alias("run_id"), *told, "verdict", "measured", F.lit(declared["expected"]).cast("string").alias("expected"),
        "rows_affected", F.lit(declared["severity"]).alias("severity"), F.timestamp_seconds(F.lit(executed_at_epoch)).alias("executed_at"),
        F.when(F.col("verdict").isin("fail", "review"), declared["treatment"]).otherwise("none").alias("treatment"),
    )


def check_ledger(wh: Warehouse, t: Tables, run_id: str, executed_at_epoch: float) -> DataFrame:
    """Every check that needs no facts, one typed ledger row per check id."""
    responses = t.survey_responses
    rc = wh.read("respondent_clean")
    rules = wh.read("crosswalk_load")
    sizes = load_size_labels(t.org_size_labels)
    rc_raw = hz.respondent_clean(responses, rules, sizes, carry=("org_size", "tools_used", "languages"))
    tw = wh.read("telework_estimates_clean")
    occ = wh.read("occupation_series_clean")
    records = wh.read("cube_raw_load")
    cells = cb.cube_cells(records, cb.file_roles(records))
    grid = qn.question_presence_grid(t.survey_questions)
    V = F.col("verdict")
    specs: list[tuple] = [
        ("C01", q.check_null_rate(rc), None, F.max("missing_pct")),
        ("C02", q.check_conditional_nulls(rc), V, F.max("missing_pct")),
        ("C03", q.check_structural_absence(responses, grid), V, F.min("null_pct")),
        ("C04", landing.check_column_presence(wh.read("survey_csv_headers")), None, F.count_if("present")),
        ("C05", q.check_option_drift(responses), None, F.sum(F.size("added"))),
        ("C06", q.check_category_coverage(responses, hz.unmapped_labels(responses, rules)), V, F.sum("unmapped_responses")),
        ("C07", q.check_encoding(rc_raw), V, F.sum("raw_curly")),
        ("C08", q.check_format(responses), None, F.sum("off_pattern")),
        ("C09", q.check_key_scope(responses), V, F.sum("repeated_rows")),
        ("C10", q.check_duplicate_cells(cells), V, F.sum("surplus_records")),
        ("C11", q.check_summary_stats(rc), None, F.max("median_pay")),
        ("C12", q.check_subsample_size(rc), None, F.min("subgroup")),
        ("C13", q.check_precision_mix(tw), V, F.max("max_cv_all")),
        ("C14", cb.control_total_check(tw, t.control_totals), V, F.max("diff")),
        ("C16", q.check_published_count(responses, t.published_counts), None, F.sum("loaded_rows")),
        ("C17", q.check_domain(rc), V, F.sum("outside")),
        ("C18", q.check_ranges(tw, occ),
         F.when(F.col("out_of_range") == 0, "pass").otherwise("fail"), F.sum("out_of_range")),
        ("C19", q.check_tails(rc), None, F.sum("above")),
        ("C20", q.check_censoring(responses), V, F.sum("lost")),
        ("C21", q.check_header_row(records), V, F.sum("label_rows")),
        ("C22", q.check_freshness(responses, tw, occ), None, F.max("lag_years")),
        ("C23", q.check_inclusion_exclusion(tw),
         F.when(F.coalesce(F.col("union_ok"), F.lit(True)) & (F.col("nesting_violations") == 0), "pass").otherwise("fail"),
         F.max(F.abs("union_gap"))),
        ("C24", q.check_hierarchy_sum(occ),
         F.when(F.col("within") & F.coalesce(F.col("subgroup_ok"), F.lit(True)), "pass").otherwise("fail"),
         F.max(F.abs("gap"))),
        ("C25", q.check_cross_source_gap(tw, occ), None, F.max("gap_pct")),
        ("C26", q.check_nonresponse_pattern(rc_raw), None, F.max("missing_pct")),
        ("C27", q.check_suppression(tw, occ), V, F.sum("cells")),
        ("C28", q.check_availability(tw), None, F.sum("with_numbers")),
        ("C29", q.check_gap_hypotheses(responses), None, F.sum("repeated_rows")),
        ("C30", q.check_multiselect_loss(responses, t.survey_questions), V, F.sum("dropped_items")),
    ]
    declared = declared_checks(t)
    out = None
    for check_id, df, verdict, measured in specs:
        row = _ledger_row(declared[check_id], df, verdict, measured, run_id, executed_at_epoch)
        out = row if out is None else out.unionByName(row)
    return out


FACT_CHECKS = ("C15", "C15.1", "C15.2")


def fact_ledger(wh: Warehouse, t: Tables, run_id: str, executed_at_epoch: float) -> DataFrame:
    """The checks of the facts, each over its part of the integrity report."""
    report, declared, out = wh.read("check_fact_integrity"), declared_checks(t), None
    for check_id in FACT_CHECKS:
        own = report.filter(F.col("fact") == declared[check_id]["part"])
        row = _ledger_row(declared[check_id], own, F.col("verdict"), F.sum("unknown_keys"), run_id, executed_at_epoch)
        out = row if out is None else out.unionByName(row)
    return out


def record_checks(wh: Warehouse, ledger: DataFrame) -> None:
    """Add ledger rows to the history; a retry replaces its own run's row of each check."""
    incoming = ledger.withColumn("attempts", F.lit(1)).select(*q.HISTORY_COLUMNS)
    merged = store.upsert(wh.read("check_history"), incoming, ["run_id", "check_id"]) if wh.has("check_history") else incoming
    wh.save("check_history", merged)


def save_facts(wh: Warehouse, facts: dict[str, DataFrame]) -> None:
    """Replace the facts if all rows of all of them hold their rules; otherwise raise and leave every fact as it was."""
    built = {name: store.staged(fact, name) for name, fact in facts.items()}
    for name, fact in built.items():
        q.require_no_violations(fact, *write_rules(name))
    for name, fact in built.items():
        wh.save(name, fact)


def stage_star(wh: Warehouse, t: Tables, run_id: str, executed_at_epoch: float) -> DataFrame:
    """Dimensions, facts and then the checks of the facts, which join the ledger and the history; returns their rows."""
    rc = wh.read("respondent_clean")
    tw = wh.read("telework_estimates_clean")
    occ = wh.read("occupation_series_clean")
    states = tw.filter("level = 'state'").select("territory_code", "territory_name").unionByName(
        occ.select("territory_code", "territory_name"))
    dims = {
        "dim_period": st.dim_period(rc.select("wave"), tw.select("year"), occ),
        "dim_geography": st.dim_geography(rc.select("country"), states),
        "dim_category": st.dim_category(wh.read("crosswalk_load")),
        "dim_size_band": st.dim_size_band(load_size_labels(t.org_size_labels)),
        "dim_profile": st.dim_profile(rc),
        "dim_modality": st.dim_modality(tw),
        "dim_activity": st.dim_activity(occ),
    }
    for name, df in dims.items():
        wh.save(name, df)
    written = {name: wh.read(name) for name in dims}
    report = wh.save("dimension_integrity", st.dimension_integrity(written))
    st.require_dimension_integrity(report)
    rc_raw = hz.respondent_clean(t.survey_responses, wh.read("crosswalk_load"), load_size_labels(t.org_size_labels),
                                 carry=("org_size",))
    save_facts(wh, {
        "fact_response": st.fact_response(rc_raw, written["dim_category"]),
        "fact_estimate": st.fact_estimate(tw, written["dim_geography"], written["dim_modality"]),
        "fact_series": st.fact_series(occ, written["dim_period"], written["dim_geography"], written["dim_activity"]),
    })
    integrity = (st.fact_integrity("fact_response", rc, wh.read("fact_response"))
                 .unionByName(st.fact_integrity("fact_estimate", tw, wh.read("fact_estimate")))
                 .unionByName(st.fact_integrity("fact_series", occ, wh.read("fact_series"))))
    wh.save("check_fact_integrity", integrity)
    found = fact_ledger(wh, t, run_id, executed_at_epoch)
    ledger = wh.read("check_ledger").filter(F.col("run_id") == run_id) if wh.has("check_ledger") else None
    if ledger is not None and not ledger.isEmpty():
        whole = ledger.filter(~F.col("check_id").isin(*FACT_CHECKS)).unionByName(found)
        found = wh.save("check_ledger", whole).filter(F.col("check_id").isin(*FACT_CHECKS))
    record_checks(wh, found)
    return found


VIEWS = ("category_share_trend", "stratum_scenario_rates", "share_within_group", "focus_vs_rest", "segment_rates",
         "score_summary", "cv_interval", "year_over_year", "scenario_sizing")


def analysis_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The nine views answering the remote-work questions, from the written clean tables."""
    rc = wh.read("respondent_clean")
    tw = wh.read("telework_estimates_clean")
    occ = wh.read("occupation_series_clean")
    summary = est.score_summary(rc)
    transfer = sr.rate_transfer(occ, tw)
    return {
        "category_share_trend": est.category_share_trend(rc),
        "stratum_scenario_rates": est.stratum_scenario_rates(rc),
        "share_within_group": est.share_within_group(rc),
        "focus_vs_rest": est.focus_vs_rest(rc),
        "segment_rates": est.segment_rates(rc),
        "score_summary": summary,
        "cv_interval": sr.cv_interval(tw),
        "year_over_year": sr.year_over_year(sr.moving_average_full(occ)),
        "scenario_sizing": sr.scenario_sizing(transfer, tw, sr.survey_rate(rc)),
    }


def stage_views(wh: Warehouse) -> None:
    for name, df in analysis_views(wh).items():
        exported = store.export_csv(df, os.path.join(wh.root, "exports", name))
        wh.rows[name] = exported.count()


def stage_model(wh: Warehouse) -> None:
    spark = wh.spark
    cells = wh.save("binomial_cells", md.binomial_cells(wh.read("respondent_clean")))
    fit = md.fit_logit(cells)
    wh.save("logistic_odds_ratios", spark.createDataFrame(md.odds_ratio_rows(fit), md.ODDS_SCHEMA))
    wh.save("quasi_binomial_dispersion", spark.createDataFrame([md.dispersion_row(fit)], md.DISPERSION_SCHEMA))
    wh.save("wald_contrasts", spark.createDataFrame(md.wave_contrast_rows(fit), md.CONTRAST_SCHEMA))


def stage_dictionary(wh: Warehouse, t: Tables) -> None:
    wh.save("data_dictionary", pf.data_dictionary({name: getattr(t, name) for name in INPUT_TABLES}))


def stage_quality(wh: Warehouse, t: Tables, run_id: str, executed_at_epoch: float) -> DataFrame:
    """Ledger of this run, its history, then the gate over all checks that need no facts."""
    ledger = wh.save("check_ledger", check_ledger(wh, t, run_id, executed_at_epoch))
    record_checks(wh, ledger)
    return wh.save("quality_gate", q.quality_gate(ledger, [c for c in q.DECLARED_CHECKS if c not in FACT_CHECKS]))


# --- entry points --------------------------------------------------------------------

STAGES = ("raw", "clean", "quality", "star", "views", "model", "dictionary")


def run_pipeline(spark: SparkSession, tables_dir: str, run_id: str, crosswalk_path: str | None = None,
                 wh: Warehouse | None = None, executed_at_epoch: float = 0.0, enforce_gate: bool = True,
                 stages=STAGES, strict_landing: bool = False) -> Warehouse:
    """Run the stages in dependency order; a failed stage or gate stop raises and blocks the ones after it."""
    t = Tables(spark, tables_dir)
    crosswalk = t.mode_crosswalk if crosswalk_path is None else spark.read.parquet(crosswalk_path)
    wh = wh or Warehouse(spark, default_root(spark))
    steps: dict[str, Callable[[], object]] = {
        "raw": lambda: stage_raw(wh, t, run_id, executed_at_epoch, strict_landing),
        "clean": lambda: stage_clean(wh, t, crosswalk),
        "quality": lambda: stage_quality(wh, t, run_id, executed_at_epoch),
        "star": lambda: stage_star(wh, t, run_id, executed_at_epoch),
        "views": lambda: stage_views(wh),
        "model": lambda: stage_model(wh),
        "dictionary": lambda: stage_dictionary(wh, t),
    }
    for name in STAGES:
        if name not in stages:
            continue
        result = steps[name]()
        if name == "quality" and enforce_gate:
            q.enforce_gate(result, run_id)
        if name == "star" and enforce_gate and (failed := [r["check_id"] for r in result.filter("verdict = 'fail'").collect()]):
            raise q.GateStopped(f"run {run_id} stopped: the facts fail {', '.join(failed)}")
    return wh


def full_refresh(spark: SparkSession, tables_dir: str, run_id: str = "local-run", crosswalk_path: str | None = None,
                 root: str | None = None, raise_on_stop: bool = False) -> DataFrame:
    """Run the whole job and list every table it wrote with its row count.

    A stop by the gate or the checks of the facts halts the later stages. It is logged as an
    error and the tables written up to it are listed; with ``raise_on_stop``, as a
    scheduled task needs it, the job fails with ``GateStopped`` instead, and with
    ``LandingProblems`` before it loads anything if landed files are not as expected.
    """
    wh = Warehouse(spark, root or default_root(spark))
    try:
        run_pipeline(spark, tables_dir, run_id, crosswalk_path, wh, strict_landing=raise_on_stop)
    except q.GateStopped as stop:
        if raise_on_stop:
            raise
        logging.getLogger(__name__).error("%s", stop)
    return wh.summary()


def star_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the dimensions and facts (after the raw and clean stages) and list them with row counts."""
    wh = Warehouse(spark, root or default_root(spark))
    run_pipeline(spark, tables_dir, "star-build", wh=wh, stages=("raw", "clean", "star"), enforce_gate=False)
    return wh.summary()


def quality_run(spark: SparkSession, tables_dir: str, run_id: str = "quality-run", root: str | None = None) -> DataFrame:
    """Run every check, save the ledger and the history, and return the ledger with the gate decision."""
    wh = Warehouse(spark, root or default_root(spark))
    run_pipeline(spark, tables_dir, run_id, wh=wh, stages=("raw", "clean", "quality", "star"), enforce_gate=False)
    gate = wh.read("quality_gate").select("run_id", "decision")
    return wh.read("check_ledger").join(gate, "run_id", "left")


def analysis_views_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute the nine analysis views from the clean tables and export each as headed CSV."""
    wh = Warehouse(spark, root or default_root(spark))
    run_pipeline(spark, tables_dir, "views", wh=wh, stages=("raw", "clean", "views"))
    return spark.createDataFrame(
        sorted((name, wh.rows[name]) for name in VIEWS),
        "view_name string, rows bigint")


def check_ledger_job(spark: SparkSession, tables_dir: str, run_id: str = "ledger-run", root: str | None = None) -> DataFrame:
    """The typed ledger of one run of every check."""
    wh = Warehouse(spark, root or default_root(spark))
    run_pipeline(spark, tables_dir, run_id, wh=wh, stages=("raw", "clean", "quality", "star"), enforce_gate=False)
    return wh.read("check_ledger")


# Tables of the catalogue beside the landed ones.
DOCUMENTED = ("respondent_clean", "telework_estimates_clean", "occupation_series_clean", "dim_period", "dim_geography", "dim_category",
              "dim_size_band", "dim_profile", "dim_modality", "dim_activity", "fact_response", "fact_estimate", "fact_series")


def catalog_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, database: str = "wavestat") -> DataFrame:
    """Put the landed, clean and star tables into the session catalogue with their comments and tags.

    Returns the data dictionary of all of them, with the comments and tags read back from the catalogue.
    """
    wh = Warehouse(spark, root or default_root(spark))
    run_pipeline(spark, tables_dir, "catalog", wh=wh, stages=("raw", "clean", "star"), enforce_gate=False)
    t = Tables(spark, tables_dir)
    # One entry for each table and column.
    entries = {r["object_name"]: r for r in t.catalog_entries.collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_literal(wh.path('catalogue'))}")
    folders = {name: table_path(tables_dir, name) for name in INPUT_TABLES} | {name: store.current_version(spark, wh.path(name)) for name in DOCUMENTED}
    for name, folder in folders.items():
        register_table(spark, database, name, folder, entries)
    told = documented(spark, database)
    tables = told.where("column_name is null").select("table_name", F.col("comment").alias("table_comment"), F.col("tags").alias("table_tags"))
    dictionary = pf.data_dictionary({name: spark.read.parquet(folder) for name, folder in folders.items()})
    return dictionary.join(told, ["table_name", "column_name"], "left").join(tables, "table_name", "left")
