"""Every named job of the library, by name, for the command line and the tests."""

from __future__ import annotations

from wavestat.plans import checks, cubes, model, pipeline, profiles, star, storage, survey

_MODULES = {
    survey: [
        "crosswalk_load", "unmapped_labels", "multiselect_flags", "ordinal_bands", "respondent_clean",
        "category_share_trend", "ambiguous_category_bounds", "stratum_scenario_rates", "standardized_rate",
        "nonresponse_bounds", "share_within_group", "focus_vs_rest", "pooled_wave_rate", "segment_rates",
        "min_base_ranking", "top_bottom_k", "score_summary", "standardized_mean", "effect_size", "quantile_summary",
        "raked_remote_rate", "remote_pay_premium", "public_release",
    ],
    cubes: [
        "cube_raw_load", "symbol_decode", "telework_estimates_clean", "occupation_series_clean",
        "moving_average_full", "year_over_year", "latest_period_snapshot", "series_total", "cv_interval",
        "rate_transfer", "scenario_sizing", "concentration_share", "territory_report",
    ],
    checks: [
        "question_presence_grid", "multiselect_detection", "survey_csv_headers", "survey_csv_ingest", "wave_union", "column_question_match", "check_column_presence",
        "landing_file_audit", "rule_violations", "check_null_rate", "check_conditional_nulls",
        "check_structural_absence", "check_option_drift", "check_category_coverage", "check_encoding",
        "check_format", "check_key_scope", "check_summary_stats", "check_subsample_size", "check_domain",
        "check_tails", "check_censoring", "check_nonresponse_pattern", "check_gap_hypotheses",
        "check_multiselect_loss", "check_published_count", "check_duplicate_cells", "check_precision_mix",
        "check_control_totals", "check_ranges", "check_suppression", "check_header_row", "check_freshness",
        "check_inclusion_exclusion", "check_hierarchy_sum", "check_cross_source_gap", "check_availability",
        "history_upsert", "run_history_summary", "quality_gate", "scoped_sync_merge",
    ],
    star: [
        "dim_period", "dim_geography", "dim_category", "dim_size_band", "dim_profile", "dim_modality",
        "dim_activity", "surrogate_key", "dimension_integrity", "fact_response", "fact_estimate", "fact_series",
        "check_fact_integrity", "star_join", "star_publish", "technology_remote_gap",
    ],
    profiles: [
        "raw_column_profile", "value_domain", "option_domain", "raw_validity_profile", "iqr_outliers_exact",
        "iqr_outliers_approx", "attribute_quality_profile", "data_dictionary", "profile_export",
    ],
    model: ["binomial_cells", "logistic_odds_ratios", "quasi_binomial_dispersion", "wald_contrasts"],
    storage: ["guarded_write", "result_export", "snapshot_diff", "table_fingerprint", "ingest_shape_check", "wave_intake", "column_backfill"],
    pipeline: ["full_refresh", "star_build", "quality_run", "analysis_views_refresh", "catalog_refresh"],
}

JOBS = {name: getattr(module, name) for module, names in _MODULES.items() for name in names}
JOBS["check_ledger"] = pipeline.check_ledger_job
