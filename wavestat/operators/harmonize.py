"""Harmonising survey waves into one typed respondent table.

The clean table keeps one row per (wave, response_id). Repeated landed rows
are exact copies, so de-duplication is an aggregate with map-side combining:
even a key landed many times sends one row per map task to the shuffle.
Lookups against the crosswalk and the size labels are broadcast joins; both
are configuration tables loaded behind a row bound (see ``sources.crosswalk``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.functions.numbers import (
    censored_years,
    ordinal_band,
    outside_range,
    parse_decimal,
    within_range_or_null,
)
from wavestat.functions.text import any_item, blank_to_null, clean_answer, first_item

RESPONSE_KEY = ["wave", "response_id"]

# The focus country of the estimates.
FOCUS_COUNTRY = "Veridia"

# Multi-select items that put a respondent in scope.
EMPLOYED_ITEM = "Employed"
SELF_EMPLOYED_ITEM = "Independent contractor or self-employed"

# Plausible yearly pay in US dollars and the satisfaction scale.
PAY_RANGE = (1_000.0, 1_000_000.0)
SATISFACTION_RANGE = (0.0, 10.0)

NOT_ANSWERED = "Not answered"

CLEAN_COLUMNS = [
    "wave", "response_id", "employed", "self_employed", "working", "work_mode", "comparable",
    "country", "is_focus", "org_size_band", "org_size_rank", "main_role", "years_coding",
    "experience_band", "pay_usd", "pay_outlier", "job_satisfaction",
]

RAW_ANSWER_COLUMNS = [
    "main_branch", "employment", "work_mode", "country", "org_size", "dev_type", "years_code",
    "comp_usd", "job_sat", "tools_used", "languages", "comments",
]


def distinct_responses(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (wave, response_id); rows sharing that key are copies.

    De-duplicating on the key (not on whole rows) lets the optimizer prune
    every column a consumer does not use out of the scan and the shuffle, and
    keeps exactly one row per key even if copies ever differed.
    """
    if columns is not None:
        keep = list(dict.fromkeys(RESPONSE_KEY + columns))
        responses = responses.select(*keep)
        # Copies are equal in every answer, so this is one row per key, and it aggregates by hash without a sort.
        return responses.distinct()
    return responses.dropDuplicates(RESPONSE_KEY)


def employed_flag(employment) -> F.Column:
    return any_item(clean_answer(employment), lambda x: (x == EMPLOYED_ITEM) | x.startswith(EMPLOYED_ITEM + ","))


def self_employed_flag(employment) -> F.Column:
    return any_item(clean_answer(employment), lambda x: x == SELF_EMPLOYED_ITEM)


def mode_label(work_mode) -> F.Column:
    """The crosswalk lookup text of a work-mode answer."""
    return clean_answer(work_mode)


def attach_mode_rules(df: DataFrame, rules: DataFrame, label_col: str = "mode_label") -> DataFrame:
    """Left join to the rules of the same wave, NULL label matching a NULL rule label."""
    r = F.broadcast(rules.select(
        F.col("wave").alias("rule_wave"),
        F.col("source_label").alias("rule_label"),
        F.col("canonical_label").alias("work_mode_canonical"),
        F.col("comparable").alias("rule_comparable"),
    ))
    cond = (F.col("wave") == F.col("rule_wave")) & F.col(label_col).eqNullSafe(F.col("rule_label"))
    return df.join(r, cond, "left")


def respondent_clean(responses: DataFrame, rules: DataFrame, sizes: DataFrame, carry: tuple = ()) -> DataFrame:
    """The typed respondent table: canonical work mode, scope flags, bands and validated values.

    ``carry`` names raw columns to keep beside the clean ones as ``raw_<name>``,
    for checks that compare a raw answer with its cleaned form without joining
    the clean table back to the raw one.
    """
    used = ["employment", "work_mode", "country", "org_size", "dev_type", "years_code", "comp_usd", "job_sat"]
    base = distinct_responses(responses, used + [c for c in carry if c not in used])
    carried = [F.col(c).alias(f"raw_{c}") for c in carry]
    prepared = base.select(
        *carried,
        F.col("wave").cast("int").alias("wave"),
        F.col("response_id").try_cast("bigint").alias("response_id"),
        employed_flag("employment").alias("employed"),
        self_employed_flag("employment").alias("self_employed"),
        mode_label("work_mode").alias("mode_label"),
        F.trim(clean_answer("country")).alias("country"),
        clean_answer("org_size").alias("size_label"),
        first_item(clean_answer("dev_type")).alias("main_role"),
        censored_years(blank_to_null("years_code")).alias("years_coding"),
        parse_decimal(clean_answer("comp_usd")).alias("pay_usd"),
        within_range_or_null(parse_decimal(clean_answer("job_sat")), *SATISFACTION_RANGE).alias("job_satisfaction"),
    )
    with_mode = attach_mode_rules(prepared, rules)
    size_lookup = sizes.select(
        F.col("source_label").alias("size_source"),
        F.col("band").alias("org_size_band"),
        F.col("band_rank").cast("int").alias("org_size_rank"),
    )
    with_size = with_mode.join(size_lookup, F.col("size_label") == F.col("size_source"), "left")
    return with_size.select(
        "wave",
        "response_id",
        "employed",
        "self_employed",
        (F.col("employed") | F.col("self_employed")).alias("working"),
        F.col("work_mode_canonical").alias("work_mode"),
        F.col("rule_comparable").alias("comparable"),
        "country",
        F.coalesce(F.col("country") == FOCUS_COUNTRY, F.lit(False)).alias("is_focus"),
        "org_size_band",
        "org_size_rank",
        "main_role",
        "years_coding",
        ordinal_band("years_coding").alias("experience_band"),
        "pay_usd",
        outside_range("pay_usd", *PAY_RANGE).alias("pay_outlier"),
        "job_satisfaction",
        *[f"raw_{c}" for c in carry],
    )


def unmapped_labels(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """(wave, label, responses) for work-mode answers no rule of their wave maps."""
    base = distinct_responses(responses, ["work_mode"]).select(
        F.col("wave").cast("int").alias("wave"),
        blank_to_null("work_mode").alias("label"),
    )
    joined = attach_mode_rules(base, rules, "label")
    return (
        joined.filter(F.col("rule_wave").isNull())
        .groupBy("wave", "label")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def require_all_mapped(responses: DataFrame, rules: DataFrame) -> None:
    """Stop the clean load, listing (wave, label, count), when an answer has no rule."""
    missing = unmapped_labels(responses, rules).orderBy("wave", "label").collect()
    if missing:
        listed = "; ".join(f"{r['wave']}: {r['label']!r} x{r['responses']}" for r in missing)
        raise ValueError(f"work-mode answers without a crosswalk rule: {listed}")


def multiselect_flags(responses: DataFrame) -> DataFrame:
    """Respondents per wave by (employed, self_employed), the basis of the working population."""
    base = distinct_responses(responses, ["employment"]).select(
        F.col("wave").cast("int").alias("wave"),
        employed_flag("employment").alias("employed"),
        self_employed_flag("employment").alias("self_employed"),
    )
    return (
        base.groupBy("wave", "employed", "self_employed")
        .agg(F.count(F.lit(1)).alias("responses"))
        .select("wave", "employed", "self_employed",
                (F.col("employed") | F.col("self_employed")).alias("working"), "responses")
    )


def ordinal_bands(responses: DataFrame) -> DataFrame:
    """Each distinct coding-experience text with its capped years and band."""
    base = distinct_responses(responses, ["years_code"])
    counted = base.groupBy("years_code").agg(F.count(F.lit(1)).alias("responses"))
    years = censored_years(blank_to_null("years_code"))
    return counted.select(
        "years_code", "responses", years.alias("years_coding"), ordinal_band(years).alias("experience_band")
    )
