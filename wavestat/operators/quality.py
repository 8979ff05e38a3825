"""Data-quality checks: write rules, survey checks, cube checks, ledger, history and gate.

Every check is a DataFrame computed by grouped aggregation over the table it
inspects; checks over one table measure all their quantities in one pass.
They return typed measurements, and a verdict where the check defines one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavestat.functions.keys import row_hash
from wavestat.functions.numbers import (
    EXPERIENCE_BANDS,
    HIGH_CENSOR_LABEL,
    LOW_CENSOR_LABEL,
    YEARS_CAP,
    censored_years,
    is_integer_text,
    pct,
)
from wavestat.functions.text import CURLY_QUOTES, blank_to_null, is_filled
from wavestat.operators.estimate import HYBRID, ON_SITE, REMOTE, FLEXIBLE
from wavestat.operators.harmonize import (
    NOT_ANSWERED,
    RAW_ANSWER_COLUMNS,
    RESPONSE_KEY,
    distinct_responses,
)
from wavestat.operators.quantiles import exact_percentiles

VERDICTS = ("pass", "fail", "review", "explained", "measured", "recorded")
CANONICAL_MODES = (REMOTE, HYBRID, ON_SITE, FLEXIBLE, NOT_ANSWERED)
SURVEY_WAVES = (2021, 2025)


def _count() -> Column:
    return F.count(F.lit(1))


def _verdict(ok: Column, bad: str = "fail") -> Column:
    return F.when(ok, F.lit("pass")).otherwise(F.lit(bad))


# --- write rules (NOT NULL, CHECK, key) -------------------------------------

@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column  # TRUE when a row breaks the rule


def not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", F.col(column).isNull())


def check(name: str, condition: Column) -> Rule:
    """A CHECK rule: a row violates it only when the condition is FALSE (NULL passes)."""
    return Rule(name, F.coalesce(~condition, F.lit(False)))


def respondent_rules() -> list[Rule]:
    rules = [not_null(c) for c in ("wave", "response_id", "work_mode", "comparable", "employed", "self_employed", "working")]
    rules += [
        check("wave_domain", F.col("wave").between(*SURVEY_WAVES)),
        check("mode_domain", F.col("work_mode").isin(*CANONICAL_MODES)),
        check("years_range", F.col("years_coding").isNull() | F.col("years_coding").between(0, YEARS_CAP)),
        check("satisfaction_range", F.col("job_satisfaction").isNull() | F.col("job_satisfaction").between(0, 10)),
        check("pay_nonnegative", F.col("pay_usd").isNull() | (F.col("pay_usd") >= 0)),
        check("size_rank_range", F.col("org_size_rank").isNull() | F.col("org_size_rank").between(1, 9)),
    ]
    return rules


def rule_violations(df: DataFrame, rules: list[Rule], key: list[str] = RESPONSE_KEY) -> DataFrame:
    """Rows breaking each rule, plus 'key_repeats' (rows minus distinct keys), in one shuffle."""
    per_key = df.groupBy(*key).agg(
        _count().alias("_rows"),
        *[F.count_if(r.violated).alias(r.name) for r in rules],
    )
    totals = per_key.agg(
        *[F.sum(r.name).cast("bigint").alias(r.name) for r in rules],
        F.sum(F.col("_rows") - 1).cast("bigint").alias("key_repeats"),
    )
    names = [r.name for r in rules] + ["key_repeats"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
        for n in names
    ]))
    return totals.select(stacked.alias("r")).select("r.rule", "r.violations")


class RuleViolation(ValueError):
    def __init__(self, broken: dict):
        self.broken = broken
        super().__init__(f"write refused, rules violated: {broken}")


def require_no_violations(df: DataFrame, rules: list[Rule], key: list[str] = RESPONSE_KEY) -> None:
    broken = {r["rule"]: r["violations"] for r in rule_violations(df, rules, key).collect() if r["violations"]}
    if broken:
        raise RuleViolation(broken)


# --- survey checks ----------------------------------------------------------

NULL_RATE_COLUMNS = ("country", "org_size_band", "main_role", "years_coding", "experience_band",
                     "pay_usd", "job_satisfaction", "work_mode")


def _filled_clean(column: str) -> Column:
    if column == "work_mode":
        return F.col(column).isNotNull() & (F.col(column) != NOT_ANSWERED)
    return F.col(column).isNotNull()


def check_null_rate(rc: DataFrame) -> DataFrame:
    """Filled counts and missing % per wave and column, plus totals with wave NULL."""
    per_wave = rc.groupBy("wave").agg(
        _count().alias("rows"), *[F.count_if(_filled_clean(c)).alias(c) for c in NULL_RATE_COLUMNS]
    )
    total = per_wave.agg(
        F.sum("rows").alias("rows"), *[F.sum(c).alias(c) for c in NULL_RATE_COLUMNS]
    ).withColumn("wave", F.lit(None).cast("int"))
    both = per_wave.unionByName(total)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("filled")) for c in NULL_RATE_COLUMNS
    ]))
    long = both.select("wave", F.col("rows").cast("bigint").alias("rows"), stacked.alias("s"))
    return long.select(
        "wave", "s.column_name", "rows", "s.filled", pct(F.col("rows") - F.col("s.filled"), "rows").alias("missing_pct")
    )


CONDITIONAL_COLUMNS = ("work_mode", "org_size_band", "main_role")
MAX_MISSING_PCT = 1.0


def check_conditional_nulls(rc: DataFrame, max_missing_pct: float = MAX_MISSING_PCT) -> DataFrame:
    """Missing % among working respondents for work mode, size and role, per wave."""
    work = F.col("working")
    agg = rc.groupBy("wave").agg(
        F.count_if(work).alias("in_scope"),
        *[F.count_if(work & ~_filled_clean(c)).alias(c) for c in CONDITIONAL_COLUMNS],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in CONDITIONAL_COLUMNS
    ]))
    long = agg.select("wave", "in_scope", stacked.alias("s")).select("wave", "s.column_name", "in_scope", "s.missing")
    mp = pct("missing", "in_scope")
    return long.select(
        "wave", "column_name", "in_scope", "missing", mp.alias("missing_pct"),
        F.when((F.col("in_scope") > 0) & (mp <= max_missing_pct), "pass").otherwise("fail").alias("verdict"),
    )


def check_structural_absence(responses: DataFrame, grid: DataFrame, qname: str = "JobScore",
                             column: str = "job_sat") -> DataFrame:
    """A question absent from a wave is wholly NULL there, and identically worded where asked."""
    nulls = distinct_responses(responses, [column]).groupBy("wave").agg(
        pct(F.count_if(F.col(column).isNull()), _count()).alias("null_pct")
    )
    item = grid.filter(F.col("qname") == qname).select("wave", F.col("present").alias("asked"), "question")
    j = nulls.join(item, "wave", "left").withColumn("asked", F.coalesce(F.col("asked"), F.lit(False)))
    wording = F.size(F.collect_set(F.when(F.col("asked"), F.col("question"))).over(Window.partitionBy(F.lit(1))))
    ok = (~F.col("asked") & (F.col("null_pct") == 100.0)) | (
        F.col("asked") & (F.col("null_pct") < 100.0) & (wording == 1)
    )
    return j.select("wave", "asked", F.when(F.col("asked"), F.col("question")).alias("question"), "null_pct",
                    _verdict(F.coalesce(ok, F.lit(False))).alias("verdict"))


def _options(responses: DataFrame, column: str) -> DataFrame:
    answer = F.when(is_filled(column), F.col(column))
    return distinct_responses(responses, [column]).groupBy("wave").agg(
        F.array_sort(F.collect_set(answer)).alias("options")
    ).withColumn("column_name", F.lit(column))


def check_option_drift(responses: DataFrame, columns=("work_mode", "org_size")) -> DataFrame:
    """Each wave's answer options and what changed from the previous wave present.

    A wave in which nobody answered has no options, and still counts as the
    previous wave of the next one. Only distinct options are gathered.
    """
    opts = None
    for c in columns:
        o = _options(responses, c)
        opts = o if opts is None else opts.unionByName(o)
    w = Window.partitionBy("column_name").orderBy("wave")
    prev = F.lag("options").over(w)
    empty = F.array().cast("array<string>")
    return opts.select(
        "column_name", "wave", "options",
        F.when(prev.isNull(), empty).otherwise(F.array_sort(F.array_except("options", prev))).alias("added"),
        F.when(prev.isNull(), empty).otherwise(F.array_sort(F.array_except(prev, "options"))).alias("removed"),
    )


def check_category_coverage(responses: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Distinct work-mode labels per wave and how many answers lack a rule."""
    base = distinct_responses(responses, ["work_mode"]).groupBy("wave").agg(
        F.count_distinct(blank_to_null("work_mode")).alias("labels"), _count().alias("responses")
    )
    miss = unmapped.groupBy("wave").agg(F.sum("responses").alias("unmapped_responses"))
    j = base.join(miss, "wave", "left").withColumn(
        "unmapped_responses", F.coalesce(F.col("unmapped_responses"), F.lit(0)).cast("bigint")
    )
    return j.select("wave", "labels", "responses", "unmapped_responses",
                    _verdict(F.col("unmapped_responses") == 0).alias("verdict"))


def _has_curly(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.contains(CURLY_QUOTES[0]) | c.contains(CURLY_QUOTES[1]), F.lit(False))


def check_encoding(rc_raw: DataFrame) -> DataFrame:
    """Curly apostrophes in raw size answers land in a band; none survive cleaning.

    Expects the clean table carrying ``raw_org_size``.
    """
    raw_curly = _has_curly("raw_org_size")
    clean_curly = _has_curly("country") | _has_curly("org_size_band") | _has_curly("main_role")
    agg = rc_raw.groupBy("wave").agg(
        F.count_if(raw_curly).alias("raw_curly"),
        F.count_if(raw_curly & F.col("org_size_band").isNotNull()).alias("mapped_curly"),
        F.count_if(clean_curly).alias("clean_curly"),
    )
    ok = (F.col("raw_curly") == F.col("mapped_curly")) & (F.col("clean_curly") == 0)
    return agg.withColumn("verdict", _verdict(ok))


EXAMPLES = 5
DIGITS_ONLY = r"^[0-9]+$"


def check_format(responses: DataFrame) -> DataFrame:
    """Experience answers off the expected pattern (with examples) and list separator style."""
    base = distinct_responses(responses, ["years_code", "employment"])
    yc = F.col("years_code")
    off = is_filled(yc) & ~(yc.rlike(DIGITS_ONLY) | yc.isin(LOW_CENSOR_LABEL, HIGH_CENSOR_LABEL))
    emp_filled = is_filled("employment")
    agg = base.groupBy("wave").agg(
        F.count_if(is_filled(yc)).alias("filled"),
        F.count_if(off).alias("off_pattern"),
        F.count_if(emp_filled & F.col("employment").contains("; ")).alias("spaced_lists"),
        F.count_if(emp_filled).alias("employment_filled"),
    )
    odd = base.filter(off).select("wave", F.col("years_code").alias("v")).distinct()
    ranked = odd.withColumn("r", F.row_number().over(Window.partitionBy("wave").orderBy("v"))).filter(F.col("r") <= EXAMPLES)
    examples = ranked.groupBy("wave").agg(F.array_sort(F.collect_list("v")).alias("examples"))
    j = agg.join(examples, "wave", "left")
    return j.select(
        "wave", "filled", "off_pattern",
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
        "spaced_lists", pct("spaced_lists", "employment_filled").alias("spaced_share"),
    )


def check_key_scope(responses: DataFrame) -> DataFrame:
    """Ids unique within a wave (copies aside) and colliding across waves, so the key is (wave, id)."""
    cols = [c for c in responses.columns]
    per_id = responses.groupBy("wave", "response_id").agg(
        _count().alias("n"), F.count_distinct(row_hash(*cols)).alias("versions")
    )
    waves_of_id = F.count(F.lit(1)).over(Window.partitionBy("response_id"))
    agg = per_id.withColumn("waves", waves_of_id).groupBy("wave").agg(
        F.sum("n").cast("bigint").alias("rows"),
        _count().alias("distinct_ids"),
        F.count_if(F.col("versions") > 1).alias("conflicting_ids"),
        F.count_if(F.col("waves") > 1).alias("shared_ids"),
    )
    any_shared = F.max(F.col("shared_ids")).over(Window.partitionBy(F.lit(1))) > 0
    return agg.select(
        "wave", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "conflicting_ids", "shared_ids", _verdict((F.col("conflicting_ids") == 0) & any_shared).alias("verdict"),
    )


def check_summary_stats(rc: DataFrame) -> DataFrame:
    """Exact min, max and median and the mean of pay per wave."""
    pop = rc.filter(F.col("pay_usd").isNotNull())
    basic = pop.groupBy("wave").agg(F.min("pay_usd").alias("min_pay"), F.max("pay_usd").alias("max_pay"),
                                    F.avg("pay_usd").alias("mean_pay"))
    med = exact_percentiles(pop, ["wave"], "pay_usd", [0.5], ["median_pay"])
    return med.join(basic, "wave", "inner").select("wave", "n", "min_pay", "max_pay", "median_pay", "mean_pay")


def check_subsample_size(rc: DataFrame) -> DataFrame:
    """Focus-country working subgroup per wave and how many answered the work-mode question."""
    sub = F.col("is_focus") & F.col("working")
    return rc.groupBy("wave").agg(
        F.count_if(sub).alias("subgroup"),
        F.count_if(sub & (F.col("work_mode") != NOT_ANSWERED)).alias("answered"),
        F.count_if(sub & F.col("comparable")).alias("comparable"),
    )


def check_domain(rc: DataFrame) -> DataFrame:
    """NULLs and out-of-set values of the clean work-mode, comparability and band columns."""
    specs = [
        ("work_mode", F.col("work_mode").isin(*CANONICAL_MODES), False),
        ("comparable", F.col("comparable").isin(True, False), False),
        ("experience_band", F.col("experience_band").isin(*EXPERIENCE_BANDS), True),
    ]
    agg = rc.agg(*[
        x for name, inside, _ in specs for x in (
            F.count_if(F.col(name).isNull()).alias(f"{name}_nulls"),
            F.count_if(F.col(name).isNotNull() & ~inside).alias(f"{name}_outside"),
        )
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_nulls").alias("nulls"),
                 F.col(f"{name}_outside").alias("outside"), F.lit(null_ok).alias("null_ok"))
        for name, _, null_ok in specs
    ]))
    long = agg.select(stacked.alias("s")).select("s.*")
    ok = (F.col("outside") == 0) & ((F.col("nulls") == 0) | F.col("null_ok"))
    return long.select("column_name", "nulls", "outside", _verdict(ok).alias("verdict"))


PAY_LOW, PAY_HIGH = 1_000.0, 1_000_000.0


def check_tails(rc: DataFrame) -> DataFrame:
    """Pay values below and above the plausible range per wave, with median and 99th percentile."""
    pop = rc.filter(F.col("pay_usd").isNotNull())
    counts = pop.groupBy("wave").agg(
        F.count_if(F.col("pay_usd") < PAY_LOW).alias("below"), F.count_if(F.col("pay_usd") > PAY_HIGH).alias("above")
    )
    qs = exact_percentiles(pop, ["wave"], "pay_usd", [0.5, 0.99], ["p50", "p99"])
    return qs.join(counts, "wave", "inner").select("wave", "n", "below", "above", "p50", "p99")


def check_censoring(responses: DataFrame) -> DataFrame:
    """Censored experience answers and filled raw values the conversion lost, per wave."""
    base = distinct_responses(responses, ["years_code"])
    yc = F.col("years_code")
    filled = is_filled(yc)
    years = censored_years(blank_to_null(yc))
    as_number = F.regexp_replace(yc, r"\s", "").try_cast("decimal(38,0)")
    agg = base.groupBy("wave").agg(
        F.count_if(filled).alias("filled"),
        F.count_if(yc == LOW_CENSOR_LABEL).alias("low_label"),
        F.count_if(yc == HIGH_CENSOR_LABEL).alias("high_label"),
        F.count_if(is_integer_text(yc) & (as_number > YEARS_CAP)).alias("capped"),
        F.count_if(filled & years.isNull()).alias("lost"),
    )
    return agg.withColumn("verdict", _verdict(F.col("lost") == 0, "review"))


def check_nonresponse_pattern(rc_raw: DataFrame) -> DataFrame:
    """Who skipped the work-mode question, by stratum; expects raw tools_used and languages carried."""
    pop = rc_raw.filter(F.col("working"))
    stratum = (
        F.when(F.col("employed") & F.col("self_employed"), "Both")
        .when(F.col("employed"), "Employed").otherwise("Self-employed")
    )
    missing = F.col("work_mode") == NOT_ANSWERED
    agg = pop.groupBy("wave", stratum.alias("stratum")).agg(
        _count().alias("working_n"),
        F.count_if(missing).alias("mode_missing"),
        F.count_if(missing & F.col("org_size_band").isNull() & F.col("main_role").isNull()).alias("block_missing"),
        F.count_if(missing & (is_filled("raw_tools_used") | is_filled("raw_languages"))).alias("other_topics"),
    )
    return agg.select("wave", "stratum", "working_n", "mode_missing", pct("mode_missing", "working_n").alias("missing_pct"),
                      "block_missing", "other_topics", F.col("working_n").alias("joined_rows"))


FEW_ANSWERS = 3


def check_gap_hypotheses(responses: DataFrame, answer_columns=RAW_ANSWER_COLUMNS) -> DataFrame:
    """Raw rows that could explain a gap to a published total: empty, near-empty, blank screener, repeats."""
    answered = sum(F.when(is_filled(c), 1).otherwise(0) for c in answer_columns)
    per_key = responses.groupBy("wave", "response_id").agg(
        _count().alias("n"),
        F.count_if(answered == 0).alias("none"),
        F.count_if(answered.between(1, FEW_ANSWERS)).alias("few"),
        F.count_if(~is_filled("main_branch")).alias("blank"),
    )
    return per_key.groupBy("wave").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("none").cast("bigint").alias("no_answers"),
        F.sum("few").cast("bigint").alias("few_answers"),
        F.sum("blank").cast("bigint").alias("blank_screener"),
        (F.sum("n") - _count()).cast("bigint").alias("repeated_rows"),
    )


def check_multiselect_loss(responses: DataFrame, questions: DataFrame, qname: str = "RoleType",
                           column: str = "dev_type") -> DataFrame:
    """What keeping only the first item of a list answer loses, per wave."""
    base = distinct_responses(responses, [column])
    items = F.filter(F.transform(F.split(F.col(column), ";"), lambda x: F.trim(x)), lambda x: x != "")
    answered = is_filled(column)
    n_items = F.size(items)
    agg = base.groupBy("wave").agg(
        F.count_if(answered).alias("answered"),
        F.count_if(answered & (n_items > 1)).alias("multi_valued"),
        F.sum(F.when(answered & (n_items > 1), n_items - 1).otherwise(0)).cast("bigint").alias("dropped_items"),
        F.max(F.when(answered, n_items)).alias("longest"),
    )
    q = questions.filter(F.col("qname") == qname).groupBy("wave").agg(
        F.max(
            (F.col("selector") == "SAVR")
            | (F.col("selector").isNull() & ~F.lower(F.col("question")).contains("select all that apply"))
        ).alias("single_choice")
    )
    j = agg.join(q, "wave", "left").withColumn("single_choice", F.coalesce(F.col("single_choice"), F.lit(False)))
    bad = F.col("single_choice") & (F.col("multi_valued") > 0)
    return j.select("wave", "answered", "multi_valued", "dropped_items", F.coalesce(F.col("longest"), F.lit(0)).alias("longest"),
                    "single_choice", F.when(bad, "fail").otherwise("pass").alias("verdict"))


def check_published_count(responses: DataFrame, published: DataFrame) -> DataFrame:
    """Loaded rows per wave against the rows of the delivered files and the total that the source states.

    ``published`` has a row for each release of a wave; a wave's total is known if every release states one.
    """
    loaded = responses.groupBy("wave").agg(
        _count().alias("loaded_rows"),
        F.count_distinct("response_id").alias("distinct_responses"),
    )
    stated = F.when(F.count("published_responses") == _count(), F.sum("published_responses"))
    known = published.groupBy("wave").agg(F.sum("file_rows").alias("file_rows"), stated.alias("published"))
    both = loaded.join(known, "wave", "full").fillna(0, ["loaded_rows", "distinct_responses"])
    return both.select(
        "wave", "loaded_rows", "distinct_responses", "file_rows",
        (F.col("file_rows") - F.col("distinct_responses")).alias("not_loaded"), "published",
        (F.col("published") - F.col("file_rows")).alias("gap"),
        F.lit("measured").alias("verdict"),
    )


# --- cube checks ------------------------------------------------------------

def check_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Repeated (territory, variable, period, class) combinations per cube."""
    per_cell = cells.groupBy("cube_name", "territory_code", "variable_code", "period_code", "class_code").agg(
        _count().alias("n"), F.count_distinct("V").alias("texts")
    )
    agg = per_cell.groupBy("cube_name").agg(
        F.sum("n").cast("bigint").alias("records"),
        _count().alias("cells"),
        F.count_if(F.col("n") > 1).alias("repeated_cells"),
        F.count_if(F.col("texts") > 1).alias("conflicting_cells"),
    )
    return agg.select("cube_name", "records", "cells", "repeated_cells",
                      (F.col("records") - F.col("cells")).alias("surplus_records"), "conflicting_cells",
                      _verdict(F.col("repeated_cells") == 0).alias("verdict"))


RELIABLE_CV = 15.0


def check_precision_mix(estimates: DataFrame) -> DataFrame:
    """Estimates per precision grade, with the CV range, unreliable count and a units sanity flag."""
    stacked = F.explode(F.array(
        F.struct(F.lit("persons").alias("measure"), F.col("persons_cv").alias("cv"), F.col("persons_grade").alias("grade")),
        F.struct(F.lit("share").alias("measure"), F.col("share_cv").alias("cv"), F.col("share_grade").alias("grade")),
    ))
    long = estimates.select(stacked.alias("s")).select("s.*")
    agg = long.groupBy("measure", "grade").agg(
        _count().alias("rows"), F.min("cv").alias("min_cv"), F.max("cv").alias("max_cv"),
        F.count_if(F.col("cv") > RELIABLE_CV).alias("unreliable"),
    )
    max_all = F.max("max_cv").over(Window.partitionBy("measure"))
    return agg.withColumn("max_cv_all", max_all).withColumn(
        "verdict", F.when(F.col("max_cv_all") <= 1, "review").otherwise("measured")
    )


def _measures(estimates: DataFrame, series: DataFrame) -> DataFrame:
    """(cube_name, measure, value, symbol) for the four telework measures and the occupation one."""
    tw = estimates.select(F.explode(F.array(*[
        F.struct(F.lit("telework").alias("cube_name"), F.lit(m).alias("measure"),
                 F.col(m).alias("value"), F.col(f"{m}_symbol").alias("symbol"))
        for m in ("persons_k", "persons_cv", "share_pct", "share_cv")
    ])).alias("s")).select("s.*")
    occ = series.select(F.lit("occupation").alias("cube_name"), F.lit("persons_k").alias("measure"),
                        F.col("persons_k").alias("value"), F.col("persons_k_symbol").alias("symbol"))
    return tw.unionByName(occ)


def check_ranges(estimates: DataFrame, series: DataFrame) -> DataFrame:
    """Percentages in [0, 100], other measures non-negative, and a census of symbols."""
    m = _measures(estimates, series)
    out = F.when(F.col("measure") == "share_pct", ~F.col("value").between(0, 100)).otherwise(F.col("value") < 0)
    agg = m.groupBy("cube_name", "measure").agg(
        F.count("value").alias("filled_values"), F.count_if(F.coalesce(out, F.lit(False))).alias("out_of_range")
    )
    sym = m.filter(F.col("symbol").isNotNull()).groupBy("cube_name", "measure", "symbol").agg(_count().alias("n"))
    sym_map = sym.groupBy("cube_name", "measure").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("symbol", "n")))).alias("symbols")
    )
    j = agg.join(sym_map, ["cube_name", "measure"], "left")
    return j.select("cube_name", "measure", "filled_values", "out_of_range",
                    F.coalesce(F.col("symbols"), F.create_map().cast("map<string,bigint>")).alias("symbols"))


def check_suppression(estimates: DataFrame, series: DataFrame) -> DataFrame:
    """Suppressed or unavailable cells carry no value; zeros carry 0; census per cube."""
    m = _measures(estimates, series).filter(F.col("symbol").isNotNull())
    agg = m.groupBy("cube_name", "symbol").agg(_count().alias("cells"), F.count("value").alias("with_value"))
    ok = F.when(F.col("symbol").isin("..", "...", "x"), F.col("with_value") == 0).when(
        F.col("symbol") == "-", F.col("with_value") == F.col("cells")).otherwise(F.lit(False))
    return agg.withColumn("verdict", _verdict(ok))


def check_header_row(records: DataFrame) -> DataFrame:
    """Exactly one non-numeric label row per cube file, at position 0."""
    from wavestat.functions.stats import is_label_text

    label = is_label_text("V")
    agg = records.groupBy("file_id", "cube_name").agg(
        _count().alias("records"),
        F.count_if(label).alias("label_rows"),
        F.coalesce(F.max(F.when(F.col("position") == 0, label)), F.lit(False)).alias("label_at_zero"),
    )
    return agg.select("file_id", "cube_name", "records", "label_rows", "label_at_zero",
                      (F.col("records") - F.col("label_rows")).alias("data_rows"),
                      _verdict((F.col("label_rows") == 1) & F.col("label_at_zero")).alias("verdict"))


def check_freshness(responses: DataFrame, estimates: DataFrame, series: DataFrame) -> DataFrame:
    """Latest period of each source and its lag in years behind the survey."""
    survey = responses.agg(F.max("wave").alias("latest_year")).select(
        F.lit("survey").alias("source"), "latest_year", F.lit(None).cast("int").alias("latest_quarter"))
    tele = estimates.agg(F.max("year").alias("latest_year")).select(
        F.lit("telework").alias("source"), "latest_year", F.lit(None).cast("int").alias("latest_quarter"))
    occ = series.agg(F.max(F.struct("year", "quarter")).alias("p")).select(
        F.lit("occupation").alias("source"), F.col("p.year").alias("latest_year"), F.col("p.quarter").alias("latest_quarter"))
    rows = survey.unionByName(tele).unionByName(occ)
    survey_year = F.max(F.when(F.col("source") == "survey", F.col("latest_year"))).over(Window.partitionBy(F.lit(1)))
    return rows.withColumn("lag_years", (survey_year - F.col("latest_year")).cast("int"))


def check_inclusion_exclusion(estimates: DataFrame, tolerance: float = 2.0, country_code: str = "1") -> DataFrame:
    """Home + away - both = telework nationally; no nested class above its parent anywhere."""
    def v(code):
        return F.max(F.when(F.col("modality_code") == code, F.col("persons_k")))

    codes = ["8801", "8802", "8803", "8804", "8805", "8806"]
    wide = estimates.groupBy("territory_code").agg(*[v(c).alias(f"c{c}") for c in codes])
    gap = F.when(F.col("territory_code") == country_code, F.col("c8804") + F.col("c8805") - F.col("c8806") - F.col("c8803"))
    pairs = [("8802", "8801"), ("8803", "8802"), ("8804", "8803"), ("8805", "8803"), ("8806", "8804"), ("8806", "8805")]
    violations = sum(F.when(F.col(f"c{a}") > F.col(f"c{b}"), 1).otherwise(0) for a, b in pairs)
    return wide.select("territory_code", gap.alias("union_gap"), (F.abs(gap) <= tolerance).alias("union_ok"),
                       violations.cast("int").alias("nesting_violations"))


def check_hierarchy_sum(series: DataFrame, tolerance: float = 5.5) -> DataFrame:
    """Total activity against the sum of first-level groups, and the subgroup against its parent."""
    from wavestat.operators.cube import ACTIVITY_PARTS, ACTIVITY_SUBGROUP, ACTIVITY_TECH_PROXY, ACTIVITY_TOTAL

    a = F.col("activity_code")
    agg = series.groupBy("territory_code", "period_code").agg(
        F.max(F.when(a == ACTIVITY_TOTAL, F.lit(True))).alias("has_total"),
        F.max(F.when(a == ACTIVITY_TOTAL, F.col("persons_k"))).alias("total"),
        F.sum(F.when(a.isin(*ACTIVITY_PARTS), F.col("persons_k"))).alias("parts"),
        F.max(F.when(a == ACTIVITY_SUBGROUP, F.col("persons_k"))).alias("sub"),
        F.max(F.when(a == ACTIVITY_TECH_PROXY, F.col("persons_k"))).alias("parent"),
    ).filter(F.col("has_total"))
    gap = F.col("total") - F.col("parts")
    return agg.select("territory_code", "period_code", "total", "parts", gap.alias("gap"),
                      (F.abs(gap) <= tolerance).alias("within"), (F.col("sub") <= F.col("parent")).alias("subgroup_ok"))


def check_cross_source_gap(estimates: DataFrame, series: DataFrame, year: int = 2024, period: str = "202404") -> DataFrame:
    """Gap between the two cubes' employed totals over states for the same period (never added)."""
    a = estimates.filter((F.col("level") == "state") & (F.col("modality_code") == "8801") & (F.col("year") == year)).select(
        F.lit("a").alias("side"), "persons_k")
    b = series.filter((F.col("activity_code") == "7100") & (F.col("period_code") == period)).select(
        F.lit("b").alias("side"), "persons_k")
    # One global aggregate over both sources, tagged by side, so the totals meet without a join.
    j = a.unionByName(b).agg(
        F.count(F.when(F.col("side") == "a", F.col("persons_k"))).alias("states_a"),
        F.count(F.when(F.col("side") == "b", F.col("persons_k"))).alias("states_b"),
        F.sum(F.when(F.col("side") == "a", F.col("persons_k"))).alias("total_a"),
        F.sum(F.when(F.col("side") == "b", F.col("persons_k"))).alias("total_b"),
    )
    gap = F.col("total_a") - F.col("total_b")
    return j.select("states_a", "states_b", "total_a", "total_b", gap.alias("gap"),
                    (F.lit(100.0) * F.try_divide(gap, F.col("total_b"))).alias("gap_pct"))


def check_availability(estimates: DataFrame) -> DataFrame:
    """State rows of classes published only nationally, and how many still hold numbers."""
    rows = estimates.filter(~F.col("available_at_level"))
    has_number = F.col("persons_k").isNotNull() | F.col("persons_cv").isNotNull() | F.col("share_pct").isNotNull() | F.col(
        "share_cv").isNotNull()
    return rows.groupBy("modality_code").agg(_count().alias("rows"), F.count_if(has_number).alias("with_numbers"))


# --- history, state and gate --------------------------------------------------

HISTORY_COLUMNS = ["run_id", "check_id", "layer", "table_name", "attribute", "dimension", "verdict", "measured",
                   "expected", "rows_affected", "severity", "executed_at", "attempts"]
DECLARED_CHECKS = tuple([f"C{i:02d}" for i in range(1, 31)] + ["C15.1", "C15.2"])
MANUAL_RUN = "manual"


def is_template_run(run_id: Column) -> Column:
    r = F.trim(run_id)
    return r.contains("{{") | r.contains("}}")


def resolved_events(events: DataFrame) -> DataFrame:
    """Events with their effective run id; unresolved template ids are left out.

    A blank or 'manual' run id makes the event its own run, named from the event id,
    so replaying the same events gives the same run ids.
    """
    r = F.trim(F.col("run_id"))
    effective = F.when((r == "") | (r == MANUAL_RUN), F.concat(F.lit("manual-"), F.col("event_id").cast("string"))).otherwise(r)
    return events.filter(~is_template_run(F.col("run_id"))).withColumn("run_id", effective)


def rejected_template_runs(events: DataFrame) -> DataFrame:
    return events.filter(is_template_run(F.col("run_id"))).groupBy(F.trim("run_id").alias("run_id")).agg(
        _count().alias("events"))


def history_upsert(events: DataFrame) -> DataFrame:
    """One row per (run, check): the last event of the key by (executed_at, event_id), with attempts."""
    ev = resolved_events(events)
    payload = F.struct(*[c for c in HISTORY_COLUMNS if c not in ("run_id", "check_id", "attempts")])
    agg = ev.groupBy("run_id", "check_id").agg(
        F.max_by(payload, F.struct("executed_at", "event_id")).alias("e"),
        _count().cast("int").alias("attempts"),
    )
    return agg.select("run_id", "check_id", "e.*", "attempts").select(*HISTORY_COLUMNS)


def run_history_summary(history: DataFrame) -> DataFrame:
    """Per run: when it started, how many checks it recorded and how many failed."""
    return history.groupBy("run_id").agg(
        F.min("executed_at").alias("started_at"), _count().alias("checks"),
        F.count_if(F.col("verdict") == "fail").alias("failures"),
    )


def quality_gate(history: DataFrame, declared=DECLARED_CHECKS) -> DataFrame:
    """Per run: continue only with every declared check present, valid verdicts and no failure."""
    declared_col = F.col("check_id").isin(*declared)
    agg = history.groupBy("run_id").agg(
        F.count_distinct(F.when(declared_col, F.col("check_id"))).alias("present"),
        F.count_distinct(F.when(~declared_col, F.col("check_id"))).alias("extra_ids"),
        F.count_if(~F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))).alias("bad_verdicts"),
        F.count_if(F.col("verdict") == "fail").alias("fails"),
        F.count_if((F.col("verdict") == "review") & (F.col("severity") == "error")).alias("guard_reviews"),
    )
    missing = (F.lit(len(declared)) - F.col("present")).cast("bigint")
    out = agg.select("run_id", missing.alias("missing_ids"), "extra_ids", "bad_verdicts", "fails", "guard_reviews")
    stop = (F.col("missing_ids") + F.col("extra_ids") + F.col("bad_verdicts") + F.col("fails") + F.col("guard_reviews")) > 0
    return out.withColumn("decision", F.when(stop, "stop").otherwise("continue"))


class GateStopped(RuntimeError):
    pass


def enforce_gate(gate: DataFrame, run_id: str) -> None:
    row = gate.filter(F.col("run_id") == run_id).first()
    if row is None or row["decision"] != "continue":
        raise GateStopped(f"quality gate stopped run {run_id}: {None if row is None else row.asDict()}")


STATE_COLUMNS = ["check_id", "run_id", "layer", "verdict", "measured", "rows_affected", "executed_at", "event_id"]


def latest_per_check(events: DataFrame) -> DataFrame:
    payload = F.struct(*[c for c in STATE_COLUMNS if c != "check_id"])
    return events.groupBy("check_id").agg(F.max_by(payload, F.struct("executed_at", "event_id")).alias("e")).select(
        "check_id", "e.*")


def scoped_sync_merge(target: DataFrame, source: DataFrame, scope: Column, key: str = "check_id") -> DataFrame:
    """Source rows replace or add their key; target rows inside ``scope`` absent from the source go.

    Rows outside the writer's scope are never deleted, so several writers can
    share one table. Merging the same source twice gives the same table.
    """
    kept = target.join(source.select(key), key, "left_anti").filter(~F.coalesce(scope, F.lit(False)))
    return kept.unionByName(source.select(*target.columns))
