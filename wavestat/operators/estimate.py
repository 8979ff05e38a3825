"""Survey estimates over the clean respondent table.

Every estimate first reduces respondents to small count cells with one
aggregation (partial aggregation on the map side, so skewed waves or
categories never concentrate raw rows), and only then applies windows,
scenario expansion and interval formulas to those cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavestat.functions.numbers import EXPERIENCE_BANDS, NOT_INFORMED, pct, ratio
from wavestat.functions.stats import wilson_interval
from wavestat.operators.harmonize import FOCUS_COUNTRY, NOT_ANSWERED
from wavestat.operators.quantiles import exact_percentiles

REMOTE = "Remote"
HYBRID = "Hybrid"
ON_SITE = "On-site"
FLEXIBLE = "Flexible"

BASE_WORKING = "working"
BASE_ANSWERED = "answered"

SCENARIO_BOTH_EMPLOYED = "both_as_employed"
SCENARIO_BOTH_SELF = "both_as_self_employed"
STRATUM_EMPLOYED = "Employed"
STRATUM_SELF = "Self-employed"
STRATUM_ALL = "All"

REFERENCE_WAVE = 2024
POOLED_WAVES = (2024, 2025)
SCORE_WAVES = (2024, 2025)
MIN_BASE = 100
TOP_K = 6

# Satisfaction score bands: low up to 4, middle up to 7, high above.
SCORE_LOW_MAX = 4.0
SCORE_MID_MAX = 7.0


def _count():
    return F.count(F.lit(1))


def _answered(rc: DataFrame) -> DataFrame:
    return rc.filter(F.col("work_mode") != NOT_ANSWERED)


def category_share_trend(rc: DataFrame) -> DataFrame:
    """Work-mode shares by wave on the working and answered bases, with Wilson intervals.

    share_answered uses every answered respondent of the base; share_comparable
    only the categories comparable across waves, and is NULL for the others.
    """
    cells = _answered(rc).groupBy("wave", "working", "work_mode").agg(
        _count().alias("n"), F.bool_and("comparable").alias("comparable")
    )
    bases = F.when(F.col("working"), F.array(F.lit(BASE_WORKING), F.lit(BASE_ANSWERED))).otherwise(
        F.array(F.lit(BASE_ANSWERED))
    )
    per_base = (
        cells.withColumn("base", F.explode(bases))
        .groupBy("wave", "base", "work_mode")
        .agg(F.sum("n").alias("respondents"), F.bool_and("comparable").alias("comparable"))
    )
    w = Window.partitionBy("wave", "base")
    with_n = per_base.withColumns({
        "answered_n": F.sum("respondents").over(w),
        "comparable_n": F.sum(F.when(F.col("comparable"), F.col("respondents")).otherwise(F.lit(0))).over(w),
    })
    share, low, high = wilson_interval("respondents", "comparable_n")
    keep = F.col("comparable")
    return with_n.select(
        "wave", "base", "work_mode",
        F.col("respondents").cast("bigint").alias("respondents"),
        F.col("answered_n").cast("bigint").alias("answered_n"),
        pct("respondents", "answered_n").alias("share_answered"),
        "comparable",
        F.col("comparable_n").cast("bigint").alias("comparable_n"),
        F.when(keep, share).alias("share_comparable"),
        F.when(keep, low).alias("ci_low"),
        F.when(keep, high).alias("ci_high"),
    )


def ambiguous_category_bounds(shares: DataFrame) -> DataFrame:
    """Remote share with the new flexible option counted out (low) and in (high)."""
    def n_of(mode):
        return F.sum(F.when(F.col("work_mode") == mode, F.col("respondents")).otherwise(F.lit(0)))

    agg = shares.groupBy("wave", "base").agg(
        F.first("answered_n").alias("answered_n"),
        F.max(F.when(F.col("work_mode") == REMOTE, F.col("share_comparable"))).alias("remote_comparable"),
        n_of(REMOTE).alias("r"), n_of(HYBRID).alias("h"), n_of(FLEXIBLE).alias("f"),
    )
    return agg.select(
        "wave", "base", "answered_n", "remote_comparable",
        pct("r", "answered_n").alias("remote_low"),
        pct(F.col("r") + F.col("f"), "answered_n").alias("remote_high"),
        pct(F.col("r") + F.col("h"), "answered_n").alias("remote_hybrid_low"),
        pct(F.col("r") + F.col("h") + F.col("f"), "answered_n").alias("remote_hybrid_high"),
    )


def stratum_scenario_rates(rc: DataFrame) -> DataFrame:
    """Remote rates by employment stratum under two classifications of people in both strata."""
    cells = rc.filter(F.col("working")).groupBy("wave", "employed", "self_employed").agg(
        _count().alias("working_n"),
        F.count_if(F.col("work_mode") == NOT_ANSWERED).alias("mode_missing"),
        F.count_if(F.col("comparable")).alias("comparable_n"),
        F.count_if(F.col("work_mode") == REMOTE).alias("remote"),
    )
    scenarios = F.array(
        F.struct(F.lit(SCENARIO_BOTH_EMPLOYED).alias("scenario"),
                 F.when(F.col("employed"), STRATUM_EMPLOYED).otherwise(STRATUM_SELF).alias("stratum")),
        F.struct(F.lit(SCENARIO_BOTH_SELF).alias("scenario"),
                 F.when(F.col("self_employed"), STRATUM_SELF).otherwise(STRATUM_EMPLOYED).alias("stratum")),
    )
    expanded = cells.withColumn("s", F.explode(scenarios)).select(
        "wave", "s.scenario", "s.stratum", "working_n", "mode_missing", "comparable_n", "remote",
        F.when(F.col("employed") & F.col("self_employed"), F.col("working_n")).otherwise(F.lit(0)).alias("both_n"),
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("working_n", "both_n", "mode_missing", "comparable_n", "remote")]
    strata = expanded.groupBy("wave", "scenario", "stratum").agg(*sums)
    total = expanded.groupBy("wave", "scenario").agg(*sums).withColumn("stratum", F.lit(STRATUM_ALL))
    rows = strata.unionByName(total)
    w = Window.partitionBy("wave", "scenario")
    strata_total = F.sum(F.when(F.col("stratum") != STRATUM_ALL, F.col("comparable_n"))).over(w)
    share, low, high = wilson_interval("remote", "comparable_n")
    return rows.select(
        "wave", "scenario", "stratum", "working_n", "both_n", "mode_missing",
        pct("mode_missing", "working_n").alias("missing_pct"),
        "comparable_n", "remote",
        share.alias("remote_pct"), low.alias("ci_low"), high.alias("ci_high"),
        F.when(F.col("stratum") != STRATUM_ALL, pct("comparable_n", strata_total)).alias("stratum_weight"),
    )


def standardized_rate(rates: DataFrame, reference_wave: int = REFERENCE_WAVE) -> DataFrame:
    """Direct standardisation of each wave's remote rate to the reference wave's stratum mix.

    Only strata present in both waves contribute and weights are not
    renormalised; NULL when the scenario has no reference-wave rows.
    """
    strata = rates.filter(F.col("stratum") != STRATUM_ALL)
    ref = strata.filter(F.col("wave") == reference_wave)
    ref_w = ref.select(
        "scenario", "stratum",
        ratio("comparable_n", F.sum("comparable_n").over(Window.partitionBy("scenario"))).alias("weight"),
    )
    contrib = strata.join(ref_w, ["scenario", "stratum"], "inner").groupBy("wave", "scenario").agg(
        (F.lit(100.0) * F.sum(ratio("remote", "comparable_n") * F.col("weight"))).alias("standardized_remote_pct")
    )
    keys = strata.select("wave", "scenario").distinct()
    return keys.join(contrib, ["wave", "scenario"], "left").select("wave", "scenario", "standardized_remote_pct")


def nonresponse_bounds(rates: DataFrame) -> DataFrame:
    """Worst-case remote rate if every missing answer were not remote (low) or remote (high)."""
    total = rates.filter(F.col("stratum") == STRATUM_ALL)
    nm = F.col("comparable_n") + F.col("mode_missing")
    return total.select(
        "wave", "scenario", "remote", "comparable_n", "mode_missing",
        pct("remote", nm).alias("remote_low"),
        pct(F.col("remote") + F.col("mode_missing"), nm).alias("remote_high"),
    )


def share_within_group(rc: DataFrame) -> DataFrame:
    """Row-percent crosstab of work mode within company-size band, per wave."""
    pop = _answered(rc).filter(F.col("working") & F.col("org_size_band").isNotNull())
    cells = pop.groupBy("wave", "org_size_band", "work_mode").agg(
        F.min("org_size_rank").alias("org_size_rank"), _count().alias("respondents")
    )
    group_n = F.sum("respondents").over(Window.partitionBy("wave", "org_size_band"))
    return cells.select(
        "wave", "org_size_band", "org_size_rank", "work_mode", "respondents",
        group_n.cast("bigint").alias("group_n"),
    ).withColumn("share", pct("respondents", "group_n"))


def _comparable_shares(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*group_cols)
    with_n = cells.withColumn(
        "comparable_n", F.sum(F.when(F.col("comparable"), F.col("respondents")).otherwise(F.lit(0))).over(w).cast("bigint")
    )
    share, low, high = wilson_interval("respondents", "comparable_n")
    keep = F.col("comparable")
    return with_n.withColumns({
        "share_comparable": F.when(keep, share),
        "ci_low": F.when(keep, low),
        "ci_high": F.when(keep, high),
    })


def focus_vs_rest(rc: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Work-mode shares of the focus country against all other known countries together."""
    pop = _answered(rc).filter(F.col("working") & F.col("country").isNotNull())
    grouped = pop.withColumn("country_group", F.when(F.col("country") == focus, "focus").otherwise("rest"))
    cells = grouped.groupBy("wave", "country_group", "work_mode").agg(
        _count().alias("respondents"), F.bool_and("comparable").alias("comparable")
    )
    return _comparable_shares(cells, ["wave", "country_group"]).select(
        "wave", "country_group", "work_mode", "respondents", "comparable_n",
        "share_comparable", "ci_low", "ci_high",
    )


def pooled_wave_rate(fvr: DataFrame, waves=POOLED_WAVES) -> DataFrame:
    """Pool waves by adding counts (never averaging rates), then recompute shares and intervals."""
    rows = fvr.filter(F.col("wave").isin(*waves) & F.col("share_comparable").isNotNull())
    group_n = rows.select("wave", "country_group", "comparable_n").distinct().groupBy("country_group").agg(
        F.sum("comparable_n").cast("bigint").alias("comparable_n")
    )
    counts = rows.groupBy("country_group", "work_mode").agg(F.sum("respondents").cast("bigint").alias("respondents"))
    joined = counts.join(group_n, "country_group", "inner")
    share, low, high = wilson_interval("respondents", "comparable_n")
    return joined.select(
        "country_group", "work_mode", "respondents", "comparable_n",
        share.alias("share_comparable"), low.alias("ci_low"), high.alias("ci_high"),
    )


def segment_rates(rc: DataFrame) -> DataFrame:
    """Remote, hybrid and non-on-site rates by wave, main role and experience band."""
    pop = _answered(rc).filter(F.col("working") & F.col("main_role").isNotNull())
    cells = pop.groupBy(
        "wave", "main_role", F.coalesce(F.col("experience_band"), F.lit(NOT_INFORMED)).alias("experience_band")
    ).agg(
        _count().alias("answered_n"),
        F.count_if(F.col("comparable")).alias("comparable_n"),
        F.count_if(F.col("work_mode") == REMOTE).alias("remote"),
        F.count_if(F.col("work_mode") == HYBRID).alias("hybrid"),
    )
    share, low, high = wilson_interval("remote", "comparable_n")
    return cells.select(
        "wave", "main_role", "experience_band", "answered_n", "comparable_n", "remote", "hybrid",
        share.alias("remote_pct"),
        pct("hybrid", "comparable_n").alias("hybrid_pct"),
        pct(F.col("remote") + F.col("hybrid"), "comparable_n").alias("nonsite_pct"),
        low.alias("ci_low"), high.alias("ci_high"),
    )


def min_base_ranking(segments: DataFrame, min_base: int = MIN_BASE) -> DataFrame:
    """Roll segments up to role or band, drop bases under ``min_base``, and rank."""
    def rollup(dim, col):
        return segments.groupBy("wave", F.col(col).alias("value")).agg(
            F.sum("comparable_n").cast("bigint").alias("comparable_n"),
            F.sum("remote").cast("bigint").alias("remote"),
        ).withColumn("dimension", F.lit(dim))

    rows = rollup("role", "main_role").unionByName(rollup("band", "experience_band"))
    rows = rows.filter(F.col("comparable_n") >= min_base)
    share, low, high = wilson_interval("remote", "comparable_n")
    rows = rows.withColumns({"remote_pct": share, "ci_low": low, "ci_high": high})
    band_order = F.array_position(F.array(*[F.lit(b) for b in EXPERIENCE_BANDS + (NOT_INFORMED,)]), F.col("value"))
    sort_key = F.when(F.col("dimension") == "role", -F.col("remote_pct")).otherwise(band_order.cast("double"))
    w = Window.partitionBy("wave", "dimension").orderBy(sort_key, F.col("value"))
    return rows.withColumn("rank", F.row_number().over(w)).select(
        "wave", "dimension", "value", "comparable_n", "remote", "remote_pct", "ci_low", "ci_high", "rank"
    )


def top_bottom_k(segments: DataFrame, k: int = TOP_K, min_base: int = MIN_BASE) -> DataFrame:
    """The k highest and k lowest remote-rate segments of the latest wave with a large enough base."""
    latest = segments.agg(F.max("wave").alias("wave"))
    eligible = segments.join(latest, "wave", "left_semi").filter(F.col("comparable_n") >= min_base)
    cols = ["main_role", "experience_band", "comparable_n", "remote_pct"]
    tie = [F.col("main_role").asc(), F.col("experience_band").asc()]
    top = eligible.orderBy(F.col("remote_pct").desc(), *tie).limit(k).select(*cols).withColumn("tail", F.lit("top"))
    bottom = eligible.orderBy(F.col("remote_pct").asc(), *tie).limit(k).select(*cols).withColumn("tail", F.lit("bottom"))
    order = F.when(F.col("tail") == "top", -F.col("remote_pct")).otherwise(F.col("remote_pct"))
    w = Window.partitionBy("tail").orderBy(order, *tie)
    both = top.unionByName(bottom)
    return both.withColumn("rank", F.row_number().over(w)).select(
        "tail", "rank", "main_role", "experience_band", "comparable_n", "remote_pct"
    )


def _score_population(rc: DataFrame, waves=SCORE_WAVES) -> DataFrame:
    return _answered(rc).filter(
        F.col("wave").isin(*waves) & F.col("working") & F.col("job_satisfaction").isNotNull()
    )


def score_moments(rc: DataFrame, waves=SCORE_WAVES) -> DataFrame:
    """Satisfaction by wave and work mode: n, mean, spread and low, middle and high shares (one aggregation)."""
    pop = _score_population(rc, waves)
    s = F.col("job_satisfaction")
    moments = pop.groupBy("wave", "work_mode").agg(
        _count().alias("n"),
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("sd"),
        F.count_if(s <= SCORE_LOW_MAX).alias("low"),
        F.count_if((s > SCORE_LOW_MAX) & (s <= SCORE_MID_MAX)).alias("mid"),
        F.count_if(s > SCORE_MID_MAX).alias("high"),
    )
    return moments.select(
        "wave", "work_mode", "n", "mean", "sd",
        F.try_divide(F.col("sd"), F.sqrt(F.col("n").cast("double"))).alias("se"),
        pct("low", "n").alias("low_pct"), pct("mid", "n").alias("mid_pct"), pct("high", "n").alias("high_pct"),
    )


def score_summary(rc: DataFrame, waves=SCORE_WAVES) -> DataFrame:
    """Satisfaction by wave and work mode: mean, spread, exact quartiles and band shares."""
    pop = _score_population(rc, waves)
    quart = exact_percentiles(pop, ["wave", "work_mode"], "job_satisfaction", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    joined = score_moments(rc, waves).join(quart.drop("n"), ["wave", "work_mode"], "left")
    return joined.select(
        "wave", "work_mode", "n", "mean", "sd", "se", "p25", "p50", "p75", "low_pct", "mid_pct", "high_pct",
    )


def standardized_mean(rc: DataFrame, waves=SCORE_WAVES) -> DataFrame:
    """Mean satisfaction per work mode standardised to the wave's own experience-band mix.

    Weights are renormalised over the bands present in each work mode.
    """
    pop = _score_population(rc, waves).withColumn(
        "band", F.coalesce(F.col("experience_band"), F.lit(NOT_INFORMED))
    )
    cells = pop.groupBy("wave", "work_mode", "band").agg(
        _count().alias("n"), F.avg("job_satisfaction").alias("mean")
    )
    band_n = F.sum("n").over(Window.partitionBy("wave", "band"))
    wave_n = F.sum("n").over(Window.partitionBy("wave"))
    weighted = cells.withColumn("w", ratio(band_n, wave_n))
    return weighted.groupBy("wave", "work_mode").agg(
        F.try_divide(F.sum(F.col("mean") * F.col("w")), F.sum("w")).alias("standardized_mean")
    )


def effect_size(summary: DataFrame, standardized: DataFrame, baseline: str = ON_SITE) -> DataFrame:
    """Gaps to the baseline work mode of the same wave, with Cohen's d on raw and standardised means.

    ``summary`` needs n, mean, sd and high_pct per (wave, work_mode): ``score_moments`` is enough.
    """
    both = summary.join(standardized, ["wave", "work_mode"], "inner")
    base = both.filter(F.col("work_mode") == baseline).select(
        "wave",
        F.col("n").alias("n0"), F.col("mean").alias("mean0"), F.col("sd").alias("sd0"),
        F.col("standardized_mean").alias("std0"), F.col("high_pct").alias("high0"),
    )
    j = both.filter(F.col("work_mode") != baseline).join(base, "wave", "inner")
    pooled_var = F.try_divide(
        (F.col("n") - 1) * F.pow(F.col("sd"), 2) + (F.col("n0") - 1) * F.pow(F.col("sd0"), 2),
        (F.col("n") + F.col("n0") - 2).cast("double"),
    )
    raw_diff = F.col("mean") - F.col("mean0")
    std_diff = F.col("standardized_mean") - F.col("std0")
    out = j.select(
        "wave", "work_mode",
        raw_diff.alias("raw_diff"),
        std_diff.alias("std_diff"),
        F.sqrt(pooled_var).alias("pooled_sd"),
        (F.col("high_pct") - F.col("high0")).alias("high_gap"),
    )
    return out.select(
        "wave", "work_mode", "raw_diff", "std_diff", "pooled_sd",
        F.try_divide(F.col("raw_diff"), F.col("pooled_sd")).alias("d_raw"),
        F.try_divide(F.col("std_diff"), F.col("pooled_sd")).alias("d_std"),
        "high_gap",
    )


def quantile_summary(rc: DataFrame) -> DataFrame:
    """Exact pay quantiles by wave for working respondents, with the count of implausible values."""
    pop = rc.filter(F.col("working") & F.col("pay_usd").isNotNull())
    flags = pop.groupBy("wave").agg(F.count_if(F.col("pay_outlier")).alias("flagged"))
    qs = exact_percentiles(pop, ["wave"], "pay_usd", [0.01, 0.25, 0.5, 0.75, 0.99], ["p01", "p25", "p50", "p75", "p99"])
    return qs.join(flags, "wave", "inner").select("wave", "n", "flagged", "p01", "p25", "p50", "p75", "p99")


def technology_remote_gap(rc_raw: DataFrame) -> DataFrame:
    """Remote rate of the users of each tool and language against everyone else who answered, per wave.

    Covers working people in comparable categories; expects ``raw_tools_used`` and ``raw_languages`` carried.
    Each answer also counts once without an item, so one aggregate gives the users and all who answered.
    """
    def items(c):
        parts = F.transform(F.split(c, ";"), lambda x: F.trim(x))
        return F.array_distinct(F.filter(parts, lambda x: (x != "") & (x != "NA")))

    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), items(c).alias("items"))
                                for kind, c in (("tool", "raw_tools_used"), ("language", "raw_languages"))]))
    answers = rc_raw.filter(F.col("working") & F.col("comparable")).select("wave", "work_mode", kinds.alias("k")).filter(F.size("k.items") > 0)
    each = answers.select("wave", "work_mode", "k.kind", F.explode(F.concat("k.items", F.array(F.lit(None).cast("string")))).alias("item"))
    counts = each.groupBy("wave", "kind", "item").agg(_count().alias("users"), F.count_if(F.col("work_mode") == REMOTE).alias("remote_users"))
    answered = counts.filter(F.col("item").isNull()).select("wave", "kind", F.col("users").alias("all_users"), F.col("remote_users").alias("all_remote"))
    rated = counts.filter(F.col("item").isNotNull()).join(answered, ["wave", "kind"]).withColumn("others", F.col("all_users") - F.col("users"))
    own = 100.0 * F.col("remote_users") / F.col("users")
    rest = 100.0 * F.try_divide((F.col("all_remote") - F.col("remote_users")).cast("double"), F.col("others"))
    return rated.select("wave", "kind", "item", "users", "remote_users", own.alias("remote_pct"), "others",
                        rest.alias("others_remote_pct"), (own - rest).alias("gap"))
