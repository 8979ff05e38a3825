"""Star schema: seven dimensions, three facts, and their integrity checks.

Surrogate keys are a pure function of the natural key (``functions.keys``), so
a fact computes the key of a member in place instead of joining back to a
dimension that was itself derived from the same rows: the large response fact
needs no shuffle join at all. Only the work-mode category, whose key is a
declared order, is looked up, in a broadcast of a table bounded by the
crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.functions.keys import NOT_INFORMED_KEY, UNKNOWN_KEY, natural_key_text, surrogate_key
from wavestat.functions.numbers import NOT_INFORMED
from wavestat.functions.text import is_filled
from wavestat.operators.cube import ACTIVITY_SUBGROUP, ACTIVITY_TECH_PROXY, ACTIVITY_TOTAL
from wavestat.operators.harmonize import FOCUS_COUNTRY, NOT_ANSWERED

UNKNOWN = "Unknown"

# Declared order of the canonical work-mode categories (their surrogate keys).
CATEGORY_ORDER = {"Remote": 1, "Hybrid": 2, "On-site": 3, "Flexible": 4, "Not answered": 5}

# Region of a state by the first digit of its code.
REGIONS = {"1": "North", "2": "Northeast", "3": "Southeast", "4": "South", "5": "Center-West"}

# Nested telework classes: code -> parent code.
MODALITY_PARENTS = {"8801": None, "8802": "8801", "8803": "8802", "8804": "8803", "8805": "8803", "8806": "8803"}
TELEWORK_SUBTREE = ("8803", "8804", "8805", "8806")

COUNTRY, STATE = "country", "state"


def geo_key(level, code):
    return surrogate_key(level, code)


def dim_period(waves: DataFrame, estimate_years: DataFrame, quarters: DataFrame) -> DataFrame:
    """Mixed-grain periods: whole years (key year x 10) and quarters (year x 10 + q), plus unknown."""
    years = waves.select(F.col("wave").alias("year")).unionByName(estimate_years.select("year")).distinct()
    year_rows = years.filter(F.col("year").isNotNull()).select(
        (F.col("year") * 10).cast("int").alias("period_key"), F.lit("year").alias("kind"),
        F.col("year").cast("int").alias("year"), F.lit(None).cast("int").alias("quarter"),
        F.col("year").cast("string").alias("label"),
    )
    q_rows = quarters.select("year", "quarter").distinct().select(
        (F.col("year") * 10 + F.col("quarter")).cast("int").alias("period_key"), F.lit("quarter").alias("kind"),
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("quarter").cast("string")).alias("label"),
    )
    unknown = waves.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, "unknown", None, None, UNKNOWN)], "period_key int, kind string, year int, quarter int, label string")
    return year_rows.unionByName(q_rows).unionByName(unknown)


def dim_geography(countries: DataFrame, states: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Countries of the survey plus the focus country, states of the cubes, and special members.

    ``countries`` has a ``country`` column; ``states`` has ``territory_code`` and ``territory_name``.
    """
    spark = countries.sparkSession
    names = countries.select("country").filter(F.col("country").isNotNull()).unionByName(
        spark.createDataFrame([(focus,)], "country string")).distinct()
    country_rows = names.select(
        geo_key(F.lit(COUNTRY), F.col("country")).alias("geo_key"), F.lit(COUNTRY).alias("level"),
        F.col("country").alias("code"), F.col("country").alias("name"), F.col("country").alias("country_name"),
        F.lit(None).cast("string").alias("region"),
    )
    region = F.create_map(*[x for k, v in REGIONS.items() for x in (F.lit(k), F.lit(v))])
    st = states.groupBy(F.col("territory_code").alias("code")).agg(F.min("territory_name").alias("name"))
    state_rows = st.select(
        geo_key(F.lit(STATE), F.col("code")).alias("geo_key"), F.lit(STATE).alias("level"), "code", "name",
        F.lit(focus).alias("country_name"), region[F.substring("code", 1, 1)].alias("region"),
    )
    special = spark.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN, None),
         (NOT_INFORMED_KEY, COUNTRY, NOT_INFORMED, NOT_INFORMED, NOT_INFORMED, None)],
        "geo_key bigint, level string, code string, name string, country_name string, region string")
    return country_rows.unionByName(state_rows).unionByName(special)


def dim_category(rules: DataFrame, order: dict = CATEGORY_ORDER) -> DataFrame:
    """Canonical work-mode categories with declared order; comparable only if every rule says so."""
    cats = rules.groupBy(F.col("canonical_label").alias("category")).agg(F.bool_and("comparable").alias("comparable"))
    found = [r[0] for r in cats.select("category").collect()]
    undeclared = [c for c in found if c not in order]
    if undeclared:
        raise ValueError(f"categories without a declared order: {undeclared}")
    key = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    rows = cats.select(key[F.col("category")].cast("int").alias("category_key"), "category", "comparable")
    unknown = rules.sparkSession.createDataFrame([(UNKNOWN_KEY, UNKNOWN, False)],
                                                 "category_key int, category string, comparable boolean")
    return rows.unionByName(unknown)


def dim_size_band(sizes: DataFrame) -> DataFrame:
    """Ordered company-size bands with nullable bounds, plus unknown and not-informed members."""
    bands = sizes.groupBy("band").agg(
        F.min("band_rank").cast("int").alias("size_key"), F.min("min_staff").cast("int").alias("min_staff"),
        F.max("max_staff").cast("int").alias("max_staff"),
    ).select("size_key", "band", "min_staff", "max_staff")
    special = sizes.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN, None, None), (NOT_INFORMED_KEY, NOT_INFORMED, None, None)],
        "size_key int, band string, min_staff int, max_staff int")
    return bands.unionByName(special)


def profile_parts(role, band):
    return F.coalesce(role, F.lit(NOT_INFORMED)), F.coalesce(band, F.lit(NOT_INFORMED))


def dim_profile(rc: DataFrame) -> DataFrame:
    """Observed (role, experience band) pairs, NULL read as 'Not informed' before hashing."""
    role, band = profile_parts(F.col("main_role"), F.col("experience_band"))
    pairs = rc.select(role.alias("role"), band.alias("experience_band")).distinct()
    rows = pairs.select(surrogate_key("role", "experience_band").alias("profile_key"), "role", "experience_band")
    unknown = rc.sparkSession.createDataFrame([(UNKNOWN_KEY, UNKNOWN, UNKNOWN)],
                                              "profile_key bigint, role string, experience_band string")
    return rows.unionByName(unknown)


def dim_modality(estimates: DataFrame) -> DataFrame:
    """Nested telework classes with parent codes and a telework-subtree flag."""
    parent = F.create_map(*[x for k, v in MODALITY_PARENTS.items() if v is not None for x in (F.lit(k), F.lit(v))])
    m = estimates.groupBy("modality_code").agg(F.min("modality").alias("modality"))
    rows = m.select(
        surrogate_key("modality_code").alias("modality_key"), "modality_code", "modality",
        parent[F.col("modality_code")].alias("parent_code"),
        F.col("modality_code").isin(*TELEWORK_SUBTREE).alias("is_telework"),
    )
    unknown = estimates.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN, UNKNOWN, None, False)],
        "modality_key bigint, modality_code string, modality string, parent_code string, is_telework boolean")
    return rows.unionByName(unknown)


def dim_activity(series: DataFrame) -> DataFrame:
    """Activity groups flagging the technology proxy, the total and the subgroup."""
    a = series.groupBy("activity_code").agg(F.min("activity_name").alias("activity"))
    rows = a.select(
        surrogate_key("activity_code").alias("activity_key"), "activity_code", "activity",
        (F.col("activity_code") == ACTIVITY_TECH_PROXY).alias("is_tech_proxy"),
        (F.col("activity_code") == ACTIVITY_TOTAL).alias("is_total"),
        (F.col("activity_code") == ACTIVITY_SUBGROUP).alias("is_subgroup"),
    )
    unknown = series.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN, UNKNOWN, False, False, False)],
        "activity_key bigint, activity_code string, activity string, is_tech_proxy boolean, is_total boolean, is_subgroup boolean")
    return rows.unionByName(unknown)


# Natural and surrogate key columns of every dimension.
DIMENSION_KEYS = {
    "dim_period": (["period_key"], "period_key"),
    "dim_geography": (["level", "code"], "geo_key"),
    "dim_category": (["category"], "category_key"),
    "dim_size_band": (["size_key"], "size_key"),
    "dim_profile": (["role", "experience_band"], "profile_key"),
    "dim_modality": (["modality_code"], "modality_key"),
    "dim_activity": (["activity_code"], "activity_key"),
}


def surrogate_keys(geography: DataFrame, profile: DataFrame, modality: DataFrame, activity: DataFrame) -> DataFrame:
    """(dimension, natural key text, surrogate) of every ordinary member of the hashed dimensions."""
    parts = [
        geography.filter(F.col("geo_key") >= 0).select(F.lit("dim_geography").alias("dimension"),
                                                       natural_key_text("level", "code").alias("natural_key"),
                                                       F.col("geo_key").alias("surrogate")),
        profile.filter(F.col("profile_key") >= 0).select(F.lit("dim_profile").alias("dimension"),
                                                         natural_key_text("role", "experience_band").alias("natural_key"),
                                                         F.col("profile_key").alias("surrogate")),
        modality.filter(F.col("modality_key") >= 0).select(F.lit("dim_modality").alias("dimension"),
                                                           F.col("modality_code").alias("natural_key"),
                                                           F.col("modality_key").alias("surrogate")),
        activity.filter(F.col("activity_key") >= 0).select(F.lit("dim_activity").alias("dimension"),
                                                           F.col("activity_code").alias("natural_key"),
                                                           F.col("activity_key").alias("surrogate")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_integrity(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, unknown members, repeated natural keys and key collisions."""
    out = None
    for name, df in dims.items():
        natural, key = DIMENSION_KEYS[name]
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key) == UNKNOWN_KEY).alias("unknown_members"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*natural))).alias("repeated_natural_keys"),
            (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("key_collisions"),
        ).select(F.lit(name).alias("dimension"), "rows", "unknown_members", "repeated_natural_keys", "key_collisions")
        out = row if out is None else out.unionByName(row)
    return out


def require_dimension_integrity(report: DataFrame) -> None:
    bad = report.filter(
        (F.col("unknown_members") != 1) | (F.col("repeated_natural_keys") != 0) | (F.col("key_collisions") != 0)
    ).collect()
    if bad:
        raise ValueError(f"dimension integrity failed: {[r.asDict() for r in bad]}")


def fact_response(rc_raw: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per clean respondent with lossless keys; expects ``raw_org_size`` carried.

    Blank country or size give -2; a category or size that no member holds gives -1.
    """
    cat = F.broadcast(categories.filter(F.col("category_key") >= 0).select(
        F.col("category").alias("_cat"), F.col("category_key").alias("_cat_key")))
    j = rc_raw.join(cat, F.col("work_mode") == F.col("_cat"), "left")
    role, band = profile_parts(F.col("main_role"), F.col("experience_band"))
    size_key = (
        F.when(~is_filled("raw_org_size"), F.lit(NOT_INFORMED_KEY))
        .when(F.col("org_size_rank").isNotNull(), F.col("org_size_rank"))
        .otherwise(F.lit(UNKNOWN_KEY))
    )
    return j.select(
        "wave", "response_id",
        (F.col("wave") * 10).cast("int").alias("period_key"),
        F.when(F.col("country").isNull(), F.lit(NOT_INFORMED_KEY).cast("bigint"))
        .otherwise(geo_key(F.lit(COUNTRY), F.col("country"))).alias("geo_key"),
        F.coalesce(F.col("_cat_key"), F.lit(UNKNOWN_KEY)).cast("int").alias("category_key"),
        size_key.cast("int").alias("size_key"),
        surrogate_key(role, band).alias("profile_key"),
        "employed", "self_employed", "working", "comparable", "years_coding", "pay_usd", "pay_outlier",
        "job_satisfaction", F.lit(1).alias("respondents"),
    )


def fact_estimate(estimates: DataFrame, geography: DataFrame, modality: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Annual telework estimates at mixed territorial levels; keys looked up in bounded dimensions."""
    want_level = F.when(F.col("level") == COUNTRY, F.lit(COUNTRY)).otherwise(F.lit(STATE))
    want_code = F.when(F.col("level") == COUNTRY, F.lit(focus)).otherwise(F.col("territory_code"))
    e = estimates.withColumns({"_lvl": want_level, "_code": want_code})
    g = geography.filter(F.col("geo_key") >= 0).select(F.col("level").alias("_glvl"), F.col("code").alias("_gcode"), "geo_key")
    m = modality.filter(F.col("modality_key") >= 0).select(F.col("modality_code").alias("_mcode"), "modality_key")
    j = e.join(g, (F.col("_lvl") == F.col("_glvl")) & (F.col("_code") == F.col("_gcode")), "left").join(
        m, F.col("modality_code") == F.col("_mcode"), "left")
    return j.select(
        "territory_code", "modality_code", (F.col("year") * 10).cast("int").alias("period_key"),
        F.coalesce("geo_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("geo_key"),
        F.coalesce("modality_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("modality_key"),
        "persons_k", "persons_k_symbol", "persons_cv", "persons_cv_symbol", "share_pct", "share_pct_symbol",
        "share_cv", "share_cv_symbol", "persons_grade", "share_grade", "reliable", "available_at_level",
    )


def fact_series(series: DataFrame, periods: DataFrame, geography: DataFrame, activity: DataFrame) -> DataFrame:
    """Quarterly occupation by state and activity, with a composite period lookup."""
    p = periods.filter(F.col("kind") == "quarter").select(F.col("period_key").alias("_pk"))
    g = geography.filter(F.col("level") == STATE).select(F.col("code").alias("_gcode"), "geo_key")
    a = activity.filter(F.col("activity_key") >= 0).select(F.col("activity_code").alias("_acode"), "activity_key")
    s = series.withColumn("_want", (F.col("year") * 10 + F.col("quarter")).cast("int"))
    j = (s.join(p, F.col("_want") == F.col("_pk"), "left")
         .join(g, F.col("territory_code") == F.col("_gcode"), "left")
         .join(a, F.col("activity_code") == F.col("_acode"), "left"))
    return j.select(
        "territory_code", "period_code", "activity_code",
        F.coalesce("_pk", F.lit(UNKNOWN_KEY)).cast("int").alias("period_key"),
        F.coalesce("geo_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("geo_key"),
        F.coalesce("activity_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("activity_key"),
        "persons_k", "persons_k_symbol",
    )


FACT_SPECS = {
    "fact_response": (["wave", "response_id"], ["period_key", "geo_key", "category_key", "size_key", "profile_key"]),
    "fact_estimate": (["territory_code", "modality_code"], ["period_key", "geo_key", "modality_key"]),
    "fact_series": (["territory_code", "period_code", "activity_code"], ["period_key", "geo_key", "activity_key"]),
}


def fact_integrity(name: str, source: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count kept, no NULL or unknown keys, unique grain; -2 (not informed) is allowed."""
    grain, keys = FACT_SPECS[name]
    any_null = F.lit(False)
    any_unknown = F.lit(False)
    any_ni = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
        any_unknown = any_unknown | F.coalesce(F.col(k) == UNKNOWN_KEY, F.lit(False))
        any_ni = any_ni | F.coalesce(F.col(k) == NOT_INFORMED_KEY, F.lit(False))
    per_grain = fact.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"), F.count_if(any_unknown).alias("unknowns"),
        F.count_if(any_ni).alias("nis"),
    )
    # Fact and source rows meet in one global aggregate over a tagged union rather than a join.
    grain_rows = per_grain.select(
        F.lit(0).alias("src"), "n", "nulls", "unknowns", "nis", F.lit(1).alias("grains"))
    source_rows = source.select(
        F.lit(1).alias("src"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("nulls"),
        F.lit(0).cast("bigint").alias("unknowns"), F.lit(0).cast("bigint").alias("nis"), F.lit(0).alias("grains"))
    j = grain_rows.unionByName(source_rows).agg(
        F.sum("src").cast("bigint").alias("source_rows"),
        F.sum("n").cast("bigint").alias("fact_rows"), F.sum("nulls").cast("bigint").alias("null_keys"),
        F.sum("unknowns").cast("bigint").alias("unknown_keys"), F.sum("nis").cast("bigint").alias("not_informed_keys"),
        (F.sum("n") - F.sum("grains")).cast("bigint").alias("grain_repeats"),
    )
    ok = (F.col("source_rows") == F.col("fact_rows")) & (F.col("null_keys") == 0) & (F.col("unknown_keys") == 0) & (
        F.col("grain_repeats") == 0)
    return j.select(F.lit(name).alias("fact"), "source_rows", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                    "null_keys", "unknown_keys", "not_informed_keys", "grain_repeats",
                    F.when(ok, "pass").otherwise("fail").alias("verdict"))


def star_join(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The analysis base: working people with a known country and work mode, described by the dimensions.

    Unknown and not-informed sizes and profiles are members like any other, so they lose no row.
    Dimensions are broadcast: a few members hold most facts, which a join by key would bring into one task.
    """
    known = fact.filter(F.col("working") & ~F.col("geo_key").isin(UNKNOWN_KEY, NOT_INFORMED_KEY)).drop("comparable", "wave")
    category = dims["dim_category"].filter(~F.col("category").isin(NOT_ANSWERED, UNKNOWN))
    return (
        known.join(F.broadcast(dims["dim_period"].select("period_key", F.col("year").alias("wave"))), "period_key")
        .join(F.broadcast(dims["dim_geography"].select("geo_key", F.col("code").alias("country"))), "geo_key")
        .join(F.broadcast(category.select("category_key", "category", "comparable")), "category_key")
        .join(F.broadcast(dims["dim_size_band"].select("size_key", F.col("band").alias("size_band"))), "size_key")
        .join(F.broadcast(dims["dim_profile"]), "profile_key")
        .select("wave", "response_id", "country", "category", "comparable", "size_band", "role", "experience_band",
                "pay_usd", "job_satisfaction", "respondents")
    )
