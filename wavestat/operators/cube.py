"""Statistics cubes: role discovery, cell decoding and the two clean tables.

Which ``Dn`` field pair carries the territory, the variable, the period and
the class is read from each file's label row, so files whose dimensions come
in different orders are handled alike. Roles are a one-row-per-file table
joined back to the records; every later step is a plain projection or a
grouped aggregation over cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.functions.stats import (
    OTHER_SYMBOL,
    decode_symbol,
    decode_value,
    is_reliable,
    precision_grade,
)
from wavestat.sources.cube_json import COUNTRY_LEVEL, DIMENSIONS, STATE_LEVEL

TERRITORY, VARIABLE, PERIOD, CLASS = "territory", "variable", "period", "class"
ROLES = (TERRITORY, VARIABLE, PERIOD, CLASS)

TELEWORK = "telework"
OCCUPATION = "occupation"

# Telework variables: persons (thousand), its CV %, share %, its CV %.
TELEWORK_VARIABLES = {"4101": "persons_k", "4102": "persons_cv", "4103": "share_pct", "4104": "share_cv"}
# Classes published only for the whole country.
NATIONAL_ONLY_CLASSES = ("8805", "8806")
# Occupation activity groups with a special role.
ACTIVITY_TOTAL = "7100"
ACTIVITY_TECH_PROXY = "7106"
ACTIVITY_SUBGROUP = "7112"
ACTIVITY_PARTS = tuple(str(c) for c in range(7101, 7112))

LEVEL_NAMES = {COUNTRY_LEVEL: "country", STATE_LEVEL: "state"}


def label_role(label) -> F.Column:
    """Role named by a dimension's label text."""
    text = F.lower(label)
    return (
        F.when(text.contains("state") | text.contains("country"), F.lit(TERRITORY))
        .when(label == "Variable", F.lit(VARIABLE))
        .when(label.isin("Year", "Quarter"), F.lit(PERIOD))
        .otherwise(F.lit(CLASS))
    )


def file_roles(records: DataFrame) -> DataFrame:
    """One row per file: the role of each dimension, from the label row."""
    labels = records.filter(F.col("position") == 0)
    return labels.select("file_id", *[label_role(F.col(f"{d}N")).alias(f"role_{d}") for d in DIMENSIONS])


def require_complete_roles(roles: DataFrame) -> None:
    """Stop when a file lacks a role or names one twice."""
    checks = []
    for role in ROLES:
        hits = sum(F.when(F.col(f"role_{d}") == role, 1).otherwise(0) for d in DIMENSIONS)
        checks.append(hits != 1)
    bad_expr = checks[0]
    for c in checks[1:]:
        bad_expr = bad_expr | c
    bad = roles.filter(bad_expr).select("file_id").limit(20).collect()
    if bad:
        raise ValueError(f"cube files without exactly one territory, variable, period and class: {[r[0] for r in bad]}")


def _by_role(role: str, suffix: str) -> F.Column:
    expr = None
    for d in DIMENSIONS:
        cond = F.col(f"role_{d}") == role
        expr = F.when(cond, F.col(f"{d}{suffix}")) if expr is None else expr.when(cond, F.col(f"{d}{suffix}"))
    return expr


def cube_cells(records: DataFrame, roles: DataFrame) -> DataFrame:
    """Data elements (label rows left out) with their dimension codes and names by role."""
    data = records.filter(F.col("position") > 0).join(roles, "file_id", "inner")
    return data.select(
        "file_id", "cube_name", "position", "NC", "V",
        _by_role(TERRITORY, "C").alias("territory_code"),
        _by_role(TERRITORY, "N").alias("territory_name"),
        _by_role(VARIABLE, "C").alias("variable_code"),
        _by_role(PERIOD, "C").alias("period_code"),
        _by_role(CLASS, "C").alias("class_code"),
        _by_role(CLASS, "N").alias("class_name"),
    )


def symbol_decode(records: DataFrame) -> DataFrame:
    """Each distinct published cell text with its value, symbol and number of cells."""
    cells = records.filter(F.col("position") > 0).groupBy(F.col("V").alias("v")).agg(F.count(F.lit(1)).alias("cells"))
    return cells.select("v", decode_value("v").alias("value"), decode_symbol("v").alias("symbol"), "cells")


def require_decodable(cells: DataFrame) -> None:
    """Stop when a published cell is neither a number nor a known symbol, with up to 10 examples."""
    bad = cells.filter(decode_symbol("V") == OTHER_SYMBOL).select("V").distinct().limit(10).collect()
    if bad:
        raise ValueError(f"undecodable published cells: {[r[0] for r in bad]}")


def _measure(code: str, what) -> F.Column:
    return F.max(F.when(F.col("variable_code") == code, what))


def telework_estimates(cells: DataFrame) -> DataFrame:
    """One typed row per (territory, class): values, CVs, symbols, grades and availability."""
    tw = cells.withColumns({"value": decode_value("V"), "symbol": decode_symbol("V")})
    aggs = []
    for code, name in TELEWORK_VARIABLES.items():
        aggs.append(_measure(code, F.col("value")).alias(name))
        aggs.append(_measure(code, F.col("symbol")).alias(f"{name}_symbol"))
    wide = tw.groupBy("territory_code", F.col("class_code").alias("modality_code")).agg(
        F.min("NC").alias("nc"),
        F.min("territory_name").alias("territory_name"),
        F.min("period_code").alias("period_code"),
        F.min("class_name").alias("modality"),
        *aggs,
    )
    level = None
    for code, name in LEVEL_NAMES.items():
        cond = F.col("nc") == code
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return wide.select(
        level.alias("level"),
        "territory_code", "territory_name",
        F.col("period_code").try_cast("int").alias("year"),
        "modality_code", "modality",
        "persons_k", "persons_k_symbol", "persons_cv", "persons_cv_symbol",
        "share_pct", "share_pct_symbol", "share_cv", "share_cv_symbol",
        precision_grade("persons_cv").alias("persons_grade"),
        precision_grade("share_cv").alias("share_grade"),
        is_reliable("share_cv").alias("reliable"),
        (~((F.col("nc") == STATE_LEVEL) & F.col("modality_code").isin(*NATIONAL_ONLY_CLASSES))).alias("available_at_level"),
    )


def require_telework_cells(cells: DataFrame) -> None:
    """Stop on an unknown territorial level, an unexpected variable or a repeated cell."""
    levels = list(LEVEL_NAMES)
    problems = cells.agg(
        F.count_if(~F.coalesce(F.col("NC").isin(*levels), F.lit(False))).alias("bad_level"),
        F.count_if(~F.coalesce(F.col("variable_code").isin(*TELEWORK_VARIABLES), F.lit(False))).alias("bad_variable"),
    ).first()
    if problems["bad_level"]:
        raise ValueError(f"telework cube: {problems['bad_level']} cells at an unknown territorial level")
    if problems["bad_variable"]:
        raise ValueError(f"telework cube: {problems['bad_variable']} cells of an unexpected variable")
    repeated = (
        cells.groupBy("territory_code", "class_code", "variable_code").count().filter("count > 1").limit(10).collect()
    )
    if repeated:
        raise ValueError(f"telework cube repeats cells: {[tuple(r)[:3] for r in repeated]}")


def require_control_totals(estimates: DataFrame, totals: DataFrame, tolerance: float = 0.5) -> None:
    """Stop unless every published total matches the loaded persons value within ``tolerance``."""
    bad = control_total_check(estimates, totals, tolerance).filter(F.col("verdict") != "pass").limit(20).collect()
    if bad:
        raise ValueError(f"control totals not matched: {[tuple(r) for r in bad]}")


def control_total_check(estimates: DataFrame, totals: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Each published national total against the loaded country-level cell."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(code).alias("v_code"), F.col(name).alias("observed"))
        for code, name in TELEWORK_VARIABLES.items()
    ]))
    obs = estimates.select(
        F.col("territory_code").alias("t_code"),
        F.col("modality_code").alias("m_code"),
        F.col("year").cast("string").alias("y_code"),
        stacked.alias("m"),
    ).select("t_code", "m_code", "y_code", "m.v_code", "m.observed")
    cond = (
        (F.col("territory_code") == F.col("t_code"))
        & (F.col("class_code") == F.col("m_code"))
        & (F.col("period_code") == F.col("y_code"))
        & (F.col("variable_code") == F.col("v_code"))
    )
    rows = totals.join(obs, cond, "left").drop("t_code", "m_code", "y_code", "v_code")
    diff = F.abs(F.col("observed") - F.col("published_value"))
    return rows.select(
        "cube_name", "territory_code", "period_code", "class_code", "variable_code", "published_value", "observed",
        diff.alias("diff"),
        F.when(F.coalesce(diff <= tolerance, F.lit(False)), "pass").otherwise("fail").alias("verdict"),
    )


def occupation_series(cells: DataFrame) -> DataFrame:
    """One typed row per (state, quarter, activity); identical repeated cells count once."""
    distinct_cells = cells.groupBy("territory_code", "period_code", F.col("class_code").alias("activity_code")).agg(
        F.min("territory_name").alias("territory_name"),
        F.min("class_name").alias("activity_name"),
        F.min("V").alias("V"),
    )
    return distinct_cells.select(
        "territory_code", "territory_name", "period_code",
        F.substring("period_code", 1, 4).try_cast("int").alias("year"),
        F.expr("substring(period_code, -2, 2)").try_cast("int").alias("quarter"),
        "activity_code", "activity_name",
        decode_value("V").alias("persons_k"),
        decode_symbol("V").alias("persons_k_symbol"),
        (F.col("activity_code") == ACTIVITY_TOTAL).alias("is_total"),
        (F.col("activity_code") == ACTIVITY_TECH_PROXY).alias("is_tech_proxy"),
        (F.col("activity_code") == ACTIVITY_SUBGROUP).alias("is_subgroup"),
    )


def require_occupation_cells(cells: DataFrame) -> None:
    """Stop on a cell repeated with different values, or a period that is not YYYYQQ with quarter 1-4."""
    conflicts = (
        cells.groupBy("territory_code", "period_code", "class_code")
        .agg(F.count_distinct("V").alias("values"))
        .filter(F.col("values") > 1).limit(10).collect()
    )
    if conflicts:
        raise ValueError(f"occupation cube: cells repeated with different values: {[tuple(r)[:3] for r in conflicts]}")
    periods = cells.select("period_code").distinct()
    year = F.substring("period_code", 1, 4).try_cast("int")
    quarter = F.expr("substring(period_code, -2, 2)").try_cast("int")
    bad = periods.filter(year.isNull() | ~F.coalesce(quarter.between(1, 4), F.lit(False))).limit(10).collect()
    if bad:
        raise ValueError(f"occupation cube: bad periods {[r[0] for r in bad]}")
