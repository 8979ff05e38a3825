"""Loading the per-wave label crosswalk and the size labels into typed, validated rules.

The crosswalk holds a fixed number of rules, which are fetched once that number
is confirmed. Size labels are validated and joined as a table of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wave text meaning "every wave".
WILDCARD_WAVE = "all"

# Number of rules the work-mode crosswalk file must hold.
EXPECTED_MODE_RULES = 18

RULE_SCHEMA = T.StructType([
    T.StructField("wave", T.IntegerType()),
    T.StructField("source_label", T.StringType()),
    T.StructField("canonical_label", T.StringType()),
    T.StructField("comparable", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

SIZE_SCHEMA = T.StructType([
    T.StructField("source_label", T.StringType()),
    T.StructField("band", T.StringType()),
    T.StructField("band_rank", T.IntegerType()),
    T.StructField("min_staff", T.IntegerType()),
    T.StructField("max_staff", T.IntegerType()),
])


def survey_waves(responses: DataFrame) -> list[int]:
    """Distinct waves present in the survey, sorted (a handful of years)."""
    return sorted(r["wave"] for r in responses.select("wave").distinct().collect() if r["wave"] is not None)


def expand_rules(raw_rows: list, waves: list[int], expected_rules: int | None = EXPECTED_MODE_RULES) -> list[tuple]:
    """Validated, typed rules with wildcard rules copied to every wave.

    Stops on a wrong rule count, a comparability flag other than true/false
    (case ignored), a wave that is neither a year nor 'all', or a
    (wave, source_label) pair repeated after the copy, NULL equal to NULL.
    """
    if expected_rules is not None and len(raw_rows) != expected_rules:
        raise ValueError(f"crosswalk must hold {expected_rules} rules, found {len(raw_rows)}")
    rules = []
    for r in raw_rows:
        flag = (r["comparable"] or "").lower()
        if flag not in ("true", "false"):
            raise ValueError(f"crosswalk comparability flag must be true or false, found {r['comparable']!r}")
        wave_text = (r["wave"] or "").strip()
        if wave_text == WILDCARD_WAVE:
            targets = list(waves)
        elif wave_text.lstrip("+-").isdigit():
            targets = [int(wave_text)]
        else:
            raise ValueError(f"crosswalk wave must be a year or {WILDCARD_WAVE!r}, found {r['wave']!r}")
        for w in targets:
            rules.append((w, r["source_label"], r["canonical_label"], flag == "true", r["note"]))
    seen = {}
    for rule in rules:
        key = (rule[0], rule[1])
        seen[key] = seen.get(key, 0) + 1
    repeated = [k for k, n in seen.items() if n > 1]
    if repeated:
        raise ValueError(f"crosswalk repeats (wave, source_label) after expansion: {repeated}")
    return rules


def load_crosswalk(raw_rules: DataFrame, waves: list[int], expected_rules: int | None = EXPECTED_MODE_RULES) -> DataFrame:
    """Typed crosswalk rules (wave, source_label, canonical_label, comparable, note)."""
    found = raw_rules.count()
    if expected_rules is not None and found != expected_rules:
        raise ValueError(f"crosswalk must hold {expected_rules} rules, found {found}")
    rows = raw_rules.select("wave", "source_label", "canonical_label", "comparable", "note").collect()
    rules = expand_rules(rows, waves, expected_rules)
    return raw_rules.sparkSession.createDataFrame(rules, RULE_SCHEMA)


def load_size_labels(raw_sizes: DataFrame) -> DataFrame:
    """Company-size label lookup; a source label may appear only once."""
    repeated = [r["source_label"] for r in raw_sizes.groupBy("source_label").count().where("count > 1").collect()]
    if repeated:
        raise ValueError(f"company size labels repeat: {sorted(repeated, key=str)}")
    return raw_sizes.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SIZE_SCHEMA])
