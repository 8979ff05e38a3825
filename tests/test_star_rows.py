"""Rows of the star schema worked out by hand, with keys from an independent hash."""

from __future__ import annotations

import pytest
import xxhash
from pyspark.sql import functions as F

from wavestat.functions.keys import surrogate_key
from wavestat.operators import quality
from wavestat.operators import star as st
from wavestat.plans import checks


def key(*parts: str | None) -> int:
    """Every part is hashed with the hash before it as seed; a missing part differs from every text."""
    hashed = 42
    for part in parts:
        hashed = xxhash.xxh64_intdigest("n" if part is None else f"v{part}", hashed)
    return (hashed - (1 << 64) if hashed >> 63 else hashed) % ((1 << 63) - 1)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.fixture(scope="module")
def geography(spark):
    countries = spark.createDataFrame([("Ostmark",), ("Ostmark",), (None,)], "country string")
    states = spark.createDataFrame([("35", "Sul Alto"), ("35", "Sul Alto"), ("11", "Norte")], "territory_code string, territory_name string")
    return st.dim_geography(countries, states)


@pytest.fixture(scope="module")
def modality(spark):
    codes = [("8801", "all"), ("8802", "away from a fixed place"), ("8803", "telework"), ("8805", "at home"), ("8805", "at home")]
    return st.dim_modality(spark.createDataFrame(codes, "modality_code string, modality string"))


@pytest.fixture(scope="module")
def activity(spark):
    return st.dim_activity(spark.createDataFrame([("7100", "total"), ("7106", "technology"), ("7112", "part"), ("7101", "farms")],
                                                 "activity_code string, activity_name string"))


def test_keys(spark):
    parts = [("a", "b"), ("b", "a"), ("ab", ""), ("", "ab"), (None, "n"), ("n", None), (None, None), ("é", "漢")]
    found = [r[0] for r in spark.createDataFrame(parts, "x string, y string").select(surrogate_key("x", "y")).collect()]
    assert found == [key(*p) for p in parts] and len(set(found)) == len(parts) and min(found) >= 0


def test_geography(geography):
    assert rows(geography) == {
        (key("country", "Ostmark"), "country", "Ostmark", "Ostmark", "Ostmark", None),
        (key("country", "Veridia"), "country", "Veridia", "Veridia", "Veridia", None),
        (key("state", "35"), "state", "35", "Sul Alto", "Veridia", "Southeast"),
        (key("state", "11"), "state", "11", "Norte", "Veridia", "North"),
        (-1, "Unknown", "Unknown", "Unknown", "Unknown", None),
        (-2, "country", "Not informed", "Not informed", "Not informed", None),
    }


def test_profiles(spark):
    people = spark.createDataFrame([("dev", "0–2"), ("dev", "0–2"), ("dev", None), (None, None)], "main_role string, experience_band string")
    assert rows(st.dim_profile(people)) == {
        (key("dev", "0–2"), "dev", "0–2"), (key("dev", "Not informed"), "dev", "Not informed"),
        (key("Not informed", "Not informed"), "Not informed", "Not informed"), (-1, "Unknown", "Unknown"),
    }


def test_modalities_and_activities(modality, activity):
    assert rows(modality) == {
        (key("8801"), "8801", "all", None, False), (key("8802"), "8802", "away from a fixed place", "8801", False),
        (key("8803"), "8803", "telework", "8802", True), (key("8805"), "8805", "at home", "8803", True), (-1, "Unknown", "Unknown", None, False),
    }
    assert rows(activity) == {
        (key("7100"), "7100", "total", False, True, False), (key("7106"), "7106", "technology", True, False, False),
        (key("7112"), "7112", "part", False, False, True), (key("7101"), "7101", "farms", False, False, False),
        (-1, "Unknown", "Unknown", False, False, False),
    }


def test_facts_find_their_members(spark, geography, modality, activity):
    measures = ["persons_k", "persons_k_symbol", "persons_cv", "persons_cv_symbol", "share_pct", "share_pct_symbol", "share_cv", "share_cv_symbol",
                "persons_grade", "share_grade", "reliable", "available_at_level"]
    cells = spark.createDataFrame([("country", "1", "8803", 2022), ("state", "35", "8805", 2022), ("state", "99", "9999", 2022)],
                                  "level string, territory_code string, modality_code string, year int")
    found = st.fact_estimate(cells.select("*", *[F.lit(k).alias(m) for k, m in enumerate(measures)]), geography, modality)
    assert found.columns[5:] == measures
    assert rows(found) == {
        ("1", "8803", 20220, key("country", "Veridia"), key("8803"), *range(12)), ("35", "8805", 20220, key("state", "35"), key("8805"), *range(12)),
        ("99", "9999", 20220, -1, -1, *range(12)),
    }
    series = spark.createDataFrame([("35", "202403", "7106", 2024, 3, 1.5, None), ("11", "202404", "7100", 2024, 4, None, "x"), ("99", "202403", "1", 2024, 3, 0.0, "-")],
                                   "territory_code string, period_code string, activity_code string, year int, quarter int, persons_k double, persons_k_symbol string")
    periods = st.dim_period(spark.createDataFrame([(2024,)], "wave int"), spark.createDataFrame([(2022,)], "year int"), series.where("quarter = 3"))
    assert rows(st.fact_series(series, periods, geography, activity)) == {
        ("35", "202403", "7106", 20243, key("state", "35"), key("7106"), 1.5, None),
        ("11", "202404", "7100", -1, key("state", "11"), key("7100"), None, "x"),
        ("99", "202403", "1", 20243, -1, -1, 0.0, "-"),
    }


def test_published_counts(spark):
    loaded = spark.createDataFrame([(2023, "1"), (2023, "1"), (2023, "2"), (2024, "1"), (2025, "1")], "wave int, response_id string")
    stated = spark.createDataFrame([(2022, 7, 9), (2023, 2, 5), (2023, 3, 6), (2024, 4, 8), (2024, 1, None)], "wave int, file_rows bigint, published_responses bigint")
    assert rows(quality.check_published_count(loaded, stated)) == {
        (2022, 0, 0, 7, 7, 9, 2, "measured"), (2023, 3, 2, 5, 3, 11, 6, "measured"), (2024, 1, 1, 5, 4, None, None, "measured"),
        (2025, 1, 1, None, None, None, None, "measured"),
    }


def test_waves_are_laid_under_each_other(spark, monkeypatch):
    first, second, *others = checks.EXPORT_FIELDS
    scanned = spark.createDataFrame([(2021, "a", "x", "f1"), (2022, None, "y", "f2")], f"wave int, `{second}` string, unused string, _source_file string")
    monkeypatch.setattr(checks, "survey_csv_ingest", lambda spark, tables_dir: scanned)
    found = checks.wave_union(spark, "")
    assert found.columns == ["wave", *checks.EXPORT_FIELDS.values(), "source_file"]
    assert rows(found) == {(2021, None, "a", *[None] * len(others), "f1"), (2022, None, None, *[None] * len(others), "f2")}
