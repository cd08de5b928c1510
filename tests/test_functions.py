"""Tests for the scalar SQL functions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from roadsense.functions import clock, geo, lanes, postmiles, values
from roadsense.functions.catalog import register_functions
from tests.support import table


def evaluate(spark, expression: str, inputs, dtype: str = "STRING") -> dict:
    """Evaluate ``expression`` with the inputs as column ``v`` and return the results keyed by input."""
    df = spark.createDataFrame([(value,) for value in inputs], f"v {dtype}")
    return dict(df.selectExpr("v", expression).collect())


def test_normalize_postmile_preserves_prefix_and_decimal_point(spark):
    expected = {
        "R4.500": "R4.5",
        "12.3459999999999": "12.346",
        "2.0625": "2.063",
        "2.06249999": "2.062",
        "99.9995": "100.",
        "100": "100.",
        "0": "0.",
        "0.5": "0.5",
        "07.25L": "7.25",
        "-1.5": "-1.5",
        "R": "0.",
        "LR": "L0.",
        ".5": ".5.",
        "1.2.3": "1.2",
        "0" * 50 + "7": "7.",
        "1" + "0" * 50: "1" + "0" * 50 + ".",
        "": "",
        None: None,
    }
    assert evaluate(spark, postmiles.normalize_postmile("v"), expected) == expected


def test_normalize_postmile_parses_bare_fractions_when_enabled(spark):
    expected = {".5": "0.5", "R.250": "R0.25", "1.5": "1.5", ".": "0."}
    assert (
        evaluate(
            spark, postmiles.normalize_postmile("v", bare_fractions=True), expected
        )
        == expected
    )


def test_postmile_numeric_strips_prefix_and_sign(spark):
    expected = {
        "R4.5": Decimal("4.5"),
        "10.": 10,
        "-1.5": Decimal("1.5"),
        ".5.": None,
        "1^2": None,
        "9" * 16: None,
    }
    assert evaluate(spark, postmiles.postmile_numeric("v"), expected) == expected


def test_travel_postmile_is_negated_unless_northbound_or_eastbound(spark):
    expected = {
        "N": 2.0,
        "E": 2.0,
        "S": -2.0,
        "W": -2.0,
        "n": -2.0,
        "EB": -2.0,
        None: -2.0,
    }
    assert evaluate(spark, postmiles.travel_postmile("v", "2D"), expected) == expected


def test_extract_date_from_path_uses_first_match_even_if_invalid(spark):
    expected = {
        "a/d07_text_meta_2020_02_29.txt": date(2020, 2, 29),
        "pull_2021_01_02/d07_text_meta_2020_02_29.txt": date(2021, 1, 2),
        "2021_02_29/d07_text_meta_2020_02_29.txt": None,
        "d07_text_meta_0000_01_01.txt": None,
        "notes.txt": None,
    }
    assert evaluate(spark, clock.extract_date_from_path("v"), expected) == expected


def test_time_buckets_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    expected = {
        datetime(2021, 3, 14, 2, 34, 59, 999999): datetime(2021, 3, 14, 2, 30),
        datetime(2021, 11, 7, 1, 35): datetime(2021, 11, 7, 1, 35),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23, 55),
    }
    assert (
        evaluate(
            spark,
            clock.time_bucket_start(clock.time_bucket_index("v", 300), 300),
            expected,
            "TIMESTAMP_NTZ",
        )
        == expected
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    actual = evaluate(
        spark,
        geo.great_circle_m("179.5D", "0D", "v", "0D"),
        [179.5, -179.5, -0.5, None],
        "DOUBLE",
    )
    assert actual == {
        179.5: 0,
        -179.5: pytest.approx(metres_per_degree),
        -0.5: pytest.approx(180 * metres_per_degree),
        None: None,
    }


def test_make_point_rejects_unsupported_srid():
    with pytest.raises(ValueError, match="3857"):
        geo.make_point("x", "y", 3857)


def test_text_literal_round_trips_quotes_and_backslashes(spark):
    text = "it's \\d \"quoted\" \\' and ${env:HOME}"
    assert spark.range(1).selectExpr(values.text_literal(text)).first()[0] == text


def test_reading_fingerprint_distinguishes_null_lane_positions(spark):
    readings = table(spark, "lane_readings", [{"n1": 4}, {"n2": 4}, {"n1": 4}])
    assert readings.selectExpr(lanes.reading_fingerprint()).distinct().count() == 2


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    calls = "postmile_numeric(normalize_postmile('R4.500')), facility_label(10, 'E'), facility_label(10, NULL)"
    actual = spark.sql(
        f"SELECT {calls}, point_text(-118.2, 34.01), vehicle_miles(10, 0.5)"
    ).first()
    assert tuple(actual) == (Decimal("4.5"), "10E", None, "POINT(-118.2 34.01)", 5.0)
