"""SQL UDFs for the scalar functions. Spark inlines them, so they add no overhead over the raw expressions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadsense.functions import clock, geo, lanes, postmiles

SQL_FUNCTIONS = {
    "normalize_postmile(state_pm STRING)": postmiles.normalize_postmile("state_pm"),
    "postmile_numeric(cal_pm STRING)": postmiles.postmile_numeric("cal_pm"),
    "travel_postmile(direction STRING, abs_pm DOUBLE)": postmiles.travel_postmile(
        "direction", "abs_pm"
    ),
    "facility_label(freeway_id INT, direction STRING)": postmiles.facility_label(
        "freeway_id", "direction"
    ),
    "vehicle_miles(vehicles DOUBLE, miles DOUBLE)": postmiles.vehicle_miles(
        "vehicles", "miles"
    ),
    "plausible_speed(speed DOUBLE)": lanes.plausible_speed("speed"),
    "date_in_path(path STRING)": clock.extract_date_from_path("path"),
    "point_text(x DOUBLE, y DOUBLE)": geo.point_wkt("x", "y"),
    "great_circle_m(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)": geo.great_circle_m(
        "x1", "y1", "x2", "y2"
    ),
}


def register_functions(spark: SparkSession) -> None:
    """Create or replace a temporary function in the session for each entry in ``SQL_FUNCTIONS``."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
