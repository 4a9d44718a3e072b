from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metrolake.functions.clock import wall_clock_to_instant
from metrolake.functions.conditions import air_quality_band, pm25_from_map, weather_condition
from metrolake.functions.names import standard_name, standard_names
from metrolake.functions.nulls import normalize_nulls


@pytest.mark.parametrize("raw,expected", [
    ("PULocationID", "pulocation_id"), ("RatecodeID", "ratecode_id"), ("Date GMT", "date_gmt"),
    ("Airport_fee", "airport_fee"), ("VendorID", "vendor_id"), ("LocationID", "location_id"),
    ("  State Code ", "state_code"), ("date_gmt", "date_gmt"), ("a__b--c", "a_b_c"),
    ("tpep_pickup_datetime", "tpep_pickup_datetime"), ("x2Y", "x2_y"),
])
def test_standard_name(raw, expected):
    assert standard_name(raw) == expected


def test_name_collision_is_an_error():
    with pytest.raises(ValueError):
        standard_names(["Zone", "zone"])


def test_null_markers(spark):
    df = spark.createDataFrame([(" NA ",), ("-",), ("na",), (" x ",), ("",), ("N/A",),
                                ("Null",), ("None",), (None,)], "v string")
    got = [r.v for r in normalize_nulls(df).collect()]
    assert got == [None, None, "na", " x ", None, None, "Null", None, None]


def test_wall_clock_to_utc(spark):
    df = spark.createDataFrame([
        (datetime(2024, 3, 10, 2, 30),),   # inside the spring-forward gap
        (datetime(2024, 11, 3, 1, 30),),   # the repeated autumn hour
        (datetime(2024, 1, 31, 20, 0),),   # crosses into February in UTC
        (None,)], "t timestamp_ntz")
    got = [r.u for r in df.select(wall_clock_to_instant(F.col("t")).alias("u")).collect()]
    assert got == [datetime(2024, 3, 10, 7, 30), datetime(2024, 11, 3, 5, 30),
                   datetime(2024, 2, 1, 1, 0), None]


def test_weather_condition_first_match_wins(spark):
    rows = [(8.0, 1.0, 5.0), (7.6, 0.0, 5.0), (0.0, 0.0, 30.0), (0.0, 0.0, 0.0),
            (None, None, 10.0), (None, None, None), (0.5, 0.0, 35.0)]
    df = spark.createDataFrame(rows, "prcp double, snwd double, temp double")
    got = [r.c for r in df.select(weather_condition().alias("c")).collect()]
    assert got == ["snow", "heavy_rain", "hot_dry", "freezing_dry", "clear", "unknown",
                   "light_rain"]


def test_pm25_band(spark):
    df = spark.createDataFrame(
        [({"PM2.5 - Local Conditions": 12.0},), ({"PM2.5": 35.4},),
         ({"PM2.5 - Local Conditions": None, "PM2.5": 55.4},), ({"PM2.5": 55.5},),
         ({"Ozone": 0.03},), ({" PM2.5 - Local Conditions": 3.0},)],
        "m map<string,double>")
    got = [(r.p, r.b) for r in df.select(pm25_from_map("m").alias("p"))
           .select("p", air_quality_band("p").alias("b")).collect()]
    assert got == [(12.0, "good"), (35.4, "moderate"), (55.4, "unhealthy_sensitive"),
                   (55.5, "unhealthy"), (None, "unknown"), (None, "unknown")]
