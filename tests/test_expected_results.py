"""The analytical queries on seven trips, with results worked out by hand (all rows made up for the test)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metrolake.operators import analytics as A

CLEAR, LIGHT, HEAVY, NO_WEATHER = (0.0, 10.0), (1.0, 10.0), (8.0, 10.0), (None, None)
MONDAY, TUESDAY = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 9)
THURSDAY, LATER_THURSDAY = datetime(2024, 2, 1, 7), datetime(2024, 2, 1, 10)

# Zone id, zone, borough, hour, (rain, temperature), miles, seconds, fare
TRIPS = [
    (1, "Park", "North", MONDAY, CLEAR, 2.0, 600, 10.0),
    (1, "Park", "North", MONDAY, CLEAR, 4.0, 1200, 20.0),
    (1, "Park", "North", TUESDAY, LIGHT, 6.0, 1800, 30.0),
    (2, "Pier", "South", MONDAY, CLEAR, 3.0, 300, 6.0),
    (1, "Park", "North", THURSDAY, HEAVY, 3.0, 900, 15.0),
    (99, None, None, TUESDAY, LIGHT, 8.0, 600, 40.0),
    (2, "Pier", "South", LATER_THURSDAY, NO_WEATHER, 5.0, 500, 9.0),
]


@pytest.fixture(scope="module")
def gold(spark):
    rows = [(number, zone, borough, hour, rain, temp, temp is not None, miles, seconds, fare)
            for number, zone, borough, hour, (rain, temp), miles, seconds, fare in TRIPS]
    trips = spark.createDataFrame(rows, "pulocation_id int, pickup_zone string, pickup_borough string, pickup_hour_utc timestamp, "
                                        "prcp double, temp double, weather_available boolean, trip_distance double, "
                                        "trip_duration_seconds long, fare_amount double")
    hour = F.col("pickup_hour_utc")
    return trips.select("*", F.lit(0.0).alias("snwd"), hour.alias("pickup_timestamp_utc"), F.to_date(hour).alias("pickup_date"),
                        F.year(hour).alias("pickup_year"), F.month(hour).alias("pickup_month"))


def found(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_monthly_demand_by_zone(gold):
    rows = found(A.monthly_demand_by_zone(gold), "pickup_month", "pickup_zone", "trip_count", "total_fare", "avg_trip_distance")
    assert rows[:2] == [(1, "Park", 3, 60.0, 4.0), (1, "Pier", 1, 6.0, 3.0)]
    assert sorted(rows[2:]) == [(2, "Park", 1, 15.0, 3.0), (2, "Pier", 1, 9.0, 5.0)]


def test_avg_distance_by_weather(gold):
    assert found(A.avg_distance_by_weather(gold), "weather_condition", "trip_count", "avg_trip_distance",
                 "avg_trip_duration_seconds", "avg_fare_amount") == [
        ("clear", 3, 3.0, 700.0, 12.0), ("light_rain", 2, 7.0, 1200.0, 35.0), ("heavy_rain", 1, 3.0, 900.0, 15.0)]


def test_air_quality_vs_demand(spark, gold):
    readings = [(MONDAY, {"PM2.5": 10.0}), (TUESDAY, {"PM2.5": 90.0, "PM2.5 - Local Conditions": 12.0}), (THURSDAY, {"Ozone": 0.1})]
    maps = spark.createDataFrame(readings, "observation_hour_utc timestamp, air_quality_measurements map<string, double>")
    assert found(A.air_quality_vs_demand(gold, maps), "air_quality_band", "observed_hours", "avg_trips_per_hour",
                 "min_trips_per_hour", "max_trips_per_hour", "avg_pm25") == [
        ("unknown", 1, 1.0, 1, 1, None), ("good", 2, 2.5, 2, 3, 11.0)]


def test_zone_demand_weather_variation(gold):
    # The park had 2 trips a day when clear and 1 in either rain; the pier saw one kind of weather only.
    rows = found(A.zone_demand_weather_variation(gold), "pickup_zone", "weather_conditions_seen", "mean_daily_trips",
                 "stddev_daily_trips", "range_daily_trips")
    assert rows == [("Park", 3, pytest.approx(4 / 3), pytest.approx((1 / 3) ** 0.5), 1.0)]


def test_peak_hours_by_weekday(gold):
    rows = found(A.peak_hours_by_weekday(gold), "weekday", "pickup_hour", "avg_trips", "hour_rank")
    assert rows[:2] == [("Mon", 8, 3.0, 1), ("Tue", 9, 2.0, 1)]
    assert sorted(rows[2:]) == [("Thu", 7, 1.0, 1), ("Thu", 10, 1.0, 1)]


def test_monthly_demand_trend(gold):
    rows = found(A.monthly_demand_trend(gold), "pickup_month", "trip_count", "total_fare", "avg_trip_distance",
                 "prev_month_trip_count", "mom_change", "mom_change_pct")
    assert rows == [(1, 5, 106.0, pytest.approx(4.6), None, None, None), (2, 2, 24.0, 4.0, 5, -3, -60.0)]


def test_borough_lookups(spark, gold):
    zones = spark.createDataFrame([(1, "North"), (2, "South"), (3, "West")], "location_id int, borough string")
    assert sorted(found(A.trips_per_borough(gold, zones), "borough", "trip_count")) == [("North", 4), ("South", 2)]
    assert sorted(found(A.avg_fare_by_borough(gold, zones), "borough", "avg_fare")) == [("North", 18.75), ("South", 7.5)]
