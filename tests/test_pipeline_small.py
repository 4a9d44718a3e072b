"""A whole run over a few hand-written rows, one per rule and edge case.

All rows here are made up for the test.
"""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metrolake.contracts import TAXI_ZONES
from metrolake.operators import analytics as A
from metrolake.plans import ingest as I
from metrolake.sources.lake import Lake, path_exists, storage_profile, table_exists

TRIP_SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp_ntz, "
               "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
               "RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
               "payment_type bigint, fare_amount double, extra double, mta_tax double, "
               "tip_amount double, tolls_amount double, improvement_surcharge double, "
               "total_amount double, congestion_surcharge double, Airport_fee double")


def trip(pickup, dropoff, pu=1, do=2, fare=10.0, dist=2.0, vendor=1):
    return (vendor, pickup, dropoff, 1, dist, 1, "N", pu, do, 1, fare, 0.0, 0.5, 0.0, 0.0,
            1.0, fare, 2.5, 0.0)


D = datetime
TRIPS = [
    trip(D(2024, 1, 31, 20, 0), D(2024, 1, 31, 20, 30)),                     # 0 UTC February
    trip(D(2024, 1, 5, 9, 0), D(2024, 1, 5, 9, 10), fare=11.0),              # 1 repeated
    trip(D(2024, 1, 5, 9, 0), D(2024, 1, 5, 9, 10), fare=11.0),              # 2 its copy
    trip(D(2024, 1, 6, 9, 0), D(2024, 1, 6, 9, 10), fare=0.0),               # 3 fare bound
    trip(D(2024, 1, 6, 10, 0), D(2024, 1, 6, 10, 10), fare=1000.0),          # 4 fare bound
    trip(D(2024, 1, 6, 11, 0), D(2024, 1, 6, 11, 10), fare=None),            # 5 NULL passes
    trip(D(2024, 1, 6, 12, 0), D(2024, 1, 6, 12, 10), fare=-0.01),           # 6 out of range
    trip(D(2024, 1, 6, 13, 0), D(2024, 1, 6, 13, 10), dist=float("nan")),    # 7 NaN distance
    trip(D(2024, 1, 6, 14, 0), D(2024, 1, 6, 14, 0)),                        # 8 no duration
    trip(None, D(2024, 1, 6, 15, 0)),                                        # 9 NULL pickup
    trip(D(2024, 1, 6, 16, 0), D(2024, 1, 6, 16, 20), do=999),               # 10 unknown dropoff
    trip(D(2024, 1, 6, 17, 0), D(2024, 1, 6, 16, 0), fare=-5.0),             # 11 two reasons
]

ZONES = [("1", " Ashhaven ", "Alpha Park", "Yellow Zone"), ("2", "Brinmoor", "Beta", "Boro Zone"),
         ("57", "Calloway", "Gamma", "Boro Zone"), ("57", "Calloway", "Gamma Two", "Boro Zone"),
         ("  ", "Calloway", "Delta", "Boro Zone"), ("265", "N/A", "Outside", "N/A")]

WEATHER_COLS = (["year", "month", "day", "hour"]
                + [c for m in ["temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres",
                               "cldc", "coco"] for c in (m, f"{m}_source")])


def weather(year, month, day, hour, temp="5", prcp="0", snwd="0"):
    values = {"year": year, "month": month, "day": day, "hour": hour, "temp": temp,
              "prcp": prcp, "snwd": snwd}
    return tuple(values.get(c, "1" if not c.endswith("_source") else "src") for c in WEATHER_COLS)


WEATHER = [
    weather("2024", "01", "31", "20", temp="-2"),   # the UTC February trip's hour
    weather("2024", "1", "6", "16", prcp="12,5"),   # decimal comma: NULL prcp
    weather("2024", "3", "10", "2"), weather("2024", "3", "10", "3"),  # one UTC hour
    weather("2024", "13", "1", "0"), weather("2024", "4", "31", "1"),
    weather("2024", "5", "1", " 7 "),
    weather("2024", "5", "2", None),                # no hour: midnight
    weather("2024", "5", "3", None), weather("2024", "5", "3", "0"),   # the same hour
]

AQ_COLS = ["state_code", "county_code", "site_num", "parameter_code", "poc", "latitude",
           "longitude", "datum", "parameter_name", "date_local", "time_local", "date_gmt",
           "time_gmt", "sample_measurement", "units_of_measure", "mdl", "uncertainty",
           "qualifier", "method_type", "method_code", "method_name", "state_name",
           "county_name", "date_of_last_change"]


def reading(site, name, date, time, value, changed="2024-02-01"):
    values = {"state_code": "36", "county_code": "061", "site_num": site, "parameter_code": "88101",
              "poc": "1", "latitude": "40.7", "longitude": "-73.9", "parameter_name": name,
              "date_local": date, "time_local": time, "sample_measurement": value,
              "date_of_last_change": changed}
    return tuple(values.get(c, "x") for c in AQ_COLS)


AIR = [
    reading("0001", "PM2.5 - Local Conditions", "2024-01-31", "20:00", "10.0"),
    reading("0002", "PM2.5 - Local Conditions", "2024-01-31", "20:00", "20.0"),
    reading("0003", "Ozone", "2024-01-06", "16:00", "0.03"),
    reading("0004", "PM2.5", "2024-01-06", "16:00", "NA"),
    reading("0005", "Ozone", "2024-01-06", "09:00", "0.02"),
    reading("0005", "Ozone", "2024-01-06", "09:00", "0.05", changed="2024-03-01"),
]


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    raw = str(tmp_path_factory.mktemp("raw"))
    spark.createDataFrame(TRIPS, TRIP_SCHEMA).write.parquet(f"{raw}/taxi_trips.parquet")
    spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string, "
                                 "service_zone string").write.parquet(f"{raw}/taxi_zones.parquet")
    spark.createDataFrame(WEATHER, ", ".join(f"{c} string" for c in WEATHER_COLS)) \
        .write.parquet(f"{raw}/weather_hourly.parquet")
    spark.createDataFrame(AIR, ", ".join(f"{c} string" for c in AQ_COLS)) \
        .write.parquet(f"{raw}/air_quality.parquet")
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    log = I.run_full_ingestion(spark, raw, lake).collect()
    return raw, lake, {r.dataset_name: r for r in log}


def test_counts_add_up(spark, small_lake):
    _, lake, log = small_lake
    assert log["taxi_trips"].valid_records + log["taxi_trips"].rejected_records == len(TRIPS)
    assert log["weather"].valid_records + log["weather"].rejected_records == len(WEATHER)
    assert log["air_quality"].valid_records + log["air_quality"].rejected_records == len(AIR)
    assert I.read_gold(spark, lake).count() == log["taxi_trips"].valid_records


def test_trip_reasons(spark, small_lake):
    _, lake, _ = small_lake
    rejected = I.rejected_table(spark, lake, I.TAXI_TRIPS)
    reasons = sorted(tuple(r.rejection_reasons) for r in rejected.collect())
    assert reasons == sorted([
        ("duplicate_primary_key:trip_id",), ("duplicate_primary_key:trip_id",),
        ("out_of_range:fare_amount[0,1000]",),
        ("out_of_range:trip_distance[0,500]",),
        ("dropoff_before_or_equal_pickup",),
        ("invalid_timestamp:pickup_timestamp_utc",),
        ("out_of_range:fare_amount[0,1000]", "dropoff_before_or_equal_pickup"),
    ])


def test_utc_month_and_unknown_dropoff(spark, small_lake):
    _, lake, _ = small_lake
    gold = I.read_gold(spark, lake)
    feb = gold.filter(F.col("pickup_month") == 2).collect()
    assert len(feb) == 1 and str(feb[0].pickup_date) == "2024-02-01"
    assert feb[0].weather_available and feb[0].temp == -2.0
    assert feb[0].air_quality_available
    assert feb[0].air_quality_measurements["PM2.5 - Local Conditions"] == 15.0
    assert feb[0].air_quality_station_counts["PM2.5 - Local Conditions"] == 2.0
    unknown = gold.filter(F.col("dolocation_id") == 999).first()
    assert not unknown.zone_available and unknown.pickup_zone == "Alpha Park"
    q1 = A.monthly_demand_by_zone(gold).filter("pickup_month = 1").collect()
    assert sum(r.trip_count for r in q1) == gold.filter("pickup_month = 1").count()


def test_zone_rules(spark, small_lake):
    _, lake, _ = small_lake
    zones = I.silver_table(spark, lake, TAXI_ZONES)
    assert sorted(r.location_id for r in zones.collect()) == [1, 2, 265]
    assert zones.filter("location_id = 1").first().borough == " Ashhaven "
    assert zones.filter("location_id = 265").first().borough is None
    rejected = I.rejected_table(spark, lake, TAXI_ZONES).collect()
    assert sorted(tuple(r.rejection_reasons) for r in rejected) == [
        ("duplicate_primary_key:location_id",), ("duplicate_primary_key:location_id",),
        ("null_primary_key:location_id",)]


def test_weather_rules(spark, small_lake):
    _, lake, _ = small_lake
    silver = I.silver_table(spark, lake, I.WEATHER)
    assert sorted(r.day for r in silver.collect()) == ["2", "31", "6"]
    assert silver.filter("day = '6'").first().prcp is None
    rejected = I.rejected_table(spark, lake, I.WEATHER).collect()
    by_day = {(r.month, r.day, r.hour): tuple(r.rejection_reasons) for r in rejected}
    assert by_day[("3", "10", "2")] == ("duplicate_primary_key:observation_hour_utc",)
    assert by_day[("3", "10", "3")] == ("duplicate_primary_key:observation_hour_utc",)
    assert by_day[("5", "3", None)] == by_day[("5", "3", "0")] == by_day[("3", "10", "3")]
    invalid = ("null_primary_key:observation_hour_utc",
               "duplicate_primary_key:observation_hour_utc",
               "invalid_timestamp:observation_timestamp_utc")
    for key in [("13", "1", "0"), ("4", "31", "1"), ("5", "1", " 7 ")]:
        assert by_day[key] == invalid


def test_air_quality_resubmission_rejects_both(spark, small_lake):
    _, lake, _ = small_lake
    rejected = I.rejected_table(spark, lake, I.AIR_QUALITY).collect()
    assert len(rejected) == 2
    assert all(r.site_num == "0005" for r in rejected)


def test_missing_required_column_stops_before_writing(spark, tmp_path):
    raw = str(tmp_path / "raw")
    spark.createDataFrame([("1", "Alpha", "Yellow")], "LocationID string, Zone string, "
                          "service_zone string").write.parquet(f"{raw}/taxi_zones.parquet")
    lake = Lake(str(tmp_path / "lake"))
    with pytest.raises(ValueError, match="borough"):
        I.ingest_dataset(spark, TAXI_ZONES, raw, lake)
    assert not table_exists(spark, lake.bronze("taxi_zones"))
    assert not path_exists(spark, lake.ingestion_log)


def test_rerun_after_a_stop_mid_write_leaves_nothing_of_the_stopped_run(spark, small_lake,
                                                                        tmp_path, monkeypatch):
    raw, _, _ = small_lake
    lake = Lake(str(tmp_path / "lake"))
    real_write = I.write_table

    def stop_while_writing_silver(df, path, *args, **kwargs):
        if path == lake.silver("taxi_trips"):
            # Part of the rows land in a month no clean run produces, then the run stops.
            stray = df.limit(2).withColumn("pickup_year", F.lit(1999))
            real_write(stray, path, *args, **kwargs)
            raise RuntimeError("stopped")
        return real_write(df, path, *args, **kwargs)

    monkeypatch.setattr(I, "write_table", stop_while_writing_silver)
    with pytest.raises(RuntimeError, match="stopped"):
        I.run_full_ingestion(spark, raw, lake)
    monkeypatch.setattr(I, "write_table", real_write)
    I.run_full_ingestion(spark, raw, lake)

    silver = I.silver_table(spark, lake, I.TAXI_TRIPS)
    assert silver.filter(F.col("pickup_year") == 1999).count() == 0
    _, clean_lake, log = small_lake
    assert silver.count() == log["taxi_trips"].valid_records
    assert I.read_gold(spark, lake).count() == I.read_gold(spark, clean_lake).count()


def test_a_third_of_rows_copies_of_one_trip(spark, tmp_path):
    # Made-up trips: 2,000 copies of one trip next to 4,000 distinct trips, half in one zone.
    hot = trip(D(2024, 3, 1, 8, 0), D(2024, 3, 1, 8, 20), pu=237, fare=12.0)
    distinct = [trip(D(2024, 3, 1 + i % 28, i % 24, i % 60), D(2024, 3, 1 + i % 28, i % 24, i % 60)
                     .replace(second=30), pu=237 if i % 2 else 1 + i % 200, fare=5.0 + i % 50,
                     dist=1.0 + i % 7, vendor=1 + i % 2)
                for i in range(4000)]
    raw = str(tmp_path / "raw")
    spark.createDataFrame([hot] * 2000 + distinct, TRIP_SCHEMA).write.parquet(
        f"{raw}/taxi_trips.parquet")
    lake = Lake(str(tmp_path / "lake"))
    log = I.ingest_dataset(spark, I.TAXI_TRIPS, raw, lake)

    # Brute force: every row passes the other rules, so a row is valid exactly when
    # its values occur once.
    copies = Counter([hot] * 2000 + distinct)
    expected_valid = sum(1 for n in copies.values() if n == 1)
    expected_repeated = sum(n for n in copies.values() if n > 1)
    assert log["valid_records"] == expected_valid
    assert log["rejected_records"] == expected_repeated
    rejected = I.rejected_table(spark, lake, I.TAXI_TRIPS)
    assert rejected.filter(F.array_contains("rejection_reasons",
                                            "duplicate_primary_key:trip_id")).count() \
        == expected_repeated
