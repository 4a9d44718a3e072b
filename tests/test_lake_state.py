"""Stored tables over time: rebuilds, stops, changed inputs and empty tables.

All rows here are made up for the test.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from metrolake.plans import ingest, jobs
from metrolake.sources import lake as tables
from tests.test_pipeline_small import AQ_COLS, TRIP_SCHEMA, TRIPS, WEATHER, WEATHER_COLS, ZONES, reading, trip


def write_inputs(spark, folder, trips=TRIPS):
    text = lambda columns: ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(trips, TRIP_SCHEMA).write.mode("overwrite").parquet(f"{folder}/taxi_trips.parquet")
    spark.createDataFrame(WEATHER, text(WEATHER_COLS)).write.parquet(f"{folder}/weather_hourly.parquet")
    readings = [reading("0001", "PM2.5 - Local Conditions", "2024-01-31", "20:00", "9.5")]
    spark.createDataFrame(readings, text(AQ_COLS)).write.parquet(f"{folder}/air_quality.parquet")
    spark.createDataFrame(ZONES, text(["LocationID", "Borough", "Zone", "service_zone"])).write.parquet(f"{folder}/taxi_zones.parquet")


def test_a_held_result_survives_a_rebuild(spark, scratch):
    write_inputs(spark, scratch)
    held = jobs.monthly_demand_by_zone(spark, scratch)
    product = jobs.build_weather_impact_summary(spark, scratch)
    before = held.count(), product.count()
    jobs.ingest_all_datasets(spark, scratch)
    jobs.build_weather_impact_summary(spark, scratch)
    assert (len(held.collect()), len(product.collect())) == before


def test_a_stopped_write_leaves_the_earlier_table(spark, scratch):
    path = f"{scratch}/table"
    tables.write_table(spark.range(3), path)
    broken = spark.range(9).select(F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(broken, path)
    assert tables.read_table(spark, path).count() == 3


def test_a_run_without_valid_trips_gives_empty_tables(spark, scratch):
    late = trip(datetime(2024, 1, 5, 9, 0), datetime(2024, 1, 5, 8, 0))
    write_inputs(spark, scratch, [late])
    assert jobs.join_coverage_audit(spark, scratch).first().asDict() == {
        "total_rows": 0, "with_zone": 0, "with_weather": 0, "with_air_quality": 0}
    for calls in (1, 2):
        assert {r.row_count for r in jobs.refresh_all_products(spark, scratch).collect()} == {0}
    assert jobs.monthly_totals_from_daily_product(spark, scratch).count() == 0
    assert jobs.table_storage_profile(spark, scratch).where("table_name = 'silver/taxi_zones'").count() == 1
    with pytest.raises(ValueError, match="no trips"):
        jobs.earliest_month_zone_demand(spark, scratch)


def test_changed_trips_are_ingested_again_and_nothing_else(spark, scratch):
    write_inputs(spark, scratch)
    assert jobs.join_coverage_audit(spark, scratch).first().total_rows > 1
    spark.createDataFrame(TRIPS[:1], TRIP_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/taxi_trips.parquet")
    assert jobs.join_coverage_audit(spark, scratch).first().total_rows == 1
    log = spark.read.parquet(tables.lake_for(spark, scratch).ingestion_log)
    assert {r["dataset_name"]: r["count"] for r in log.groupBy("dataset_name").count().collect()} == {
        "taxi_trips": 2, "weather": 1, "air_quality": 1, "taxi_zones": 1}


def test_a_log_column_that_joins_later_is_read(spark, scratch):
    write_inputs(spark, scratch)
    jobs.ingest_all_datasets(spark, scratch)
    path = tables.lake_for(spark, scratch).ingestion_log
    row = spark.read.parquet(path).where("dataset_name = 'weather'").withColumn("operator", F.lit("night run"))
    row.withColumn("ingestion_timestamp", F.lit(datetime(2999, 1, 1))).write.mode("append").parquet(path)
    runs = {r.dataset_name: r.operator for r in jobs.latest_ingestion_runs(spark, scratch).collect()}
    assert runs["weather"] == "night run" and runs["taxi_trips"] is None


def test_ingestion_writes_each_trip_once_a_layer_and_briefly(spark, scratch):
    write_inputs(spark, scratch)
    lake, written = tables.Lake(f"{scratch}/lake"), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "write_folder", lambda df, path, *more, **named: written.append(df.columns) or tables.write_folder(df, path, *more, **named))
        ingest.ingest_dataset(spark, ingest.TAXI_TRIPS, scratch, lake)
    assert written == [["trip_id"]]  # besides the tables, only the repeated keys are stored
    assert {len(r.trip_id) for r in ingest.silver_table(spark, lake, ingest.TAXI_TRIPS).collect()} == {20}


def test_rows_stay_in_their_splits_when_that_makes_few_or_large_files(spark):
    by_month = spark.range(0, 1200, 1, 4).selectExpr("id div 100 as month")
    mixed = spark.range(0, 1200, 1, 4).selectExpr("id % 12 as month")
    many = spark.range(0, 5_000_000, 1, 4).selectExpr("id % 12 as month")
    assert [ingest.splits_suit(df, ("month",)) for df in (by_month, mixed, many)] == [True, False, True]
    assert ingest.splits_suit(mixed, ())


def test_rows_are_not_shuffled_to_save_files_of_a_megabyte(spark):
    late = spark.range(0, 1_440_000, 1, 4).selectExpr("id % 12 as month")
    assert ingest.splits_suit(late, ("month",))


def test_only_rows_that_may_have_copies_get_keys_to_look_for_them(spark):
    rows = [("a", 0.0), ("a", -0.0), ("NA", 1.0), (None, 1.0), ("b", 2.0), ("b", 3.0)]
    found = ingest.possible_copies(spark.createDataFrame(rows, "note string, fare_amount double"))
    assert sorted((r.note or "", r.fare_amount) for r in found.collect()) == [("", 1.0), ("", 1.0), ("a", 0.0), ("a", 0.0)]


def test_times_in_order_take_little_room(spark, scratch):
    seconds = spark.range(0, 200_000, 1, 1).selectExpr("8 * id + xxhash64(id) % 8 as at")
    times = seconds.selectExpr("cast(timestamp_seconds(1704067200 + at) as timestamp_ntz) as at")
    tables.write_table(times, f"{scratch}/times")
    assert tables.storage_profile(spark, {"times": f"{scratch}/times"}).first().total_bytes < 2 * 200_000


def test_a_write_to_few_partitions_keeps_their_files_open(spark, scratch):
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 12  # or all rows are sorted first
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 40 as part")  # more than that still works
    tables.write_folder(rows, f"{scratch}/table", ("part",), rebalance=False)
    assert spark.read.parquet(f"{scratch}/table").count() == 1000
