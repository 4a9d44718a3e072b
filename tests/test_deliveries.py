import pytest

from metrolake.contracts import DATASETS, TAXI_TRIPS
from metrolake.plans import deliveries, ingest
from metrolake.sources.lake import Lake, read_table, read_text


def raw_folder(spark, source, folder, trips):
    """The given tables with other trips."""
    for contract in DATASETS:
        table = trips if contract is TAXI_TRIPS else spark.read.parquet(f"{source}/{contract.source}.parquet")
        table.write.parquet(f"{folder}/{contract.source}.parquet")
    return folder


def test_only_the_touched_days_are_looked_up(spark, sf0001, scratch):
    lake = Lake(f"{scratch}/lake")
    ingest.ingest_dataset(spark, TAXI_TRIPS, sf0001, lake)
    keys = deliveries.trip_keys(spark, lake)
    day = keys.filter("key_day is not null").first().key_day
    some = keys.filter(deliveries.on_days(keys, [day]))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_day" in plan or "key_day#" in plan.split("PartitionFilters")[1][:60]
    assert len(some.inputFiles()) > 0 and {r[0] for r in some.select("key_day").distinct().collect()} == {day}
    assert keys.count() == read_table(spark, lake.bronze("taxi_trips")).distinct().count()
    assert read_text(spark, lake.step_marker("trip_keys"))


def test_keys_of_valid_trips_are_stored_without_grouping_them(spark, sf0001, scratch, monkeypatch):
    lake, plans = Lake(f"{scratch}/lake"), []
    ingest.ingest_dataset(spark, TAXI_TRIPS, sf0001, lake)
    write = deliveries.write_table
    monkeypatch.setattr(deliveries, "write_table", lambda df, *more, **named: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *more, **named))
    keys = deliveries.trip_keys(spark, lake)
    assert plans[0].count("Aggregate") == 1  # of the quarantine's keys
    assert keys.count() == keys.select("trip_id").distinct().count()
