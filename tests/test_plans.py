"""Physical plans: pushdown, pruning, broadcast joins and no Python in the row path."""

import contextlib
import io

import pytest

from metrolake.contracts import TAXI_TRIPS, TAXI_ZONES, WEATHER
from metrolake.operators import integrate
from metrolake.operators.integrate import integrate_trips, maybe_broadcast
from metrolake.plans import jobs
from metrolake.plans import ingest as I
from metrolake.sources.lake import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.monthly_demand_by_zone(spark, sf001))
    assert "PushedFilters: [IsNotNull(pickup_zone)]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "air_quality_measurements" not in read[0] and "trip_id" not in read[0]
    assert plan.count("HashAggregate") >= 2  # partial aggregation before the shuffle


def test_month_selection_prunes_partitions(spark, sf001):
    plan = plan_of(jobs.earliest_month_zone_demand(spark, sf001))
    assert "PartitionFilters: [" in plan and "pickup_month" in plan


def test_lookup_join_is_broadcast(spark, sf001):
    plan = plan_of(jobs.borough_demand_and_fare(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_gold_join_never_shuffles_trips(spark, sf001):
    lake = jobs.ingested_lake(spark, sf001)
    zones = I.silver_table(spark, lake, TAXI_ZONES)
    weather = I.silver_table(spark, lake, WEATHER)
    maps = read_table(spark, lake.hourly_air_quality)
    gold = integrate_trips(I.silver_table(spark, lake, TAXI_TRIPS),
                           *[maybe_broadcast(side) for side in (zones, weather, maps)])
    plan = plan_of(gold)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_large_lookup_is_not_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([("x" * 1000,), (None,)], "key string")
    assert maybe_broadcast(df) is not df
    monkeypatch.setattr(integrate, "BROADCAST_MAX_BYTES", 2000)  # less than the text takes twice
    assert maybe_broadcast(df) is df


@pytest.mark.parametrize("name", [
    "monthly_demand_by_zone", "avg_distance_by_weather", "air_quality_vs_demand",
    "zone_demand_weather_variation", "peak_hours_by_weekday", "monthly_demand_trend",
    "hourly_pm25_band", "approx_daily_active_zones", "daily_avg_duration",
])
def test_no_python_in_the_row_path(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
