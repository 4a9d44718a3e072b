"""Jobs against their SQL restatements in DuckDB, over the sf0.01 and odd inputs."""

import os

import pytest
from pyspark.sql import functions as F
from metrolake.plans import jobs
from metrolake.testing import compare_rows
from tests.conftest import DATA_DIR

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(DATA_DIR, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} input folder")
    return path


def test_content_key_is_exact(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    typed = jobs.ingest.typed_rows(jobs.standardize_column_names(raw), jobs.TAXI_TRIPS)
    distinct_rows = raw.distinct().count()
    assert typed.select("trip_id").distinct().count() == distinct_rows
    assert typed.filter(F.col("trip_id").isNull()).count() == 0


def test_hourly_maps_hold_the_rollup(spark, sf001):
    maps = jobs.hourly_air_quality_maps(spark, sf001)
    means = maps.select("observation_hour_utc",
                        F.explode("air_quality_measurements").alias("parameter_name", "m"))
    counts = maps.select("observation_hour_utc",
                         F.explode("air_quality_station_counts").alias("parameter_name", "c"))
    unpacked = means.join(counts, ["observation_hour_utc", "parameter_name"])
    rollup = jobs.hourly_pollutant_rollup(spark, sf001)
    expected = [(r.observation_hour_utc, r.parameter_name, r.mean_measurement,
                 float(r.station_count)) for r in rollup.collect()]
    got = [tuple(r) for r in unpacked.select("observation_hour_utc", "parameter_name", "m", "c")
           .collect()]
    assert not compare_rows(got, expected)


def test_preview_is_the_head_of_the_ordered_query(spark, sf001):
    preview = jobs.query_preview_rows(spark, sf001, "monthly_demand_trend", 5).collect()
    full = jobs.monthly_demand_trend(spark, sf001).collect()
    assert preview == full[:5]
    with pytest.raises(KeyError):
        jobs.query_preview_rows(spark, sf001, "no_such_query")
