"""Trips per pickup zone and quarter of an hour, kept current while trip records stream in.

Counts live in the state store until their window is older than the allowed
lateness, then they are forgotten; the results stay in a folder for each
micro-batch.  A replayed batch replaces its own folder, so a restart counts
nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.functions.clock import wall_clock_to_instant
from metrolake.session import configure
from metrolake.sources.lake import try_read_folder, write_folder
from metrolake.streaming.trips import STATE_STORE, read_stream, source_schema

COLUMNS = "window_start_utc timestamp, pulocation_id int, trip_count bigint"


def zone_demand(trips: DataFrame, start: datetime, end: datetime, window: str = "15 minutes", lateness: str = "2 hours") -> DataFrame:
    """Streaming counts of raw trips whose meter's clock shows a time from ``start`` until before ``end``.

    Other times are clock errors: a single one in the future would make all
    later trips look late.
    """
    local = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    at = lambda moment: F.lit(f"{moment:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    return (trips.filter((local >= at(start)) & (local < at(end)))
            .select(wall_clock_to_instant(local).alias("pickup_timestamp_utc"), F.col("PULocationID").cast("int").alias("pulocation_id"))
            .withWatermark("pickup_timestamp_utc", lateness)
            .groupBy(F.window("pickup_timestamp_utc", window).alias("window"), "pulocation_id").agg(F.count(F.lit(1)).alias("trip_count"))
            .select(F.col("window.start").alias("window_start_utc"), "pulocation_id", "trip_count"))


def run_demand_cycle(spark: SparkSession, source: str, folder: str, start: datetime, end: datetime,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the trip files that arrived below ``source`` since the last call; returns all counts as they stand."""
    configure(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    trips = read_stream(spark, source, source_schema(spark, source), max_files_per_trigger)
    (zone_demand(trips, start, end).writeStream.outputMode("update")
     .option("checkpointLocation", f"{folder}/checkpoint")
     .foreachBatch(lambda batch, number: write_folder(batch, f"{folder}/updates/batch={number}"))
     .trigger(availableNow=True).start().awaitTermination())
    updates = try_read_folder(spark, f"{folder}/updates")
    if updates is None:
        return spark.createDataFrame([], COLUMNS)
    return updates.groupBy("window_start_utc", "pulocation_id").agg(F.max_by("trip_count", "batch").alias("trip_count"))
