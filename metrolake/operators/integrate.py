"""The gold join: trips with zones, the weather of the pickup hour and air quality.

Every right side is unique on its join key (zones and weather by the key
rules, air quality by the hourly rollup), so a trip never fans out and gold
has exactly one row per valid trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from metrolake.operators.transforms import WEATHER_COLUMNS

WEATHER_TIMESTAMPS = ("observation_timestamp_local", "observation_timestamp_utc",
                      "observation_hour_utc")
WEATHER_GOLD_COLUMNS = [c for c in WEATHER_COLUMNS if c not in WEATHER_TIMESTAMPS]

# Largest measured size of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def broadcast_bytes(df: DataFrame) -> int:
    """Measured size of ``df`` as a hashed table in memory: about twice its values."""
    def width(name: str, dtype: DataType) -> str:
        if isinstance(dtype, (StringType, BinaryType)):
            return f"coalesce(octet_length(`{name}`), 0) + 8"
        if isinstance(dtype, (MapType, ArrayType, StructType)):
            return f"coalesce(octet_length(to_json(`{name}`)), 0) + 64"
        return "8"

    row = " + ".join(["32L", *[width(f.name, f.dataType) for f in df.schema]])
    return 2 * int(df.selectExpr(f"sum({row})").first()[0] or 0)


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when its measured size fits :data:`BROADCAST_MAX_BYTES`.

    Larger sides are left to a shuffle join, which adaptive execution may still
    turn into a broadcast from the runtime size.
    """
    return F.broadcast(df) if broadcast_bytes(df) <= BROADCAST_MAX_BYTES else df


def integrate_trips(trips: DataFrame, zones: DataFrame, weather: DataFrame,
                    air_quality_maps: DataFrame) -> DataFrame:
    """Left-join zones (pickup and dropoff), hourly weather and hourly air quality.

    ``zones``, ``weather`` and ``air_quality_maps`` are passed already wrapped
    in a broadcast hint when their size allows (see :func:`maybe_broadcast`).
    """
    pickup = zones.select(F.col("location_id").alias("_pu_id"),
                          F.col("zone").alias("pickup_zone"),
                          F.col("borough").alias("pickup_borough"))
    dropoff = zones.select(F.col("location_id").alias("_do_id"),
                           F.col("zone").alias("dropoff_zone"),
                           F.col("borough").alias("dropoff_borough"))
    wx = weather.select(F.col("observation_hour_utc").alias("_wx_hour"),
                        *WEATHER_GOLD_COLUMNS)
    aq = air_quality_maps.select(F.col("observation_hour_utc").alias("_aq_hour"),
                                 "air_quality_measurements", "air_quality_station_counts")
    joined = (trips
              .join(pickup, trips["pulocation_id"] == pickup["_pu_id"], "left")
              .join(dropoff, trips["dolocation_id"] == dropoff["_do_id"], "left")
              .join(wx, trips["pickup_hour_utc"] == wx["_wx_hour"], "left")
              .join(aq, trips["pickup_hour_utc"] == aq["_aq_hour"], "left"))
    return joined.select(
        *trips.columns,
        "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
        *WEATHER_GOLD_COLUMNS,
        "air_quality_measurements", "air_quality_station_counts",
        (F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .alias("zone_available"),
        F.col("_wx_hour").isNotNull().alias("weather_available"),
        F.col("air_quality_measurements").isNotNull().alias("air_quality_available"),
    )


def join_coverage(gold: DataFrame) -> DataFrame:
    """One row: all gold rows and how many found a zone, a weather hour, air quality."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("zone_available")).alias("with_zone"),
        F.count_if(F.col("weather_available")).alias("with_weather"),
        F.count_if(F.col("air_quality_available")).alias("with_air_quality"),
    )


def weather_gaps_by_hour(gold: DataFrame, rejected_weather: DataFrame) -> DataFrame:
    """Pickup hours whose trips found no weather, with the trips affected and the cause.

    ``weather_rejected`` when the feed had a row for that UTC hour that the
    quality rules rejected (for example the two rows sharing the spring-forward
    hour), ``weather_missing`` when it had none.  The rejected hours are one per
    hour, so the lookup stays small.
    """
    gaps = (gold.filter(~F.col("weather_available"))
            .groupBy("pickup_hour_utc").agg(F.count(F.lit(1)).alias("trips_without_weather")))
    rejected_hours = (rejected_weather.filter(F.col("observation_hour_utc").isNotNull())
                      .select(F.col("observation_hour_utc").alias("_hour")).distinct()
                      .withColumn("_rejected", F.lit(True)))
    return (gaps.join(rejected_hours, gaps["pickup_hour_utc"] == rejected_hours["_hour"], "left")
            .select("pickup_hour_utc", "trips_without_weather",
                    F.when(F.col("_rejected"), "weather_rejected")
                    .otherwise("weather_missing").alias("cause")))
