"""Demand over time: stored daily activity, trailing periods, unusual hours and the effect of the weather."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolake.functions.conditions import weather_condition

SUMS = ("trip_count", "fare_sum", "fare_count", "distance_sum", "distance_count")


def daily_zone_activity(gold: DataFrame) -> DataFrame:
    """Trips, fares and distances per UTC day and pickup zone: sums and counts that add up over any range of days."""
    return (gold.filter(F.col("pickup_date").isNotNull()).groupBy("pickup_date", "pulocation_id")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_count"),
                 F.sum("trip_distance").alias("distance_sum"), F.count("trip_distance").alias("distance_count")))


def active_zones(activity: DataFrame, window_days: int) -> DataFrame:
    """Changes (``day``, ``change``) whose running total is the number of zones active within the last ``window_days``.

    A day of activity counts until the window has passed or the zone is active
    again, so no zone counts twice and no set of zones is ever kept.
    """
    zones = activity.filter(F.col("pulocation_id").isNotNull()).select("pulocation_id", F.unix_date("pickup_date").alias("day"))
    again = F.lead("day").over(Window.partitionBy("pulocation_id").orderBy("day"))
    spans = zones.select("day", F.least(F.col("day") + window_days, again).alias("until"))
    begins, ends = (spans.select(F.col(c).alias("day"), F.lit(change).alias("change")) for c, change in (("day", 1), ("until", -1)))
    return begins.unionByName(ends).groupBy("day").agg(F.sum("change").alias("change"))


def trailing_activity(activity: DataFrame, windows: Iterable[int]) -> DataFrame:
    """For each day and window length: trips, exact active zones, fares and means over the days up to then.

    Both windows run over one row a day, whatever the number of trips.
    """
    daily = activity.groupBy(F.unix_date("pickup_date").alias("day")).agg(*[F.sum(c).alias(c) for c in SUMS])

    def of(length: int) -> DataFrame:
        rows = daily.join(active_zones(activity, length), "day", "full")
        last_days = Window.orderBy("day").rangeBetween(1 - length, 0)
        total = {c: F.sum(c).over(last_days) for c in SUMS}
        zones = F.sum("change").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, 0))
        return rows.select(
            F.date_from_unix_date("day").alias("pickup_date"), F.lit(length).alias("window_days"), F.col("trip_count").alias("today"),
            total["trip_count"].alias("trip_count"), F.coalesce(zones, F.lit(0)).alias("active_pickup_zones"), total["fare_sum"].alias("total_fare"),
            F.try_divide(total["fare_sum"], total["fare_count"]).alias("avg_fare"),
            F.try_divide(total["distance_sum"], total["distance_count"]).alias("avg_trip_distance")).filter("today is not null").drop("today")

    return functools.reduce(DataFrame.unionByName, [of(length) for length in windows])


def unusual_demand_hours(gold: DataFrame, start: datetime, end: datetime, times: float = 5.0) -> DataFrame:
    """Hours in which a borough's trips are far from the median of the same weekday and hour.

    Far is more than ``times`` the median distance from that median, or one trip
    if that is less.  Hours without trips count as 0.
    """
    at = lambda moment: F.lit(f"{moment:%Y-%m-%d %H:%M:%S}").cast("timestamp")
    counted = (gold.filter(F.col("pickup_borough").isNotNull() & (F.col("pickup_hour_utc") >= at(start)) & (F.col("pickup_hour_utc") < at(end)))
               .groupBy("pickup_borough", "pickup_hour_utc").agg(F.count(F.lit(1)).alias("trips")))
    hours = F.explode(F.sequence(at(start), at(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour")))
    every_hour = counted.select("pickup_borough").distinct().select("pickup_borough", hours.alias("pickup_hour_utc"))
    filled = every_hour.join(counted, ["pickup_borough", "pickup_hour_utc"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    alike = Window.partitionBy("pickup_borough", F.weekday("pickup_hour_utc"), F.hour("pickup_hour_utc"))
    usual = filled.withColumn("usual_trips", F.median("trips").over(alike))
    away = F.abs(F.col("trips") - F.col("usual_trips"))
    return (usual.withColumn("usual_deviation", F.median(away).over(alike))
            .filter(away > F.lit(times) * F.greatest("usual_deviation", F.lit(1.0)))
            .select("pickup_borough", "pickup_hour_utc", "trips", "usual_trips", "usual_deviation"))


def weather_effect_on_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips an hour under each weather class beside the mean of the same weekdays and hours."""
    counted = trips.groupBy(F.col("pickup_hour_utc").alias("observation_hour_utc")).agg(F.count(F.lit(1)).alias("trips"))
    hours = (weather.select("observation_hour_utc", weather_condition().alias("weather_condition"))
             .join(counted, "observation_hour_utc", "left").withColumn("trips", F.coalesce("trips", F.lit(0))))
    alike = Window.partitionBy(F.weekday("observation_hour_utc"), F.hour("observation_hour_utc"))
    return (hours.withColumn("usual", F.avg("trips").over(alike)).groupBy("weather_condition")
            .agg(F.count(F.lit(1)).alias("observed_hours"), F.sum("trips").alias("trip_count"), F.avg("trips").alias("avg_trips_per_hour"),
                 F.avg("usual").alias("usual_trips_per_hour"))
            .withColumn("demand_ratio", F.try_divide("avg_trips_per_hour", "usual_trips_per_hour")))
