"""The latest reading known at a trip's pickup hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolake.functions.conditions import weather_condition
from metrolake.operators.integrate import maybe_broadcast


def carried_forward(readings: DataFrame, hour: str, max_age_hours: int) -> DataFrame:
    """One row for every hour that a reading speaks for, as ``for_hour``.

    A reading holds until the next one, at most ``max_age_hours`` long.  So the
    nearest earlier reading of an hour is found by an ordinary join.  Readings
    are one an hour, which keeps the ordered window small.
    """
    following = F.lead(hour).over(Window.orderBy(hour)) - F.expr("interval 1 hour")
    last = F.least(F.col(hour) + F.expr(f"interval {int(max_age_hours)} hours"), following)
    return readings.withColumn("last", last).select("*", F.explode(F.sequence(F.col(hour), F.col("last"), F.expr("interval 1 hour"))).alias("for_hour")).drop("last")


def trips_with_latest_conditions(trips: DataFrame, weather: DataFrame, pm25_by_hour: DataFrame, weather_age_hours: int = 6,
                                 pm25_age_hours: int = 24) -> DataFrame:
    """Every trip with the last weather row and the last fine-particle level up to its pickup hour, if recent enough."""
    seen = carried_forward(weather.select(F.col("observation_hour_utc").alias("weather_hour_utc"), "temp", "prcp", "snwd",
                                          weather_condition().alias("weather_condition")), "weather_hour_utc", weather_age_hours)
    measured = carried_forward(pm25_by_hour.filter(F.col("pm25").isNotNull()).select(F.col("observation_hour_utc").alias("pm25_hour_utc"), "pm25"),
                               "pm25_hour_utc", pm25_age_hours)
    narrow = trips.select("trip_id", "pickup_timestamp_utc", "pulocation_id", F.col("pickup_hour_utc").alias("for_hour"))
    return narrow.join(maybe_broadcast(seen), "for_hour", "left").join(maybe_broadcast(measured), "for_hour", "left").drop("for_hour")
