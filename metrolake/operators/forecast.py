"""Hourly demand forecasts per pickup borough.

The forecast of an hour is the borough's mean demand at that weekday and hour of
day, times a factor for the weather of the hour.  Trips are counted by borough
and hour first; everything after that works on those counts.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.functions.conditions import weather_condition

SLOT = ["weekday", "hour"]
#: A weather factor counts as much as this many trips speak for it; fewer leave it near 1.
TRIPS_FOR_FACTOR = 1000.0


def hours(spark: SparkSession, first: date, end: date) -> DataFrame:
    """Every UTC hour from the start of ``first`` to that of ``end``, with its weekday and hour of day."""
    start = int(datetime(first.year, first.month, first.day, tzinfo=timezone.utc).timestamp())
    at = F.timestamp_seconds(F.lit(start) + F.col("id") * 3600)
    return (spark.range((end - first).days * 24).select(at.alias("pickup_hour_utc"))
            .withColumns({"weekday": F.weekday("pickup_hour_utc"), "hour": F.hour("pickup_hour_utc")}))


def forecast_borough_demand(gold: DataFrame, weather: DataFrame, learn_from: date, forecast_from: date,
                            forecast_end: date) -> DataFrame:
    """Actual and predicted trips of every borough and hour from ``forecast_from`` to ``forecast_end``.

    Learns from pickups between ``learn_from`` and ``forecast_from`` alone; hours
    without trips count as 0.  ``weather`` has one row an hour, and hours that it
    lacks are forecast without a weather factor.  Ends are exclusive.
    """
    spark = gold.sparkSession
    # The month is named as well, since trips are stored by month.
    month = F.make_date("pickup_year", "pickup_month", F.lit(1))
    demand = (gold.filter((month >= F.lit(learn_from.replace(day=1))) & (month < F.lit(forecast_end))
                          & (F.col("pickup_date") >= F.lit(learn_from)) & (F.col("pickup_date") < F.lit(forecast_end))
                          & F.col("pickup_borough").isNotNull())
              .groupBy("pickup_borough", "pickup_hour_utc").agg(F.count(F.lit(1)).alias("trips")))
    conditions = weather.select(F.col("observation_hour_utc").alias("pickup_hour_utc"),
                                weather_condition().alias("condition"))
    learned = hours(spark, learn_from, forecast_from).join(conditions, "pickup_hour_utc", "left")
    past = demand.join(learned, "pickup_hour_utc")

    slots = learned.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("hours"))
    usual = (past.groupBy("pickup_borough", *SLOT).agg(F.sum("trips").alias("trips")).join(slots, SLOT)
             .select("pickup_borough", *SLOT, (F.col("trips") / F.col("hours")).alias("usual")))

    expected = (learned.join(usual.groupBy(*SLOT).agg(F.sum("usual").alias("usual")), SLOT)
                .groupBy("condition").agg(F.sum("usual").alias("expected")))
    seen = past.groupBy("condition").agg(F.sum("trips").alias("seen"))
    factor = (F.coalesce("seen", F.lit(0)) + TRIPS_FOR_FACTOR) / (F.col("expected") + TRIPS_FOR_FACTOR)
    factors = expected.join(seen, "condition", "left").select("condition", factor.alias("factor"))

    ahead = hours(spark, forecast_from, forecast_end).join(conditions, "pickup_hour_utc", "left").join(factors, "condition", "left")
    return (usual.select("pickup_borough").distinct().join(F.broadcast(ahead))  # one row an hour
            .join(usual, ["pickup_borough", *SLOT], "left").join(demand, ["pickup_borough", "pickup_hour_utc"], "left")
            .select("pickup_borough", "pickup_hour_utc", F.coalesce("trips", F.lit(0)).alias("actual_trips"),
                    (F.coalesce("usual", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("predicted_trips")))
