"""Approximate distinct counts with mergeable HyperLogLog sketches.

Sketches hold small cardinalities exactly and stay within a few percent for
large ones, in bounded memory per group, so they fit inputs where an exact
distinct count would need every value of a group shuffled to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: 2^12 registers give about 1.6% error.
LG_CONFIG_K = 12


def approx_distinct(col: str, lg_config_k: int = LG_CONFIG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_daily_active_zones(gold: DataFrame) -> DataFrame:
    """Daily trips (exact) and an estimate of the distinct active pickup zones."""
    return (gold.filter(F.col("pickup_date").isNotNull())
            .groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 approx_distinct("pulocation_id").alias("approx_active_pickup_zones")))


def approx_borough_active_zones(gold: DataFrame) -> DataFrame:
    """Monthly borough trips (exact) and an estimate of the distinct active zones."""
    return (gold.filter(F.col("pickup_borough").isNotNull())
            .groupBy("pickup_borough", "pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 approx_distinct("pulocation_id").alias("approx_active_zones")))


def approx_hourly_station_count(silver_aq: DataFrame) -> DataFrame:
    """Estimated distinct reporting sites per (UTC hour, pollutant name)."""
    return (silver_aq.filter(F.col("parameter_name").isNotNull())
            .groupBy("observation_hour_utc", "parameter_name")
            .agg(approx_distinct("site_num").alias("approx_station_count")))


#: Size of a quantile sketch: its ranks are off by about 0.3 percent of the rows.
SKETCH_SIZE = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_value_sketches(gold: DataFrame) -> DataFrame:
    """Per pickup borough and UTC month: trips, and mergeable quantile sketches of duration and fare."""
    sketch = lambda c: F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE))
    return (gold.filter(F.col("pickup_borough").isNotNull()).groupBy("pickup_borough", "pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.count("trip_duration_seconds").alias("durations"), F.count("fare_amount").alias("fares"),
                 sketch("trip_duration_seconds").alias("duration"), sketch("fare_amount").alias("fare")))


def trip_percentiles(sketches: DataFrame) -> DataFrame:
    """Percentiles of duration and fare by borough and month, and by borough over all months (NULL year and month)."""
    overall = sketches.groupBy("pickup_borough").agg(
        *[F.sum(c).alias(c) for c in ("trip_count", "durations", "fares")],
        *[F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in ("duration", "fare")])
    rows = sketches.unionByName(overall, allowMissingColumns=True)
    values = [F.when(F.col(f"{c}s") > 0, F.kll_sketch_get_quantile_double(c, F.lit(share))).alias(f"{c}_{name}")
              for c in ("duration", "fare") for name, share in PERCENTILES.items()]
    return rows.select("pickup_borough", "pickup_year", "pickup_month", "trip_count", *values)
