"""Hourly air-quality rollups: per pollutant, then one row per hour with maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolake.functions.conditions import air_quality_band, pm25_from_map


def hourly_pollutant_rollup(silver_aq: DataFrame) -> DataFrame:
    """Per (UTC hour, pollutant name): mean measurement and distinct reporting sites.

    Names compare as exact text.  Site numbers are counted across counties,
    so equal numbers in different counties count once.
    """
    return (silver_aq.filter(F.col("parameter_name").isNotNull())
            .groupBy("observation_hour_utc", "parameter_name")
            .agg(F.avg("sample_measurement").alias("mean_measurement"),
                 F.countDistinct("site_num").alias("station_count")))


def hourly_air_quality_maps(rollup: DataFrame) -> DataFrame:
    """One row per hour: pollutant → mean, and pollutant → station count (double).

    The per-hour list is bounded by the number of pollutants measured, not by
    the data volume.
    """
    entry_mean = F.struct(F.col("parameter_name"), F.col("mean_measurement"))
    entry_count = F.struct(F.col("parameter_name"),
                           F.col("station_count").cast("double"))
    return (rollup.groupBy("observation_hour_utc")
            .agg(F.map_from_entries(F.collect_list(entry_mean)).alias("air_quality_measurements"),
                 F.map_from_entries(F.collect_list(entry_count)).alias("air_quality_station_counts")))


def hourly_pm25_band(maps: DataFrame) -> DataFrame:
    """Fine-particle level and air-quality band of every hour with readings."""
    pm25 = pm25_from_map("air_quality_measurements")
    return maps.select("observation_hour_utc", pm25.alias("pm25"),
                       air_quality_band(pm25).alias("air_quality_band"))
