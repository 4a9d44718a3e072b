"""Declared contracts of the four raw datasets and the five summary products.

A dataset contract names the input, the columns it must have, its key, how
silver is partitioned, the typing step and the row rules.  Rules are data, so
the ingestion job never branches on a dataset's name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.operators import transforms

SCHEMA_VERSION = "1.0"


@dataclass(frozen=True)
class RowCheck:
    """A cross-column rule: rows where ``condition`` is true earn ``message``."""

    message: str
    condition: Callable[[], Column]


@dataclass(frozen=True)
class DatasetContract:
    name: str                      # name in logs and table paths
    source: str                    # raw table name in the input folder
    required: tuple[str, ...]      # raw names that must exist (compared after renaming)
    key: tuple[str, ...]           # standardized key columns; empty skips the key rules
    transform: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]       # silver column order
    partition_by: tuple[str, ...] = ()
    timestamp_checks: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float, float], ...] = ()
    row_checks: tuple[RowCheck, ...] = ()
    arrival_order: str | None = None  # raw column that orders rows in time, if any
    key_of_content: bool = False      # whether rows share a key only if all their values are equal
    format: str = "parquet"
    csv_options: dict = field(default_factory=dict)
    schema_version: str = SCHEMA_VERSION


def _dropoff_not_after_pickup() -> Column:
    return F.col("trip_duration_seconds") <= 0


TAXI_TRIPS = DatasetContract(
    name="taxi_trips",
    source="taxi_trips",
    required=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
    key=("trip_id",),
    transform=transforms.transform_taxi_trips,
    columns=tuple(transforms.TRIP_RAW_COLUMNS + transforms.TRIP_DERIVED_COLUMNS),
    partition_by=("pickup_year", "pickup_month"),
    timestamp_checks=("pickup_timestamp_utc", "dropoff_timestamp_utc"),
    # Inclusive bounds: dollars of fare, miles of distance.
    ranges=(("fare_amount", 0, 1000), ("trip_distance", 0, 500)),
    row_checks=(RowCheck("dropoff_before_or_equal_pickup", _dropoff_not_after_pickup),),
    arrival_order="tpep_pickup_datetime",
    key_of_content=True,
)

WEATHER = DatasetContract(
    name="weather",
    source="weather_hourly",
    required=("year", "month", "day", "hour"),
    key=("observation_hour_utc",),
    transform=transforms.transform_weather,
    columns=tuple(transforms.WEATHER_COLUMNS),
    timestamp_checks=("observation_timestamp_utc",),
    format="csv",
)

AIR_QUALITY_KEY = ("state_code", "county_code", "site_num", "parameter_code", "poc",
                   "date_local", "time_local")

AIR_QUALITY = DatasetContract(
    name="air_quality",
    source="air_quality",
    required=AIR_QUALITY_KEY + ("parameter_name", "sample_measurement"),
    key=AIR_QUALITY_KEY,
    transform=transforms.transform_air_quality,
    columns=tuple(transforms.AIR_QUALITY_COLUMNS),
    partition_by=("observation_year", "observation_month"),
    timestamp_checks=("observation_timestamp_utc",),
    format="csv",
)

TAXI_ZONES = DatasetContract(
    name="taxi_zones",
    source="taxi_zones",
    required=("LocationID", "Borough", "Zone", "service_zone"),
    key=("location_id",),
    transform=transforms.transform_taxi_zones,
    columns=tuple(transforms.ZONE_COLUMNS),
    format="csv",
)

def in_zone(contract: DatasetContract, zone: str) -> DatasetContract:
    """The contract for a source whose wall clocks show ``zone``, a region or an offset such as ``-05:00``."""
    return replace(contract, transform=partial(contract.transform, zone=zone))


# Ingestion order of a full run.
DATASETS = (TAXI_TRIPS, WEATHER, AIR_QUALITY, TAXI_ZONES)
DATASETS_BY_NAME = {c.name: c for c in DATASETS}
