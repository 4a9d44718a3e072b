"""Inspections of raw inputs and of the quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metrolake.contracts import DatasetContract
from metrolake.functions.conditions import weather_condition
from metrolake.functions.names import standard_name, standardize_column_names
from metrolake.functions.nulls import is_null_marker
from metrolake.operators.integrate import maybe_broadcast
from metrolake.operators.quality import REASONS, missing_required
from metrolake.operators.transforms import TRIP_RAW_COLUMNS


def standardized_column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Raw and standard name of every column, by table and 1-based position."""
    rows = []
    for table, df in tables.items():
        standardize_column_names(df)  # raises on a name collision
        for pos, raw in enumerate(df.columns, start=1):
            rows.append((table, pos, raw, standard_name(raw)))
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, standard_name string")


def null_marker_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw string column: NULLs, text null markers, and their sum.

    One aggregation pass per table computes every column's counts, then the
    single wide row is unpivoted.
    """
    parts = []
    for table, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(is_null_marker(F.col(c))).alias(f"m{i}"))
        wide = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_before"),
                     F.col(f"m{i}").alias("marker_values"))
            for i, c in enumerate(cols)])
        parts.append(wide.select(F.lit(table).alias("table_name"),
                                 F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_after", F.col("null_before") + F.col("marker_values"))


def trip_time_fields(typed_trips: DataFrame) -> DataFrame:
    """Raw local times of every trip and the UTC fields derived from them."""
    return typed_trips.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_timestamp_utc",
        "dropoff_timestamp_utc", "trip_duration_seconds", "pickup_hour_utc", "pickup_date",
        "pickup_year", "pickup_month")


def repeated_codes(trips: DataFrame, code: Column) -> DataFrame:
    """Values of ``code`` that more than one row has."""
    return trips.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select("_code")


def duplicate_trip_groups(renamed_trips: DataFrame) -> DataFrame:
    """Distinct raw trips that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Equal trips
    have equal hash codes, so only trips whose code occurs more than once are
    grouped by all their columns: a task never holds every trip it reads.
    """
    known = [c for c in TRIP_RAW_COLUMNS if c in renamed_trips.columns]
    columns = known + [c for c in renamed_trips.columns if c not in known]
    code = F.xxhash64(*columns)
    # Stored, as measuring and joining both read it.
    repeated = maybe_broadcast(repeated_codes(renamed_trips, code).checkpoint())
    return (renamed_trips.join(repeated, code == F.col("_code"), "left_semi")
            .groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def weather_condition_by_hour(silver_weather: DataFrame) -> DataFrame:
    return silver_weather.select("observation_hour_utc", "temp", "prcp", "snwd",
                                 weather_condition().alias("weather_condition"))


def required_column_check(spark: SparkSession,
                          tables: list[tuple[DatasetContract, DataFrame]]) -> DataFrame:
    """Per dataset: required columns absent after renaming, sorted, and whether none are."""
    rows = []
    for contract, df in tables:
        missing = missing_required(df.columns, contract)
        rows.append((contract.name, missing, not missing))
    return spark.createDataFrame(
        rows, "dataset_name string, missing_columns array<string>, ok boolean")


def rejection_reason_counts(quarantines: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per dataset and reason; a row counts once under each of its reasons."""
    parts = [q.select(F.lit(name).alias("dataset_name"), F.explode(REASONS).alias("reason"))
             for name, q in quarantines.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dataset_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
