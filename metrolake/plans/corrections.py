"""Corrections of stored datasets: a month delivered again, and repeated records restored."""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.contracts import AIR_QUALITY, DATASETS, TAXI_TRIPS, DatasetContract
from metrolake.functions.names import standardize_column_names
from metrolake.operators.quality import (REASONS, check_required, duplicate_key_reason,
                                         split_valid_rejected)
from metrolake.operators.integrate import integrate_trips
from metrolake.plans.deliveries import gold_sides, of_months
from metrolake.plans.ingest import GOLD_PARTITIONS, by_code, log_ingestion, rejected_table, silver_table, tag_rows, typed_rows
from metrolake.plans.refresh import refresh_all_products
from metrolake.sources.lake import (Lake, partition_folder, read_folder, read_table, remove_folder, update_table,
                                    write_folder, write_table)

RESTORED_SCHEMA = ("dataset_name string, repeated_rows bigint, restored_rows bigint, silver_rows bigint, "
                   "rejected_rows bigint")


def picked_up_in(year: int, month: int) -> Column:
    """Whether the meter's clock showed this month at pickup; false without a pickup time."""
    at = F.col("tpep_pickup_datetime").try_cast("timestamp_ntz")
    end = datetime(year + month // 12, month % 12 + 1, 1)
    first, end = (F.lit(f"{d:%Y-%m-%d}").cast("timestamp_ntz") for d in (datetime(year, month, 1), end))
    return F.coalesce((at >= first) & (at < end), F.lit(False))


def replace_trip_month(spark: SparkSession, lake: Lake, delivery: DataFrame, year: int, month: int,
                       source_path: str) -> dict:
    """Put a corrected delivery in place of one month's trips and bring gold and products up to date.

    ``delivery`` holds the month's raw trips, by the meter's clock.  The month's
    earlier rows go from all trip tables.  Silver and gold write only the months
    in UTC that the correction touches; bronze and quarantine carry other rows
    over without a shuffle.  Equal trips have equal pickup times, so copies are
    only looked for within the month.  A second call with the same delivery
    changes nothing more, which also completes a call that was stopped.  Returns
    the log row that it appended.
    """
    started = time.monotonic()
    check_required(delivery.columns, TAXI_TRIPS)
    corrected, in_month = standardize_column_names(delivery), picked_up_in(year, month)
    if not corrected.filter(~in_month).isEmpty():
        raise ValueError(f"the delivery has trips outside {year}-{month:02}")

    def put(path: str, new: DataFrame) -> None:
        kept = read_table(spark, path).filter(~in_month)
        write_table(kept.unionByName(new, allowMissingColumns=True), path, fmt=lake.format, rebalance=False)

    def put_in_months(path: str, new: DataFrame) -> None:
        # By UTC, a month's first and last trips may lie in the months beside it.
        near = of_months([(year + (month + i - 1) // 12, (month + i - 1) % 12 + 1) for i in (-1, 0, 1)])
        stored = read_table(spark, path)
        months = stored.filter(near & in_month).select(*GOLD_PARTITIONS).distinct().collect()
        kept = stored.filter(of_months(months) & ~in_month)
        update_table(kept.unionByName(new, allowMissingColumns=True), path, [partition_folder(GOLD_PARTITIONS, m) for m in months])

    scratch = lake.staging(f"{TAXI_TRIPS.name}-{uuid.uuid4().hex}")
    valid, rejected = split_valid_rejected(tag_rows(typed_rows(corrected, TAXI_TRIPS), TAXI_TRIPS, scratch))
    put(lake.bronze(TAXI_TRIPS.name), corrected)
    put_in_months(lake.silver(TAXI_TRIPS.name), valid)
    put(lake.rejected(TAXI_TRIPS.name), rejected)
    put_in_months(lake.gold, integrate_trips(valid, *gold_sides(spark, lake)))
    remove_folder(spark, scratch)
    record = log_ingestion(spark, TAXI_TRIPS, source_path, lake, started)
    refresh_all_products(spark, lake)
    return record


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and fares per UTC month in two states of the silver trips."""
    def totals(trips: DataFrame, state: str) -> DataFrame:
        return trips.groupBy("pickup_year", "pickup_month").agg(
            F.count(F.lit(1)).alias(f"trips_{state}"), F.sum("fare_amount").alias(f"fare_{state}"))

    count = lambda state: F.coalesce(f"trips_{state}", F.lit(0)).alias(f"trips_{state}")
    return (totals(before, "before").join(totals(after, "after"), ["pickup_year", "pickup_month"], "full")
            .select("pickup_year", "pickup_month", count("before"), "fare_before", count("after"), "fare_after"))


def record_age(contract: DatasetContract) -> Column:
    """A number that is higher for later versions of a record, as far as a dataset dates them."""
    if contract.name != AIR_QUALITY.name:
        return F.lit(0)
    changed = F.when(F.col("date_of_last_change").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date_of_last_change"))
    return F.coalesce(F.unix_date(F.try_to_timestamp(changed, F.lit("yyyy-MM-dd")).cast("date")), F.lit(-(1 << 31) + 1))


def restorable_rows(repeated: DataFrame, contract: DatasetContract, columns: list[str], row: str) -> DataFrame:
    """One ``row`` number for every key whose latest rows are all equal.

    The least and the greatest of a key's latest records are equal exactly when
    there is only one, so each key keeps two records however often it repeats.
    """
    record, age = F.struct(*columns), record_age(contract)
    newest_first = F.struct((-age).alias("age"), record.alias("record"), F.col(row).alias("row"))
    newest_last = F.struct(age.alias("age"), record.alias("record"))
    return (repeated.groupBy(*contract.key)
            .agg(F.min(newest_first).alias("least"), F.max(newest_last).alias("greatest"))
            .filter(F.col("least.record").eqNullSafe(F.col("greatest.record")))
            .select(*contract.key, F.col("least.row").alias(row)))


def restore_repeated(spark: SparkSession, lake: Lake, contract: DatasetContract, into: Lake | None = None) -> tuple:
    """Move one copy of each resent record of a dataset from the quarantine to silver.

    Looks at rows that were rejected for their repeated key alone.  Where the
    copies of a key differ, the latest dated version counts; keys that still have
    several records stay rejected, as do keys that silver has already, so a
    second run restores nothing.  The tables are written to ``into``, or back to
    the same lake.  Returns name, rows looked at, rows restored, and both table
    sizes.
    """
    into, row = into or lake, "_row"
    silver, rejected = silver_table(spark, lake, contract), rejected_table(spark, lake, contract)
    # Stored with a number, so that a row means the same each time it is read.
    scratch = into.staging(f"{contract.name}-{uuid.uuid4().hex}")
    numbered = rejected.withColumn(row, F.monotonically_increasing_id())
    write_folder(numbered, f"{scratch}/rejected")
    numbered = read_folder(spark, f"{scratch}/rejected", numbered.schema)

    repeated = numbered.filter(F.col(REASONS) == F.array(F.lit(duplicate_key_reason(contract.key))))
    found = restorable_rows(repeated, contract, silver.columns, row)
    write_folder(found, f"{scratch}/restorable")
    found = read_folder(spark, f"{scratch}/restorable", found.schema)
    # Silver is far larger than what may be restored, so only its rows with such hash codes take part in the join.
    code = F.xxhash64(*contract.key)
    held, _ = by_code(silver.select(*contract.key), code, found.select(code.alias("_code")).distinct())
    found = found.join(held, list(contract.key), "left_anti").select(row)
    write_folder(found, f"{scratch}/found")
    found = read_folder(spark, f"{scratch}/found", found.schema)

    restored = numbered.join(found, row, "left_semi").select(*silver.columns)
    if contract.partition_by:
        restored = restored.hint("rebalance", *contract.partition_by)
    counts = repeated.count(), found.count()
    write_table(silver.unionByName(restored), into.silver(contract.name), contract.partition_by, into.format, rebalance=False)
    write_table(numbered.join(found, row, "left_anti").drop(row), into.rejected(contract.name), fmt=into.format)
    remove_folder(spark, scratch)
    return (contract.name, *counts, silver_table(spark, into, contract).count(), rejected_table(spark, into, contract).count())


def restore_repeated_records(spark: SparkSession, lake: Lake, into: Lake | None = None) -> DataFrame:
    """:func:`restore_repeated` for the four datasets, one row each."""
    return spark.createDataFrame([restore_repeated(spark, lake, c, into) for c in DATASETS], RESTORED_SCHEMA)
