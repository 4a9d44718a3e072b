"""Further deliveries of trips to a stored lake.

A new delivery may hold copies of trips that are stored already, and then every
copy has to go.  A table of trip keys, one partition a day, finds them: equal
trips have equal pickup times, so only the days that the delivery touches are
looked up.  What silver gains and loses goes on to gold as a set of changes.
Files of months that lose no trip stay as they are.
"""

from __future__ import annotations

import functools
import json
import operator
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.contracts import TAXI_TRIPS, TAXI_ZONES, WEATHER
from metrolake.functions.names import standardize_column_names
from metrolake.operators.integrate import integrate_trips, maybe_broadcast
from metrolake.operators.quality import REASONS, check_required, repeated_keys, with_reasons
from metrolake.plans.ingest import (GOLD_PARTITIONS, log_ingestion, read_gold, rejected_table, silver_columns, silver_table,
                                    typed_rows)
from metrolake.plans.refresh import refresh_all_products
from metrolake.sources.lake import (Lake, current_version, partition_folder, read_folder, read_table, read_text, remove_folder,
                                    restore_version, update_table, write_folder, write_table, write_text)

#: The date of a trip's UTC pickup, which trips without a pickup time lack.
KEY_DAY = "key_day"


def trip_tables(lake: Lake) -> list[str]:
    """The tables that hold single trips."""
    return [lake.bronze(TAXI_TRIPS.name), lake.silver(TAXI_TRIPS.name), lake.rejected(TAXI_TRIPS.name), lake.gold, lake.trip_keys]


def keys_of(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", F.col("pickup_date").alias(KEY_DAY)).distinct()


def trip_keys(spark: SparkSession, lake: Lake) -> DataFrame:
    """The keys of all stored trips, valid or not; rebuilt if trips were ingested since it was last brought up to date.

    Silver has each key once, so its keys are stored as they are.  A key may
    occur a second time if one of its copies was restored from the quarantine.
    """
    note, silver = lake.step_marker("trip_keys"), current_version(spark, lake.silver(TAXI_TRIPS.name))
    if read_text(spark, note) != silver:
        valid = silver_table(spark, lake, TAXI_TRIPS).select("trip_id", F.col("pickup_date").alias(KEY_DAY))
        stored = valid.unionByName(keys_of(rejected_table(spark, lake, TAXI_TRIPS)))
        write_table(stored, lake.trip_keys, (KEY_DAY,), lake.format)
        write_text(spark, note, silver)
    return read_table(spark, lake.trip_keys)


def on_days(keys: DataFrame, days: list) -> Column:
    """Whether a stored key lies on one of these days, which may include None."""
    known = [day for day in days if day is not None]
    return F.col(KEY_DAY).isin(known) | (F.col(KEY_DAY).isNull() if None in days else F.lit(False))


def of_months(months: list[tuple]) -> Column:
    """Whether a trip is stored under one of these pairs of year and month; read by folder names alone."""
    return functools.reduce(operator.or_, [(F.col("pickup_year") == y) & (F.col("pickup_month") == m) for y, m in months if y], F.lit(False))


def gold_sides(spark: SparkSession, lake: Lake) -> list[DataFrame]:
    """What trips are joined with on their way to gold: zones, weather and air quality as stored."""
    return [maybe_broadcast(side) for side in (silver_table(spark, lake, TAXI_ZONES), silver_table(spark, lake, WEATHER),
                                               read_table(spark, lake.hourly_air_quality))]


def undo_stopped_delivery(spark: SparkSession, lake: Lake) -> None:
    """Bring the trip tables back to where they were before a delivery that was stopped half-way."""
    note = lake.step_marker("open_delivery")
    for path, version in json.loads(read_text(spark, note) or "{}").items():
        if version and current_version(spark, path) != version:
            restore_version(spark, path, version)
    write_text(spark, lake.step_marker("trip_keys"), "")
    write_text(spark, note, "")


def add_trip_delivery(spark: SparkSession, lake: Lake, delivery: DataFrame, source_path: str) -> DataFrame:
    """Add raw trips to a lake; every stored table becomes what a full run over all deliveries gives.

    Returns the changes of gold: its columns with ``change``, which is ``added``
    or ``withdrawn``.  A trip is withdrawn when the delivery has a copy of it.
    Only the quarantine, which is small, and the months that lose trips are
    written anew; the rest gains files.  A delivery that was stopped can be
    added again: what it left is undone first.
    """
    started = time.monotonic()
    check_required(delivery.columns, TAXI_TRIPS)
    if read_text(spark, lake.step_marker("open_delivery")):
        undo_stopped_delivery(spark, lake)
    earlier_keys = trip_keys(spark, lake)
    before = {path: current_version(spark, path) for path in trip_tables(lake)}
    write_text(spark, lake.step_marker("open_delivery"), json.dumps(before))
    scratch = lake.staging(f"{TAXI_TRIPS.name}-{uuid.uuid4().hex}")

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_folder(df, f"{scratch}/{name}")
        return read_folder(spark, f"{scratch}/{name}", df.schema)

    raw = standardize_column_names(delivery)
    typed = kept(typed_rows(raw, TAXI_TRIPS), "typed")
    days = [row[0] for row in typed.select("pickup_date").distinct().collect()]
    known = kept(earlier_keys.filter(on_days(earlier_keys, days)).join(typed.select("trip_id"), "trip_id", "left_semi").distinct(), "known")
    copied = maybe_broadcast(known.select("trip_id"))
    silver, rejected, gold = silver_table(spark, lake, TAXI_TRIPS), rejected_table(spark, lake, TAXI_TRIPS), read_gold(spark, lake)
    looked_up = known.select(F.year(KEY_DAY), F.month(KEY_DAY)).distinct().collect()
    lost = silver.filter(of_months(looked_up)).join(copied, "trip_id", "left_semi")
    months = lost.select(*GOLD_PARTITIONS).distinct().collect()
    in_months = of_months(months)

    repeated = maybe_broadcast(kept(repeated_keys(typed, TAXI_TRIPS.key).union(known.select("trip_id")).distinct(), "repeated"))
    tagged = with_reasons(typed, TAXI_TRIPS, repeated)
    tagged = kept(tagged.select(*silver_columns(typed, TAXI_TRIPS), REASONS), "tagged")
    valid = tagged.filter(F.size(REASONS) == 0).drop(REASONS)

    # Stored copies: silver ones are withdrawn, and rejected ones have one more reason.
    affected = silver.filter(in_months).join(copied, "trip_id", "left_semi").unionByName(
        rejected.drop(REASONS).join(copied, "trip_id", "left_semi"), allowMissingColumns=True)
    quarantine = (rejected.join(copied, "trip_id", "left_anti")
                  .unionByName(with_reasons(affected, TAXI_TRIPS, copied), allowMissingColumns=True)
                  .unionByName(tagged.filter(F.size(REASONS) > 0), allowMissingColumns=True))

    added = kept(integrate_trips(valid, *gold_sides(spark, lake)), "added")
    withdrawn = gold.filter(in_months).join(copied, "trip_id", "left_semi")
    changes = (added.withColumn("change", F.lit("added"))
               .unionByName(withdrawn.withColumn("change", F.lit("withdrawn")), allowMissingColumns=True))
    write_table(changes.select("change", *added.columns), lake.trip_changes, fmt=lake.format)

    rewritten = [partition_folder(GOLD_PARTITIONS, month) for month in months]
    stay = lambda df: df.filter(in_months).join(copied, "trip_id", "left_anti")
    write_table(quarantine.select(*silver_columns(quarantine, TAXI_TRIPS), REASONS), lake.rejected(TAXI_TRIPS.name), fmt=lake.format)
    update_table(stay(silver).unionByName(valid, allowMissingColumns=True), lake.silver(TAXI_TRIPS.name), rewritten)
    update_table(stay(gold).unionByName(added, allowMissingColumns=True), lake.gold, rewritten)
    update_table(raw, lake.bronze(TAXI_TRIPS.name))
    update_table(keys_of(typed).join(copied, "trip_id", "left_anti"), lake.trip_keys)
    write_text(spark, lake.step_marker("trip_keys"), current_version(spark, lake.silver(TAXI_TRIPS.name)))
    refresh_all_products(spark, lake)
    remove_folder(spark, scratch)
    log_ingestion(spark, TAXI_TRIPS, source_path, lake, started)
    write_text(spark, lake.step_marker("open_delivery"), "")
    return read_table(spark, lake.trip_changes)
