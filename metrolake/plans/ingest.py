"""Raw → bronze → silver ingestion with quarantine, logging and the gold build.

For each dataset: check the required columns (before any write), keep a
renamed raw copy in bronze, type the rows, tag every rule a row fails, write
valid rows to silver and the rest (with their reasons) to the quarantine, and
append one log row.  Every table write makes a whole new version current, so a
stopped run leaves the earlier tables as they were.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (AtomicType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from metrolake.contracts import (AIR_QUALITY, DATASETS, TAXI_TRIPS, TAXI_ZONES, WEATHER,
                                 DatasetContract)
from metrolake.functions.names import standard_name
from metrolake.functions.nulls import normalize_nulls
from metrolake.operators.hourly import hourly_air_quality_maps, hourly_pollutant_rollup
from metrolake.operators.integrate import BROADCAST_MAX_BYTES, broadcast_bytes, integrate_trips, maybe_broadcast
from metrolake.operators.profiles import repeated_codes
from metrolake.operators.quality import (REASONS, check_required, repeated_keys,
                                         split_valid_rejected, with_reasons)
from metrolake.session import configure
from metrolake.sources.lake import (Lake, append_rows, read_folder, read_table, remove_folder,
                                    write_folder, write_table)
from metrolake.sources.raw import load_deliveries, with_standard_names

INGESTION_LOG_SCHEMA = StructType([
    StructField("dataset_name", StringType()),
    StructField("source_path", StringType()),
    StructField("valid_records", LongType()),
    StructField("rejected_records", LongType()),
    StructField("execution_time_seconds", DoubleType()),
    StructField("schema_version", StringType()),
    StructField("ingestion_timestamp", TimestampType()),
])

GOLD_PARTITIONS = ("pickup_year", "pickup_month")


def typed_rows(renamed: DataFrame, contract: DatasetContract) -> DataFrame:
    """Null markers to NULL and the typing step."""
    return contract.transform(normalize_nulls(renamed))


def silver_columns(typed: DataFrame, contract: DatasetContract) -> list[str]:
    """The contract's columns first, then any extra input columns."""
    declared = [c for c in contract.columns if c in typed.columns]
    return declared + [c for c in typed.columns if c not in declared and c != REASONS]


def stored_repeated_keys(typed: DataFrame, contract: DatasetContract, scratch: str) -> DataFrame | None:
    """Repeated key values, found by a grouped count and kept below ``scratch``; to be broadcast when the measured set is small."""
    if not contract.key:
        return None
    keys = repeated_keys(typed, contract.key)
    write_folder(keys, f"{scratch}/repeated_keys")
    return maybe_broadcast(read_folder(typed.sparkSession, f"{scratch}/repeated_keys", keys.schema))


#: Bits that tell which hash codes occur more than once when these are too many to broadcast: 64 MB in all.
CODE_BITS = 1 << 29


def by_code(rows: DataFrame, code: Column, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose hash code may be among ``codes``, and the others, whose code surely isn't; no row is shuffled.

    Many codes are broadcast as one bit each.  Codes may share a bit, so some
    rows of the first part then have another code.
    """
    if broadcast_bytes(codes) <= BROADCAST_MAX_BYTES:
        side, same = codes, code == F.col("_code")
    else:
        place = lambda c: F.pmod(c, F.lit(CODE_BITS))
        bucket, bit = F.bitmap_bucket_number(place(F.col("_code"))), F.bitmap_bit_position(place(F.col("_code")))
        side = (codes.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
                .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
        at = F.bitmap_bit_position(place(code)).cast("int")
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
        same = (F.bitmap_bucket_number(place(code)) == F.col("_bucket")) & (F.getbit(byte, at % 8) == 1)
    side = F.broadcast(side)
    return rows.join(side, same, "left_semi"), rows.join(side, same, "left_anti")


def possible_copies(renamed: DataFrame) -> DataFrame:
    """Rows that may have an exact copy, with null markers as NULL."""
    return apart_from_copies(renamed)[0]


def apart_from_copies(renamed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have an exact copy, and those that surely have none, as their hash code occurs only once.

    Null markers are NULL in both.  Only the codes are grouped, of 8 bytes each.
    """
    rows = normalize_nulls(renamed)
    code = F.xxhash64(*[f.name for f in rows.schema if isinstance(f.dataType, AtomicType)])
    return by_code(rows, code, repeated_codes(rows, code).checkpoint())  # stored, as it is read several times


def tag_by_content(stored: DataFrame, contract: DatasetContract, scratch: str) -> DataFrame:
    """Typed rows with ``rejection_reasons``, for keys made of a row's whole content.

    Only rows that may have a copy get keys to look for repeated ones.  If those
    are too many to broadcast, only these rows are shuffled to be joined with them.
    """
    copied, single = apart_from_copies(stored)
    copied = contract.transform(copied)
    repeated = stored_repeated_keys(copied, contract, scratch)
    if broadcast_bytes(repeated) <= BROADCAST_MAX_BYTES:
        return with_reasons(typed_rows(stored, contract), contract, repeated)
    # The others have none of the repeated keys.  Joined with one of them, they are still typed only once, before
    # the rules; without a join Spark would type them once for the rules and once more for the result.
    others = with_reasons(contract.transform(single), contract, F.broadcast(repeated.limit(1)))
    return others.unionByName(with_reasons(copied, contract, repeated))


def tag_rows(typed: DataFrame, contract: DatasetContract, scratch: str) -> DataFrame:
    """Typed rows with ``rejection_reasons``, written below ``scratch`` and read back.

    They are clustered by the dataset's partition columns, so everything derived
    from them repeats neither the join with the repeated keys nor the shuffle.
    """
    tagged = with_reasons(typed, contract, stored_repeated_keys(typed, contract, scratch))
    write_folder(tagged, f"{scratch}/tagged", contract.partition_by)
    return read_folder(typed.sparkSession, f"{scratch}/tagged", tagged.schema)


#: Rows that a file of a partitioned table should hold at least, on average: about a megabyte of trips.  Below
#: that, all rows are shuffled for fewer files, which moves twice the bytes that the table itself takes.
LEAST_FILE_ROWS = 25_000


def splits_suit(df: DataFrame, partition_by: tuple[str, ...]) -> bool:
    """Whether a partitioned write can leave the rows in their splits and still makes few or large files.

    A split makes one file for every partition that it has rows of.
    """
    if not partition_by:
        return True
    made = df.groupBy(F.spark_partition_id().alias("_split"), *partition_by).agg(F.count(F.lit(1)).alias("rows"))
    splits, files, rows = made.agg(F.countDistinct("_split"), F.count(F.lit(1)), F.sum("rows")).first()
    return files <= 4 * splits or rows >= LEAST_FILE_ROWS * files


def spread(df: DataFrame, order: str) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A large input already arrives in many splits and is left as it is, so no
    shuffle is added at scale; a few big unsplittable files are spread by ranges
    of ``order``, so the per-row work that follows uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartitionByRange(cores, order)


def ingest_dataset(spark: SparkSession, contract: DatasetContract, source_dir: str,
                   lake: Lake, fmt: str | None = None) -> dict:
    """Run one dataset's ingestion and return its log row (already appended)."""
    started = time.monotonic()
    deliveries, source_path = load_deliveries(spark, source_dir, contract, fmt)
    for delivery in deliveries:
        check_required(delivery.columns, contract)

    renamed = with_standard_names(deliveries)
    if contract.arrival_order:
        renamed = spread(renamed, standard_name(contract.arrival_order))
    write_table(renamed, lake.bronze(contract.name), fmt=lake.format)
    stored = read_table(spark, lake.bronze(contract.name))
    typed = typed_rows(stored, contract)
    columns = silver_columns(typed, contract)

    # Valid and rejected rows are each derived from bronze: storing the tagged
    # rows in between would write every row once more.
    scratch = lake.staging(f"{contract.name}-{uuid.uuid4().hex}")
    tagged = (tag_by_content(stored, contract, scratch) if contract.key_of_content
              else with_reasons(typed, contract, stored_repeated_keys(typed, contract, scratch)))
    valid, rejected = split_valid_rejected(tagged.select(*columns, REASONS))
    write_table(valid, lake.silver(contract.name), contract.partition_by, lake.format,
                rebalance=not splits_suit(typed, contract.partition_by))
    write_table(rejected, lake.rejected(contract.name), fmt=lake.format)
    remove_folder(spark, scratch)
    return log_ingestion(spark, contract, source_path, lake, started)


def log_ingestion(spark: SparkSession, contract: DatasetContract, source_path: str, lake: Lake,
                  started: float) -> dict:
    """Count the stored rows of a dataset and append its log row, which is returned."""
    valid_n = read_table(spark, lake.silver(contract.name)).count()
    rejected_n = read_table(spark, lake.rejected(contract.name)).count()
    record = {
        "dataset_name": contract.name,
        "source_path": source_path,
        "valid_records": valid_n,
        "rejected_records": rejected_n,
        "execution_time_seconds": max(time.monotonic() - started, 1e-6),
        "schema_version": contract.schema_version,
        "ingestion_timestamp": datetime.now(timezone.utc),
    }
    append_rows(spark, [record], INGESTION_LOG_SCHEMA, lake.ingestion_log, lake.format)
    return record


def silver_table(spark: SparkSession, lake: Lake, contract: DatasetContract) -> DataFrame:
    """Silver rows in the contract's column order."""
    df = read_table(spark, lake.silver(contract.name))
    return df.select(*silver_columns(df, contract))


def rejected_table(spark: SparkSession, lake: Lake, contract: DatasetContract) -> DataFrame:
    return read_table(spark, lake.rejected(contract.name))


def build_gold(spark: SparkSession, lake: Lake) -> None:
    """Write the hourly air-quality maps and the enriched trip table."""
    trips = silver_table(spark, lake, TAXI_TRIPS)
    zones = silver_table(spark, lake, TAXI_ZONES)
    weather = silver_table(spark, lake, WEATHER)
    air_quality = silver_table(spark, lake, AIR_QUALITY)

    write_table(hourly_air_quality_maps(hourly_pollutant_rollup(air_quality)),
                lake.hourly_air_quality, fmt=lake.format)
    maps = read_table(spark, lake.hourly_air_quality)

    sides = [maybe_broadcast(side) for side in (zones, weather, maps)]
    # Silver trips are stored by month, and broadcast joins keep each split within
    # its month; a shuffle join deals the rows anew, so they are gathered again.
    write_table(integrate_trips(trips, *sides), lake.gold, GOLD_PARTITIONS, lake.format,
                rebalance=any(side in sides for side in (zones, weather, maps)))


def run_full_ingestion(spark: SparkSession, source_dir: str, lake: Lake,
                       fmt: str | None = None,
                       on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest the four datasets in order, build gold, and return this run's log rows.

    ``on_step`` is called with each finished step's name (the four datasets,
    then ``gold``), for progress reporting.
    """
    configure(spark)
    records = []
    for contract in DATASETS:
        records.append(ingest_dataset(spark, contract, source_dir, lake, fmt))
        if on_step:
            on_step(contract.name)
    build_gold(spark, lake)
    if on_step:
        on_step("gold")
    return spark.createDataFrame(records, INGESTION_LOG_SCHEMA)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.gold)


def register_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Expose gold and the silver tables to SQL as temporary views; returns their names."""
    views = {"integrated_taxi_trips": read_gold(spark, lake)}
    for contract in DATASETS:
        views[f"silver_{contract.name}"] = silver_table(spark, lake, contract)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def stored_table_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of every table a full run stores."""
    tables = []
    for c in DATASETS:
        tables.append((f"silver/{c.name}", silver_table(spark, lake, c)))
    for c in DATASETS:
        tables.append((f"rejected_records/{c.name}", rejected_table(spark, lake, c)))
    tables.append(("gold/integrated_taxi_trips", read_gold(spark, lake)))
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
