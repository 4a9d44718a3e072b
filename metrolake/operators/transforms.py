"""Per-dataset typing steps that run between null normalization and the rules.

Each step is a pure function from the renamed raw frame to the typed frame.
Unparseable values become NULL (``try_*`` forms), so a bad row reaches the
quarantine instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from metrolake.functions.clock import SOURCE_ZONE, wall_clock_to_instant, wall_clock_to_utc_ntz

# A plain decimal number, optionally signed, with an optional exponent.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DIGITS = r"^[0-9]+$"

TRIP_TYPES = {
    "vendor_id": "int", "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz", "passenger_count": "bigint",
    "trip_distance": "double", "ratecode_id": "bigint", "store_and_fwd_flag": "string",
    "pulocation_id": "int", "dolocation_id": "int", "payment_type": "bigint",
    "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double",
    "tolls_amount": "double", "improvement_surcharge": "double", "total_amount": "double",
    "congestion_surcharge": "double", "airport_fee": "double",
}
TRIP_RAW_COLUMNS = list(TRIP_TYPES)

TRIP_DERIVED_COLUMNS = [
    "pickup_timestamp_local", "dropoff_timestamp_local", "pickup_timestamp_utc",
    "dropoff_timestamp_utc", "trip_duration_seconds", "pickup_hour_utc", "pickup_date",
    "pickup_year", "pickup_month", "trip_id",
]

WEATHER_MEASURES = ["temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "cldc"]
WEATHER_TEXT = ["coco"]
WEATHER_SOURCES = [f"{m}_source" for m in WEATHER_MEASURES + WEATHER_TEXT]
WEATHER_COLUMNS = (["year", "month", "day", "hour"] + WEATHER_MEASURES + WEATHER_TEXT
                   + WEATHER_SOURCES
                   + ["observation_timestamp_local", "observation_timestamp_utc",
                      "observation_hour_utc"])

AIR_QUALITY_RAW_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude",
    "longitude", "datum", "parameter_name", "date_local", "time_local", "date_gmt",
    "time_gmt", "sample_measurement", "units_of_measure", "mdl", "uncertainty",
    "qualifier", "method_type", "method_code", "method_name", "state_name",
    "county_name", "date_of_last_change",
]
AIR_QUALITY_NUMBERS = ["sample_measurement", "latitude", "longitude"]
AIR_QUALITY_COLUMNS = AIR_QUALITY_RAW_COLUMNS + [
    "observation_timestamp_local", "observation_timestamp_utc", "observation_hour_utc",
    "observation_year", "observation_month",
]

ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]


def plain_number(col: Column) -> Column:
    """A double when the text is a plain decimal number, else NULL."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def _typed(df: DataFrame, name: str, target: str) -> Column:
    """``name`` cast to ``target`` unless it already has that type."""
    current: DataType = df.schema[name].dataType
    if current.simpleString() == target:
        return F.col(name)
    if target == "timestamp_ntz" and isinstance(current, StringType):
        return F.try_to_timestamp(F.col(name)).cast(TimestampNTZType())
    return F.col(name).try_cast(target)


def trip_content_key(df: DataFrame, cols: list[str]) -> Column:
    """120 bits of SHA-256 over the values of ``cols``, as 20 characters.

    Equal exactly when every value is equal, NULL equal to NULL: each value is
    written with its column's name and its length, so no text can pass for
    another column's, and NULLs are left out, so a column that joins later
    changes no earlier key.  ``-0.0`` is written as ``0.0`` to agree with grouping.
    Keys don't compress and every trip table holds them, so they are no longer
    than it takes: among 10^12 trips, two share one by chance once in 10^12 lakes.
    """
    encoded = []
    for c in cols:
        value = F.col(c)
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        text = value.cast("string")
        encoded.append(F.concat(F.lit(f"{c}="), F.length(text).cast("string"), F.lit(":"), text))
    return F.base64(F.unhex(F.substring(F.sha2(F.concat_ws(";", *encoded), 256), 1, 30)))


def trip_time_columns() -> dict[str, Column]:
    """The columns of a typed trip that follow from its local times and its UTC instants, whatever the source's zone."""
    pickup_utc = F.col("pickup_timestamp_utc")  # jobs run in sessions that show UTC
    return {
        "pickup_timestamp_local": F.col("tpep_pickup_datetime"),
        "dropoff_timestamp_local": F.col("tpep_dropoff_datetime"),
        "trip_duration_seconds": F.unix_seconds("dropoff_timestamp_utc") - F.unix_seconds("pickup_timestamp_utc"),
        "pickup_hour_utc": F.date_trunc("hour", "pickup_timestamp_utc"),
        "pickup_date": F.to_date(pickup_utc), "pickup_year": F.year(pickup_utc), "pickup_month": F.month(pickup_utc),
    }


def transform_taxi_trips(df: DataFrame, zone: str = SOURCE_ZONE) -> DataFrame:
    """Type trips, derive local and UTC times, duration and the content key.

    Meter vendors add columns over the years and older files lack some: columns
    without a known type pass through as they are and count in the content key;
    known ones that are absent are NULL.
    """
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in TRIP_TYPES.items() if c not in df.columns})
    added = sorted(set(df.columns) - set(TRIP_RAW_COLUMNS))
    trip_id = trip_content_key(df, TRIP_RAW_COLUMNS + added)
    added = [c for c in added if c not in TRIP_DERIVED_COLUMNS]

    typed = df.select(
        *[_typed(df, c, t).alias(c) for c, t in TRIP_TYPES.items()],
        *added,
        trip_id.alias("trip_id"),
    )
    pickup_utc = wall_clock_to_utc_ntz(F.col("tpep_pickup_datetime"), zone)
    dropoff_utc = wall_clock_to_utc_ntz(F.col("tpep_dropoff_datetime"), zone)
    out = typed.select(
        *TRIP_RAW_COLUMNS, *added,
        F.col("tpep_pickup_datetime").alias("pickup_timestamp_local"),
        F.col("tpep_dropoff_datetime").alias("dropoff_timestamp_local"),
        pickup_utc.cast("timestamp").alias("pickup_timestamp_utc"),
        dropoff_utc.cast("timestamp").alias("dropoff_timestamp_utc"),
        pickup_utc.alias("_pickup_utc_ntz"),
        "trip_id",
    )
    return out.select(
        *TRIP_RAW_COLUMNS,
        "pickup_timestamp_local", "dropoff_timestamp_local",
        "pickup_timestamp_utc", "dropoff_timestamp_utc",
        (F.unix_seconds("dropoff_timestamp_utc") - F.unix_seconds("pickup_timestamp_utc"))
        .alias("trip_duration_seconds"),
        F.date_trunc("hour", "pickup_timestamp_utc").alias("pickup_hour_utc"),
        F.to_date("_pickup_utc_ntz").alias("pickup_date"),
        F.year("_pickup_utc_ntz").alias("pickup_year"),
        F.month("_pickup_utc_ntz").alias("pickup_month"),
        "trip_id", *added,
    )


def transform_weather(df: DataFrame, zone: str = SOURCE_ZONE) -> DataFrame:
    """Build the local and UTC observation hour and type the nine measures.

    The local hour exists only when year, month, day and hour are plain digits
    that form a real date and an hour 0-23.  A row without an hour stands for
    midnight; its ``hour`` stays NULL.
    """
    parts = [F.col("year"), F.col("month"), F.col("day"), F.coalesce("hour", F.lit("0"))]
    all_digits = F.lit(True)
    for p in parts:
        all_digits = all_digits & F.coalesce(p.rlike(DIGITS), F.lit(False))
    local = F.when(
        all_digits,
        F.try_make_timestamp_ntz(
            *[p.try_cast("int") for p in parts], F.lit(0), F.lit(0)),
    )
    measures = {m: plain_number(F.col(m)) for m in WEATHER_MEASURES if m in df.columns}
    out = df.withColumns(measures).withColumn("observation_timestamp_local", local)
    out = out.withColumn("observation_timestamp_utc",
                         wall_clock_to_instant(F.col("observation_timestamp_local"), zone))
    out = out.withColumn("observation_hour_utc",
                         F.date_trunc("hour", "observation_timestamp_utc"))
    present = [c for c in WEATHER_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in present]
    return out.select(*present, *extra)


def transform_air_quality(df: DataFrame, zone: str = SOURCE_ZONE) -> DataFrame:
    """Parse the local reading time to a UTC hour and type the numbers."""
    local = F.try_to_timestamp(
        F.concat(F.col("date_local"), F.lit(" "), F.col("time_local")),
        F.lit("yyyy-MM-dd HH:mm"),
    ).cast(TimestampNTZType())
    utc_ntz = wall_clock_to_utc_ntz(F.col("observation_timestamp_local"), zone)
    out = df.withColumns({c: plain_number(F.col(c)) for c in AIR_QUALITY_NUMBERS})
    out = out.withColumn("observation_timestamp_local", local)
    out = out.withColumns({
        "observation_timestamp_utc": utc_ntz.cast("timestamp"),
        "observation_year": F.year(utc_ntz),
        "observation_month": F.month(utc_ntz),
    })
    out = out.withColumn("observation_hour_utc",
                         F.date_trunc("hour", "observation_timestamp_utc"))
    present = [c for c in AIR_QUALITY_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in present]
    return out.select(*present, *extra)


def transform_taxi_zones(df: DataFrame) -> DataFrame:
    """Type the zone id; outer white space is ignored, anything else is NULL."""
    return df.withColumn("location_id", F.trim(F.col("location_id")).try_cast("int"))
