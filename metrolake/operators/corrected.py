"""Trips that were sent again with slightly other values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_corrected_trips(trips: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Pairs of trips of one vendor between the same zones at nearly the same times, but with another fare.

    Times are cut into buckets as long as the tolerance, so the later trip of a
    pair lies in the bucket of the earlier one or the next.  Each trip therefore
    only meets trips of two buckets, however many share its zones.
    """
    micros = lambda c: F.unix_micros(f"{c}_timestamp_utc")
    known = trips.filter(F.col("fare_amount").isNotNull()).select(
        "vendor_id", "pulocation_id", "dolocation_id", micros("pickup").alias("pickup"), micros("dropoff").alias("dropoff"),
        F.col("fare_amount").alias("fare"))
    length = within_seconds * 1_000_000
    bucket = F.floor(F.col("pickup") / length)
    key = ["vendor_id", "pulocation_id", "dolocation_id", "bucket"]
    first = known.select(*key[:3], F.explode(F.array(bucket, bucket + 1)).alias("bucket"), *[F.col(c).alias(f"first_{c}") for c in ("pickup", "dropoff", "fare")])
    second = known.select(*key[:3], bucket.alias("bucket"), *[F.col(c).alias(f"second_{c}") for c in ("pickup", "dropoff", "fare")])
    order = lambda side: F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("pickup", "dropoff", "fare")])
    near = ((F.col("second_pickup") - F.col("first_pickup") <= length) & (F.abs(F.col("second_dropoff") - F.col("first_dropoff")) <= length)
            & (F.col("first_fare") != F.col("second_fare")) & (order("first") < order("second")))
    moment = lambda c: F.timestamp_micros(c).alias(f"{c}_utc")
    return first.join(second, key).filter(near).select(
        *key[:3], moment("first_pickup"), moment("first_dropoff"), "first_fare", moment("second_pickup"), moment("second_dropoff"), "second_fare")
