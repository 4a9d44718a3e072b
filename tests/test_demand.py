import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from metrolake.operators import approx, demand
from metrolake.operators.corrected import match_corrected_trips
from metrolake.plans import ingest, jobs
from metrolake.sources.lake import read_table
from metrolake.streaming.demand import run_demand_cycle


def test_matches_equal_comparing_all_pairs(spark):
    draw, start = random.Random(2), datetime(2024, 3, 31, 23, 50)
    trips = [(1, draw.randrange(2), 5, p := start + timedelta(seconds=draw.randrange(1500), microseconds=draw.choice([0, 1])),
              p + timedelta(seconds=600 + draw.randrange(90)), draw.choice([None, 7.0, 8.0])) for _ in range(300)]
    schema = "vendor_id int, pulocation_id int, dolocation_id int, pickup_timestamp_utc timestamp, dropoff_timestamp_utc timestamp, fare_amount double"
    close = lambda a, b: abs(a - b) <= timedelta(seconds=60)
    pairs = [(*a[:3], *min(a[3:], b[3:]), *max(a[3:], b[3:])) for i, a in enumerate(trips) for b in trips[i + 1:]
             if a[:3] == b[:3] and a[5] and b[5] and a[5] != b[5] and close(a[3], b[3]) and close(a[4], b[4])]
    found = match_corrected_trips(spark.createDataFrame(trips, schema)).collect()
    assert sorted(map(tuple, found)) == sorted(pairs) and len(pairs) > 100


def test_percentiles_keep_their_rank(spark, sf001):
    gold = jobs.gold(spark, sf001)
    found = jobs.trip_percentiles_by_borough(spark, sf001).collect()
    rows = gold.filter("pickup_borough is not null").select("pickup_borough", "pickup_year", "pickup_month", "trip_duration_seconds", "fare_amount").toPandas()
    assert len(found) == rows.groupby(["pickup_borough", "pickup_year", "pickup_month"]).ngroups + rows["pickup_borough"].nunique()
    for r in found:
        group = rows[rows["pickup_borough"] == r.pickup_borough]
        if r.pickup_year is not None:
            group = group[(group["pickup_year"] == r.pickup_year) & (group["pickup_month"] == r.pickup_month)]
        assert r.trip_count == len(group)
        for name, values in (("duration", group["trip_duration_seconds"]), ("fare", group["fare_amount"].dropna())):
            for label, share in approx.PERCENTILES.items():
                value = r[f"{name}_{label}"]
                assert (value is None) == values.empty
                assert values.empty or ((values <= value).mean() >= share - 0.01 and (values < value).mean() <= share + 0.01), r


def test_planted_surge_is_found(spark):
    start = datetime(2024, 1, 1)
    hours = spark.range(24 * 7 * 8).select((F.lit(start) + F.make_dt_interval(hours=F.col("id"))).alias("pickup_hour_utc"), "id")
    # Rush hours are busy each day; one hour has a surge and one is empty.
    trips = F.when(F.col("id") == 500, 90).when(F.col("id") == 801, 0).when(F.col("id") % 24 == 17, 60).otherwise(20 + F.col("id") % 3)
    gold = hours.select("pickup_hour_utc", F.lit("A").alias("pickup_borough"), F.explode(F.array_repeat(F.lit(0), trips.cast("int"))))
    found = demand.unusual_demand_hours(gold, start, start + timedelta(weeks=8)).collect()
    assert {(r.pickup_hour_utc - start).total_seconds() / 3600: r.trips for r in found} == {500: 90, 801: 0}


def test_live_demand_counts_each_trip_once(spark, sf0001, scratch):
    start, end = datetime(2024, 1, 1), datetime(2025, 1, 1)
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").filter(
        F.col("tpep_pickup_datetime").between(F.lit(start).cast("timestamp_ntz"), F.lit(end - timedelta(microseconds=1)).cast("timestamp_ntz")))
    # Two days that don't overlap, so that no trip is late; a clock error comes first.
    day = lambda n: trips.filter(F.to_date("tpep_pickup_datetime") == F.lit(f"2024-05-{n:02}").cast("date"))
    odd = day(1).limit(1).withColumn("tpep_pickup_datetime", F.lit(datetime(2031, 1, 1)).cast("timestamp_ntz"))
    odd.unionByName(day(1)).coalesce(1).write.parquet(f"{scratch}/in/1")
    run = lambda: run_demand_cycle(spark, f"{scratch}/in", f"{scratch}/demand", start, end)
    assert run().agg(F.sum("trip_count")).first()[0] == day(1).count()
    day(3).coalesce(1).write.parquet(f"{scratch}/in/2")
    late = day(1).limit(1)
    for _ in range(2):  # the second call finds nothing new
        counts = run()
        assert counts.agg(F.sum("trip_count")).first()[0] == day(1).count() + day(3).count()
    late.coalesce(1).write.parquet(f"{scratch}/in/3")
    assert run().agg(F.sum("trip_count")).first()[0] == day(1).count() + day(3).count()  # too late: its window is forgotten
    assert counts.filter("minute(window_start_utc) % 15 <> 0 or second(window_start_utc) <> 0").count() == 0
