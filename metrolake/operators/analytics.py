"""Analytical queries over gold and silver trips.

Each query is a function from DataFrames to a DataFrame.  Dates, months,
weekdays and hours are UTC, as stored in gold.  Hours and days without trips
are absent, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolake.functions.conditions import air_quality_band, pm25_from_map, weather_condition

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def monthly_demand_by_zone(gold: DataFrame) -> DataFrame:
    """Trips, fare total and mean distance per pickup zone and UTC month."""
    return (gold.filter(F.col("pickup_zone").isNotNull())
            .groupBy("pickup_year", "pickup_month", "pulocation_id", "pickup_zone",
                     "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance"))
            .orderBy("pickup_year", "pickup_month", F.desc("trip_count")))


def avg_distance_by_weather(gold: DataFrame) -> DataFrame:
    """Trips and mean distance, duration and fare per weather class of the pickup hour."""
    return (gold.filter(F.col("weather_available"))
            .groupBy(weather_condition().alias("weather_condition"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.avg("trip_duration_seconds").alias("avg_trip_duration_seconds"),
                 F.avg("fare_amount").alias("avg_fare_amount"))
            .orderBy(F.desc("trip_count")))


def hourly_demand_with_pm25(gold: DataFrame, air_quality_maps: DataFrame) -> DataFrame:
    """Per pickup hour with air-quality readings: trips, PM2.5 and its band.

    Trips are counted by hour first, so the readings are looked up once an hour.
    """
    demand = gold.groupBy("pickup_hour_utc").agg(F.count(F.lit(1)).alias("trip_count"))
    readings = air_quality_maps.select(F.col("observation_hour_utc").alias("pickup_hour_utc"),
                                       pm25_from_map("air_quality_measurements").alias("pm25"))
    return demand.join(readings, "pickup_hour_utc").withColumn("air_quality_band", air_quality_band("pm25"))


def air_quality_vs_demand(gold: DataFrame, air_quality_maps: DataFrame) -> DataFrame:
    """Hourly demand per PM2.5 band: hours, mean/least/most trips per hour, mean PM2.5."""
    return (hourly_demand_with_pm25(gold, air_quality_maps)
            .groupBy("air_quality_band")
            .agg(F.count(F.lit(1)).alias("observed_hours"),
                 F.avg("trip_count").alias("avg_trips_per_hour"),
                 F.min("trip_count").alias("min_trips_per_hour"),
                 F.max("trip_count").alias("max_trips_per_hour"),
                 F.avg("pm25").alias("avg_pm25"))
            .orderBy(F.asc_nulls_first("avg_pm25")))


def zone_demand_weather_variation(gold: DataFrame) -> DataFrame:
    """How mean daily demand of each pickup zone varies over the weather it has seen."""
    zone = ["pulocation_id", "pickup_zone", "pickup_borough"]
    daily = (gold.filter(F.col("weather_available") & F.col("pickup_zone").isNotNull())
             .groupBy(*zone, weather_condition().alias("weather_condition"), "pickup_date")
             .agg(F.count(F.lit(1)).alias("daily_trips")))
    per_condition = (daily.groupBy(*zone, "weather_condition")
                     .agg(F.avg("daily_trips").alias("avg_daily_trips")))
    return (per_condition.groupBy(*zone)
            .agg(F.count(F.lit(1)).alias("weather_conditions_seen"),
                 F.avg("avg_daily_trips").alias("mean_daily_trips"),
                 F.stddev_samp("avg_daily_trips").alias("stddev_daily_trips"),
                 (F.max("avg_daily_trips") - F.min("avg_daily_trips")).alias("range_daily_trips"))
            .filter(F.col("weather_conditions_seen") >= 2)
            .orderBy(F.desc("stddev_daily_trips")))


def peak_hours_by_weekday(gold: DataFrame) -> DataFrame:
    """Rank the UTC hours of each weekday by average trips per date (ties share a rank).

    The ranking window is partitioned by weekday and holds at most 24 rows each.
    """
    hourly = (gold.groupBy("pickup_date",
                           F.hour("pickup_timestamp_utc").alias("pickup_hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    by_weekday = (hourly.groupBy(F.weekday("pickup_date").alias("weekday_index"), "pickup_hour")
                  .agg(F.avg("trips").alias("avg_trips")))
    ranked = by_weekday.withColumn(
        "hour_rank",
        F.rank().over(Window.partitionBy("weekday_index").orderBy(F.desc("avg_trips"))))
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]),
                         F.col("weekday_index") + 1)
    return (ranked.orderBy("weekday_index", "hour_rank")
            .select(names.alias("weekday"), "pickup_hour", "avg_trips",
                    F.col("hour_rank").cast("int").alias("hour_rank")))


def monthly_totals(gold: DataFrame) -> DataFrame:
    """Trips, fare total and mean distance per UTC month present."""
    return (gold.groupBy("pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance")))


def with_previous_month(monthly: DataFrame) -> DataFrame:
    """Add the previous month present and the change against it.

    The ordering window has no partition key; it runs over one row per month,
    which is small whatever the trip volume.
    """
    order = Window.orderBy("pickup_year", "pickup_month")
    out = monthly.withColumn("prev_month_trip_count", F.lag("trip_count").over(order))
    out = out.withColumn("mom_change", F.col("trip_count") - F.col("prev_month_trip_count"))
    # 100 × change / previous, rounded half away from zero to 2 decimals in exact
    # integer arithmetic: hundredths = (2·|change|·10000 + prev) div (2·prev).
    hundredths = F.expr(
        "(2 * abs(mom_change) * 10000 + prev_month_trip_count) div (2 * prev_month_trip_count)")
    pct = F.when(F.col("prev_month_trip_count") > 0,
                 F.signum("mom_change") * hundredths / 100.0)
    return (out.withColumn("mom_change_pct", pct.cast("double"))
            .orderBy("pickup_year", "pickup_month"))


def monthly_demand_trend(gold: DataFrame) -> DataFrame:
    """Monthly trips, fares and mean distance with change against the previous month."""
    return with_previous_month(monthly_totals(gold))


def trips_with_pickup_zone(trips: DataFrame, zones: DataFrame,
                           strategy: str | None = None) -> DataFrame:
    """Inner join of trips with the zone lookup on the pickup zone id.

    ``strategy`` forces ``"broadcast"`` or ``"merge"`` (sort-merge); by default
    the caller passes ``zones`` already broadcast when its size allows.  The
    result is the same either way.
    """
    z = zones.select(F.col("location_id"), F.col("borough"))
    if strategy == "broadcast":
        z = F.broadcast(z)
    elif strategy == "merge":
        z = z.hint("merge")
    elif strategy is not None:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return trips.join(z, trips["pulocation_id"] == z["location_id"], "inner")


def trips_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return (trips_with_pickup_zone(trips, zones).groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def avg_fare_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return (trips_with_pickup_zone(trips, zones).groupBy("borough")
            .agg(F.avg("fare_amount").alias("avg_fare")))


def borough_demand_and_fare(trips: DataFrame, zones: DataFrame,
                            strategy: str | None = None) -> DataFrame:
    return (trips_with_pickup_zone(trips, zones, strategy).groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare")))


def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean trip duration per UTC pickup day."""
    return (trips.groupBy("pickup_date")
            .agg(F.avg("trip_duration_seconds").alias("avg_duration_seconds")))


def zone_demand_in_month(gold: DataFrame, year: int, month: int,
                         by_partition: bool = True) -> DataFrame:
    """Trips and mean distance per pickup zone in one month.

    With ``by_partition`` the month is selected on the partition columns, so
    only that month's folders are read; otherwise on the parts of pickup_date.
    """
    if by_partition:
        cond = (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    else:
        cond = (F.year("pickup_date") == year) & (F.month("pickup_date") == month)
    return (gold.filter(cond).groupBy("pulocation_id")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance").alias("avg_dist")))


def zone_to_zone_flows(gold: DataFrame) -> DataFrame:
    """Trips from each zone to each other one, the flow back, and the share of the pickups.

    Trips are counted once; both windows run over the finished pairs of zones.
    """
    pickup, dropoff, trips = F.col("pulocation_id"), F.col("dolocation_id"), F.col("trip_count")
    flows = (gold.filter(F.col("zone_available"))
             .groupBy("pulocation_id", "dolocation_id", "pickup_zone", "pickup_borough",
                      "dropoff_zone", "dropoff_borough")
             .agg(F.count(F.lit(1)).alias("trip_count"),
                  F.avg("trip_distance").alias("avg_trip_distance"),
                  F.avg("fare_amount").alias("avg_fare"),
                  (F.avg("trip_duration_seconds") / 60).alias("avg_trip_duration_minutes")))
    both_ways = F.sum(trips).over(Window.partitionBy(F.least(pickup, dropoff), F.greatest(pickup, dropoff)))
    pickups = F.sum(trips).over(Window.partitionBy("pulocation_id"))
    return flows.select(
        "pulocation_id", "dolocation_id", "pickup_zone", "pickup_borough", "dropoff_zone",
        "dropoff_borough", "trip_count",
        F.when(pickup == dropoff, trips).otherwise(both_ways - trips).alias("return_trip_count"),
        (trips / pickups).alias("share_of_pickups"),
        "avg_trip_distance", "avg_fare", "avg_trip_duration_minutes")


def hourly_demand_and_conditions(trips: DataFrame, weather: DataFrame, air_quality_maps: DataFrame,
                                 reporting_zone: str) -> DataFrame:
    """Trips, temperature, rain and fine particles of every UTC hour with trips.

    ``local_date`` and ``local_hour`` show the hour in ``reporting_zone``.  Trips
    are counted before the joins, so only hours are joined.
    """
    demand = trips.groupBy("pickup_hour_utc").agg(F.count(F.lit(1)).alias("trip_count"))
    measured = weather.select(F.col("observation_hour_utc").alias("pickup_hour_utc"), "temp", "prcp")
    particles = air_quality_maps.select(F.col("observation_hour_utc").alias("pickup_hour_utc"),
                                        pm25_from_map("air_quality_measurements").alias("pm25"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(reporting_zone),
                               F.col("pickup_hour_utc").cast("timestamp_ntz"))
    return (demand.join(measured, "pickup_hour_utc", "left").join(particles, "pickup_hour_utc", "left")
            .select("pickup_hour_utc", F.to_date(local).alias("local_date"),
                    F.hour(local).alias("local_hour"), "trip_count", "temp", "prcp", "pm25"))
