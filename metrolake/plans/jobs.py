"""Runnable jobs: each takes a session and the folder of raw input tables.

The folder holds ``taxi_trips``, ``weather_hourly``, ``air_quality``,
``taxi_zones`` (and ``product_runs`` for the build-log report), one Parquet
table or CSV export each.  Jobs over silver, gold or products first make sure
the lake for that folder has been built from the current inputs (see
:func:`ingested_lake`), then answer from the stored tables.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.contracts import AIR_QUALITY, DATASETS, TAXI_TRIPS, TAXI_ZONES, WEATHER, in_zone
from metrolake.functions.clock import SOURCE_ZONE
from metrolake.functions.names import standardize_column_names
from metrolake.operators import analytics
from metrolake.operators import approx
from metrolake.operators import demand
from metrolake.operators import forecast
from metrolake.operators import hourly
from metrolake.operators import products
from metrolake.operators import profiles
from metrolake.operators import integrate
from metrolake.operators import latest
from metrolake.operators.integrate import join_coverage, maybe_broadcast
from metrolake.operators.quality import split_valid_rejected, with_reasons
from metrolake.plans import corrections
from metrolake.plans import ingest
from metrolake.plans import layouts
from metrolake.plans import refresh
from metrolake.session import configure
from metrolake.streaming import demand as stream_demand
from metrolake.streaming import trips as stream_trips
from metrolake.sources.lake import (Lake, first_partition, input_state, lake_for, read_log, read_text,
                                    read_table, storage_profile, temporary_lake, try_read_folder, write_table, write_text)
from metrolake.sources.raw import load_source, source_path


# ---------------------------------------------------------------- lake state

# Bumped whenever stored tables would come out differently for the same inputs.
LAKE_VERSION = "6"


def input_fingerprint(spark: SparkSession, source_dir: str, contract) -> str:
    """The lake version with the path, size and modification time of one raw input."""
    return f"{LAKE_VERSION}|{input_state(spark, source_path(spark, source_dir, contract)[0])}"


def _marker(spark: SparkSession, lake: Lake, step: str) -> str | None:
    return read_text(spark, lake.step_marker(step))


def _set_marker(spark: SparkSession, lake: Lake, step: str, state: str) -> None:
    write_text(spark, lake.step_marker(step), state)


# Jobs called from several threads of one application build a lake only once.
_BUILD_LOCK = threading.RLock()


def _ensure(spark: SparkSession, lake: Lake, step: str, fingerprint: str, build) -> None:
    """Run ``build`` unless the step is recorded as done for these inputs.

    The marker says "running" while the step works, so a stopped run is
    redone from the start next time.
    """
    if _marker(spark, lake, step) == fingerprint:
        return
    with _BUILD_LOCK:
        if _marker(spark, lake, step) == fingerprint:
            return
        _set_marker(spark, lake, step, "running")
        build()
        _set_marker(spark, lake, step, fingerprint)


# When "false", jobs trust a lake whose ingestion finished and skip listing the
# inputs; for deployments that run ingestion as its own scheduled job.
CHECK_INPUTS_SETTING = "metrolake.lake.checkInputs"


def _trusted(spark: SparkSession, state: str | None) -> bool:
    """Whether a finished step counts as done whatever the inputs look like now."""
    return (state not in (None, "running")
            and spark.conf.get(CHECK_INPUTS_SETTING, "true").lower() == "false")


def lake_with(spark: SparkSession, source_dir: str, *contracts) -> Lake:
    """The lake for ``source_dir`` with these datasets ingested from their current inputs."""
    configure(spark)
    lake = lake_for(spark, source_dir)
    for contract in contracts:
        if not _trusted(spark, _marker(spark, lake, contract.name)):
            _ensure(spark, lake, contract.name, input_fingerprint(spark, source_dir, contract),
                    lambda: ingest.ingest_dataset(spark, contract, source_dir, lake))
    return lake


def _input_fingerprints(spark: SparkSession, source_dir: str) -> str:
    return "\n".join(input_fingerprint(spark, source_dir, contract) for contract in DATASETS)


def ingested_lake(spark: SparkSession, source_dir: str) -> Lake:
    """The lake for ``source_dir`` with silver and gold built from the current inputs."""
    configure(spark)
    lake = lake_for(spark, source_dir)
    built = _marker(spark, lake, "gold")
    if not _trusted(spark, built):
        current = _input_fingerprints(spark, source_dir)
        if built != current:
            lake_with(spark, source_dir, *DATASETS)
            _ensure(spark, lake, "gold", current, lambda: ingest.build_gold(spark, lake))
    return lake


def refreshed_lake(spark: SparkSession, source_dir: str) -> Lake:
    """As :func:`ingested_lake`, with the five products built."""
    lake = ingested_lake(spark, source_dir)
    _ensure(spark, lake, "products", _marker(spark, lake, "gold"),
            lambda: refresh.refresh_all_products(spark, lake))
    return lake


def laid_out_lake(spark: SparkSession, source_dir: str) -> Lake:
    """The lake with the trips ingested and written in both alternative layouts."""
    lake = lake_with(spark, source_dir, TAXI_TRIPS, TAXI_ZONES)
    _ensure(spark, lake, "layouts", _marker(spark, lake, TAXI_TRIPS.name),
            lambda: layouts.write_layouts(spark, lake))
    return lake


def gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold trips of the lake built from ``source_dir``."""
    return ingest.read_gold(spark, ingested_lake(spark, source_dir))


def _silver(spark: SparkSession, source_dir: str, contract) -> DataFrame:
    return ingest.silver_table(spark, lake_with(spark, source_dir, contract), contract)


def _zones_for_join(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = _silver(spark, source_dir, TAXI_ZONES)
    return maybe_broadcast(zones)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {c.source: load_source(spark, source_dir, c)[0] for c in DATASETS}


# ---------------------------------------------------------------- gold queries

def monthly_demand_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, fare total and mean distance per pickup zone and UTC month, busiest first."""
    return analytics.monthly_demand_by_zone(gold(spark, source_dir))


def avg_distance_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance, duration and fare per weather class of the pickup hour."""
    return analytics.avg_distance_by_weather(gold(spark, source_dir))


def air_quality_vs_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly demand per PM2.5 band: hours, mean/least/most trips per hour, mean PM2.5."""
    lake = ingested_lake(spark, source_dir)
    return analytics.air_quality_vs_demand(ingest.read_gold(spark, lake), read_table(spark, lake.hourly_air_quality))


def zone_demand_weather_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, the spread of mean daily trips across the weather it has seen."""
    return analytics.zone_demand_weather_variation(gold(spark, source_dir))


def peak_hours_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC hours of each weekday ranked by average trips per date."""
    return analytics.peak_hours_by_weekday(gold(spark, source_dir))


def monthly_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips, fares and distance with the change against the previous month present."""
    return analytics.monthly_demand_trend(gold(spark, source_dir))


def join_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows, and how many found a zone, a weather hour and air-quality readings."""
    return join_coverage(gold(spark, source_dir))


def weather_gaps_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup hours without weather: trips affected, and whether the hour was missing or rejected."""
    lake = ingested_lake(spark, source_dir)
    return integrate.weather_gaps_by_hour(ingest.read_gold(spark, lake),
                                          ingest.rejected_table(spark, lake, WEATHER))


def earliest_month_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per pickup zone in the earliest month, read by partition."""
    lake = ingested_lake(spark, source_dir)
    month = first_partition(spark, lake.gold, ingest.GOLD_PARTITIONS)
    if month is None:
        raise ValueError("no trips: the earliest month is undefined")
    return analytics.zone_demand_in_month(ingest.read_gold(spark, lake), *month)


def zone_to_zone_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips between each pair of zones, the flow back, and each destination's share of the pickups."""
    return analytics.zone_to_zone_flows(gold(spark, source_dir))


def forecast_borough_demand(spark: SparkSession, source_dir: str, learn_from: date = date(2024, 1, 1),
                            forecast_from: date = date(2024, 12, 1), forecast_end: date = date(2025, 1, 1)) -> DataFrame:
    """Actual and forecast trips per pickup borough and hour, learned from the trips before the forecast period."""
    return forecast.forecast_borough_demand(gold(spark, source_dir), _silver(spark, source_dir, WEATHER),
                                            learn_from, forecast_from, forecast_end)


#: Jobs whose ordered results can be previewed, by name.
PREVIEWED = {job.__name__: job for job in (monthly_demand_by_zone, avg_distance_by_weather, air_quality_vs_demand,
                                           zone_demand_weather_variation, peak_hours_by_weekday, monthly_demand_trend)}


def _from_gold(spark: SparkSession, source_dir: str, name: str, summary) -> DataFrame:
    """A stored summary of gold, made anew when gold has changed."""
    lake = ingested_lake(spark, source_dir)
    _ensure(spark, lake, name, _marker(spark, lake, "gold"),
            lambda: write_table(summary(ingest.read_gold(spark, lake)), lake.path(f"gold/{name}"), fmt=lake.format))
    return read_table(spark, lake.path(f"gold/{name}"))


def trailing_period_activity(spark: SparkSession, source_dir: str, windows: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """For each day: trips, exact active zones, fares and distance over the days up to then, from stored daily activity."""
    return demand.trailing_activity(_from_gold(spark, source_dir, "daily_zone_activity", demand.daily_zone_activity), windows)


def trip_percentiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of duration and fare per borough, by month and overall, from stored sketches."""
    return approx.trip_percentiles(_from_gold(spark, source_dir, "borough_value_sketches", approx.monthly_value_sketches))


def unusual_demand_hours(spark: SparkSession, source_dir: str, start: datetime = datetime(2024, 1, 1, 5),
                         end: datetime = datetime(2025, 1, 1, 5)) -> DataFrame:
    """Hours (UTC) in which a borough had far more or fewer trips than usual for that weekday and hour."""
    return demand.unusual_demand_hours(gold(spark, source_dir), start, end)


def query_preview_rows(spark: SparkSession, source_dir: str,
                       query: str = "monthly_demand_by_zone", n: int = 20) -> DataFrame:
    """The first ``n`` rows of a named gold query's ordered result."""
    if query not in PREVIEWED:
        raise KeyError(f"unknown query {query!r}; known: {sorted(PREVIEWED)}")
    return PREVIEWED[query](spark, source_dir).limit(n)


def approx_daily_active_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips with an estimate of the distinct active pickup zones."""
    return approx.approx_daily_active_zones(gold(spark, source_dir))


def approx_borough_active_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly borough trips with an estimate of the distinct active zones."""
    return approx.approx_borough_active_zones(gold(spark, source_dir))


# ---------------------------------------------------------------- silver queries

def trips_per_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips per pickup borough through the zone lookup."""
    return analytics.trips_per_borough(_silver(spark, source_dir, TAXI_TRIPS),
                               _zones_for_join(spark, source_dir))


def avg_fare_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare of valid trips per pickup borough through the zone lookup."""
    return analytics.avg_fare_by_borough(_silver(spark, source_dir, TAXI_TRIPS),
                                 _zones_for_join(spark, source_dir))


def borough_demand_and_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold trips and mean fare per pickup borough through the zone lookup."""
    return analytics.borough_demand_and_fare(gold(spark, source_dir), _zones_for_join(spark, source_dir))


def daily_avg_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trip duration per UTC pickup day over the valid trips."""
    return analytics.daily_avg_duration(_silver(spark, source_dir, TAXI_TRIPS))


def weather_condition_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather class of every valid weather hour."""
    return profiles.weather_condition_by_hour(_silver(spark, source_dir, WEATHER))


def hourly_pollutant_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean measurement and reporting sites per UTC hour and pollutant."""
    return hourly.hourly_pollutant_rollup(_silver(spark, source_dir, AIR_QUALITY))


def hourly_air_quality_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per UTC hour with pollutant → mean and pollutant → station count maps."""
    return hourly.hourly_air_quality_maps(hourly_pollutant_rollup(spark, source_dir))


def hourly_pm25_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """PM2.5 level and air-quality band of every hour with readings."""
    return hourly.hourly_pm25_band(hourly_air_quality_maps(spark, source_dir))


def approx_hourly_station_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated reporting sites per UTC hour and pollutant."""
    return approx.approx_hourly_station_count(_silver(spark, source_dir, AIR_QUALITY))


def _silver_in_zone(spark: SparkSession, source_dir: str, contract, zone: str) -> DataFrame:
    """Valid rows of a dataset whose clocks show ``zone``: stored ones if that is how they were ingested."""
    if zone == SOURCE_ZONE:
        return _silver(spark, source_dir, contract)
    contract = in_zone(contract, zone)
    raw, _ = load_source(spark, source_dir, contract)
    valid, _ = split_valid_rejected(with_reasons(ingest.typed_rows(standardize_column_names(raw), contract), contract))
    return valid


def hourly_demand_and_conditions(spark: SparkSession, source_dir: str, trip_zone: str = SOURCE_ZONE,
                                 weather_zone: str = "-05:00", air_quality_zone: str = "-05:00",
                                 reporting_zone: str = SOURCE_ZONE) -> DataFrame:
    """Demand, weather and fine particles by hour, each source read by its own clock.

    The stations keep standard time all year, so by default theirs is a fixed offset.
    """
    configure(spark)
    readings = _silver_in_zone(spark, source_dir, AIR_QUALITY, air_quality_zone)
    return analytics.hourly_demand_and_conditions(
        _silver_in_zone(spark, source_dir, TAXI_TRIPS, trip_zone),
        _silver_in_zone(spark, source_dir, WEATHER, weather_zone),
        hourly.hourly_air_quality_maps(hourly.hourly_pollutant_rollup(readings)), reporting_zone)


def trips_with_latest_conditions(spark: SparkSession, source_dir: str, weather_age_hours: int = 6, pm25_age_hours: int = 24) -> DataFrame:
    """Every valid trip with the latest weather and fine-particle reading known at its pickup hour."""
    return latest.trips_with_latest_conditions(
        _silver(spark, source_dir, TAXI_TRIPS), _silver(spark, source_dir, WEATHER), hourly_pm25_band(spark, source_dir),
        weather_age_hours, pm25_age_hours)


def weather_effect_on_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly demand under each weather class beside the usual demand of the same weekdays and hours."""
    return demand.weather_effect_on_demand(_silver(spark, source_dir, TAXI_TRIPS), _silver(spark, source_dir, WEATHER))


# ---------------------------------------------------------------- ingestion

def _ingest(spark: SparkSession, source_dir: str, contract) -> DataFrame:
    """Ingest one dataset now, from its own input alone, and return its silver table."""
    configure(spark)
    lake = lake_for(spark, source_dir)
    with _BUILD_LOCK:
        state = input_fingerprint(spark, source_dir, contract)
        ingest.ingest_dataset(spark, contract, source_dir, lake)
        _set_marker(spark, lake, contract.name, state)
    return ingest.silver_table(spark, lake, contract)


def ingest_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the trips; returns the valid ones, typed, with UTC times and content key."""
    return _ingest(spark, source_dir, TAXI_TRIPS)


def ingest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the weather; returns one valid row per UTC hour."""
    return _ingest(spark, source_dir, WEATHER)


def ingest_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the air-quality readings; returns the valid ones."""
    return _ingest(spark, source_dir, AIR_QUALITY)


def ingest_taxi_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the zone lookup; returns the valid zones."""
    return _ingest(spark, source_dir, TAXI_ZONES)


def ingest_all_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full ingestion now and return the four log rows it appended."""
    lake = lake_for(spark, source_dir)
    with _BUILD_LOCK:
        states = {c.name: input_fingerprint(spark, source_dir, c) for c in DATASETS}
        runs = ingest.run_full_ingestion(spark, source_dir, lake)
        for name, state in states.items():
            _set_marker(spark, lake, name, state)
        _set_marker(spark, lake, "gold", "\n".join(states.values()))
    return runs


def restore_repeated_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore one copy of each resent record, in tables beside the ingested ones; counts per dataset."""
    lake = lake_with(spark, source_dir, *DATASETS)
    return corrections.restore_repeated_records(spark, lake, temporary_lake(spark, "restored", lake.format))


def full_run_in_other_format(spark: SparkSession, source_dir: str, fmt: str = "orc") -> DataFrame:
    """A full run in another storage format, each table compared with that of the usual lake."""
    usual, other = refreshed_lake(spark, source_dir), temporary_lake(spark, f"in-{fmt}", fmt)
    ingest.run_full_ingestion(spark, source_dir, other)
    refresh.refresh_all_products(spark, other)
    return layouts.lake_comparison(spark, other, usual)


def latest_ingestion_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent ingestion log row per dataset: counts, time taken and version."""
    lake = lake_with(spark, source_dir, *DATASETS)
    log = read_log(spark, lake.ingestion_log, lake.format)
    latest = F.max_by(F.struct(*[c for c in log.columns if c != "dataset_name"]),
                      "ingestion_timestamp")
    return log.groupBy("dataset_name").agg(latest.alias("run")).select("dataset_name", "run.*")


def rejected_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined trips with every reason they failed, in rule order."""
    return ingest.rejected_table(spark, lake_with(spark, source_dir, TAXI_TRIPS), TAXI_TRIPS)


def rejection_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per dataset and rejection reason."""
    lake = lake_with(spark, source_dir, *DATASETS)
    return profiles.rejection_reason_counts(
        {c.name: ingest.rejected_table(spark, lake, c) for c in DATASETS})


def required_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw dataset: required columns missing after renaming."""
    return profiles.required_column_check(
        spark, [(c, load_source(spark, source_dir, c)[0]) for c in DATASETS])


def standardized_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and standardized name of every raw column."""
    return profiles.standardized_column_names(spark, _raw_tables(spark, source_dir))


def null_marker_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw text column: NULLs, text null markers and their sum."""
    return profiles.null_marker_profile(_raw_tables(spark, source_dir))


def trip_time_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived UTC times, duration, hour, date, year and month of every raw trip."""
    configure(spark)
    raw, _ = load_source(spark, source_dir, TAXI_TRIPS)
    return profiles.trip_time_fields(ingest.typed_rows(standardize_column_names(raw), TAXI_TRIPS))


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips occurring more than once, with their number of copies."""
    raw, _ = load_source(spark, source_dir, TAXI_TRIPS)
    return profiles.duplicate_trip_groups(standardize_column_names(raw))


# ---------------------------------------------------------------- layouts

def relayout_trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both layouts now; trips per pickup zone read back from the zone layout."""
    lake = lake_with(spark, source_dir, TAXI_TRIPS)
    with _BUILD_LOCK:
        layouts.write_layouts(spark, lake)
        _set_marker(spark, lake, "layouts", _marker(spark, lake, TAXI_TRIPS.name))
    return layouts.trips_per_pickup_zone(layouts.layout_trips(spark, lake, "zone"))


def relayout_trips_by_zone_and_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the layout for filters on zone or date now; the zones and dates that each of its files covers."""
    lake = lake_with(spark, source_dir, TAXI_TRIPS)
    with _BUILD_LOCK:
        layouts.write_by_zone_and_date(spark, lake)
    return layouts.file_ranges(layouts.layout_trips(spark, lake, "zone_and_date"))


def layout_results_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borough and daily queries over each trip layout compared with silver."""
    return layouts.layout_comparisons(spark, laid_out_lake(spark, source_dir))


def stored_tables(lake: Lake) -> dict[str, str]:
    """Every stored table and product, by its path below the lake root."""
    names = [f"silver/{c.name}" for c in DATASETS]
    names += ["gold/integrated_taxi_trips"]
    names += [f"gold/products/{p.name}" for p in products.PRODUCTS]
    names += [f"layouts/taxi_trips_by_{layout}" for layout in layouts.LAYOUTS]
    return {n: lake.path(n) for n in names}


def table_storage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files and bytes of every stored table and product."""
    lake = refreshed_lake(spark, source_dir)
    laid_out_lake(spark, source_dir)
    return storage_profile(spark, stored_tables(lake))


# ---------------------------------------------------------------- products

def _build(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    lake = ingested_lake(spark, source_dir)
    with _BUILD_LOCK:
        refresh.build_product(spark, products.PRODUCTS_BY_NAME[name], lake)
    return refresh.read_product(spark, lake, name)


def build_daily_mobility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the daily mobility product now and return it."""
    return _build(spark, source_dir, "daily_mobility_summary")


def build_taxi_zone_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the zone statistics product now and return it."""
    return _build(spark, source_dir, "taxi_zone_statistics")


def build_weather_impact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the weather impact product now and return it."""
    return _build(spark, source_dir, "weather_impact_summary")


def build_air_quality_impact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the air-quality impact product now and return it."""
    return _build(spark, source_dir, "air_quality_impact_summary")


def build_borough_mobility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the borough mobility product now and return it."""
    return _build(spark, source_dir, "borough_mobility_summary")


def refresh_all_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all five products now; returns the log rows appended."""
    lake = ingested_lake(spark, source_dir)
    with _BUILD_LOCK:
        builds = refresh.refresh_all_products(spark, lake)
        _set_marker(spark, lake, "products", _marker(spark, lake, "gold"))
    return builds


def latest_product_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest build per product, from the ``product_runs`` log in ``source_dir``."""
    log = try_read_folder(spark, f"{source_dir.rstrip('/')}/product_runs.parquet")
    latest = refresh.latest_product_builds(log)
    if latest is None:
        return spark.createDataFrame(
            [], "product_name string, row_count bigint, storage_bytes bigint, "
                "schema_version string, refreshed_at timestamp")
    return latest


def weather_impact_from_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored weather impact product, without scanning gold."""
    return refresh.read_product(spark, refreshed_lake(spark, source_dir), "weather_impact_summary")


def air_quality_impact_from_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored air-quality impact product, without scanning gold."""
    return refresh.read_product(spark, refreshed_lake(spark, source_dir), "air_quality_impact_summary")


def monthly_totals_from_daily_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals rolled up from the stored daily product."""
    daily = refresh.read_product(spark, refreshed_lake(spark, source_dir), "daily_mobility_summary")
    return products.monthly_totals_from_daily(daily)


# ---------------------------------------------------------------- streaming

def _stream_cycle(spark: SparkSession, source_dir: str):
    lake = lake_for(spark, source_dir)
    source, _ = source_path(spark, source_dir, TAXI_TRIPS, "parquet")
    stream = stream_trips.stream_for(lake.root)
    stream_trips.run_cycle(spark, source, stream)
    return stream_trips.current_tables(spark, source, stream)


def stream_ingest_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process the trips that arrived since the last call; returns current silver trips."""
    silver, _, _ = _stream_cycle(spark, source_dir)
    return silver


def stream_daily_mobility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process newly arrived trips; returns the daily summary as it stands."""
    _, _, daily = _stream_cycle(spark, source_dir)
    return daily


def live_zone_demand(spark: SparkSession, source_dir: str, start: datetime = datetime(2024, 1, 1), end: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Count newly arrived trips; trips per pickup zone and quarter of an hour as they stand."""
    source, _ = source_path(spark, source_dir, TAXI_TRIPS, "parquet")
    return stream_demand.run_demand_cycle(spark, source, lake_for(spark, source_dir).path("streaming/zone_demand"), start, end)
