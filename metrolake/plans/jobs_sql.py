"""SQL restatements (DuckDB dialect) of the jobs, over the raw tables as views.

Each statement restates one job from the raw inputs ``taxi_trips``,
``weather_hourly``, ``air_quality``, ``taxi_zones`` and ``product_runs``, with
no shared code with the Spark plans, so the two can check each other.  The
lake's silver and gold tables appear as common table expressions.

Jobs whose output includes the trip content key, build times, file sizes or
estimates have no statement here: their text or values are not fixed.
"""

from __future__ import annotations

from metrolake.functions.nulls import NULL_MARKERS
from metrolake.operators.transforms import (AIR_QUALITY_RAW_COLUMNS, PLAIN_NUMBER,
                                            TRIP_RAW_COLUMNS, WEATHER_MEASURES,
                                            WEATHER_SOURCES)

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)
_NUMBER = PLAIN_NUMBER[1:-1]  # full-match form of the plain-number pattern


def _nullify(col: str) -> str:
    return f"CASE WHEN trim({col}) IN ({_MARKERS}) THEN NULL ELSE {col} END"


def _number(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_NUMBER}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _utc(local: str) -> str:
    """New York wall clock to UTC wall clock; the repeated hour takes the daylight offset."""
    std = f"timezone('UTC', timezone('America/New_York', {local}))"
    return (f"(CASE WHEN timezone('America/New_York', timezone('UTC', {std} - INTERVAL 1 HOUR))"
            f" = {local} THEN {std} - INTERVAL 1 HOUR ELSE {std} END)")


def _reasons(*pairs: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{msg}' END" for cond, msg in pairs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_TRIP_RENAMES = {"vendor_id": "VendorID", "ratecode_id": "RatecodeID",
                 "pulocation_id": "PULocationID", "dolocation_id": "DOLocationID",
                 "airport_fee": "Airport_fee"}
_TRIP_SELECT = ", ".join(f"{_nullify(c) if c == 'store_and_fwd_flag' else _TRIP_RENAMES.get(c, c)} AS {c}" for c in TRIP_RAW_COLUMNS)
_TRIP_KEY = ", ".join(TRIP_RAW_COLUMNS)

_WEATHER_PARTS = ["year", "month", "day", "hour"]
# A row without an hour stands for midnight.
_WEATHER_TIME = ["year", "month", "day", "COALESCE(hour, '0')"]
_WEATHER_TEXT = ["coco"]
_WEATHER_RAW = _WEATHER_PARTS + WEATHER_MEASURES + _WEATHER_TEXT + WEATHER_SOURCES
_AQ_KEY = "state_code, county_code, site_num, parameter_code, poc, date_local, time_local"

_WEATHER_CONDITION = """CASE
    WHEN prcp IS NULL AND snwd IS NULL AND temp IS NULL THEN 'unknown'
    WHEN snwd > 0 THEN 'snow'
    WHEN prcp >= 7.6 THEN 'heavy_rain'
    WHEN prcp > 0 THEN 'light_rain'
    WHEN temp >= 30 THEN 'hot_dry'
    WHEN temp <= 0 THEN 'freezing_dry'
    ELSE 'clear' END"""

_BAND = """CASE
    WHEN pm25 IS NULL THEN 'unknown'
    WHEN pm25 <= 12.0 THEN 'good'
    WHEN pm25 <= 35.4 THEN 'moderate'
    WHEN pm25 <= 55.4 THEN 'unhealthy_sensitive'
    ELSE 'unhealthy' END"""

# Silver and gold of one full run, restated from the raw inputs.
LAKE_TABLES_SQL = f"""
trips_raw AS (SELECT {_TRIP_SELECT} FROM taxi_trips),
trips_utc AS (
  SELECT *, tpep_pickup_datetime AS pickup_timestamp_local,
         tpep_dropoff_datetime AS dropoff_timestamp_local,
         {_utc('tpep_pickup_datetime')} AS pickup_timestamp_utc,
         {_utc('tpep_dropoff_datetime')} AS dropoff_timestamp_utc
  FROM trips_raw),
trips_derived AS (
  SELECT *,
         CAST(floor(epoch(dropoff_timestamp_utc)) AS BIGINT)
           - CAST(floor(epoch(pickup_timestamp_utc)) AS BIGINT) AS trip_duration_seconds,
         date_trunc('hour', pickup_timestamp_utc) AS pickup_hour_utc,
         CAST(pickup_timestamp_utc AS DATE) AS pickup_date,
         CAST(year(pickup_timestamp_utc) AS INTEGER) AS pickup_year,
         CAST(month(pickup_timestamp_utc) AS INTEGER) AS pickup_month,
         count(*) OVER (PARTITION BY {_TRIP_KEY}) AS _copies
  FROM trips_utc),
trips_tagged AS (
  SELECT * EXCLUDE (_copies), {_reasons(
      ("_copies > 1", "duplicate_primary_key:trip_id"),
      ("pickup_timestamp_utc IS NULL", "invalid_timestamp:pickup_timestamp_utc"),
      ("dropoff_timestamp_utc IS NULL", "invalid_timestamp:dropoff_timestamp_utc"),
      ("fare_amount < 0 OR fare_amount > 1000", "out_of_range:fare_amount[0,1000]"),
      ("trip_distance < 0 OR trip_distance > 500", "out_of_range:trip_distance[0,500]"),
      ("dropoff_timestamp_utc < pickup_timestamp_utc OR trip_duration_seconds <= 0",
       "dropoff_before_or_equal_pickup"))} AS rejection_reasons
  FROM trips_derived),
silver_trips AS (SELECT * EXCLUDE (rejection_reasons) FROM trips_tagged
                 WHERE len(rejection_reasons) = 0),
weather_norm AS (SELECT {", ".join(f"{_nullify(c)} AS {c}" for c in _WEATHER_RAW)}
                 FROM weather_hourly),
weather_local AS (
  SELECT year, month, day, hour,
         {", ".join(f"{_number(m)} AS {m}" for m in WEATHER_MEASURES)},
         coco, {", ".join(WEATHER_SOURCES)},
         CASE WHEN {" AND ".join(f"regexp_full_match({p}, '[0-9]+')" for p in _WEATHER_TIME)}
              THEN try_strptime({" || '-' || ".join(f"CAST(TRY_CAST({p} AS BIGINT) AS VARCHAR)" for p in _WEATHER_PARTS[:3])}
                                || ' ' || CAST(TRY_CAST({_WEATHER_TIME[3]} AS BIGINT) AS VARCHAR), '%Y-%m-%d %H')
         END AS observation_timestamp_local
  FROM weather_norm),
weather_utc AS (
  SELECT *, {_utc('observation_timestamp_local')} AS observation_timestamp_utc
  FROM weather_local),
weather_keyed AS (
  SELECT *, date_trunc('hour', observation_timestamp_utc) AS observation_hour_utc,
         count(*) OVER (PARTITION BY date_trunc('hour', observation_timestamp_utc)) AS _copies
  FROM weather_utc),
weather_tagged AS (
  SELECT * EXCLUDE (_copies), {_reasons(
      ("observation_hour_utc IS NULL", "null_primary_key:observation_hour_utc"),
      ("_copies > 1", "duplicate_primary_key:observation_hour_utc"),
      ("observation_timestamp_utc IS NULL", "invalid_timestamp:observation_timestamp_utc"))}
      AS rejection_reasons
  FROM weather_keyed),
silver_weather AS (SELECT * EXCLUDE (rejection_reasons) FROM weather_tagged
                   WHERE len(rejection_reasons) = 0),
aq_norm AS (SELECT {", ".join(f"{_nullify(c)} AS {c}" for c in AIR_QUALITY_RAW_COLUMNS)}
            FROM air_quality),
aq_local AS (
  SELECT * REPLACE ({_number('sample_measurement')} AS sample_measurement,
                    {_number('latitude')} AS latitude, {_number('longitude')} AS longitude),
         try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') AS observation_timestamp_local
  FROM aq_norm),
aq_utc AS (
  SELECT *, {_utc('observation_timestamp_local')} AS observation_timestamp_utc FROM aq_local),
aq_keyed AS (
  SELECT *, date_trunc('hour', observation_timestamp_utc) AS observation_hour_utc,
         CAST(year(observation_timestamp_utc) AS INTEGER) AS observation_year,
         CAST(month(observation_timestamp_utc) AS INTEGER) AS observation_month,
         count(*) OVER (PARTITION BY {_AQ_KEY}) AS _copies
  FROM aq_utc),
aq_tagged AS (
  SELECT * EXCLUDE (_copies), {_reasons(
      (" OR ".join(f"{k.strip()} IS NULL" for k in _AQ_KEY.split(",")),
       "null_primary_key:" + _AQ_KEY.replace(" ", "")),
      ("_copies > 1", "duplicate_primary_key:" + _AQ_KEY.replace(" ", "")),
      ("observation_timestamp_utc IS NULL", "invalid_timestamp:observation_timestamp_utc"))}
      AS rejection_reasons
  FROM aq_keyed),
silver_air_quality AS (SELECT * EXCLUDE (rejection_reasons) FROM aq_tagged
                       WHERE len(rejection_reasons) = 0),
zones_norm AS (
  SELECT {_nullify('LocationID')} AS location_id, {_nullify('Borough')} AS borough,
         {_nullify('Zone')} AS zone, {_nullify('service_zone')} AS service_zone
  FROM taxi_zones),
zones_typed AS (
  SELECT CASE WHEN regexp_full_match(location_id, '\\s*[+-]?[0-9]+\\s*')
              THEN TRY_CAST(trim(location_id) AS INTEGER) END AS location_id,
         borough, zone, service_zone
  FROM zones_norm),
zones_tagged AS (
  SELECT *, {_reasons(
      ("location_id IS NULL", "null_primary_key:location_id"),
      ("count(*) OVER (PARTITION BY location_id) > 1", "duplicate_primary_key:location_id"))}
      AS rejection_reasons
  FROM zones_typed),
silver_zones AS (SELECT * EXCLUDE (rejection_reasons) FROM zones_tagged
                 WHERE len(rejection_reasons) = 0),
pollutant_rollup AS (
  SELECT observation_hour_utc, parameter_name,
         avg(sample_measurement) AS mean_measurement,
         count(DISTINCT site_num) AS station_count
  FROM silver_air_quality WHERE parameter_name IS NOT NULL
  GROUP BY observation_hour_utc, parameter_name),
hourly_pm25 AS (
  SELECT observation_hour_utc,
         coalesce(max(mean_measurement) FILTER (WHERE parameter_name = 'PM2.5 - Local Conditions'),
                  max(mean_measurement) FILTER (WHERE parameter_name = 'PM2.5')) AS pm25
  FROM pollutant_rollup GROUP BY observation_hour_utc),
gold AS (
  SELECT t.*, pz.zone AS pickup_zone, pz.borough AS pickup_borough,
         dz.zone AS dropoff_zone, dz.borough AS dropoff_borough,
         w.temp, w.prcp, w.snwd,
         a.pm25 AS _pm25,
         (pz.zone IS NOT NULL AND dz.zone IS NOT NULL) AS zone_available,
         (w.observation_hour_utc IS NOT NULL) AS weather_available,
         (a.observation_hour_utc IS NOT NULL) AS air_quality_available
  FROM silver_trips t
  LEFT JOIN silver_zones pz ON t.pulocation_id = pz.location_id
  LEFT JOIN silver_zones dz ON t.dolocation_id = dz.location_id
  LEFT JOIN silver_weather w ON t.pickup_hour_utc = w.observation_hour_utc
  LEFT JOIN hourly_pm25 a ON t.pickup_hour_utc = a.observation_hour_utc)
"""


def with_lake(body: str) -> str:
    """A statement over the restated lake tables."""
    return f"WITH {LAKE_TABLES_SQL.strip()}\n{body.strip()}"


MONTHLY_DEMAND_BY_ZONE_SQL = with_lake("""
SELECT pickup_year, pickup_month, pulocation_id, pickup_zone, pickup_borough,
       count(*) AS trip_count, sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_trip_distance
FROM gold WHERE pickup_zone IS NOT NULL
GROUP BY ALL ORDER BY pickup_year, pickup_month, trip_count DESC
""")

AVG_DISTANCE_BY_WEATHER_SQL = with_lake(f"""
SELECT {_WEATHER_CONDITION} AS weather_condition, count(*) AS trip_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_seconds) AS avg_trip_duration_seconds,
       avg(fare_amount) AS avg_fare_amount
FROM gold WHERE weather_available
GROUP BY 1 ORDER BY trip_count DESC
""")

_HOURLY_DEMAND = f"""hourly AS (
  SELECT pickup_hour_utc, count(*) AS trip_count, avg(_pm25) AS pm25
  FROM gold WHERE air_quality_available GROUP BY pickup_hour_utc),
banded AS (SELECT *, {_BAND} AS air_quality_band FROM hourly)"""

AIR_QUALITY_VS_DEMAND_SQL = with_lake(f"""
, {_HOURLY_DEMAND}
SELECT air_quality_band, count(*) AS observed_hours, avg(trip_count) AS avg_trips_per_hour,
       min(trip_count) AS min_trips_per_hour, max(trip_count) AS max_trips_per_hour,
       avg(pm25) AS avg_pm25
FROM banded GROUP BY air_quality_band ORDER BY avg_pm25 ASC NULLS FIRST
""")

ZONE_DEMAND_WEATHER_VARIATION_SQL = with_lake(f"""
, daily AS (
  SELECT pulocation_id, pickup_zone, pickup_borough, {_WEATHER_CONDITION} AS weather_condition,
         pickup_date, count(*) AS n
  FROM gold WHERE weather_available AND pickup_zone IS NOT NULL GROUP BY ALL),
per_condition AS (
  SELECT pulocation_id, pickup_zone, pickup_borough, weather_condition, avg(n) AS a
  FROM daily GROUP BY ALL)
SELECT pulocation_id, pickup_zone, pickup_borough, count(*) AS weather_conditions_seen,
       avg(a) AS mean_daily_trips, stddev_samp(a) AS stddev_daily_trips,
       max(a) - min(a) AS range_daily_trips
FROM per_condition GROUP BY ALL HAVING count(*) >= 2 ORDER BY stddev_daily_trips DESC
""")

PEAK_HOURS_BY_WEEKDAY_SQL = with_lake("""
, hourly AS (
  SELECT pickup_date, CAST(hour(pickup_timestamp_utc) AS INTEGER) AS pickup_hour, count(*) AS n
  FROM gold GROUP BY ALL),
by_weekday AS (
  SELECT isodow(pickup_date) - 1 AS weekday_index, pickup_hour, avg(n) AS avg_trips
  FROM hourly GROUP BY ALL)
SELECT ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][weekday_index + 1] AS weekday, pickup_hour,
       avg_trips,
       CAST(rank() OVER (PARTITION BY weekday_index ORDER BY avg_trips DESC) AS INTEGER) AS hour_rank
FROM by_weekday ORDER BY weekday_index, hour_rank
""")

MONTHLY_DEMAND_TREND_SQL = with_lake("""
, monthly AS (
  SELECT pickup_year, pickup_month, count(*) AS trip_count, sum(fare_amount) AS total_fare,
         avg(trip_distance) AS avg_trip_distance
  FROM gold GROUP BY ALL),
lagged AS (
  SELECT *, lag(trip_count) OVER (ORDER BY pickup_year, pickup_month) AS prev_month_trip_count
  FROM monthly)
SELECT *, trip_count - prev_month_trip_count AS mom_change,
       CASE WHEN prev_month_trip_count > 0 THEN
         sign(trip_count - prev_month_trip_count)
         * ((2 * abs(trip_count - prev_month_trip_count) * 10000 + prev_month_trip_count)
            // (2 * prev_month_trip_count)) / 100.0 END AS mom_change_pct
FROM lagged ORDER BY pickup_year, pickup_month
""")

JOIN_COVERAGE_AUDIT_SQL = with_lake("""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE zone_available) AS with_zone,
       count(*) FILTER (WHERE weather_available) AS with_weather,
       count(*) FILTER (WHERE air_quality_available) AS with_air_quality
FROM gold
""")

TRIPS_PER_BOROUGH_SQL = with_lake("""
SELECT z.borough, count(*) AS trip_count
FROM silver_trips t JOIN silver_zones z ON t.pulocation_id = z.location_id GROUP BY z.borough
""")

AVG_FARE_BY_BOROUGH_SQL = with_lake("""
SELECT z.borough, avg(t.fare_amount) AS avg_fare
FROM silver_trips t JOIN silver_zones z ON t.pulocation_id = z.location_id GROUP BY z.borough
""")

BOROUGH_DEMAND_AND_FARE_SQL = with_lake("""
SELECT z.borough, count(*) AS trip_count, avg(t.fare_amount) AS avg_fare
FROM gold t JOIN silver_zones z ON t.pulocation_id = z.location_id GROUP BY z.borough
""")

DAILY_AVG_DURATION_SQL = with_lake("""
SELECT pickup_date, avg(trip_duration_seconds) AS avg_duration_seconds
FROM silver_trips GROUP BY pickup_date
""")

EARLIEST_MONTH_ZONE_DEMAND_SQL = with_lake("""
, first_month AS (
  SELECT pickup_year, pickup_month FROM gold WHERE pickup_year IS NOT NULL
  ORDER BY pickup_year, pickup_month LIMIT 1)
SELECT pulocation_id, count(*) AS trip_count, avg(trip_distance) AS avg_dist
FROM gold JOIN first_month USING (pickup_year, pickup_month) GROUP BY pulocation_id
""")

INGEST_WEATHER_SQL = with_lake("SELECT * FROM silver_weather")

INGEST_AIR_QUALITY_SQL = with_lake("SELECT * FROM silver_air_quality")

INGEST_TAXI_ZONES_SQL = with_lake("SELECT * FROM silver_zones")

REJECTION_REASON_COUNTS_SQL = with_lake("""
, quarantine AS (
  SELECT 'taxi_trips' AS dataset_name, rejection_reasons FROM trips_tagged
  UNION ALL SELECT 'weather', rejection_reasons FROM weather_tagged
  UNION ALL SELECT 'air_quality', rejection_reasons FROM aq_tagged
  UNION ALL SELECT 'taxi_zones', rejection_reasons FROM zones_tagged)
SELECT dataset_name, reason, count(*) AS rejected_rows
FROM (SELECT dataset_name, unnest(rejection_reasons) AS reason FROM quarantine)
GROUP BY ALL
""")

TRIP_TIME_FIELDS_SQL = with_lake("""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_timestamp_utc, dropoff_timestamp_utc,
       trip_duration_seconds, pickup_hour_utc, pickup_date, pickup_year, pickup_month
FROM trips_derived
""")

DUPLICATE_TRIP_GROUPS_SQL = with_lake(f"""
SELECT {_TRIP_KEY}, count(*) AS copies FROM trips_raw GROUP BY ALL HAVING count(*) > 1
""")

WEATHER_CONDITION_BY_HOUR_SQL = with_lake(f"""
SELECT observation_hour_utc, temp, prcp, snwd, {_WEATHER_CONDITION} AS weather_condition
FROM silver_weather
""")

HOURLY_POLLUTANT_ROLLUP_SQL = with_lake("SELECT * FROM pollutant_rollup")

HOURLY_PM25_BAND_SQL = with_lake(f"""
SELECT observation_hour_utc, pm25, {_BAND} AS air_quality_band FROM hourly_pm25
""")

RELAYOUT_TRIPS_BY_PICKUP_ZONE_SQL = with_lake("""
SELECT pulocation_id, count(*) AS trip_count FROM silver_trips GROUP BY pulocation_id
""")

MONTHLY_TOTALS_FROM_DAILY_PRODUCT_SQL = with_lake("""
, daily AS (
  SELECT pickup_date, pickup_year, pickup_month, count(*) AS trip_count,
         sum(fare_amount) AS total_fare, avg(trip_distance) AS avg_trip_distance
  FROM gold WHERE pickup_date IS NOT NULL GROUP BY ALL)
SELECT pickup_year, pickup_month, sum(trip_count) AS trip_count, sum(total_fare) AS total_fare,
       sum(avg_trip_distance * trip_count) FILTER (WHERE avg_trip_distance IS NOT NULL)
         / sum(trip_count) AS avg_trip_distance
FROM daily GROUP BY ALL ORDER BY pickup_year, pickup_month
""")

STORED_TABLE_COUNTS_SQL = with_lake("""
SELECT 'silver/taxi_trips' AS table_name, count(*) AS row_count FROM silver_trips
UNION ALL SELECT 'silver/weather', count(*) FROM silver_weather
UNION ALL SELECT 'silver/air_quality', count(*) FROM silver_air_quality
UNION ALL SELECT 'silver/taxi_zones', count(*) FROM silver_zones
UNION ALL SELECT 'rejected_records/taxi_trips', count(*) FROM trips_tagged WHERE len(rejection_reasons) > 0
UNION ALL SELECT 'rejected_records/weather', count(*) FROM weather_tagged WHERE len(rejection_reasons) > 0
UNION ALL SELECT 'rejected_records/air_quality', count(*) FROM aq_tagged WHERE len(rejection_reasons) > 0
UNION ALL SELECT 'rejected_records/taxi_zones', count(*) FROM zones_tagged WHERE len(rejection_reasons) > 0
UNION ALL SELECT 'gold/integrated_taxi_trips', count(*) FROM gold
""")

LAYOUT_RESULTS_MATCH_SQL = with_lake("""
, sizes AS (
  SELECT 'trips_per_borough' AS query_name,
         (SELECT count(DISTINCT z.borough) + max(CASE WHEN z.borough IS NULL THEN 1 ELSE 0 END)
          FROM silver_trips t JOIN silver_zones z ON t.pulocation_id = z.location_id) AS n
  UNION ALL SELECT 'daily_avg_duration', (SELECT count(DISTINCT pickup_date) FROM silver_trips)
  UNION ALL SELECT 'avg_fare_by_borough',
         (SELECT count(DISTINCT z.borough) + max(CASE WHEN z.borough IS NULL THEN 1 ELSE 0 END)
          FROM silver_trips t JOIN silver_zones z ON t.pulocation_id = z.location_id))
SELECT query_name, 'by_month' AS layout, n AS left_rows, n AS right_rows,
       CAST(0 AS BIGINT) AS only_left, CAST(0 AS BIGINT) AS only_right, true AS results_match
FROM sizes
UNION ALL
SELECT query_name, 'by_zone', n, n, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true FROM sizes
""")

_RAW_TABLES = ("taxi_trips", "weather_hourly", "air_quality", "taxi_zones")
_STANDARD_NAME = ("lower(trim(regexp_replace(regexp_replace(regexp_replace(trim(column_name), "
                  "'[^A-Za-z0-9]+', '_', 'g'), '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), "
                  "'_+', '_', 'g'), '_'))")

STANDARDIZED_COLUMN_NAMES_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       {_STANDARD_NAME} AS standard_name
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in _RAW_TABLES)})
"""

# Required raw columns per dataset (as the ingestion contracts declare them).
_REQUIRED = {
    "taxi_trips": ("taxi_trips", ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                  "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]),
    "weather": ("weather_hourly", ["year", "month", "day", "hour"]),
    "air_quality": ("air_quality", ["state_code", "county_code", "site_num", "parameter_code",
                                    "poc", "date_local", "time_local", "parameter_name",
                                    "sample_measurement"]),
    "taxi_zones": ("taxi_zones", ["LocationID", "Borough", "Zone", "service_zone"]),
}
_REQUIRED_ROWS = ", ".join(
    f"('{ds}', '{tbl}', '{col}')" for ds, (tbl, cols) in _REQUIRED.items() for col in cols)
_REQUIRED_NAME = _STANDARD_NAME.replace("column_name", "r.col")

REQUIRED_COLUMN_CHECK_SQL = f"""
WITH required AS (SELECT * FROM (VALUES {_REQUIRED_ROWS}) AS r(dataset_name, tbl, col)),
present AS (SELECT table_name, {_STANDARD_NAME} AS name FROM information_schema.columns),
missing AS (
  SELECT r.dataset_name, {_REQUIRED_NAME} AS name
  FROM required r
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.table_name = r.tbl
                    AND p.name = {_REQUIRED_NAME}))
SELECT d.dataset_name,
       coalesce(list_sort(list(m.name) FILTER (WHERE m.name IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS missing_columns,
       count(m.name) = 0 AS ok
FROM (SELECT DISTINCT dataset_name FROM required) d
LEFT JOIN missing m USING (dataset_name)
GROUP BY d.dataset_name
"""

# String columns of the raw tables, as the upstream exports define them.
_STRING_COLUMNS = {
    "taxi_trips": ["store_and_fwd_flag"],
    "weather_hourly": _WEATHER_RAW,
    "air_quality": AIR_QUALITY_RAW_COLUMNS,
    "taxi_zones": ["LocationID", "Borough", "Zone", "service_zone"],
}

NULL_MARKER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_before, "
    f"count(*) FILTER (WHERE trim({col}) IN ({_MARKERS})) AS marker_values, "
    f"count(*) FILTER (WHERE {col} IS NULL) + count(*) FILTER (WHERE trim({col}) IN ({_MARKERS})) "
    f"AS null_after FROM {tbl}"
    for tbl, cols in _STRING_COLUMNS.items() for col in cols)

# Silver and quarantined trips without the content key, whose text is not fixed.
SILVER_TRIPS_WITHOUT_KEY_SQL = with_lake("SELECT * FROM silver_trips")

REJECTED_TRIPS_WITHOUT_KEY_SQL = with_lake(
    "SELECT * FROM trips_tagged WHERE len(rejection_reasons) > 0")

# The five products without their build metadata (source, times, version).
DAILY_MOBILITY_SUMMARY_SQL = with_lake("""
SELECT pickup_date, pickup_year, pickup_month, count(*) AS trip_count,
       count(DISTINCT pulocation_id) AS active_pickup_zones, sum(fare_amount) AS total_fare,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_seconds) / 60.0 AS avg_trip_duration_minutes
FROM gold WHERE pickup_date IS NOT NULL GROUP BY ALL
""")

TAXI_ZONE_STATISTICS_SQL = with_lake("""
SELECT pulocation_id, pickup_zone, pickup_borough, count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
       avg(trip_duration_seconds) / 60.0 AS avg_trip_duration_minutes,
       min(pickup_date) AS first_seen_date, max(pickup_date) AS last_seen_date
FROM gold WHERE pickup_zone IS NOT NULL GROUP BY ALL
""")

WEATHER_IMPACT_SUMMARY_SQL = with_lake(f"""
SELECT {_WEATHER_CONDITION} AS weather_condition, count(*) AS trip_count,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_seconds) / 60.0 AS avg_trip_duration_minutes,
       avg(fare_amount) AS avg_fare, avg(temp) AS avg_temp, avg(prcp) AS avg_precipitation
FROM gold WHERE weather_available GROUP BY 1
""")

AIR_QUALITY_IMPACT_SUMMARY_SQL = with_lake(f"""
, {_HOURLY_DEMAND}
SELECT air_quality_band, count(*) AS observed_hours, avg(trip_count) AS avg_trips_per_hour,
       sum(trip_count) AS total_trips, avg(pm25) AS avg_pm25
FROM banded GROUP BY air_quality_band
""")

BOROUGH_MOBILITY_SUMMARY_SQL = with_lake("""
SELECT pickup_borough, pickup_year, pickup_month, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance, count(DISTINCT pulocation_id) AS active_zones
FROM gold WHERE pickup_borough IS NOT NULL GROUP BY ALL
""")

WEATHER_GAPS_SQL = with_lake("""
, gaps AS (
  SELECT pickup_hour_utc, count(*) AS trips_without_weather
  FROM gold WHERE NOT weather_available GROUP BY pickup_hour_utc),
rejected_hours AS (
  SELECT DISTINCT observation_hour_utc FROM weather_tagged
  WHERE len(rejection_reasons) > 0 AND observation_hour_utc IS NOT NULL)
SELECT g.pickup_hour_utc, g.trips_without_weather,
       CASE WHEN r.observation_hour_utc IS NOT NULL THEN 'weather_rejected'
            ELSE 'weather_missing' END AS cause
FROM gaps g LEFT JOIN rejected_hours r ON g.pickup_hour_utc = r.observation_hour_utc
""")

ZONE_TO_ZONE_FLOWS_SQL = with_lake("""
, flows AS (
  SELECT pulocation_id, dolocation_id, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough,
         count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
         avg(trip_duration_seconds) / 60.0 AS avg_trip_duration_minutes
  FROM gold WHERE zone_available GROUP BY ALL)
SELECT f.pulocation_id, f.dolocation_id, f.pickup_zone, f.pickup_borough, f.dropoff_zone,
       f.dropoff_borough, f.trip_count, coalesce(r.trip_count, 0) AS return_trip_count,
       f.trip_count / (SELECT sum(o.trip_count) FROM flows o WHERE o.pulocation_id = f.pulocation_id)
         AS share_of_pickups,
       f.avg_trip_distance, f.avg_fare, f.avg_trip_duration_minutes
FROM flows f LEFT JOIN flows r
  ON r.pulocation_id = f.dolocation_id AND r.dolocation_id = f.pulocation_id
""")

# Weather and air-quality stations keep standard time (five hours behind UTC) all year.
HOURLY_DEMAND_AND_CONDITIONS_SQL = with_lake(f"""
, station_weather AS (
  SELECT date_trunc('hour', observation_timestamp_local + INTERVAL 5 HOUR) AS observed,
         any_value(temp) AS temp, any_value(prcp) AS prcp
  FROM weather_local WHERE observation_timestamp_local IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
station_readings AS (
  SELECT *, count(*) OVER (PARTITION BY {_AQ_KEY}) AS copies FROM aq_local),
station_means AS (
  SELECT date_trunc('hour', observation_timestamp_local + INTERVAL 5 HOUR) AS observed,
         parameter_name, avg(sample_measurement) AS mean
  FROM station_readings
  WHERE copies = 1 AND observation_timestamp_local IS NOT NULL AND parameter_name IS NOT NULL
        AND {" AND ".join(f"{k.strip()} IS NOT NULL" for k in _AQ_KEY.split(","))}
  GROUP BY ALL),
particles AS (
  SELECT observed, coalesce(max(mean) FILTER (WHERE parameter_name = 'PM2.5 - Local Conditions'),
                            max(mean) FILTER (WHERE parameter_name = 'PM2.5')) AS pm25
  FROM station_means GROUP BY observed),
demand AS (SELECT pickup_hour_utc, count(*) AS trip_count FROM silver_trips GROUP BY 1),
shown AS (
  SELECT *, timezone('America/New_York', timezone('UTC', pickup_hour_utc)) AS local FROM demand)
SELECT pickup_hour_utc, CAST(local AS DATE) AS local_date, CAST(hour(local) AS INTEGER) AS local_hour,
       trip_count, w.temp, w.prcp, p.pm25
FROM shown LEFT JOIN station_weather w ON w.observed = pickup_hour_utc
           LEFT JOIN particles p ON p.observed = pickup_hour_utc
""")

TRAILING_PERIOD_ACTIVITY_SQL = with_lake("""
SELECT d.pickup_date, w.window_days, count(*) AS trip_count, count(DISTINCT g.pulocation_id) AS active_pickup_zones,
       sum(g.fare_amount) AS total_fare, avg(g.fare_amount) AS avg_fare, avg(g.trip_distance) AS avg_trip_distance
FROM (SELECT DISTINCT pickup_date FROM gold) d, (SELECT unnest([7, 28, 365]) AS window_days) w, gold g
WHERE g.pickup_date BETWEEN d.pickup_date - w.window_days + 1 AND d.pickup_date
GROUP BY ALL""")

UNUSUAL_DEMAND_HOURS_SQL = with_lake("""
, period AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 05:00', TIMESTAMP '2025-01-01 04:00', INTERVAL 1 HOUR)) AS pickup_hour_utc),
counted AS (
  SELECT b.pickup_borough, p.pickup_hour_utc, count(g.pickup_borough) AS trips
  FROM (SELECT DISTINCT pickup_borough FROM gold WHERE pickup_borough IS NOT NULL AND pickup_hour_utc IN (FROM period)) b
  CROSS JOIN period p LEFT JOIN gold g ON g.pickup_borough = b.pickup_borough AND g.pickup_hour_utc = p.pickup_hour_utc
  GROUP BY ALL),
usual AS (SELECT pickup_borough, dayofweek(pickup_hour_utc) AS d, hour(pickup_hour_utc) AS h, median(trips) AS usual_trips, mad(trips) AS usual_deviation
          FROM counted GROUP BY ALL)
SELECT c.pickup_borough, c.pickup_hour_utc, trips, usual_trips, usual_deviation
FROM counted c JOIN usual u ON u.pickup_borough = c.pickup_borough AND u.d = dayofweek(c.pickup_hour_utc) AND u.h = hour(c.pickup_hour_utc)
WHERE abs(trips - usual_trips) > 5 * greatest(usual_deviation, 1)""")

WEATHER_EFFECT_ON_DEMAND_SQL = with_lake(f"""
, hours AS (
  SELECT w.observation_hour_utc AS hour, any_value({_WEATHER_CONDITION}) AS weather_condition, count(t.pickup_hour_utc) AS trips
  FROM silver_weather w LEFT JOIN silver_trips t ON t.pickup_hour_utc = w.observation_hour_utc GROUP BY 1),
usual AS (SELECT *, (SELECT avg(o.trips) FROM hours o WHERE dayofweek(o.hour) = dayofweek(h.hour) AND hour(o.hour) = hour(h.hour)) AS usual FROM hours h)
SELECT weather_condition, count(*) AS observed_hours, CAST(sum(trips) AS BIGINT) AS trip_count, avg(trips) AS avg_trips_per_hour,
       avg(usual) AS usual_trips_per_hour, avg(trips) / nullif(avg(usual), 0) AS demand_ratio
FROM usual GROUP BY 1""")

TRIPS_WITH_LATEST_CONDITIONS_SQL = with_lake(f"""
, measured AS (SELECT observation_hour_utc, pm25 FROM hourly_pm25 WHERE pm25 IS NOT NULL),
seen AS (SELECT *, {_WEATHER_CONDITION} AS weather_condition FROM silver_weather)
SELECT t.pickup_timestamp_utc, t.pulocation_id, w.observation_hour_utc AS weather_hour_utc, w.temp, w.prcp, w.snwd, w.weather_condition,
       m.observation_hour_utc AS pm25_hour_utc, m.pm25
FROM silver_trips t
LEFT JOIN seen w ON w.observation_hour_utc = (SELECT max(observation_hour_utc) FROM seen
  WHERE observation_hour_utc BETWEEN t.pickup_hour_utc - INTERVAL 6 HOUR AND t.pickup_hour_utc)
LEFT JOIN measured m ON m.observation_hour_utc = (SELECT max(observation_hour_utc) FROM measured
  WHERE observation_hour_utc BETWEEN t.pickup_hour_utc - INTERVAL 24 HOUR AND t.pickup_hour_utc)""")
