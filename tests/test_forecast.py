from datetime import date, datetime, timedelta

from metrolake.operators.forecast import forecast_borough_demand

GOLD = "pickup_borough string, pickup_hour_utc timestamp, pickup_date date, pickup_year int, pickup_month int"
WEATHER = "observation_hour_utc timestamp, temp double, prcp double, snwd double"
# Two weeks to learn from, then one day to forecast; 8 January 2024 is a Monday.
PERIODS = (date(2024, 1, 8), date(2024, 1, 22), date(2024, 1, 23))


def trips(borough, at, n=1):
    return [(borough, at, at.date(), at.year, at.month)] * n


def forecast(spark, rows, weather=()):
    gold, conditions = spark.createDataFrame(rows, GOLD), spark.createDataFrame(list(weather), WEATHER)
    found = forecast_borough_demand(gold, conditions, *PERIODS).collect()
    return {(r.pickup_borough, r.pickup_hour_utc.hour): (r.actual_trips, r.predicted_trips) for r in found}


def test_mean_of_the_weekday_and_hour_counts_empty_hours(spark):
    monday = datetime(2024, 1, 8, 9)
    rows = trips("North", monday, 3) + trips("North", monday + timedelta(days=14), 5) + trips("South", monday + timedelta(days=15))
    found = forecast(spark, rows + trips(None, monday))
    assert len(found) == 24  # South had no trip to learn from
    assert found["North", 9] == (5, 1.5)
    assert found["North", 10] == (0, 0.0)


def test_forecast_ignores_the_trips_of_its_own_period(spark):
    monday = datetime(2024, 1, 8, 9)
    quiet = forecast(spark, trips("North", monday, 3))
    busy = forecast(spark, trips("North", monday, 3) + trips("North", monday + timedelta(days=14), 50))
    assert {k: v[1] for k, v in quiet.items()} == {k: v[1] for k, v in busy.items()}


def test_rain_moves_the_forecast(spark):
    hours = [datetime(2024, 1, 8) + timedelta(hours=i) for i in range(15 * 24)]
    rain = lambda at: 2.0 if at.day in (10, 18, 22) else 0.0
    rows = [row for at in hours[:14 * 24] for row in trips("North", at, 20 if rain(at) else 10)]
    found = forecast(spark, rows, [(at, 10.0, rain(at), 0.0) for at in hours])
    assert 10 < found["North", 9][1] < 20
