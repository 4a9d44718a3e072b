"""Sketch-based distinct counts against the exact counts, within the allowed error."""
from metrolake.plans import jobs


def within_bounds(pairs):
    for estimate, exact in pairs:
        if exact < 10:
            assert estimate == exact
        else:
            assert abs(estimate - exact) <= 0.1 * exact


def test_hourly_station_count(spark, sf001):
    approx = jobs.approx_hourly_station_count(spark, sf001)
    exact = jobs.hourly_pollutant_rollup(spark, sf001)
    key = ["observation_hour_utc", "parameter_name"]
    rows = approx.join(exact, key).select("approx_station_count", "station_count").collect()
    assert len(rows) == exact.count() == approx.count()
    within_bounds([(r[0], r[1]) for r in rows])
