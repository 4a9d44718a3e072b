"""Classifications shared by queries and products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the weather classes (millimetres of rain, degrees Celsius).
HEAVY_RAIN_MM = 7.6
HOT_C = 30.0
FREEZING_C = 0.0

# Map keys that carry fine-particle readings, most preferred first.
PM25_KEYS = ("PM2.5 - Local Conditions", "PM2.5")

# Upper bounds (inclusive, micrograms per cubic metre) of the air-quality bands.
PM25_BANDS = (("good", 12.0), ("moderate", 35.4), ("unhealthy_sensitive", 55.4))


def weather_condition(prcp: Column | str = "prcp", snwd: Column | str = "snwd",
                      temp: Column | str = "temp") -> Column:
    """Weather class of an hour; the first matching rule wins.

    A comparison with NULL never matches, so only an hour with all three
    measures missing is ``unknown``.
    """
    prcp, snwd, temp = (F.col(c) if isinstance(c, str) else c for c in (prcp, snwd, temp))
    return (
        F.when(prcp.isNull() & snwd.isNull() & temp.isNull(), "unknown")
        .when(snwd > 0, "snow")
        .when(prcp >= HEAVY_RAIN_MM, "heavy_rain")
        .when(prcp > 0, "light_rain")
        .when(temp >= HOT_C, "hot_dry")
        .when(temp <= FREEZING_C, "freezing_dry")
        .otherwise("clear")
    )


def pm25_from_map(measurements: Column | str = "air_quality_measurements") -> Column:
    """Fine-particle reading of a pollutant map, preferring the first key present."""
    m = F.col(measurements) if isinstance(measurements, str) else measurements
    return F.coalesce(*[F.try_element_at(m, F.lit(k)) for k in PM25_KEYS])


def air_quality_band(pm25: Column | str = "pm25") -> Column:
    """Air-quality band of a fine-particle level; NULL is ``unknown``."""
    value = F.col(pm25) if isinstance(pm25, str) else pm25
    band = F.when(value.isNull(), "unknown")
    for name, upper in PM25_BANDS:
        band = band.when(value <= upper, name)
    return band.otherwise("unhealthy")
