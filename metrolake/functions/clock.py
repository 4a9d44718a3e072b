"""Wall-clock to UTC conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_ZONE = "America/New_York"


def wall_clock_to_utc_ntz(local: Column, zone: str = SOURCE_ZONE) -> Column:
    """UTC wall clock (``timestamp_ntz``) of a local wall-clock time in ``zone``.

    A time inside the spring-forward gap moves forward by the gap; a time in the
    repeated autumn hour takes the earlier (daylight) offset.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def wall_clock_to_instant(local: Column, zone: str = SOURCE_ZONE) -> Column:
    """The instant (``timestamp``) of a local wall-clock time in ``zone``.

    Relies on a UTC session time zone, which :func:`metrolake.session.configure`
    sets.
    """
    return wall_clock_to_utc_ntz(local, zone).cast("timestamp")
