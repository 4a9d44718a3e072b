"""Random-looking numbers that follow from a row's values, so that every run draws the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*values: Column | str, salt: str | int) -> Column:
    """A number from 0 up to 1, even in steps of 2^-53, hashed from ``values``.

    The steps are fine enough to draw a thousand rows out of trillions.
    """
    return F.shiftrightunsigned(F.xxhash64(*values, F.lit(salt)), 11).cast("double") * F.lit(2.0**-53)
