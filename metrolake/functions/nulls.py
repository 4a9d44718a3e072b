"""Text null markers found in CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Strings that mean "no value" once outer white space is trimmed (case-sensitive).
NULL_MARKERS = ("", "NA", "N/A", "null", "NULL", "None", "NaN", "-")
WHITE_SPACE = " \t\n\r\f\v"


def is_null_marker(col: Column) -> Column:
    """True when a non-NULL string is a null marker, NULL when the input is NULL."""
    return F.btrim(col, F.lit(WHITE_SPACE)).isin(*NULL_MARKERS)


def null_if_marker(col: Column) -> Column:
    """NULL for a null marker; any other value keeps its text and padding."""
    return F.when(~is_null_marker(col), col)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn null markers into NULL in every string column, in one projection."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not string_cols:
        return df
    return df.withColumns({c: null_if_marker(F.col(c)) for c in string_cols})
