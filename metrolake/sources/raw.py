"""Raw input scans: Parquet, or CSV read as all-string columns.

A dataset may arrive as several files or folders that a pattern such as
``taxi_trips/*.parquet`` names.  Their columns may have changed between them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from metrolake.contracts import DatasetContract
from metrolake.functions.names import standardize_column_names
from metrolake.sources.lake import matching_paths, path_exists

CSV_DEFAULTS = {"header": "true", "inferSchema": "false", "mode": "PERMISSIVE"}


def load_raw(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
             options: dict | None = None) -> DataFrame:
    """Read a raw table.  CSV comes in as strings with inference off."""
    if fmt == "parquet":
        return spark.read.parquet(*([path] if isinstance(path, str) else path))
    if fmt == "csv":
        return spark.read.options(**{**CSV_DEFAULTS, **(options or {})}).csv(path)
    raise ValueError(f"unsupported raw format: {fmt!r}")


def source_path(spark: SparkSession, source_dir: str, contract: DatasetContract,
                fmt: str | None = None) -> tuple[str, str]:
    """(path, format) of the raw table of ``contract`` inside ``source_dir``.

    The folder holds ``<source>.parquet`` (a file or folder) or a CSV export
    ``<source>.csv``.  ``fmt`` forces one; by default Parquet is used when it
    exists, else CSV.  A source that names its own ending, as patterns do, is
    taken as it is.
    """
    for ending in ("parquet", "csv"):
        if contract.source.endswith(f".{ending}"):
            return f"{source_dir.rstrip('/')}/{contract.source}", fmt or ending
    base = f"{source_dir.rstrip('/')}/{contract.source}"
    if fmt == "parquet" or (fmt is None and path_exists(spark, f"{base}.parquet")):
        return f"{base}.parquet", "parquet"
    return f"{base}.csv", "csv"


def load_source(spark: SparkSession, source_dir: str, contract: DatasetContract,
                fmt: str | None = None) -> tuple[DataFrame, str]:
    """Read the raw table of ``contract`` from ``source_dir``; returns it and its path."""
    path, fmt = source_path(spark, source_dir, contract, fmt)
    return load_raw(spark, path, fmt, contract.csv_options), path


def load_deliveries(spark: SparkSession, source_dir: str, contract: DatasetContract,
                    fmt: str | None = None) -> tuple[list[DataFrame], str]:
    """The raw table of ``contract`` as one DataFrame for each set of columns, and its path.

    Each path that a pattern matches is looked at once for its columns, so
    deliveries of many files should match as folders.
    """
    path, fmt = source_path(spark, source_dir, contract, fmt)
    by_schema: dict[str, list[str]] = {}
    matches = matching_paths(spark, path)
    if len(matches) < 2:
        return [load_raw(spark, path, fmt, contract.csv_options)], path
    for match in matches:
        by_schema.setdefault(load_raw(spark, match, fmt, contract.csv_options).schema.json(), []).append(match)
    return [load_raw(spark, paths, fmt, contract.csv_options) for paths in by_schema.values()], path


def with_standard_names(deliveries: list[DataFrame]) -> DataFrame:
    """All deliveries under standard column names; a column that one lacks is NULL in its rows.

    Where types differ the wider one holds for all.
    """
    renamed = [standardize_column_names(df) for df in deliveries]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)
