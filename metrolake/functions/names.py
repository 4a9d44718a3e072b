"""Standard snake-case column names for raw inputs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Where a name is cut into words: at anything but letters and digits, and where a capital begins a word.
_WORD_ENDS = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])")


def standard_name(raw: str) -> str:
    """Snake-case name for a raw column.

    A word begins after characters other than ASCII letters and digits, and at a
    capital behind a lowercase letter or digit.  Runs of capitals stay together:
    ``PULocationID`` becomes ``pulocation_id``.
    """
    return "_".join(word for word in _WORD_ENDS.split(raw) if word).lower()


def standard_names(columns: list[str]) -> list[str]:
    """Standard names for a column list; two columns may not share a name."""
    names = [standard_name(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise ValueError(
                f"columns {seen[name]!r} and {raw!r} both standardize to {name!r}")
        seen[name] = raw
    return names


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its standard name, values untouched."""
    return df.toDF(*standard_names(df.columns))
