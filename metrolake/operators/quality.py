"""Row rules: every failing row keeps all the reasons it failed, in rule order.

Rules only tag rows; :func:`split_valid_rejected` is the one step that removes
any.  The order of reasons is: null key, repeated key, invalid timestamps,
ranges, cross-column checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.contracts import DatasetContract
from metrolake.functions.names import standard_name

REASONS = "rejection_reasons"
_REPEATED = "_key_repeated"


def missing_required(columns: list[str], contract: DatasetContract) -> list[str]:
    """Required columns absent from ``columns`` (both compared as standard names)."""
    present = {standard_name(c) for c in columns}
    return sorted({standard_name(c) for c in contract.required} - present)


def check_required(columns: list[str], contract: DatasetContract) -> None:
    """Raise before anything is written when a required column is missing."""
    missing = missing_required(columns, contract)
    if missing:
        raise ValueError(
            f"{contract.name}: missing required columns after name standardization: {missing}")


def null_key_reason(key: tuple[str, ...]) -> str:
    return f"null_primary_key:{','.join(key)}"


def duplicate_key_reason(key: tuple[str, ...]) -> str:
    return f"duplicate_primary_key:{','.join(key)}"


def range_reason(col: str, lo: float, hi: float) -> str:
    return f"out_of_range:{col}[{lo:g},{hi:g}]"


def repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row; NULL key parts count as equal.

    A grouped count, so partial aggregation collapses a hot key before the
    shuffle and only keys travel.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > 1).select(*key))


def mark_repeated(df: DataFrame, repeated: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add a boolean ``_key_repeated`` by a null-safe left join with ``repeated``.

    ``repeated`` holds each key once, so no row fans out.  The caller decides
    whether ``repeated`` is small enough to broadcast.
    """
    right = repeated.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(key)],
                            F.lit(True).alias(_REPEATED))
    cond = [df[k].eqNullSafe(right[f"_rk_{i}"]) for i, k in enumerate(key)]
    joined = df.join(right, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(_REPEATED), F.lit(False)).alias(_REPEATED))


def reason_columns(df: DataFrame, contract: DatasetContract,
                   with_key_rules: bool = True) -> list[Column]:
    """One ``when(condition, message)`` per rule, in rule order."""
    reasons: list[Column] = []
    key = contract.key
    if with_key_rules and key:
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        reasons.append(F.when(any_null, F.lit(null_key_reason(key))))
        reasons.append(F.when(F.col(_REPEATED), F.lit(duplicate_key_reason(key))))
    for c in contract.timestamp_checks:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"invalid_timestamp:{c}")))
    for c, lo, hi in contract.ranges:
        reasons.append(F.when(~F.col(c).between(lo, hi), F.lit(range_reason(c, lo, hi))))
    for check in contract.row_checks:
        reasons.append(F.when(check.condition(), F.lit(check.message)))
    return reasons


def with_reasons(df: DataFrame, contract: DatasetContract, repeated: DataFrame | None = None,
                 with_key_rules: bool = True) -> DataFrame:
    """Tag every row with ``rejection_reasons`` (an empty array when it passes).

    A NULL condition passes the rule.  With key rules on, ``repeated`` holds the
    repeated key values (see :func:`repeated_keys`).
    """
    tagged = df
    if with_key_rules and contract.key:
        if repeated is None:
            repeated = repeated_keys(df, contract.key)
        tagged = mark_repeated(df, repeated, contract.key)
    reasons = reason_columns(tagged, contract, with_key_rules)
    out = tagged.withColumn(REASONS, F.array_compact(F.array(*reasons)) if reasons
                            else F.array().cast("array<string>"))
    return out.drop(_REPEATED) if _REPEATED in out.columns else out


def split_valid_rejected(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no reason (without the reasons column), and the others."""
    valid = tagged.filter(F.size(REASONS) == 0).drop(REASONS)
    rejected = tagged.filter(F.size(REASONS) > 0)
    return valid, rejected
