"""Which normalised rows can be stored, and why the others cannot.

A row is rejected for a null id, for a value longer than its column's limit
(checked in the limit table's order), or for a NUL left in any text column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus import schemas
from chorus.functions.text import has_nul


def reject_reason(df: DataFrame, limits: Sequence[tuple[str, int]]) -> Column:
    """The first reason a row cannot be stored, or null when it can."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    reason = F.when(F.col("id").isNull(), F.lit("null_id"))
    for name, limit in limits:
        reason = reason.when(F.length(F.col(name)) > limit, F.lit(f"too_long:{name}"))
    any_nul = F.lit(False)
    for name in text_cols:
        any_nul = any_nul | has_nul(name)
    return reason.when(any_nul, F.lit("nul"))


def with_reject_reason(df: DataFrame, limits: Sequence[tuple[str, int]]) -> DataFrame:
    return df.withColumn("reject_reason", reject_reason(df, limits))


def rejected_records(normalized: DataFrame, limits: Sequence[tuple[str, int]] = schemas.COMMENT_LIMITS) -> DataFrame:
    """One row per rejected input row, repeats included: its id and reason."""
    tagged = with_reject_reason(normalized, limits)
    return tagged.where(F.col("reject_reason").isNotNull()).select("id", "reject_reason")
