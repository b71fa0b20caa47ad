"""Fitted level lists for categorical columns (pivot, one-hot and set operations need them).

Levels are the only data that reach the driver, and their number is checked: a column with more
distinct values than ``max_levels`` is not categorical, and the caller is told so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_LEVELS = 10_000


def distinct_levels(df: DataFrame, column: str, max_levels: int = DEFAULT_MAX_LEVELS, keep_null: bool = False) -> list:
    """Sorted distinct values of ``column`` (NULL dropped unless ``keep_null``)."""
    values = df.select(column).distinct()
    if not keep_null:
        values = values.filter(F.col(column).isNotNull())
    rows = values.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"column {column!r} has more than {max_levels} distinct values")
    levels = [r[0] for r in rows]
    return sorted(levels, key=lambda v: (v is None, v if v is not None else 0))
