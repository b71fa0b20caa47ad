"""Cleaning and encoding: sentinel nulls, level codes, capping, one-hot and dummy columns, scaling.

Level lists are fitted once (a bounded collect of distinct values, see ``levels``) and applied as
plain column expressions, so encoding a table is a single projection with no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.levels import distinct_levels
from quarry.operators.relational import attach_row


MISSING_TEXTS = ("", "NULL")


def is_missing(c: str, tokens: Sequence[str] = MISSING_TEXTS) -> Column:
    """Whether a text cell is null or exactly one of the texts that stand for a missing value."""
    return F.coalesce(quoted(c).isin(*tokens), F.lit(True))


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = MISSING_TEXTS) -> DataFrame:
    """Turn texts that stand for missing values into NULL in every text column; other columns stay as they are."""
    return df.select(*[
        F.when(~is_missing(f.name, tokens), quoted(f.name)).alias(f.name) if f.dataType.typeName() == "string" else quoted(f.name)
        for f in df.schema.fields
    ])


def quoted(name: str) -> Column:
    """The column of this very name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def level_code(c: str | Column, levels: Sequence) -> Column:
    """1-based position of the value in the sorted level list; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, x)
    return F.when(x.isNotNull() & (pos > 0), pos).cast("int")


def ordinal_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col><suffix>``: rank of the value among the column's sorted distinct values."""
    return df.withColumns({f"{c}{suffix}": level_code(c, distinct_levels(df, c)) for c in cols})


def cap(c: str | Column, limit: int) -> Column:
    """Values above ``limit`` become ``limit``; NULL stays NULL (``least`` would drop it)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > F.lit(limit), F.lit(limit)).otherwise(x)


def one_hot(c: str, levels: Iterable, prefix: str | None = None) -> list[Column]:
    """``<prefix>_<level>`` = 1 when equal, 0 for another non-null value, NULL for NULL."""
    prefix = prefix or c
    return [(F.col(c) == F.lit(v)).cast("int").alias(f"{prefix}_{str(v).lower()}") for v in levels]


def dummy_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-hot each column on its fitted levels, then drop the column and its rarest level.

    Ties for rarest go to the lowest level. Level counts come from one aggregation per column
    over the (bounded) distinct values.
    """
    out_cols = [c for c in df.columns if c not in cols]
    new = []
    for c in cols:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).count()
        rows = counts.limit(10_001).collect()
        if len(rows) > 10_000:
            raise ValueError(f"column {c!r} has too many levels to encode")
        levels = sorted(r[0] for r in rows)
        rarest = min(rows, key=lambda r: (r[1], r[0]))[0] if rows else None
        new += one_hot(c, [v for v in levels if v != rarest])
    return df.select(*out_cols, *new)


def min_max_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None, suffix: str = "_scaled") -> DataFrame:
    """``(x - min) / (max - min)`` with min and max from ``fit_on`` (default ``df``); NULL when the
    value is NULL or the column is constant."""
    fit = fit_on if fit_on is not None else df
    bounds = fit.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols])
    j = attach_row(df, bounds)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled[f"{c}{suffix}"] = F.when(hi > lo, (F.col(c) - lo) / (hi - lo))
    return j.withColumns(scaled).drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])
