"""Relational building blocks shared by the jobs: checked broadcasts, keyed joins, ranking.

Every helper returns a lazy DataFrame; nothing here collects data to the driver except the bounded
row-count probe in :func:`sized_broadcast`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side we ship to every executor. A row of a dimension table is well under 1 KB,
# so this bounds a broadcast at a few tens of MB.
DEFAULT_BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The probe reads at most ``max_rows + 1`` rows, so it stays cheap even when the side is large;
    beyond the bound the side is returned unmarked and Spark plans a shuffle join (adaptive
    execution may still convert it at run time from real shuffle statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join attributes onto ``fact``; the lookup side is broadcast when provably small."""
    return fact.join(sized_broadcast(lookup, max_rows), list(on), "left")


def join_left_suffixed(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join with differing key names; clashing non-key columns get ``_x``/``_y`` suffixes."""
    clash = (set(left.columns) & set(right.columns)) - (set(left_on) & set(right_on))
    lx = left.select([F.col(c).alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    ry = right.select([F.col(c).alias(c + suffixes[1] if c in clash else c) for c in right.columns])
    lk = [k + suffixes[0] if k in clash else k for k in left_on]
    rk = [k + suffixes[1] if k in clash else k for k in right_on]
    cond = [lx[a] == ry[b] for a, b in zip(lk, rk)]
    return lx.join(ry, cond, "left")


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """1-based position by ``order`` (ties must be broken by the caller's order keys)."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group. Spark pushes the rank limit below the shuffle."""
    ranked = rank_rows(df, order, name, group)
    return ranked.filter(F.col(name) <= k)


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows at 0-based positions ``[start, stop)`` of ``order``."""
    if stop <= start:
        return df.limit(0)
    return df.orderBy(*order).offset(start).limit(stop - start)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames by column name; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that matches NULL with NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row frame (a global aggregate) to every row of ``df``.

    The single row is broadcast and matched on a constant key, so this is a map-side lookup,
    not a product of two tables.
    """
    key = "_attach_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.limit(1).withColumn(key, F.lit(0))), key)
        .drop(key)
    )


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """The numeric (integer, floating, decimal) or the categorical (all other) columns."""
    def is_numeric(t: str) -> bool:
        return t in NUMERIC_TYPES or t.startswith("decimal")

    keep = [f.name for f in df.schema.fields if is_numeric(f.dataType.simpleString()) == (kind == "numeric")]
    return df.select(*keep)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: every right-hand side sees the row as it was before."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def mask_where(df: DataFrame, cols: Sequence[str], keep_if) -> DataFrame:
    """Set cells to NULL where ``keep_if(column)`` is false; rows are kept."""
    return df.withColumns({c: F.when(keep_if(F.col(c)), F.col(c)) for c in cols})


def pivot_agg(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """Long to wide on a fixed value list; a missing cell is NULL."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)


def row_reduce(cols: Sequence[str], how: str = "mean") -> Column:
    """Row-wise sum or mean across columns; the mean skips NULLs and is NULL when all are."""
    present = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    if how == "sum":
        return total
    return F.when(F.size(present) > 0, total / F.size(present))


def window_partition_agg(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """avg, max and min of ``col`` over each whole partition of ``keys``, rows kept."""
    w = Window.partitionBy(*keys)
    return df.withColumns({
        f"{col}_avg": F.avg(col).over(w), f"{col}_max": F.max(col).over(w), f"{col}_min": F.min(col).over(w),
    })


def align_columns(frames: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Column-wise concatenation of frames aligned on a row key (rows stay on their key)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(key), "full")
    return out


def map_lookup(c: str | Column, mapping: dict, default=None) -> Column:
    """Look a value up in a literal mapping, with a fallback for absent keys."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    found = F.try_element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)
    return found if default is None else F.coalesce(found, F.lit(default))


def rank_rows_distributed(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position in a total order without moving every row into one task.

    Rows are range-partitioned by the order and sorted within partitions, so partition p holds a
    contiguous stretch of the order. ``monotonically_increasing_id`` numbers rows inside each
    partition (partition id in the upper bits); a per-partition row count -- one small row per
    partition -- gives each partition's offset. The tagged rows are materialised once in the
    checkpoint folder, so both passes see the same assignment. ``order`` must end with a unique key.
    """
    from quarry.session import cut_lineage

    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    tagged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(tagged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + local + 1).cast("int")).drop("_mid", "_part", "_offset")
