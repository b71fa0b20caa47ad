"""Exact, linearly interpolated quantiles that stay distributed for groups of any size.

Definition: over the n non-null values of a group sorted ascending (0-based), the quantile at
probability p sits at position h = p*(n-1); with k = floor(h) it is x[k] + (h-k)*(x[k+1]-x[k]).
(Q1 of 1, 2, 4, 10 is 1.75.)

Values repeat, so one pass counts how often each value occurs in each group, and the quantiles follow from
these counts. Spark's exact ``percentile`` keeps every distinct value of a group in memory, which is fine for
most groups but not for a group with hundreds of millions of different values. So:

* groups with at most ``small_group`` distinct values (default one million) use ``percentile`` on the counts;
* larger groups first get a mergeable ``percentile_approx`` sketch (rank error at most n/accuracy)
  evaluated just below and just above each target probability. Only the values between those two
  brackets -- about 6n/accuracy of them -- are ranked exactly, with the count of values below the
  lower bracket as their offset. Every step is a partial/final aggregation or a window over the
  narrow candidate band, so no task ever sees a whole large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import sized_broadcast
from quarry.session import cut_lineage

SMALL_GROUP = 1_000_000
DEFAULT_ACCURACY = 10_000


def _qname(i: int) -> str:
    return f"_q{i}"


def quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    small_group: int = SMALL_GROUP,
    accuracy: int = DEFAULT_ACCURACY,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per group of ``by`` with ``n`` (non-null, non-NaN values) and one column per prob.

    Groups whose values are all NULL get n = 0 and NULL quantiles. A caller that has already counted how many
    ``rows`` each group has of each value passes these counts as ``counted``, stored; ``df`` is then only read for large groups.
    """
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    # The bracket argument needs n >= about 1.5 * accuracy; smaller groups are cheap to do exactly.
    small_group = max(small_group, 2 * accuracy)
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    by = list(by)
    keyed = df.select(*[F.col(b) for b in by], F.when(~F.isnan(x), x).alias("_x"))
    if not by:
        keyed = keyed.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = by
    vals = keyed.filter(F.col("_x").isNotNull())

    if counted is None:
        counted = cut_lineage(keyed.groupBy(*keys, "_x").agg(F.count("_x").alias("_c")))
    else:
        counted = counted.withColumns({"_g": F.lit(0), "_x": F.when(~F.isnan(x), x)})
        counted = counted.select(*keys, "_x", F.when(F.col("_x").isNotNull(), F.col("rows")).otherwise(0).alias("_c"))
    sizes = counted.groupBy(*keys).agg(F.sum("_c").alias("n"), F.count("_x").alias("_distinct"))
    large = cut_lineage(sizes.filter(F.col("_distinct") > small_group).drop("_distinct"))
    some_large = not large.isEmpty()
    rest = counted.join(sized_broadcast(large.select(*keys)), keys, "left_anti") if some_large else counted
    out = rest.groupBy(*keys).agg(F.sum("_c").alias("n"), F.percentile("_x", list(probs), F.col("_c")).alias("_qs"))
    out = out.select(*keys, "n", *[F.col("_qs")[i].alias(_qname(i)) for i in range(len(probs))])
    if some_large:
        margin = 3.0 / accuracy
        bracket_p = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
        sketch = vals.join(sized_broadcast(large.select(*keys)), keys, "left_semi").groupBy(*keys).agg(
            F.percentile_approx("_x", bracket_p, accuracy).alias("_b"))
        out = out.unionByName(_bracketed(vals, large.join(sketch, keys), keys, probs, len(probs)))
    out = out.select(*keys, "n", *[F.col(_qname(i)).alias(nm) for i, nm in enumerate(names)])
    return out.drop("_g") if not by else out


def _bracketed(vals: DataFrame, big: DataFrame, keys: list[str], probs: Sequence[float], m: int) -> DataFrame:
    """Exact quantiles of large groups from the values between their sketch brackets."""
    b = F.col("_b")
    joined = vals.join(sized_broadcast(big.select(*keys, "n", "_b")), keys)
    x = F.col("_x")
    lo = [b[i] for i in range(m)]
    hi = [b[m + i] for i in range(m)]
    below = joined.groupBy(*keys).agg(*[F.count_if(x < lo[i]).alias(f"_below{i}") for i in range(m)])
    cand = (
        joined.select(
            *keys,
            F.explode(F.array(*[F.when((x >= lo[i]) & (x <= hi[i]), F.lit(i)) for i in range(m)])).alias("_i"),
            "_x",
        )
        .filter(F.col("_i").isNotNull())
        .groupBy(*keys, "_i", "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_cum", F.sum("_c").over(w))
    cand = cand.join(big.select(*keys, "n"), keys).join(below, keys)
    below_i = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(m)]), F.col("_i") + 1)
    p_i = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
    h = p_i * (F.col("n") - 1)
    k = F.floor(h)
    k1 = F.least(k + 1, F.col("n") - 1)
    start = below_i + F.col("_cum") - F.col("_c")
    end = below_i + F.col("_cum") - 1
    at = cand.select(
        *keys,
        "_i",
        (h - k).alias("_f"),
        F.when((start <= k) & (k <= end), x).alias("_a"),
        F.when((start <= k1) & (k1 <= end), x).alias("_b1"),
    )
    per_prob = at.groupBy(*keys, "_i").agg(
        F.max("_a").alias("_a"), F.max("_b1").alias("_b1"), F.max("_f").alias("_f")
    )
    q = F.col("_a") + F.col("_f") * (F.coalesce(F.col("_b1"), F.col("_a")) - F.col("_a"))
    per_prob = per_prob.withColumn("_q", q)
    wide = per_prob.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(_qname(i)) for i in range(m)]
    )
    return big.select(*keys, "n").join(wide, keys, "left")
