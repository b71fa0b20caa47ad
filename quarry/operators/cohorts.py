"""Outcome rates of a 0/1 outcome over derived cohorts (bands, flags, quartile groups, titles).

Each cohort is a column expression; rates are one grouped aggregation with map-side combining,
so a cohort holding most of the rows costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import quantiles
from quarry.operators.relational import sized_broadcast

# Age bands: (label, exclusive upper bound); the last band is open-ended.
AGE_BANDS: tuple[tuple[str, float | None], ...] = (
    ("0-5", 6), ("6-12", 13), ("13-17", 18), ("18-59", 60), ("60+", None),
)

# Titles looked for in names, in this order; names without any are 'Other'.
TITLES: tuple[str, ...] = ("Mrs", "Mr", "Miss", "Master")


def outcome_rate(df: DataFrame, outcome: str, by: Sequence[str | Column] = ()) -> DataFrame:
    """n, sum of the outcome and its mean per group (or overall)."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(outcome)).cast("bigint").alias("survivors"),
    ]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return g.withColumn("rate", F.col("survivors") / F.col("n"))


def band(c: str | Column, bands: Sequence[tuple[str, float | None]] = AGE_BANDS, unknown: str = "18-59") -> Column:
    """Label of the first band whose upper bound exceeds the value; NULL takes ``unknown``."""
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x.isNull(), F.lit(unknown))
    for label, upper in bands:
        expr = expr.when(x < F.lit(upper), F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def title_of(name: str | Column, titles: Sequence[str] = TITLES, other: str = "Other") -> Column:
    """First title contained in the name as a whole word (no letter on either side), case-sensitive."""
    n = F.col(name) if isinstance(name, str) else name
    expr = None
    for t in titles:
        cond = n.rlike(rf"(?<!\p{{L}}){t}(?!\p{{L}})")
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.otherwise(F.lit(other))


def quartile_groups(
    df: DataFrame, value: str, by: Sequence[str], labels: tuple[str, str, str] = ("Underpaid", "Normal", "Overpaid")
) -> DataFrame:
    """Attach q1/q3 of ``value`` within each group and a label: below q1, above q3, or between."""
    qs = quantiles(df, value, [0.25, 0.75], by, names=["q1", "q3"]).drop("n")
    j = df.join(sized_broadcast(qs), list(by), "left")
    x = F.col(value)
    group = F.when(x > F.col("q3"), F.lit(labels[2])).when(x < F.col("q1"), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return j.withColumn("fare_group", group)
