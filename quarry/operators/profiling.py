"""Data profiling: summaries, missingness, outliers, correlation and association, distributions.

The number of Spark jobs does not grow with the number of columns: per-column statistics come
from one aggregation over all columns (or from an unpivot followed by one grouped aggregation),
and pairwise statistics are computed for all pairs in the same pass. Results are long tables with
one row per column or pair, so they stay small whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import chi2_upper_p, correlation_p
from quarry.operators.quantiles import quantiles
from quarry.operators.relational import attach_row, sized_broadcast, union_all
from quarry.session import cut_lineage


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def unpivot_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., column_name, value double)``; NaN becomes NULL."""
    wide = df.select(*keep, *[_num(c).alias(c) for c in cols])
    return wide.unpivot(list(keep) or None, list(cols), "column_name", "value") if keep else wide.unpivot(
        [], list(cols), "column_name", "value"
    )


def describe_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): n, mean, sample sd, min, q1, median, q3, max over non-null values."""
    long = unpivot_numeric(df, cols, by)
    keys = [*by, "column_name"]
    moments = long.groupBy(*keys).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = quantiles(long, "value", [0.25, 0.5, 0.75], keys, names=["q1", "median", "q3"])
    out = qs.join(moments, keys, "left")
    return out.select(*keys, "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def missingness_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns with nulls: count, percent (1 decimal, half even), rank; complete-row count and percent."""
    cols = list(cols or df.columns)
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    complete = F.count_if(~F.greatest(*[F.col(c).isNull() for c in cols])) if len(cols) > 1 else F.count_if(F.col(cols[0]).isNotNull())
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), complete.alias("complete_rows"), *nulls)
    long = agg.unpivot(["_rows", "complete_rows"], cols, "column_name", "nulls").filter(F.col("nulls") > 0)
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    rows = F.col("_rows")
    return long.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "column_name",
        "nulls",
        F.bround(F.lit(100.0) * F.col("nulls") / rows, 1).alias("pct"),
        "complete_rows",
        F.bround(F.lit(100.0) * F.col("complete_rows") / rows, 1).alias("complete_pct"),
    )


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULL cells among ``cols`` in a row."""
    return F.aggregate(
        F.array(*[F.col(c).isNull().cast("int") for c in cols]), F.lit(0), lambda acc, x: acc + x
    )


def missing_row_distribution(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows by number of missing cells: missing_cells, missing_fraction, rows."""
    cols = list(cols or df.columns)
    counted = df.select(null_count(cols).alias("missing_cells"))
    return counted.groupBy("missing_cells").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("missing_cells").cast("int"),
        (F.col("missing_cells") / F.lit(float(len(cols)))).alias("missing_fraction"),
        "rows",
    )


def missing_matrix(df: DataFrame, key: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Key columns plus ``<col>_missing`` = 1 for a NULL cell, else 0."""
    cols = list(cols or df.columns)
    return df.select(*key, *[F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in cols])


def value_counts(df: DataFrame, cols: Sequence[str], together: Sequence[Sequence[str]] = ()) -> DataFrame:
    """How many ``rows`` have each value of each column, as (column_name, value, rows); NaN counts as missing.

    ``together`` lists columns that depend on the same thing, such as the week. Their combinations are few and are
    counted first, so that the rows need not be repeated for each of these columns.
    """
    alone = [c for c in cols if not any(c in group for group in together)]
    parts = [df.groupBy(*[_num(c).alias(c) for c in group]).agg(F.count(F.lit(1)).alias("rows")).unpivot(["rows"], list(group), "column_name", "value")
             for group in together]
    if alone:
        parts.append(unpivot_numeric(df, alone).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return union_all(parts).groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))


def outlier_report(df: DataFrame, cols: Sequence[str], threshold: float = 1.5, together: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Per column: IQR fences and the count and rate of values strictly outside them.

    Both follow from the counts of the values; see :func:`value_counts` for ``together``.
    """
    counted = cut_lineage(value_counts(df, cols, together))
    fences = quantiles(unpivot_numeric(df, cols), "value", [0.25, 0.75], ["column_name"], names=["q1", "q3"], counted=counted)
    iqr = F.col("q3") - F.col("q1")
    fences = fences.select(
        "column_name", "n", "q1", "q3",
        (F.col("q1") - F.lit(threshold) * iqr).alias("lower"),
        (F.col("q3") + F.lit(threshold) * iqr).alias("upper"),
    )
    flagged = counted.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
    counts = flagged.groupBy("column_name").agg(
        F.sum(F.when((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.col("rows"))).alias("outliers")
    )
    out = fences.join(counts, "column_name", "left")
    return out.select(
        "column_name", "n", "q1", "q3", "lower", "upper",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
        F.when(F.col("n") > 0, F.coalesce("outliers", F.lit(0)) / F.col("n")).alias("rate"),
    )


def outlier_flags(df: DataFrame, cols: Sequence[str], threshold: float = 1.5) -> DataFrame:
    """``<col>_outlier`` = 1 strictly outside the column's IQR fences, 0 inside, NULL for NULL."""
    fences = outlier_report(df, cols, threshold).select("column_name", "lower", "upper")
    pivoted = fences.agg(*[
        F.struct(F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias("lo"),
                 F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias("hi")).alias(f"_f_{c}")
        for c in cols
    ])
    joined = attach_row(df, pivoted)
    flags = [
        F.when(_num(c).isNotNull(), ((_num(c) < F.col(f"_f_{c}.lo")) | (_num(c) > F.col(f"_f_{c}.hi"))).cast("int")).alias(f"{c}_outlier")
        for c in cols
    ]
    return joined.select(*df.columns, *flags)


def pairwise_moments(df: DataFrame, cols: Sequence[str]):
    """Pairwise-complete moments of every column pair from two passes over the rows.

    Pass 1 takes column means (used only as a shift for numerical stability). Pass 2 groups rows by
    their pattern of NULL cells -- a handful of groups -- and sums the shifted values and all their
    products with NULL as 0. The rows where columns a and b are both present are exactly the
    patterns where both are present, so each pair's count, sums and cross products are sums over
    those patterns. Returns a list of (i, j, n, sxx, syy, sxy, mean_i, mean_j) with centred sums of
    squares and the means of both columns over the pair's complete rows.
    """
    k = len(cols)
    vals = df.select(*[_num(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    shift_row = vals.agg(*[F.avg(f"_v{i}").alias(f"m{i}") for i in range(k)]).collect()[0]
    shift = [float(shift_row[f"m{i}"] or 0.0) for i in range(k)]
    d = [F.coalesce(F.col(f"_v{i}") - F.lit(shift[i]), F.lit(0.0)) for i in range(k)]
    pattern = F.concat(*[F.col(f"_v{i}").isNull().cast("int").cast("string") for i in range(k)])
    sums = [F.sum(d[i]).alias(f"s{i}") for i in range(k)]
    prods = [F.sum(d[i] * d[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    rows = vals.groupBy(pattern.alias("_pat")).agg(F.count(F.lit(1)).alias("_n"), *sums, *prods).collect()
    out = []
    for i in range(k):
        for j in range(i + 1, k):
            n = sx = sy = sxx = syy = sxy = 0.0
            for r in rows:
                pat = r["_pat"]
                if pat[i] == "0" and pat[j] == "0":
                    n += r["_n"]
                    sx += r[f"s{i}"]
                    sy += r[f"s{j}"]
                    sxx += r[f"p{i}_{i}"]
                    syy += r[f"p{j}_{j}"]
                    sxy += r[f"p{i}_{j}"]
            mx = my = None
            if n > 0:
                cxx, cyy, cxy = sxx - sx * sx / n, syy - sy * sy / n, sxy - sx * sy / n
                mx, my = shift[i] + sx / n, shift[j] + sy / n
                # A spread below rounding noise of the raw sum of squares is a constant column.
                if cxx <= 1e-13 * (sxx + n * shift[i] ** 2):
                    cxx = 0.0
                if cyy <= 1e-13 * (syy + n * shift[j] ** 2):
                    cyy = 0.0
            else:
                cxx = cyy = cxy = None
            out.append((i, j, int(n), cxx, cyy, cxy, mx, my))
    return out


def correlation_pairs(df: DataFrame, cols: Sequence[str], min_r: float = 0.9) -> DataFrame:
    """Pearson r (3 decimals, half even), n and two-sided p for every column pair.

    Pairwise-complete moments of all pairs come from one grouped aggregation
    (:func:`pairwise_moments`). r and p are NULL when n < 3 or a column is constant over the pair's
    complete rows; ``high`` flags rounded r > ``min_r`` (signed).
    """
    cols = list(cols)
    spark = df.sparkSession
    rows = [
        (cols[i], cols[j], n, sxx, syy, sxy)
        for i, j, n, sxx, syy, sxy, _, _ in pairwise_moments(df, cols)
    ]
    long = spark.createDataFrame(rows, "col_a string, col_b string, n bigint, sxx double, syy double, sxy double")
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    long = long.withColumn("_r", r)
    rounded = F.bround(F.col("_r"), 3)
    return long.select(
        "col_a", "col_b", "n",
        rounded.alias("r"),
        correlation_p(F.col("_r"), F.col("n")).alias("p"),
        F.coalesce(rounded > F.lit(min_r), F.lit(False)).alias("high"),
    )


def association_pairs(df: DataFrame, cols: Sequence[str], alpha: float = 0.05, min_v: float = 0.3) -> DataFrame:
    """Chi-square test and Cramer's V for every pair of categorical columns, each pair once.

    Cell counts of all pairs come from one aggregation over an in-row explode of the pairs; the
    uncorrected statistic uses chi2 = n * (sum O^2 / (R*C) - 1), which accounts for empty cells.
    """
    cols = list(cols)
    pairs = list(combinations(range(len(cols)), 2))
    as_text = {c: F.col(c).cast("string") for c in cols}
    cells = df.select(F.explode(F.array(*[
        F.when(as_text[cols[i]].isNotNull() & as_text[cols[j]].isNotNull(),
               F.struct(F.lit(k).alias("pair"), as_text[cols[i]].alias("a"), as_text[cols[j]].alias("b")))
        for k, (i, j) in enumerate(pairs)
    ])).alias("c")).filter(F.col("c").isNotNull()).select("c.*")
    counts = cells.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("o"))
    row_tot = Window.partitionBy("pair", "a")
    col_tot = Window.partitionBy("pair", "b")
    counts = counts.withColumns({"_row": F.sum("o").over(row_tot), "_col": F.sum("o").over(col_tot)})
    per_pair = counts.groupBy("pair").agg(
        F.sum("o").alias("n"),
        F.count_distinct("a").alias("r"),
        F.count_distinct("b").alias("c"),
        F.sum(F.col("o") * F.col("o") / (F.col("_row") * F.col("_col"))).alias("s"),
    )
    names = df.sparkSession.createDataFrame(
        [(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    out = names.join(per_pair, "pair", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    r, c = F.coalesce(F.col("r"), F.lit(0)), F.coalesce(F.col("c"), F.lit(0))
    ok = (r > 1) & (c > 1)
    chi2 = F.when(ok, F.greatest(F.col("n") * (F.col("s") - F.lit(1.0)), F.lit(0.0)))
    dof = ((r - 1) * (c - 1)).cast("bigint")
    v = F.when(ok, F.sqrt(chi2 / (F.col("n") * (F.least(r, c) - F.lit(1)))))
    out = out.select(
        "pair", "col_a", "col_b", n.alias("n"),
        F.when(n > 0, F.greatest(dof, F.lit(0))).cast("bigint").alias("df"),
        chi2.alias("chi2"),
        chi2_upper_p(chi2, dof).alias("p"),
        v.alias("v"),
    )
    strong = F.coalesce((F.col("p") <= alpha) & (F.col("v") >= min_v), F.lit(False))
    return out.orderBy("pair").select("col_a", "col_b", "n", "df", "chi2", "p", "v", strong.alias("strong"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram over non-null values; every bin appears, the last includes the max."""
    x = _num(col)
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    grid = rng.filter(F.col("lo").isNotNull()).select(
        "lo", "hi", width.alias("w"), F.explode(F.sequence(F.lit(1), nb)).alias("bin")
    )
    binned = attach_row(vals, rng).select(
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("x") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))) + 1, F.lit(bins)))
        .otherwise(F.lit(1)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(binned, "bin", "left")
    single = F.col("hi") == F.col("lo")
    return out.select(
        F.col("bin").cast("int"),
        F.when(single, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(single, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(df: DataFrame, col: str, by: Sequence[str] = (), grid: int = 512) -> DataFrame:
    """Gaussian kernel density on an even grid from min - 3bw to max + 3bw (512 points).

    Bandwidth is 0.9 * min(sd, IQR/1.34) * n^(-1/5). The sum over observations runs over
    distinct values with their counts, so repeated values cost nothing extra.
    """
    by = list(by)
    x = _num(col)
    vals = df.select(*by, x.alias("x")).filter(F.col("x").isNotNull())
    keys = by or ["_g"]
    if not by:
        vals = vals.withColumn("_g", F.lit(0))
    moments = vals.groupBy(*keys).agg(F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    qs = quantiles(vals, "x", [0.25, 0.75], keys, names=["q1", "q3"])
    st = qs.join(moments, keys)
    bw = F.lit(0.9) * F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.34)) * F.pow(F.col("n"), F.lit(-0.2))
    st = st.withColumn("bw", bw).filter((F.col("n") >= 2) & (F.col("bw") > 0))
    start, stop = F.col("lo") - 3 * F.col("bw"), F.col("hi") + 3 * F.col("bw")
    points = st.select(
        *keys, "n", "bw", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_no"),
        start.alias("_s"), ((stop - start) / F.lit(float(grid - 1))).alias("_step"),
    ).select(*keys, "n", "bw", F.col("grid_no").cast("int"), (F.col("_s") + F.col("grid_no") * F.col("_step")).alias("x"))
    distinct_vals = vals.groupBy(*keys, F.col("x").alias("a")).agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("a")) / F.col("bw")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(2.5066282746310002)
    dens = (
        distinct_vals.join(sized_broadcast(points), keys)
        .groupBy(*keys, "grid_no", "x", "n", "bw")
        .agg(F.sum(F.col("c") * phi).alias("_s"))
        .select(*keys, "grid_no", "x", (F.col("_s") / (F.col("n") * F.col("bw"))).alias("density"), "bw")
    )
    return dens.drop("_g") if not by else dens


def boxplot_stats(df: DataFrame, col: str, by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers (most extreme values within the fences) and outlier count."""
    by = list(by)
    x = _num(col)
    vals = df.select(*by, x.alias("x")).filter(F.col("x").isNotNull())
    keys = by or ["_g"]
    if not by:
        vals = vals.withColumn("_g", F.lit(0))
    qs = quantiles(vals, "x", [0.25, 0.5, 0.75], keys, names=["q1", "median", "q3"])
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - F.lit(whisker) * F.col("iqr")
    hi_f = F.col("q3") + F.lit(whisker) * F.col("iqr")
    fences = qs.select(*keys, lo_f.alias("_lo"), hi_f.alias("_hi"))
    j = vals.join(sized_broadcast(fences), keys)
    ext = j.groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi"))).alias("outliers"),
    )
    out = qs.join(ext, keys, "left").select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )
    return out.drop("_g") if not by else out


def grouped_trend(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line of y on x per group: n, slope, intercept, r2 (NULL when x is constant)."""
    xv, yv = _num(x), _num(y)
    g = df.groupBy(*by).agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_sxx(yv, xv).alias("_sxx"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.regr_r2(yv, xv).alias("r2"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    return g.select(*by, "n", *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])
