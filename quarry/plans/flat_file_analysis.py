"""Profiling and screening of the weekly flat file (the modelling table).

Every job rebuilds the flat file lazily from the raw retail tables and then profiles it; the
column lists below say which flat-file columns each analysis looks at, in report order.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import profiling as P
from quarry.operators.encoding import cap
from quarry.operators.quantiles import quantiles
from quarry.operators.regression import ols_table, univariate_fits
from quarry.operators.relational import union_all
from quarry.operators.retail import FLAT_COLUMNS, FLAT_KEY, HOLIDAY_COLUMNS, SEGMENT_COLUMNS, segment
from quarry.plans.retail import build_flat_file
from quarry.session import cut_lineage, output_path
from quarry.sources.sinks import read_csv, write_csv
from quarry.sources.tables import Tables

# Numeric features of the flat file, in report order (the oil mean is read as a double).
FEATURES = [
    "ww", "item_class", "perishable_item", "store_cluster", "weekly_returns", "weekly_transactions",
    *HOLIDAY_COLUMNS, "oil_weekly_avg", "oil_weekly_max", "oil_weekly_min",
]
NUMERIC = ["weekly_sales", *FEATURES]
# Columns that are the same in all rows of a week.
OF_WEEK = ["ww", *HOLIDAY_COLUMNS, "oil_weekly_avg", "oil_weekly_max", "oil_weekly_min"]
CATEGORICAL = ["onpromotion", "city", "state", "store_type", "store_cluster", "perishable_item", "item_class"]


def flat_with_double_oil(spark: SparkSession, tables_dir: str, materialise: bool = True) -> DataFrame:
    """The flat file with the oil mean as a double, materialised once in the checkpoint folder:
    the analyses below take several passes (moments, quantile sketches, exact bands) and should
    not rebuild the weekly aggregation of the sale lines for each of them."""
    flat = build_flat_file(Tables(spark, tables_dir)).withColumn("oil_weekly_avg", F.col("oil_weekly_avg").cast("double"))
    return cut_lineage(flat) if materialise else flat


def log_sales() -> F.Column:
    """Target of the sales models: ln(1 + weekly_sales)."""
    return F.log1p(F.col("weekly_sales"))


def flat_file_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sd, min, quartiles and max of every numeric flat-file column."""
    return P.describe_columns(flat_with_double_oil(spark, tables_dir), NUMERIC)


def flat_file_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with missing values, their counts and percents, and the complete rows."""
    return P.missingness_report(build_flat_file(Tables(spark, tables_dir)), FLAT_COLUMNS)


def flat_file_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-file rows by number of missing cells."""
    return P.missing_row_distribution(build_flat_file(Tables(spark, tables_dir)), FLAT_COLUMNS)


def flat_file_missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 missing flag per flat-file cell beside each row's key."""
    return P.missing_matrix(build_flat_file(Tables(spark, tables_dir)), FLAT_KEY, FLAT_COLUMNS)


def flat_file_outliers(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """IQR fences and outlier rates of the numeric flat-file columns."""
    flat = cut_lineage(flat_with_double_oil(spark, tables_dir, materialise=False).select(*NUMERIC))
    return P.outlier_report(flat, NUMERIC, threshold, [OF_WEEK, ["item_class", "perishable_item", "store_cluster"]])


def flat_file_correlations(spark: SparkSession, tables_dir: str, min_r: float = 0.9) -> DataFrame:
    """Pairwise Pearson correlations with p-values among the numeric columns."""
    return P.correlation_pairs(flat_with_double_oil(spark, tables_dir), NUMERIC, min_r)


def flat_file_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square and Cramer's V for every pair of categorical columns."""
    return P.association_pairs(build_flat_file(Tables(spark, tables_dir)), CATEGORICAL)


def univariate_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares line of log weekly sales per feature."""
    flat = flat_with_double_oil(spark, tables_dir)
    return univariate_fits(flat, log_sales(), FEATURES)


def collinear_prune(spark: SparkSession, tables_dir: str, min_r: float = 0.9) -> DataFrame:
    """Drop the weaker feature (lower univariate R2) of every highly correlated feature pair."""
    flat = flat_with_double_oil(spark, tables_dir)
    r2 = univariate_fits(flat, log_sales(), FEATURES).select("feature", "r2")
    pairs = P.correlation_pairs(flat, FEATURES, min_r).filter("high")
    return prune_pairs(spark, pairs, r2, FEATURES)


def prune_pairs(spark: SparkSession, pairs: DataFrame, r2: DataFrame, order: list[str]) -> DataFrame:
    """Resolve each high pair: the lower R2 loses (NULL lowest, equal R2 drops the later one)."""
    pos = spark.createDataFrame(list(enumerate(order)), "pos int, feature string")
    scored = r2.join(pos, "feature")
    a = scored.select(F.col("feature").alias("col_a"), F.col("r2").alias("r2_a"), F.col("pos").alias("pos_a"))
    b = scored.select(F.col("feature").alias("col_b"), F.col("r2").alias("r2_b"), F.col("pos").alias("pos_b"))
    j = pairs.select("col_a", "col_b").join(a, "col_a").join(b, "col_b")
    ra, rb = F.coalesce("r2_a", F.lit(float("-inf"))), F.coalesce("r2_b", F.lit(float("-inf")))
    a_loses = (ra < rb) | ((ra == rb) & (F.col("pos_a") > F.col("pos_b")))
    duel = j.select(
        F.when(a_loses, F.col("col_a")).otherwise(F.col("col_b")).alias("feature"),
        F.when(a_loses, F.col("col_b")).otherwise(F.col("col_a")).alias("winner"),
        F.when(a_loses, rb).otherwise(ra).alias("w_r2"),
        F.when(a_loses, F.col("pos_b")).otherwise(F.col("pos_a")).alias("w_pos"),
    )
    best = Window.partitionBy("feature").orderBy(F.col("w_r2").desc(), F.col("w_pos").asc())
    losers = duel.withColumn("_k", F.row_number().over(best)).filter("_k = 1").select(
        "feature", F.col("winner").alias("beaten_by")
    )
    out = scored.join(losers, "feature", "left")
    return out.orderBy("pos").select("feature", "r2", F.col("beaten_by").isNull().alias("kept"), "beaten_by")


def sales_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiple OLS of log weekly sales on the flat-file features with a coefficient table."""
    flat = flat_with_double_oil(spark, tables_dir).withColumn("_y", log_sales())
    return ols_table(spark, flat, "_y", FEATURES)


def segment_export(spark: SparkSession, tables_dir: str, family: str = "SEAFOOD") -> DataFrame:
    """Write one family's 22 modelling columns as a header CSV folder and return them read back."""
    from pyspark.sql import types as T

    rows = segment(build_flat_file(Tables(spark, tables_dir)), family)
    path = output_path(spark, "exports", "segment_export")
    write_csv(rows, path)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields])
    return read_csv(spark, path, schema).select(*SEGMENT_COLUMNS)


# Categorical features whose levels are compared, by what they depend on: the week, the item, the store or the promotion.
LEVEL_FEATURES = [
    ["ww", *HOLIDAY_COLUMNS, "eq_impact"],
    ["item_nbr", "item_family", "item_class", "perishable_item"],
    ["store_nbr", "city", "state", "store_type", "store_cluster"],
    ["onpromotion"],
]
# Counters whose highest counts are taken together.
CAPS = {"national_ecuador_weekly_additionals": 2, "national_ecuador_weekly_events": 3}
EARTHQUAKE_WEEKS = (201616, 201619)


def sales_by_feature_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of log weekly sales at every level of every categorical feature; null is a level too.

    Everything follows from how often each value occurs at each level. Features that depend on the same thing are counted
    by their combinations first, so that the rows need not be repeated for every feature.
    """
    flat = build_flat_file(Tables(spark, tables_dir)).withColumn("eq_impact", F.col("yyyyww").between(*EARTHQUAKE_WEEKS).cast("int"))
    flat = flat.withColumns({c: cap(c, most) for c, most in CAPS.items()})
    flat = cut_lineage(flat.select(F.log1p("weekly_sales").alias("y"), *chain(*LEVEL_FEATURES)))

    def at_levels(rows: DataFrame, features: list[str]) -> DataFrame:
        # Nulls get a key that no text has, so that they can be joined.
        key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
        return rows.select(*[c for c in ("y", "rows") if c in rows.columns], F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), key(c).alias("key")) for c in features])))

    kinds = [at_levels(flat.groupBy("y", *features).agg(F.count(F.lit(1)).alias("rows")), features) for features in LEVEL_FEATURES]
    counted = cut_lineage(union_all(kinds).groupBy("feature", "key", "y").agg(F.sum("rows").alias("rows")))
    sums = counted.groupBy("feature", "key").agg(
        F.sum("rows").alias("_n"), (F.sum(F.col("y") * F.col("rows")) / F.sum(F.when(F.col("y").isNotNull(), F.col("rows")))).alias("mean"),
        F.min("y").alias("min"), F.max("y").alias("max"))
    every = at_levels(flat, [*chain(*LEVEL_FEATURES)])
    quarters = quantiles(every, "y", [0.25, 0.5, 0.75], ["feature", "key"], names=["q1", "median", "q3"], counted=counted).drop("n")
    level = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1))
    return sums.join(quarters, ["feature", "key"], "left").select(
        "feature", level.alias("level"), F.col("_n").alias("n"), "mean", "min", "q1", "median", "q3", "max")
