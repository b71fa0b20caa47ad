"""Retail jobs over the raw daily tables. Each job is ``f(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding ``<table>.parquet`` for every raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import retail as R
from quarry.operators.relational import union_all
from quarry.sources.sinks import write_table
from quarry.sources.tables import Tables


def build_flat_file(t: Tables) -> DataFrame:
    """The weekly store x item feature table, built lazily from the six raw tables."""
    return R.flat_file(
        R.weekly_sales_returns(t.daily_sales),
        t.products,
        t.stores,
        R.weekly_transactions(t.store_traffic),
        R.weekly_holiday_counts(t.holidays_events),
        R.weekly_price_stats(t.oil_prices),
    )


def weekly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly customer transactions per store, written as table ``weekly_transactions``."""
    weekly = R.weekly_transactions(Tables(spark, tables_dir).store_traffic)
    return write_table(weekly, "weekly_transactions")


def weekly_sales_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sales and attached returns per store, item and promotion state."""
    return R.weekly_sales_returns(Tables(spark, tables_dir).daily_sales)


def weekly_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly average, maximum and minimum oil price."""
    return R.weekly_price_stats(Tables(spark, tables_dir).oil_prices)


def weekly_holiday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of non-transferred holiday rows under the seven locale/type rules."""
    return R.weekly_holiday_counts(Tables(spark, tables_dir).holidays_events)


def weekly_flat_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily tables -> weekly store x item feature table, with its inputs kept as tables.

    The four weekly inputs are written first and the flat file is joined from the stored copies,
    so a lost executor during the final join never recomputes the fact aggregation.
    """
    t = Tables(spark, tables_dir)
    tx = write_table(R.weekly_transactions(t.store_traffic), "weekly_transactions")
    sr = write_table(R.weekly_sales_returns(t.daily_sales), "weekly_sales_returns")
    oil = write_table(R.weekly_price_stats(t.oil_prices), "weekly_price_stats")
    hol = write_table(R.weekly_holiday_counts(t.holidays_events), "weekly_holiday_counts")
    flat = R.flat_file(sr, t.products, t.stores, tx, hol, oil)
    return write_table(flat, "weekly_flat_file")


def store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ranked by total transactions over the whole period."""
    t = Tables(spark, tables_dir)
    return R.store_totals(R.weekly_transactions(t.store_traffic), t.stores)


def family_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-file rows and distinct items per product family."""
    return R.family_profile(build_flat_file(Tables(spark, tables_dir)))


def sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale date with week number, year-week key and distinct sale lines."""
    return R.sales_calendar(Tables(spark, tables_dir).daily_sales)


def weekly_price_gap_fill(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Weekly oil averages with gaps filled from the last ``n`` observed weeks."""
    return R.price_gap_fill(R.weekly_price_stats(Tables(spark, tables_dir).oil_prices), n)


def top_items_per_store(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` items by units sold in each store."""
    return R.top_items_per_store(Tables(spark, tables_dir).daily_sales, k)


def family_return_share(spark: SparkSession, tables_dir: str, min_share: float = 0.0) -> DataFrame:
    """Return share of sale lines per product family."""
    t = Tables(spark, tables_dir)
    return R.family_return_share(t.daily_sales, t.products, min_share)


def approx_weekly_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct items sold per week and store."""
    return R.approx_weekly_distinct_items(Tables(spark, tables_dir).daily_sales)


def approx_store_sales_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of line-level unit sales per store."""
    return R.approx_store_quartiles(Tables(spark, tables_dir).daily_sales)


def units_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per customer transaction per store."""
    t = Tables(spark, tables_dir)
    return R.units_per_transaction(t.daily_sales, R.weekly_transactions(t.store_traffic))


def store_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store list with cleaned city, location, type label and sale-line count."""
    t = Tables(spark, tables_dir)
    return R.store_directory(t.stores, t.daily_sales)


def sales_outlier_mask(spark: SparkSession, tables_dir: str, limit: float = 1000.0) -> DataFrame:
    """Sale lines with implausible quantities blanked out."""
    return R.sales_outlier_mask(Tables(spark, tables_dir).daily_sales, limit)


def segment_rows(spark: SparkSession, tables_dir: str, family: str = "SEAFOOD") -> DataFrame:
    """The 22-column modelling segment of one product family (not written)."""
    return R.segment(build_flat_file(Tables(spark, tables_dir)), family)


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly error of a last-week naive forecast of weekly units per store and item."""
    from quarry.operators.modeling import regression_metrics

    pairs = R.naive_forecast_pairs(R.weekly_units(Tables(spark, tables_dir).daily_sales))
    pairs = pairs.withColumn("year", (F.col("yyyyww") / 100).cast("int"))
    return regression_metrics(pairs, "units", "predicted", by=["year"])


def daily_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw sale lines, quarantine invalid ones with a reason, store the clean lines by date.

    Valid: unit_sales present and not NaN, a known store and a known item; repeated ids are one
    line. The checked lines are materialised once in the checkpoint folder, so the two writes do
    not repeat the dedupe. Clean lines are range-partitioned by (date, id) before the dated write:
    each task writes a few consecutive days and a busy day is split across tasks. Both tables are
    overwritten, so a rerun on the same input leaves them unchanged.
    """
    from quarry.operators.relational import sized_broadcast
    from quarry.session import cut_lineage
    from quarry.sources.tables import SCHEMAS

    t = Tables(spark, tables_dir)
    cols = t.daily_sales.columns
    lines = R.distinct_sale_lines(t.daily_sales)
    stores = t.stores.select("store_nbr").distinct().withColumn("_store_ok", F.lit(True))
    items = t.products.select("item_nbr").distinct().withColumn("_item_ok", F.lit(True))
    j = lines.join(sized_broadcast(stores), "store_nbr", "left").join(sized_broadcast(items), "item_nbr", "left")
    u = F.col("unit_sales")
    reason = (
        F.when(u.isNull() | F.isnan(u), F.lit("null_sales"))
        .when(F.col("_store_ok").isNull(), F.lit("unknown_store"))
        .when(F.col("_item_ok").isNull(), F.lit("unknown_item"))
    )
    checked = cut_lineage(j.select(*cols, reason.alias("reason")))
    write_table(checked.filter(F.col("reason").isNotNull()), "daily_sales_quarantine")
    clean = checked.filter(F.col("reason").isNull()).drop("reason")
    write_table(clean.repartitionByRange("date", "id"), "daily_sales_clean", partition_by=["date"],
                read_schema=SCHEMAS["daily_sales"])
    # The stored table holds exactly these rows; returning the materialised lines avoids listing
    # one folder per day again.
    return clean.select(*cols)


def daily_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw sale lines: position, type, row count, null cells, distinct values.

    Distinct values are counted column by column, so that a task holds the values of one column at a time.
    """
    sales = Tables(spark, tables_dir).daily_sales
    fields = sales.schema.fields
    agg = sales.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    distinct = union_all([
        sales.select(F.col(f.name).alias("v")).distinct().agg(F.lit(i + 1).alias("position"), F.count("v").alias("distinct_values"))
        for i, f in enumerate(fields)
    ])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("type"), F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*").join(distinct, "position")


def weekly_family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units sold and returned, and sale lines, per store and product family."""
    t = Tables(spark, tables_dir)
    return R.weekly_family_sales(t.daily_sales, t.products)
