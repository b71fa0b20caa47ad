"""Retail roll-ups: daily point-of-sale lines and dimensions into weekly store x item tables.

Scale notes (the fact table is the only one that grows with the business):

* Re-delivered batches repeat sale lines with the same ``id``. :func:`distinct_sale_lines` brings equal
  ids together before it removes copies. Nearly all ids differ, so looking for copies in each input file
  first would only hold the whole file in memory.
* Weekly measures are conditional sums, so each weekly table is one partial/final aggregation
  (hot items and stores are combined map-side before the shuffle).
* Dimensions (stores, products, weekly oil and holiday tables) are looked up with broadcasts that
  are guarded by a row-count probe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import week_of_year, with_week_keys, year_week
from quarry.operators.relational import left_lookup, rank_rows_distributed, sized_broadcast, top_k_per_group

WEEK_KEYS = ["yyyyww", "ww"]
FLAT_KEY = ["yyyyww", "store_nbr", "item_nbr", "onpromotion", "weekly_returns"]

# Weekly holiday counters: (output column, locale_name, type). Non-transferred rows only.
HOLIDAY_RULES: tuple[tuple[str, str, str], ...] = (
    ("national_ecuador_weekly_holidays", "Ecuador", "Holiday"),
    ("national_ecuador_weekly_additionals", "Ecuador", "Additional"),
    ("national_ecuador_weekly_events", "Ecuador", "Event"),
    ("national_ecuador_weekly_bridges", "Ecuador", "Bridge"),
    ("locale_ambato_weekly_holidays", "Ambato", "Holiday"),
    ("locale_quito_weekly_holidays", "Quito", "Holiday"),
    ("locale_quito_weekly_additionals", "Quito", "Additional"),
)
HOLIDAY_COLUMNS = [name for name, _, _ in HOLIDAY_RULES]

FLAT_COLUMNS = [
    "yyyyww", "ww", "store_nbr", "item_nbr", "onpromotion", "weekly_sales", "weekly_returns",
    "item_family", "item_class", "perishable_item", "city", "state", "store_type", "store_cluster",
    "weekly_transactions", *HOLIDAY_COLUMNS, "oil_weekly_avg", "oil_weekly_max", "oil_weekly_min",
]

# Columns of the modelling segment: the flat file without the three attributes that a single
# product family makes constant or that the model does not use.
SEGMENT_COLUMNS = [c for c in FLAT_COLUMNS if c not in ("item_family", "store_type", "store_cluster")]

# Store type letters and their readable labels.
STORE_TYPE_LABELS: dict[str, str] = {
    "A": "Hypermarket",
    "B": "Supermarket",
    "C": "Neighbourhood",
    "D": "Express",
    "E": "Kiosk",
}


def distinct_sale_lines(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per sale-line ``id`` (copies of a line are identical, so any copy will do)."""
    cols = list(columns) if columns else sales.columns
    if "id" not in cols:
        cols = ["id", *cols]
    return sales.select(*cols).repartition("id").dropDuplicates(["id"])


def weekly_transactions(traffic: DataFrame) -> DataFrame:
    """Weekly customer transactions per store; identical traffic rows count once.

    ``weekly_transactions`` is NULL when every count of the week is NULL.
    """
    days = traffic.select("date", "store_nbr", "transactions").distinct()
    return (
        days.select(
            year_week("date").alias("yyyyww"),
            "store_nbr",
            F.col("transactions").cast("bigint").alias("transactions"),
        )
        .groupBy("yyyyww", "store_nbr")
        .agg(F.sum("transactions").alias("weekly_transactions"))
    )


def _promo_is(state: bool | None):
    p = F.col("onpromotion")
    return p.isNull() if state is None else p.eqNullSafe(F.lit(state))


def weekly_sales_returns(sales: DataFrame, match_promotion: bool = False) -> DataFrame:
    """Weekly sales (unit_sales >= 0) and returns (< 0) per week, store, item and promotion state.

    Each sales group is paired with every returns group of the same week, store and item whatever
    its promotion state (``match_promotion=True`` pairs only equal states); sales groups without
    returns keep a NULL ``weekly_returns``; identical result rows appear once, and weeks with only
    returns give no row.

    Plan: one aggregation per (week, store, item) computes the sums of all three promotion states
    (true, false, NULL) side by side; the pairing is then an in-row explode, so no self-join and no
    extra shuffle is needed, and a hot item only ever meets its own partial aggregates.
    """
    lines = distinct_sale_lines(
        sales.filter(F.col("unit_sales").isNotNull()),
        ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"],
    )
    u = F.col("unit_sales")
    states: list[bool | None] = [True, False, None]
    aggs = []
    for i, s in enumerate(states):
        aggs += [
            F.sum(F.when(_promo_is(s) & (u >= 0), u)).alias(f"s{i}"),
            F.max(F.when(_promo_is(s) & (u >= 0), F.lit(True))).alias(f"hs{i}"),
            F.sum(F.when(_promo_is(s) & (u < 0), u)).alias(f"r{i}"),
        ]
    grouped = (
        with_week_keys(lines)
        .groupBy("yyyyww", "ww", "store_nbr", "item_nbr")
        .agg(*aggs)
    )
    sales_groups = F.array(*[
        F.when(F.col(f"hs{i}"), F.struct(F.lit(s).cast("boolean").alias("p"), F.col(f"s{i}").alias("v"),
                                         F.col(f"r{i}").alias("own_r")))
        for i, s in enumerate(states)
    ])
    # Different returns without nulls.
    all_returns = F.array_except(F.array(*[F.col(f"r{i}") for i in range(3)]), F.array(F.lit(None).cast("double")))
    exploded = grouped.select(
        "yyyyww", "ww", "store_nbr", "item_nbr", F.explode(sales_groups).alias("g"), all_returns.alias("rs")
    ).filter(F.col("g").isNotNull())
    if match_promotion:
        return exploded.select(
            "yyyyww", "ww", "store_nbr", "item_nbr",
            F.col("g.p").alias("onpromotion"),
            F.col("g.v").alias("weekly_sales"),
            F.col("g.own_r").alias("weekly_returns"),
        )
    return exploded.select(
        "yyyyww", "ww", "store_nbr", "item_nbr",
        F.col("g.p").alias("onpromotion"),
        F.col("g.v").alias("weekly_sales"),
        F.explode_outer("rs").alias("weekly_returns"),
    )


def weekly_price_stats(oil: DataFrame) -> DataFrame:
    """Weekly mean (2 decimals, half away from zero), max and min oil price.

    The mean is taken in decimal arithmetic so that prices of 100 and above are kept and rounding
    is exact; a week whose prices are all NULL (or NaN) keeps its row with NULLs.
    """
    price = F.when(~F.isnan("dcoilwtico"), F.col("dcoilwtico"))
    return (
        oil.select(year_week("date").alias("yyyyww"), price.alias("p"))
        .groupBy("yyyyww")
        .agg(
            F.round(F.avg(F.col("p").cast("decimal(24,10)")), 2).cast("decimal(18,2)").alias("oil_weekly_avg"),
            F.max("p").alias("oil_weekly_max"),
            F.min("p").alias("oil_weekly_min"),
        )
    )


def weekly_holiday_counts(
    holidays: DataFrame, rules: Sequence[tuple[str, str, str]] = HOLIDAY_RULES
) -> DataFrame:
    """Per week with any holiday row: counts of non-transferred rows under each rule.

    Rows, not days, are counted; a row keyed in twice counts once.
    """
    rows = holidays.distinct().withColumn("yyyyww", year_week("date"))
    counted = ~F.col("transferred")
    return rows.groupBy("yyyyww").agg(*[
        F.count_if(counted & (F.col("locale_name") == loc) & (F.col("type") == typ)).alias(name)
        for name, loc, typ in rules
    ])


def flat_file(
    sales_returns: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    weekly_tx: DataFrame,
    holiday_counts: DataFrame,
    price_stats: DataFrame,
) -> DataFrame:
    """Enrich weekly sales/returns with item, store, traffic, holiday and oil attributes.

    Every lookup is a left match on a unique key, so the fact keeps exactly its rows. Holiday
    counters are 0 for weeks without a counted holiday; other unmatched attributes stay NULL.
    """
    items = products.select(
        "item_nbr",
        F.col("family").alias("item_family"),
        F.col("class").alias("item_class"),
        F.col("perishable").alias("perishable_item"),
    )
    shops = stores.select(
        "store_nbr", "city", "state", F.col("type").alias("store_type"), F.col("cluster").alias("store_cluster")
    )
    out = left_lookup(sales_returns, items, ["item_nbr"])
    out = left_lookup(out, shops, ["store_nbr"])
    out = left_lookup(out, weekly_tx, ["yyyyww", "store_nbr"])
    out = left_lookup(out, holiday_counts, ["yyyyww"])
    out = left_lookup(out, price_stats, ["yyyyww"])
    out = out.fillna(0, subset=HOLIDAY_COLUMNS)
    return out.select(*FLAT_COLUMNS)


def store_totals(weekly_tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Total transactions per store over the period, with type and cluster, ranked ascending."""
    totals = weekly_tx.groupBy("store_nbr").agg(F.sum("weekly_transactions").alias("total_transactions"))
    shops = stores.select(
        "store_nbr", "city", F.col("type").alias("store_type"), F.col("cluster").alias("store_cluster")
    )
    joined = left_lookup(totals, shops, ["store_nbr"])
    order = [F.col("total_transactions").asc_nulls_last(), F.col("store_nbr").asc()]
    return rank_rows_distributed(joined, order, "rank_asc").select(
        "store_nbr", "total_transactions", "city", "store_type", "store_cluster", "rank_asc"
    )


def family_profile(flat: DataFrame) -> DataFrame:
    """Flat-file rows and distinct items per product family (NULL family for unknown items)."""
    return flat.groupBy("item_family").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("item_nbr").alias("items")
    )


def segment(flat: DataFrame, family: str = "SEAFOOD") -> DataFrame:
    """Rows of one product family (substring, ignoring case and padding) with the 22 model columns."""
    wanted = family.strip().upper()
    fam = F.upper(F.trim(F.col("item_family")))
    return flat.filter(fam.contains(wanted)).select(*SEGMENT_COLUMNS)


def sales_calendar(sales: DataFrame) -> DataFrame:
    """Every sale date with its week number, year-week key and number of distinct sale lines."""
    return (
        sales.groupBy("date")
        .agg(F.count_distinct("id").alias("lines"))
        .select("date", week_of_year("date").alias("ww"), year_week("date").alias("yyyyww"), "lines")
    )


def price_gap_fill(price_stats: DataFrame, n: int = 1) -> DataFrame:
    """Fill weeks without an oil price from the mean of the last ``n`` observed weekly means.

    The weekly table has at most 54 rows a year, so the ordered windows below run over a small,
    bounded input. Filled values never feed later fills.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    avg = F.col("oil_weekly_avg").cast("double")
    base = price_stats.select("yyyyww", avg.alias("avg"))
    observed_order = Window.partitionBy(F.col("avg").isNull()).orderBy("yyyyww")
    rolling = F.avg("avg").over(observed_order.rowsBetween(-(n - 1), 0))
    with_roll = base.withColumn("roll", F.when(F.col("avg").isNotNull(), rolling))
    before = Window.orderBy("yyyyww").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.last("roll", ignorenulls=True).over(before)
    filled = F.coalesce(F.col("avg"), prior)
    return with_roll.select(
        "yyyyww",
        filled.alias("oil_weekly_avg_filled"),
        (F.col("avg").isNull() & filled.isNotNull()).alias("was_filled"),
    )


def top_items_per_store(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most units sold (unit_sales >= 0) in each store."""
    lines = distinct_sale_lines(sales, ["id", "store_nbr", "item_nbr", "unit_sales"])
    units = (
        lines.filter(F.col("unit_sales") >= 0)
        .groupBy("store_nbr", "item_nbr")
        .agg(F.sum("unit_sales").alias("units"))
    )
    ranked = top_k_per_group(
        units, ["store_nbr"], [F.col("units").desc_nulls_last(), F.col("item_nbr").asc()], k
    )
    return ranked.select("store_nbr", "rank", "item_nbr", "units")


def family_return_share(sales: DataFrame, products: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Share of sale lines that are returns per normalised product family."""
    lines = distinct_sale_lines(
        sales.filter(F.col("unit_sales").isNotNull()), ["id", "item_nbr", "unit_sales"]
    )
    fams = products.select("item_nbr", F.upper(F.trim("family")).alias("family"))
    joined = left_lookup(lines, fams, ["item_nbr"])
    out = joined.groupBy("family").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("unit_sales") < 0).alias("return_lines"),
    )
    out = out.withColumn("return_share", F.col("return_lines") / F.col("lines"))
    return out.filter(F.col("return_share") >= F.lit(min_share))


def approx_weekly_distinct_items(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct items sold (unit_sales > 0) per week and store.

    Uses mergeable HLL sketches: copies of a line do not change a sketch, so no dedupe shuffle is
    needed, and below a few hundred items the sketch keeps exact hashes. With ``lg_config_k=12``
    the relative standard error beyond that is about 1.6%.
    """
    item = F.when(F.col("unit_sales") > 0, F.col("item_nbr"))
    estimate = F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("bigint")
    return (
        sales.select(year_week("date").alias("yyyyww"), "store_nbr", item.alias("item"))
        .groupBy("yyyyww", "store_nbr")
        .agg(F.hll_sketch_agg("item", lg_config_k).alias("sk"))
        .select("yyyyww", "store_nbr", estimate.alias("items_approx"))
    )


def approx_store_quartiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median and q3 of line-level unit_sales per store (rank error 1/accuracy)."""
    lines = distinct_sale_lines(sales.filter(F.col("unit_sales").isNotNull()), ["id", "store_nbr", "unit_sales"])
    qs = F.percentile_approx("unit_sales", [0.25, 0.5, 0.75], accuracy)
    return (
        lines.groupBy("store_nbr")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select("store_nbr", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def units_per_transaction(sales: DataFrame, weekly_tx: DataFrame) -> DataFrame:
    """Weekly units sold per customer transaction per store, NULL with a reason when undefined."""
    lines = distinct_sale_lines(sales, ["id", "date", "store_nbr", "unit_sales"])
    units = (
        lines.select(year_week("date").alias("yyyyww"), "store_nbr", "unit_sales")
        .groupBy("yyyyww", "store_nbr")
        .agg(F.coalesce(F.sum(F.when(F.col("unit_sales") >= 0, F.col("unit_sales"))), F.lit(0.0)).alias("units"))
    )
    joined = left_lookup(units, weekly_tx, ["yyyyww", "store_nbr"])
    wt = F.col("weekly_transactions")
    return joined.select(
        "yyyyww",
        "store_nbr",
        "units",
        "weekly_transactions",
        F.when(wt.isNotNull() & (wt != 0), F.col("units") / wt).alias("ratio"),
        F.when(wt.isNull(), F.lit("no_traffic")).when(wt == 0, F.lit("zero_traffic")).alias("reason"),
    )


def store_directory(
    stores: DataFrame, sales: DataFrame, type_labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Stores with a cleaned city, a readable location, a type label and their sale-line count."""
    spark = stores.sparkSession
    labels = type_labels if type_labels is not None else STORE_TYPE_LABELS
    lookup = spark.createDataFrame(list(labels.items()), "type string, type_label string")
    lines = sales.groupBy("store_nbr").agg(F.count_distinct("id").alias("sale_lines"))
    city_clean = F.upper(F.trim("city"))
    out = stores.select(
        "store_nbr",
        city_clean.alias("city_clean"),
        F.concat_ws(", ", city_clean, F.col("state")).alias("location"),
        "type",
    )
    out = out.join(F.broadcast(lookup), "type", "left")
    out = out.join(lines, "store_nbr", "left")
    return out.select(
        "store_nbr",
        "city_clean",
        "location",
        F.coalesce("type_label", F.lit("Unknown")).alias("type_label"),
        F.coalesce("sale_lines", F.lit(0)).cast("bigint").alias("sale_lines"),
    )


def sales_outlier_mask(sales: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Blank out |unit_sales| above ``limit`` (and NaN), keeping every distinct sale line."""
    lines = distinct_sale_lines(sales, ["id", "date", "store_nbr", "item_nbr", "unit_sales"])
    u = F.col("unit_sales")
    clean = F.when(~F.isnan(u) & (F.abs(u) <= F.lit(limit)), u)
    return lines.select(
        "id", "date", "store_nbr", "item_nbr",
        clean.alias("unit_sales_clean"),
        (u.isNotNull() & clean.isNull()).alias("masked"),
    )


def previous_year_week(yyyyww):
    """The calendar week before ``yyyyww`` (week 1 follows the last week of the previous year)."""
    year = (yyyyww / 100).cast("int")
    ww = yyyyww - year * 100
    last_of_prev = year_week(F.make_date(year - 1, F.lit(12), F.lit(31)))
    return F.when(ww > 1, yyyyww - 1).otherwise(last_of_prev).cast("int")


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units sold (unit_sales >= 0) per week, store and item, for groups with any non-null sale."""
    lines = distinct_sale_lines(
        sales.filter(F.col("unit_sales").isNotNull()), ["id", "date", "store_nbr", "item_nbr", "unit_sales"]
    )
    return (
        lines.select(year_week("date").alias("yyyyww"), "store_nbr", "item_nbr", "unit_sales")
        .groupBy("yyyyww", "store_nbr", "item_nbr")
        .agg(F.sum(F.when(F.col("unit_sales") >= 0, F.col("unit_sales"))).alias("units"))
    )


def naive_forecast_pairs(units: DataFrame) -> DataFrame:
    """Attach last week's units of the same store and item as a stand-in prediction."""
    prev = units.select(
        "store_nbr", "item_nbr", F.col("yyyyww").alias("prev_yyyyww"), F.col("units").alias("predicted")
    )
    cur = units.withColumn("prev_yyyyww", previous_year_week(F.col("yyyyww")))
    return cur.join(prev, ["store_nbr", "item_nbr", "prev_yyyyww"], "left").drop("prev_yyyyww")


def weekly_family_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly units sold (>= 0), units returned (< 0) and distinct sale lines per store and family.

    Families are trimmed and upper-cased so spelling variants meet; unknown items form a NULL
    family. Repeated ids count once; NULL quantities count as lines only.
    """
    lines = distinct_sale_lines(sales, ["id", "date", "store_nbr", "item_nbr", "unit_sales"])
    fams = products.select("item_nbr", F.upper(F.trim("family")).alias("family"))
    u = F.col("unit_sales")
    return (
        left_lookup(lines, fams, ["item_nbr"])
        .groupBy(year_week("date").alias("yyyyww"), "store_nbr", "family")
        .agg(
            F.coalesce(F.sum(F.when(u >= 0, u)), F.lit(0.0)).alias("units_sold"),
            F.coalesce(F.sum(F.when(u < 0, u)), F.lit(0.0)).alias("units_returned"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
