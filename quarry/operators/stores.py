"""Comparing stores: weekly units year over year, and the ranges of items that stores sell.

Sale lines are reduced to one small row per store and week, or per store and item, before anything is
compared. Comparisons then work on whole arrays: a list of weeks per store and year, a sorted list of
items per store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import week_of_year, year_week
from quarry.operators.relational import sized_broadcast
from quarry.operators.retail import distinct_sale_lines
from quarry.session import cut_lineage

WEEKS = 54


def entrywise(a: str, b: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Two lists combined entry by entry; an entry that is null on either side gives null."""
    return F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() & y.isNotNull(), combine(x, y)))


def list_total(c: Column) -> Column:
    """Sum of the non-null entries of a list."""
    return F.aggregate(c, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def yearly_units(sales: DataFrame) -> DataFrame:
    """Units sold per store and calendar year as a list with one entry for each of 54 weeks.

    Returns and unknown quantities don't count; a week without any other line is null.
    """
    sold = F.when((F.col("unit_sales") >= 0) & ~F.isnan("unit_sales"), F.col("unit_sales"))
    weekly = (
        distinct_sale_lines(sales, ["id", "date", "store_nbr", "unit_sales"])
        .groupBy("store_nbr", F.year("date").alias("year"), week_of_year("date").alias("ww"))
        .agg(F.round(F.sum(sold), 3).alias("units"))
    )
    by_week = F.map_from_entries(F.collect_list(F.struct("ww", "units")))
    dense = F.transform(F.sequence(F.lit(1), F.lit(WEEKS)), lambda w: F.try_element_at("by_week", w))
    return weekly.groupBy("store_nbr", "year").agg(by_week.alias("by_week")).select("store_nbr", "year", dense.alias("units"))


def store_year_over_year(sales: DataFrame) -> DataFrame:
    """Each store's weeks beside the same weeks of the year before.

    ``change`` and ``ratio`` are lists like ``units``; ``like_for_like`` compares the totals of the weeks that
    both years have.
    """
    before = Window.partitionBy("store_nbr").orderBy("year")
    follows = F.lag("year").over(before) == F.col("year") - 1
    unknown = F.array_repeat(F.lit(None).cast("double"), WEEKS)
    both = yearly_units(sales).withColumn("previous_units", F.when(follows, F.lag("units").over(before)).otherwise(unknown))
    now = list_total(entrywise("units", "previous_units", lambda x, y: x))
    then = list_total(entrywise("units", "previous_units", lambda x, y: y))
    return both.select(
        "store_nbr", "year", "units", "previous_units",
        entrywise("units", "previous_units", lambda x, y: F.round(x - y, 3)).alias("change"),
        entrywise("units", "previous_units", lambda x, y: F.when(y != 0, x / y)).alias("ratio"),
        F.when(then != 0, now / then).alias("like_for_like"),
    )


def store_ranges(sales: DataFrame) -> DataFrame:
    """The sorted items that each store has sold; its size is bounded by the number of products."""
    sold = sales.filter((F.col("unit_sales") > 0) & ~F.isnan("unit_sales")).select("store_nbr", "item_nbr").distinct()
    return sold.groupBy("store_nbr").agg(F.array_sort(F.collect_list("item_nbr")).alias("items"))


def store_range_overlap(sales: DataFrame, max_broadcast_stores: int = 2_000) -> DataFrame:
    """For every two stores the items that both sell and those that only one sells.

    The result has a row for every pair of stores, so pairs are formed from one row per store.
    """
    ranges = cut_lineage(store_ranges(sales))
    a = ranges.select(F.col("store_nbr").alias("store_a"), F.col("items").alias("a"))
    b = ranges.select(F.col("store_nbr").alias("store_b"), F.col("items").alias("b"))
    pairs = a.join(sized_broadcast(b, max_broadcast_stores), F.col("store_a") < F.col("store_b"))
    compared = pairs.select(
        "store_a", "store_b", F.array_intersect("a", "b").alias("shared"),
        F.array_except("a", "b").alias("only_a"), F.array_except("b", "a").alias("only_b"),
    )
    either = F.size("shared") + F.size("only_a") + F.size("only_b")
    return compared.withColumn("n_either", either.cast("long")).withColumn("overlap", F.size("shared") / F.col("n_either"))


def week_before(yyyyww: Column) -> Column:
    """The key of the calendar week before: the last week of the old year comes before week 1."""
    last_day = F.make_date(F.floor(yyyyww / 100).cast("int") - 1, F.lit(12), F.lit(31))
    return F.when(yyyyww % 100 > 1, yyyyww - 1).otherwise(year_week(last_day))


def weekly_bestseller_moves(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each store's ``k`` best-selling items per week beside the week before.

    ``previous_places`` says where each item stood then, ``entered`` and ``dropped`` which items are new or gone.
    """
    sold = distinct_sale_lines(sales.filter((F.col("unit_sales") > 0) & ~F.isnan("unit_sales")), ["id", "date", "store_nbr", "item_nbr", "unit_sales"])
    units = sold.groupBy(year_week("date").alias("yyyyww"), "store_nbr", "item_nbr").agg(F.round(F.sum("unit_sales"), 3).alias("units"))
    best_first = Window.partitionBy("yyyyww", "store_nbr").orderBy(F.desc("units"), "item_nbr")
    top = units.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= k)
    places = F.array_sort(F.collect_list(F.struct("place", "item_nbr")))
    lists = top.groupBy("yyyyww", "store_nbr").agg(F.transform(places, lambda x: x["item_nbr"]).alias("bestsellers"))
    weeks = Window.partitionBy("store_nbr").orderBy("yyyyww")
    follows = F.lag("yyyyww").over(weeks) == week_before(F.col("yyyyww"))
    both = lists.withColumn("previous", F.when(follows, F.lag("bestsellers").over(weeks)).otherwise(F.array().cast("array<bigint>")))
    place = F.transform("bestsellers", lambda item: F.nullif(F.array_position(F.col("previous"), item).cast("int"), F.lit(0)))
    return both.select(
        "yyyyww", "store_nbr", "bestsellers", place.alias("previous_places"),
        F.array_except("bestsellers", "previous").alias("entered"), F.array_except("previous", "bestsellers").alias("dropped"),
    )
