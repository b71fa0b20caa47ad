from pyspark.sql import functions as F

from quarry.operators import relational as R


def test_generic_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0, None), (2, "b", None, None), (3, "a", 6.0, 1.0)],
                               "k int, g string, x double, y double")
    assert R.select_by_type(df).columns == ["k", "x", "y"] and R.select_by_type(df, "categorical").columns == ["g"]
    upd = R.update_where(df, F.col("k") > 1, {"x": F.col("k") * 10, "k": F.lit(0)}).orderBy("g", "x").collect()
    assert [(r.k, r.x) for r in upd] == [(1, 2.0), (0, 30.0), (0, 20.0)]
    masked = R.mask_where(df, ["x"], lambda c: c < 5).orderBy("k").collect()
    assert [r.x for r in masked] == [2.0, None, None]
    wide = R.pivot_agg(df, ["g"], "k", [1, 2, 3, 4], F.sum("x")).orderBy("g").collect()
    assert wide[0]["1"] == 2.0 and wide[0]["4"] is None
    means = [r[0] for r in df.orderBy("k").select(R.row_reduce(["x", "y"])).collect()]
    assert means == [2.0, None, 3.5]
    w = R.window_partition_agg(df, ["g"], "x").filter("g = 'a'").collect()
    assert {r.x_avg for r in w} == {4.0} and {r.x_max for r in w} == {6.0}
    left = spark.createDataFrame([(1, 1.0)], "k int, p double")
    assert R.align_columns([df, left], ["k"]).filter("k = 1").collect()[0].p == 1.0
    got = [r[0] for r in df.orderBy("k").select(R.map_lookup("g", {"a": "first"}, "other")).collect()]
    assert got == ["first", "other", "first"]
    ranked = R.slice_rows(df, [F.col("k").desc()], 1, 3).collect()
    assert [r.k for r in ranked] == [2, 1]


def test_distributed_rank_matches_a_window_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id").alias("k")).repartition(13)
    order = [F.col("g").desc(), F.col("k").asc()]
    got = {r.k: r.rank for r in R.rank_rows_distributed(df, order).collect()}
    want = {r.k: r.rank for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == want
