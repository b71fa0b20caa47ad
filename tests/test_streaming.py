import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import retail as R
from quarry.functions.calendar import year_week
from quarry.sources.tables import Tables
from quarry.streaming import weekly as W
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_traffic_stream_equals_batch_and_survives_restart(spark, odd_dir):
    batch = R.weekly_transactions(Tables(spark, odd_dir).store_traffic)
    first = _rows(W.weekly_traffic_stream(spark, odd_dir))
    assert first == _rows(batch.select("yyyyww", "store_nbr", "weekly_transactions"))
    assert _rows(W.weekly_traffic_stream(spark, odd_dir)) == first


def test_sales_stream_equals_batch_grouping(spark, odd_dir):
    sales = Tables(spark, odd_dir).daily_sales.dropDuplicates(["id"])
    u = F.col("unit_sales")
    batch = sales.groupBy(year_week("date").alias("yyyyww"), "store_nbr").agg(
        F.coalesce(F.sum(F.when(u >= 0, u)), F.lit(0.0)).alias("units_sold"),
        F.coalesce(F.sum(F.when(u < 0, u)), F.lit(0.0)).alias("units_returned"),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("item_nbr").alias("items"))
    got = W.weekly_sales_stream(spark, odd_dir)
    exp = {(r.yyyyww, r.store_nbr): r for r in batch.collect()}
    res = {(r.yyyyww, r.store_nbr): r for r in got.collect()}
    assert set(exp) == set(res)
    for k, e in exp.items():
        g = res[k]
        assert (g.lines, g.items) == (e.lines, e.items)
        assert abs(g.units_sold - e.units_sold) < 1e-6 and abs(g.units_returned - e.units_returned) < 1e-6
    again = {(r.yyyyww, r.store_nbr): (r.lines, r.items) for r in W.weekly_sales_stream(spark, odd_dir).collect()}
    assert again == {k: (v.lines, v.items) for k, v in res.items()}


def test_upsert_equals_whole_table_grouping_and_is_idempotent(spark, odd_dir):
    sales = Tables(spark, odd_dir).daily_sales.dropDuplicates(["id"]).filter(F.col("unit_sales").isNotNull())
    u = F.col("unit_sales")
    from quarry.functions.calendar import week_of_year

    expected = sales.groupBy(year_week("date").alias("yyyyww"), week_of_year("date").alias("ww"), "store_nbr",
                             "item_nbr", "onpromotion").agg(
        F.sum(F.when(u >= 0, u)).alias("weekly_sales"), F.sum(F.when(u < 0, u)).alias("weekly_returns"))
    first = W.weekly_sales_upsert(spark, odd_dir, days_per_merge=400)
    assert _rows(first.select(*expected.columns).withColumn("weekly_sales", F.round("weekly_sales", 6)).withColumn("weekly_returns", F.round("weekly_returns", 6))) == \
        _rows(expected.withColumn("weekly_sales", F.round("weekly_sales", 6)).withColumn("weekly_returns", F.round("weekly_returns", 6)))
    before = first.count()
    state = W.WeeklySalesState(spark, first.inputFiles()[0].split("/weeks/")[0])
    # Replaying lines that were already merged must change nothing.
    state.merge(Tables(spark, odd_dir).daily_sales.limit(500), "replay")
    assert W.weekly_sales_from_state(state).count() == before
    again = W.weekly_sales_upsert(spark, odd_dir, days_per_merge=400)
    assert again.count() == before


def test_sales_stream_resumes_over_new_files(spark, odd_dir, tmp_path):
    import shutil

    from quarry.sources.tables import table_path

    folder = tmp_path / "tables"
    target = folder / "daily_sales.parquet"
    sales = Tables(spark, odd_dir).daily_sales
    cut1, cut2 = "2014-06-01", "2016-01-01"
    parts = [sales.filter(F.col("date") < cut1), sales.filter((F.col("date") >= cut1) & (F.col("date") < cut2)),
             sales.filter(F.col("date") >= cut2)]
    staging = tmp_path / "staging"
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(staging / str(i)))
    target.mkdir(parents=True)

    def publish(i):
        src = [p for p in (staging / str(i)).iterdir() if p.name.endswith(".parquet")][0]
        shutil.copy(src, target / f"part-{i}.parquet")

    publish(0)
    first = {(r.yyyyww, r.store_nbr): r.lines for r in W.weekly_sales_stream(spark, str(folder)).collect()}
    publish(1)
    publish(2)
    final = W.weekly_sales_stream(spark, str(folder))
    expected = sales.dropDuplicates(["id"]).groupBy(year_week("date").alias("yyyyww"), "store_nbr").agg(
        F.count(F.lit(1)).alias("lines"))
    assert {(r.yyyyww, r.store_nbr): r.lines for r in final.collect()} == {
        (r.yyyyww, r.store_nbr): r.lines for r in expected.collect()}
    assert len(first) < len({(r.yyyyww, r.store_nbr) for r in expected.collect()})
    assert table_path(str(folder), "daily_sales").endswith("daily_sales.parquet")


SALES = "id long, date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean, loaded_at timestamp"


def _sales(spark, rows):
    """Sale lines from (id, day of May 2016, units, day of loading)."""
    at = lambda day: dt.datetime(2016, 5, day, 12)
    return spark.createDataFrame([(i, at(day).date(), 1, 2, units, None, at(loaded)) for i, day, units, loaded in rows], SALES)


@pytest.mark.parametrize("stopped_at", ["commit", "totals"])
def test_merge_repeated_after_a_stop_counts_once(spark, tmp_path, monkeypatch, stopped_at):
    """A merge that stopped between its writes has left lines behind; they must not count."""
    state = W.WeeklySalesState(spark, str(tmp_path))
    state.merge(_sales(spark, [(0, 4, 1.0, 4)]), "first")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(W.WeeklySalesState, "commit", stop) if stopped_at == "commit" else patched.setattr(W.F, "when", stop)
        with pytest.raises(KeyboardInterrupt):
            state.merge(_sales(spark, [(1, 4, 10.0, 5), (9, 20, 10.0, 5)]), "second")
    resumed = W.WeeklySalesState(spark, str(tmp_path))
    assert [(r.sold, r.lines) for r in resumed.grain().collect()] == [(1.0, 1)]
    resumed.merge(_sales(spark, [(1, 4, 10.0, 5), (2, 4, 10.0, 5), (0, 4, 1.0, 5)]), "second")
    assert [(r.sold, r.lines) for r in resumed.grain().collect()] == [(21.0, 3)]


def test_upsert_takes_up_changed_days(spark, tmp_path):
    """Rows replaced by as many others, in another week, and a late day between two merged ones."""
    path = str(tmp_path / "daily_sales.parquet")
    weeks = lambda: {r.yyyyww: r.weekly_sales for r in W.weekly_sales_upsert(spark, str(tmp_path), days_per_merge=1).collect()}
    _sales(spark, [(1, 4, 1.0, 4), (2, 4, 2.0, 10)]).write.parquet(path)
    assert weeks() == {201619: 3.0}
    _sales(spark, [(1, 12, 5.0, 4), (2, 4, 2.0, 10), (3, 4, 4.0, 7)]).write.mode("overwrite").parquet(path)
    assert weeks() == weeks() == {201619: 6.0, 201620: 5.0}


def test_streams_start_afresh_when_their_input_was_rewritten(spark, tmp_path):
    sales, traffic = (str(tmp_path / f"{name}.parquet") for name in ("daily_sales", "store_traffic"))
    for n in (50, 200):
        pq.write_table(_sales(spark, [(i, 4, 1.0, 4) for i in range(n)]).toArrow(), sales)
        day = spark.createDataFrame([(dt.date(2016, 5, 4), 1, n)], "date date, store_nbr long, transactions int")
        pq.write_table(day.toArrow(), traffic)
        for _ in range(2):
            assert [r.lines for r in W.weekly_sales_stream(spark, str(tmp_path)).collect()] == [n]
            assert [r.weekly_transactions for r in W.weekly_traffic_stream(spark, str(tmp_path)).collect()] == [n]


def test_streams_take_many_small_files_together(spark, tmp_path):
    """A micro-batch for every file would make a backlog of small files endless."""
    _sales(spark, [(i, 4, 1.0, 4) for i in range(40)]).repartition(8).write.parquet(str(tmp_path / "daily_sales.parquet"))
    days = spark.range(1, 9).select(F.make_date(F.lit(2016), F.lit(5), F.col("id").cast("int")).alias("date"), F.lit(1).cast("long").alias("store_nbr"),
                                    F.lit(3).alias("transactions"))
    days.repartition(8).write.parquet(str(tmp_path / "store_traffic.parquet"))
    assert [r.lines for r in W.weekly_sales_stream(spark, str(tmp_path)).collect()] == [40]
    assert sum(r.weekly_transactions for r in W.weekly_traffic_stream(spark, str(tmp_path)).collect()) == 24
    for name in ("weekly_sales", "weekly_traffic"):
        progress = W.output_path(spark, "streams", name, W._tag(str(tmp_path)), "0", "progress", "commits")
        assert [f.name for f in Path(progress.removeprefix("file:")).iterdir() if f.name.isdigit()] == ["0"]
