import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import modelling as P


def _planted(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.uniform(0, 1, size=n)
    y = 3.0 * x1 + 0.2 * rng.normal(size=n)
    rows = [(float(a), float(b), float(c), float(t)) for a, b, c, t in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double"), (x1, x2, x3, y)


def test_split_is_stable_and_has_the_planned_shares(spark, sf_small):
    a = P.train_dev_test_split(spark, sf_small)
    b = a.repartition(7).withColumnRenamed("split", "again")
    key = ["yyyyww", "store_nbr", "item_nbr", "onpromotion", "weekly_returns"]
    assert a.join(b, [a[k].eqNullSafe(b[k]) for k in key]).filter(F.col("split") != F.col("again")).count() == 0
    shares = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(shares.values())
    assert n >= 10_000
    assert abs(shares["train"] / n - 0.64) < 0.02 and abs(shares["dev"] / n - 0.16) < 0.02 and abs(shares["test"] / n - 0.20) < 0.02


def test_sales_forest_laws(spark, sf_tiny):
    out = P.sales_forest_model(spark, sf_tiny)
    train = spark.table("sales_forest_scored_train")
    lo, hi, mean_y = train.agg(F.min("actual"), F.max("actual"), F.avg("actual")).collect()[0]
    rows = out.collect()
    assert all(r.predicted is not None and np.isfinite(r.predicted) and lo - 1e-9 <= r.predicted <= hi + 1e-9 for r in rows)
    dev = np.array([(r.actual, r.predicted) for r in rows if r.split == "dev"])
    assert np.sqrt(np.mean((dev[:, 0] - dev[:, 1]) ** 2)) <= np.sqrt(np.mean((dev[:, 0] - mean_y) ** 2))


def test_whole_run_with_a_small_search_budget(spark, sf_tiny):
    out = P.raw_to_tuned_predictions(spark, sf_tiny, n_iter=2, folds=2)
    rows = out.collect()
    assert rows and all(r.split == "test" and r.predicted is not None for r in rows)
    assert len(rows) == P.train_dev_test_split(spark, sf_tiny).filter("split = 'test'").count()


def test_model_table_encodes_items_weeks_and_states(spark, sf_tiny):
    table = P.model_table_prep(spark, sf_tiny)
    rows = table.toPandas()
    assert {"yyyyww", "store_nbr", "item_nbr"} <= set(table.columns) and len(rows)
    for c in ("store_nbr", "item_nbr", "ww", "state"):
        own = [x for x in table.columns if x.startswith(f"{c}_")]
        assert own and (rows[own].sum(axis=1) == 1).all()


def test_model_table_takes_spellings_of_a_city_together(spark, monkeypatch, tmp_path):
    """Made-up shops; columns that differ in case only could not be written."""
    from quarry.operators.retail import SEGMENT_COLUMNS

    types = {"city": "string", "state": "string", "onpromotion": "boolean", "weekly_sales": "double", "weekly_returns": "double"}
    cities = ["Quito", "QUITO", "Quito ", "Ambato"]
    shop = [{c: 1 for c in SEGMENT_COLUMNS if c not in types} | {"store_nbr": i, "yyyyww": 201601, "city": city, "state": city, "weekly_sales": 2.0}
            for i, city in enumerate(cities)]
    schema = ", ".join(f"{c} {types.get(c, 'int')}" for c in SEGMENT_COLUMNS)
    flat = spark.createDataFrame([tuple(r.get(c) for c in SEGMENT_COLUMNS) for r in shop], schema)
    oil = spark.createDataFrame([(dt.date(2016, 1, 1), 40.0)], "date date, dcoilwtico double")
    monkeypatch.setattr(P, "Tables", lambda *_: SimpleNamespace(oil_prices=oil))
    monkeypatch.setattr(P, "build_flat_file", lambda _: flat)
    monkeypatch.setattr(P, "segment", lambda rows, _: rows)
    P.model_table_prep(spark, "").write.parquet(str(tmp_path / "table"))
    rows = spark.read.parquet(str(tmp_path / "table")).orderBy("store_nbr").collect()
    assert [(r.city_quito, r.city_ambato, r.state_quito) for r in rows] == [(1, 0, 1)] * 3 + [(0, 1, 0)]
