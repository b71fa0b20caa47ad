"""Boosted one-split trees against boosting that goes through all rows in every round."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import modelling


def test_sales_model_beats_the_mean_over_all_rounds(spark, sf_tiny):
    rows = modelling.sales_boosting_model(spark, sf_tiny).toPandas()
    assert set(rows["split"]) == {"dev", "test"} and np.isfinite(rows["predicted"]).all()
    dev = rows[rows["split"] == "dev"]
    assert np.sqrt((dev["residual"] ** 2).mean()) < dev["actual"].std()
    curve = spark.table("sales_boosting_curve")
    assert curve.count() == 24_000 and curve.filter("cv_rmse is null").count() == 0
    assert spark.table("sales_boosting_model").filter("feature = 'oil_weekly_avg'").count() > 2
