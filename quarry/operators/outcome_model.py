"""Chance of a 0/1 outcome from yes/no traits, estimated for each row by a model that has not seen it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.models import at_once
from quarry.session import cut_lineage


def held_out_probability(df: DataFrame, outcome: str, traits: Sequence[Column], fold: Column, folds: int = 5, penalty: float = 1e-3) -> DataFrame:
    """Add ``fold`` (1 to ``folds``) and ``probability``, the chance that ``outcome`` is 1.

    The logistic model of a fold is fitted on all rows of the other folds. Rows with equal traits are counted
    first, so fitting works on trait combinations and not on rows. A null trait counts as no. One row of each
    outcome without any trait is added, which keeps chances off 0 and 1 and defines them without other rows.
    """
    marks = F.array(*[F.coalesce(t.cast("double"), F.lit(0.0)) for t in traits])
    rows = df.withColumns({"fold": fold, "_traits": marks})
    counted = rows.groupBy("fold", F.col(outcome).cast("double").alias("label"), "_traits").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    none = [(0, label, [0.0] * len(traits), 1.0) for label in (0.0, 1.0)]
    cells = counted.union(df.sparkSession.createDataFrame(none, "fold int, label double, traits array<double>, weight double"))
    cells = cut_lineage(cells.withColumn("features", array_to_vector("_traits")).drop("_traits"))
    estimator = LogisticRegression(weightCol="weight", regParam=penalty, maxIter=100)
    models = at_once([partial(estimator.fit, cells.filter(F.col("fold") != k)) for k in range(1, folds + 1)])

    chance = F.lit(None).cast("double")
    for k, model in enumerate(models, 1):
        effects = F.array(*[F.lit(float(x)) for x in model.coefficients])
        score = F.aggregate(F.zip_with("_traits", effects, lambda x, y: x * y), F.lit(float(model.intercept)), lambda a, b: a + b)
        chance = F.when(F.col("fold") == k, 1 / (1 + F.exp(-score))).otherwise(chance)
    return rows.withColumn("probability", chance).drop("_traits")
