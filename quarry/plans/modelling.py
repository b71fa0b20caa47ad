"""Sales modelling on the weekly flat file: splits, feature selection, models, neighbours, tuning.

The target is ln(1 + weekly_sales). Every job rebuilds the flat file lazily from the raw tables,
materialises the modelling rows once in the checkpoint folder (the fits read them many times), and
runs its fits as Spark ML jobs.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models as M
from quarry.operators import selection as S
from quarry.operators.deep_forest import forest_predictions
from quarry.operators.encoding import cap, one_hot
from quarry.operators.levels import distinct_levels
from quarry.operators.modeling import regression_metrics
from quarry.operators.neighbours import knn_regress
from quarry.operators.quantiles import quantiles
from quarry.operators.relational import attach_row, left_lookup
from quarry.operators.retail import FLAT_KEY, price_gap_fill, segment, weekly_price_stats
from quarry.operators.stumps import fit_stumps
from quarry.plans.flat_file_analysis import FEATURES, NUMERIC, CATEGORICAL, flat_with_double_oil
from quarry.plans.retail import build_flat_file
from quarry.session import cut_lineage, output_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import Tables

TARGET = "y"
KNN_FEATURES = ["weekly_transactions", "national_ecuador_weekly_additionals", "oil_weekly_max"]
# Weeks of the April 2016 earthquake, flagged as an event in the model table.
EVENT_WEEKS = [201616, 201617, 201618, 201619]


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-file rows with the key, split, features (doubles) and target y, stored once."""
    flat = flat_with_double_oil(spark, tables_dir, materialise=False)
    rows = M.as_training_frame(flat, FEATURES, F.log1p(F.col("weekly_sales")), keep=FLAT_KEY)
    rows = rows.withColumn("split", M.split_column(FLAT_KEY)).withColumnRenamed("label", TARGET)
    return cut_lineage(_spread(rows))


def _spread(df: DataFrame) -> DataFrame:
    """Balance rows before iterative fits: as many partitions as shuffles have, at least one for each core."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed(TARGET, "label")


def train_dev_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flat-file row with its split (train 64%, dev 16%, test 20%) by a hash of its key."""
    flat = build_flat_file(Tables(spark, tables_dir))
    return flat.select(*FLAT_KEY, M.split_column(FLAT_KEY).alias("split"))


def model_table_prep(spark: SparkSession, tables_dir: str, family: str = "SEAFOOD") -> DataFrame:
    """The numeric model table of one family segment.

    Cleaning: missing returns become 0; the promotion flag becomes 0/1 with 2 for unknown; missing
    weekly oil means are filled from the previous observed week; missing traffic takes the store's
    median week; spellings of a city or state that differ in case or padding only are one. Encoding: one 0/1 column per store, item, week of the year, item class,
    city, state and promotion code, beside the row's key; an earthquake-week flag, capped holiday counters; target y = ln(1 + weekly_sales).
    """
    t = Tables(spark, tables_dir)
    seg = segment(build_flat_file(t), family)
    filled_oil = price_gap_fill(weekly_price_stats(t.oil_prices)).select("yyyyww", "oil_weekly_avg_filled")
    seg = left_lookup(seg, filled_oil, ["yyyyww"])
    store_median = quantiles(seg, "weekly_transactions", [0.5], ["store_nbr"], names=["_tx_median"]).drop("n")
    seg = left_lookup(seg, store_median, ["store_nbr"])
    promo_code = F.coalesce(F.col("onpromotion").cast("int"), F.lit(2))
    cleaned = seg.select(
        *FLAT_KEY,
        F.log1p("weekly_sales").alias(TARGET),
        F.coalesce(F.col("weekly_returns"), F.lit(0.0)).alias("returns"),
        F.coalesce(F.col("weekly_transactions").cast("double"), F.col("_tx_median")).alias("transactions"),
        F.col("oil_weekly_avg_filled").alias("oil_avg"),
        F.coalesce(F.col("oil_weekly_max"), F.col("oil_weekly_avg_filled")).alias("oil_max"),
        F.coalesce(F.col("oil_weekly_min"), F.col("oil_weekly_avg_filled")).alias("oil_min"),
        F.col("yyyyww").isin(EVENT_WEEKS).cast("int").alias("earthquake"),
        *[cap(c, 3).alias(c) for c in ("national_ecuador_weekly_holidays", "national_ecuador_weekly_additionals",
                                       "national_ecuador_weekly_events", "national_ecuador_weekly_bridges",
                                       "locale_ambato_weekly_holidays", "locale_quito_weekly_holidays",
                                       "locale_quito_weekly_additionals")],
        promo_code.alias("promo_code"), "ww", "item_class", "perishable_item",
        *[F.lower(F.trim(c)).alias(c) for c in ("city", "state")],
    )
    cleaned = cut_lineage(cleaned)
    encoded = ["ww", "item_class", "city", "state", "promo_code"]
    dummies = []
    for c in ("store_nbr", "item_nbr", *encoded):
        dummies += one_hot(c, distinct_levels(cleaned, c))
    return cleaned.select(*[c for c in cleaned.columns if c not in encoded], *dummies)


def _selection_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flat_with_double_oil(spark, tables_dir, materialise=False).withColumn(TARGET, F.log1p(F.col("weekly_sales")))
    return cut_lineage(_spread(flat.select(TARGET, *FEATURES).filter(F.col(TARGET).isNotNull())))


def lasso_selection(spark: SparkSession, tables_dir: str, alpha: float = 0.01) -> DataFrame:
    """Lasso coefficients of log weekly sales on the unscaled features; kept when non-zero."""
    return S.lasso_selection(spark, _selection_input(spark, tables_dir), TARGET, FEATURES, alpha)


def forest_importance_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest importances; features at or above the mean importance are kept."""
    return S.forest_importance_selection(spark, _selection_input(spark, tables_dir), TARGET, FEATURES)


def boosting_importance_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosting importances (100 rounds, depth 3); at or above the mean are kept."""
    return S.boosting_importance_selection(spark, _selection_input(spark, tables_dir), TARGET, FEATURES)


def svr_selection(spark: SparkSession, tables_dir: str, c: float = 0.01) -> DataFrame:
    """Linear SVR coefficients (C = 0.01); features at or above the mean |coefficient| are kept."""
    return S.svr_selection(spark, _selection_input(spark, tables_dir), TARGET, FEATURES, c)


def feature_vote(spark: SparkSession, tables_dir: str, min_votes: int = 2) -> DataFrame:
    """Votes of the four selectors per feature; features with at least ``min_votes`` are kept."""
    rows = _selection_input(spark, tables_dir)
    selections = {
        "lasso": S.lasso_selection(spark, rows, TARGET, FEATURES),
        "forest": S.forest_importance_selection(spark, rows, TARGET, FEATURES),
        "boosting": S.boosting_importance_selection(spark, rows, TARGET, FEATURES),
        "svr": S.svr_selection(spark, rows, TARGET, FEATURES),
    }
    selections = {k: cut_lineage(v) for k, v in selections.items()}
    return S.feature_vote(selections, min_votes)


def sales_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the chosen forest (500 trees, a third of the features per split, leaves >= 5 rows, any depth) on
    the training weeks; write the model and the scored train, dev and test tables; return dev and
    test predictions."""
    rows = _labelled(model_rows(spark, tables_dir)).withColumn("_fit", F.col("split") == "train")
    predicted, model = forest_predictions(rows, FEATURES, "label", "_fit", trees=500, least=5)
    write_table(model, "sales_forest_model")
    scored = cut_lineage(predicted.select(*FLAT_KEY, "split", F.col("label").alias("actual"), "predicted",
                                          (F.col("label") - F.col("predicted")).alias("residual")))
    for split in ("train", "dev", "test"):
        write_table(scored.filter(F.col("split") == split), f"sales_forest_scored_{split}")
    return scored.filter(F.col("split") != "train")


def sales_boosting_model(spark: SparkSession, tables_dir: str, rounds: int = 24_000, rate: float = 0.001, folds: int = 5) -> DataFrame:
    """Log weekly sales predicted by boosted one-split trees, as many as cross-validation finds best.

    Writes the error after each round (``sales_boosting_curve``) and the fitted effects of every feature
    (``sales_boosting_model``); returns dev and test predictions.
    """
    rows = _labelled(model_rows(spark, tables_dir)).withColumn("_fold", F.floor(M.unit_hash(13, FLAT_KEY) * folds).cast("int"))
    model, curve = fit_stumps(rows.filter(F.col("split") == "train"), FEATURES, folds=folds, rounds=rounds, rate=rate)
    errors = [(i, float(error)) for i, error in enumerate(curve, 1)]
    write_table(spark.createDataFrame(errors, "round int, cv_rmse double"), "sales_boosting_curve")
    steps = [("(start)", None, model.start), *model.steps()]
    write_table(spark.createDataFrame(steps, "feature string, up_to double, effect double"), "sales_boosting_model")
    scored = rows.filter(F.col("split") != "train").withColumn("predicted", model.predict())
    return scored.select(*FLAT_KEY, "split", F.col("label").alias("actual"), "predicted", (F.col("label") - F.col("predicted")).alias("residual"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten regressors fitted on train rows, ranked by dev RMSE, with train and dev metrics."""
    rows = _labelled(model_rows(spark, tables_dir))
    fit_rows = rows.filter(F.col("split").isin("train", "dev"))
    train = rows.filter(F.col("split") == "train")
    zoo = M.model_zoo()
    fitted = M.at_once([partial(M.fit_model, FEATURES, estimator, train) for estimator in zoo.values()])
    scored = [M.score(model, fit_rows, ["split"]).withColumn("model", F.lit(name)) for name, model in zip(zoo, fitted)]
    for name, tries, least in (("random_forest", len(FEATURES) // 3, 5), ("random_forest_sqrt", math.isqrt(len(FEATURES)), 3)):
        marked = fit_rows.select("split", "label", *FEATURES, (F.col("split") == "train").alias("_fit"))
        predicted, _ = forest_predictions(marked, FEATURES, "label", "_fit", trees=500, tries=tries, least=least, keep=False)
        scored.append(predicted.select("split", F.col("label").alias("actual"), "predicted",
                                       (F.col("label") - F.col("predicted")).alias("residual"), F.lit(name).alias("model")))
    knn = _knn_scores(rows, ("train", "dev")).select("split", "actual", "predicted").withColumn("model", F.lit("nearest_neighbour"))
    scored.append(knn.withColumn("residual", F.col("actual") - F.col("predicted")))
    medians = _train_medians(rows)
    scaled_train, scaled_rows, scaled_cols = _scaled(rows, FEATURES, medians)
    kr = M.kernel_ridge(scaled_train, scaled_rows.filter(F.col("split").isin("train", "dev")), scaled_cols, ["split"])
    scored.append(kr.withColumn("model", F.lit("kernel_ridge")))
    all_scored = scored[0]
    for s in scored[1:]:
        all_scored = all_scored.unionByName(s.select(*all_scored.columns))
    return M.leaderboard(cut_lineage(all_scored))


def boosting_curve(spark: SparkSession, tables_dir: str, rounds: int = 200, folds: int = 5) -> DataFrame:
    """Cross-validated RMSE of gradient boosting after each round on train rows; best round flagged."""
    rows = _labelled(model_rows(spark, tables_dir)).filter(F.col("split") == "train")
    rows = rows.withColumn("_fold", F.floor(M.unit_hash(11, FLAT_KEY) * folds).cast("int"))
    return M.boosting_curve(cut_lineage(rows), FEATURES, rounds=rounds, folds=folds)


def _scaled(rows: DataFrame, features: list[str], fill: dict | None = None):
    """Min-max scale features on train rows into ``_s_<feature>`` columns (missing values take
    ``fill``); features constant (or empty) on train are dropped. The original columns are kept
    unchanged. Returns (train rows, all rows, scaled column names)."""
    fill = fill or {}
    rows = rows.select(*rows.columns, *[F.coalesce(F.col(f), F.lit(fill.get(f))).alias(f"_f_{f}") for f in features])
    train = rows.filter(F.col("split") == "train")
    bounds = train.agg(*[F.min(f"_f_{f}").alias(f"_lo_{f}") for f in features],
                       *[F.max(f"_f_{f}").alias(f"_hi_{f}") for f in features]).collect()[0]
    keep = [f for f in features if bounds[f"_lo_{f}"] is not None and bounds[f"_hi_{f}"] > bounds[f"_lo_{f}"]]
    scaled = rows.select(
        *[c for c in rows.columns if not c.startswith("_f_")],
        *[((F.col(f"_f_{f}") - F.lit(bounds[f"_lo_{f}"])) / F.lit(bounds[f"_hi_{f}"] - bounds[f"_lo_{f}"])).alias(f"_s_{f}") for f in keep],
    )
    return scaled.filter(F.col("split") == "train"), scaled, [f"_s_{f}" for f in keep]


def _knn_scores(rows: DataFrame, splits: tuple[str, ...], k: int = 1) -> DataFrame:
    """Nearest-neighbour predictions of the rows of some splits from train rows on all scaled features."""
    train, scaled, feats = _scaled(rows, FEATURES, _train_medians(rows))
    queries = scaled.filter(F.col("split").isin(*splits))
    pred = knn_regress(train, queries, feats, "label", k=k)
    return queries.join(pred, feats, "left").select(*FLAT_KEY, "split", F.col("label").alias("actual"), "predicted",
                                                    "neighbours", "distance")


def _knn_frames(spark: SparkSession, tables_dir: str, cutoff: int):
    flat = flat_with_double_oil(spark, tables_dir, materialise=False).filter(F.col("weekly_sales").isNotNull())
    flat = flat.dropna(subset=KNN_FEATURES)
    rows = flat.select(*FLAT_KEY, *[F.col(f).cast("double").alias(f) for f in KNN_FEATURES],
                       F.log1p("weekly_sales").alias("label"),
                       F.when(F.col("yyyyww") < cutoff, F.lit("train")).otherwise(F.lit("query")).alias("split"))
    rows = cut_lineage(_spread(rows))
    train, scaled, feats = _scaled(rows, KNN_FEATURES)
    return train, scaled.filter(F.col("split") == "query"), feats


def knn_sales_predict(spark: SparkSession, tables_dir: str, cutoff: int = 201701, k: int = 1) -> DataFrame:
    """Exact k-nearest-neighbour prediction of log weekly sales for weeks from ``cutoff`` on."""
    train, queries, feats = _knn_frames(spark, tables_dir, cutoff)
    pred = knn_regress(train, queries, feats, "label", k=k)
    out = queries.join(pred, feats, "left") if feats else attach_row(queries, pred.drop(*feats))
    return out.select(*FLAT_KEY, F.col("label").alias("actual"), "predicted", "neighbours", "distance")


def knn_approx_predict(spark: SparkSession, tables_dir: str, cutoff: int = 201701) -> DataFrame:
    """Nearest-neighbour prediction that is content with a neighbour up to 1.1 times as far as the nearest."""
    train, queries, feats = _knn_frames(spark, tables_dir, cutoff)
    pred = knn_regress(train, queries, feats, "label", k=1, single=True, slack=1.1)
    out = queries.join(pred, feats, "left") if feats else attach_row(queries, pred.drop(*feats))
    return out.select(*FLAT_KEY, F.col("label").alias("actual"), "predicted", F.col("distance").alias("neighbour_distance"))


def kernel_sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian-kernel least squares of log weekly sales on min-max scaled features (medians fill
    missing values); dev and test rows with actual, predicted and residual."""
    rows = _labelled(model_rows(spark, tables_dir))
    train, scaled, feats = _scaled(rows, FEATURES, _train_medians(rows))
    return M.kernel_ridge(train, scaled.filter(F.col("split") != "train"), feats, [*FLAT_KEY, "split"])


def _train_medians(rows: DataFrame) -> dict:
    """Approximate medians of the features on train rows, for filling missing values."""
    return M.approximate_medians(rows.filter(F.col("split") == "train"), FEATURES)


def missingness_mechanism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric flat-file column with nulls, logistic regression of its null flag on the others."""
    flat = cut_lineage(_spread(flat_with_double_oil(spark, tables_dir, materialise=False).select(*NUMERIC)))
    return M.missingness_models(flat, NUMERIC)


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of every flat-file column across train, dev and test (ANOVA F or chi-square)."""
    flat = flat_with_double_oil(spark, tables_dir, materialise=False)
    flat = cut_lineage(_spread(flat.withColumn("split", M.split_column(FLAT_KEY))))
    categories = ["store_nbr", "item_nbr", "item_family", *[c for c in CATEGORICAL if c not in NUMERIC]]
    return M.split_balance(flat, ["yyyyww", *NUMERIC], categories)


def _search(spark: SparkSession, tables_dir: str, settings: list[dict], folds: int):
    rows = _labelled(model_rows(spark, tables_dir))
    fit_rows = rows.filter(F.col("split").isin("train", "dev"))
    fit_rows = cut_lineage(fit_rows.withColumn("_fold", F.floor(M.unit_hash(17, FLAT_KEY) * folds).cast("int")))
    table, best = M.cross_validated_search(fit_rows, FEATURES, settings, folds=folds)
    return rows, table, best


def forest_random_search(spark: SparkSession, tables_dir: str, n_iter: int = 100, folds: int = 5) -> DataFrame:
    """Score ``n_iter`` settings sampled from the 1,080-setting forest space by cross-validated R2
    on train and dev rows and refit the best; returns the scored settings."""
    _, table, best = _search(spark, tables_dir, M.sample_settings(M.RANDOM_SPACE, n_iter), folds)
    best.write().overwrite().save(output_path(spark, "models", "forest_random_search"))
    return table


def forest_grid_search(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Score all 135 settings of the fixed forest grid by cross-validated R2 and refit the best."""
    _, table, best = _search(spark, tables_dir, M.all_settings(M.GRID_SPACE), folds)
    best.write().overwrite().save(output_path(spark, "models", "forest_grid_search"))
    return table


def tuned_model_improvement(spark: SparkSession, tables_dir: str, n_iter: int = 100, folds: int = 5) -> DataFrame:
    """Test RMSE of an untuned forest (100 trees, all features, full depth) against the forest tuned
    by random search, and the percent improvement 100 * (base - tuned) / base."""
    rows, _, tuned = _search(spark, tables_dir, M.sample_settings(M.RANDOM_SPACE, n_iter), folds)
    train = rows.filter(F.col("split").isin("train", "dev"))
    base = M.fit_model(FEATURES, M.forest(num_trees=100, subset="all", min_leaf=1, depth=30), train)
    test = rows.filter(F.col("split") == "test")
    scored = M.score(base, test, []).withColumn("model", F.lit("baseline")).unionByName(
        M.score(tuned, test, []).withColumn("model", F.lit("tuned")))
    m = regression_metrics(scored, "actual", "predicted", by=["model"])
    wide = m.agg(F.max(F.when(F.col("model") == "baseline", F.col("rmse"))).alias("baseline_rmse"),
                 F.max(F.when(F.col("model") == "tuned", F.col("rmse"))).alias("tuned_rmse"))
    return wide.withColumn("improvement_pct", F.lit(100.0) * (F.col("baseline_rmse") - F.col("tuned_rmse")) / F.col("baseline_rmse"))


def raw_to_tuned_predictions(spark: SparkSession, tables_dir: str, n_iter: int = 100, folds: int = 5,
                             min_votes: int = 2) -> DataFrame:
    """The whole modelling run from the raw retail tables.

    Flat file -> model rows (split by key hash) -> four-selector vote on the features -> random
    search of the forest space on the voted features (train and dev rows, cross-validated R2) ->
    refit of the best setting -> predictions for the test rows, written as the table
    ``tuned_test_predictions`` and returned. The fitted model is written beside it.
    """
    rows = _labelled(model_rows(spark, tables_dir))
    votes = feature_vote(spark, tables_dir, min_votes)
    chosen = [r.feature for r in votes.filter("kept").select("feature").collect()] or list(FEATURES)
    chosen = [f for f in FEATURES if f in chosen]
    fit_rows = rows.filter(F.col("split").isin("train", "dev"))
    fit_rows = cut_lineage(fit_rows.withColumn("_fold", F.floor(M.unit_hash(17, FLAT_KEY) * folds).cast("int")))
    _, best = M.cross_validated_search(fit_rows, chosen, M.sample_settings(M.RANDOM_SPACE, n_iter), folds=folds)
    best.write().overwrite().save(output_path(spark, "models", "tuned_forest"))
    scored = M.score(best, rows.filter(F.col("split") == "test"), [*FLAT_KEY, "split"])
    return write_table(scored, "tuned_test_predictions")
