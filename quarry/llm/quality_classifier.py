"""A quality classifier trained by co-training on two views of a document.

One view is the text itself as a bag of words and signs, the other is what a page tells without
reading it: source, language, length and layout. Each view starts from the labelled documents. In
every round each labels the unlabelled documents that it is sure about, and the other view learns
from these labels too. In the end both views are calibrated on labelled documents that neither has
seen, and their evidence is added up to score the whole corpus.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import materialise, read_corpus_table

# The classifiers are fitted on about so many labelled and unlabelled documents at most, chosen by a hash of the id.
LABELLED, UNLABELLED = 15_000, 15_000
# Every step of a fit reads this sample once, so it is held by few tasks however many the corpus has.
FIT_TASKS = 6
ROUNDS = 3
SURE = 0.95
TOKEN = r"\p{L}+|[^\p{L}\s]+"
TEXT_FEATURES, PAGE_FEATURES = 1 << 15, 1 << 10
VIEWS = ("text", "page")


def with_features(docs: DataFrame) -> DataFrame:
    """The feature vectors of both views for rows (id, text, source, lang)."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    rows = docs.select(
        *[c for c in docs.columns if c not in ("text", "source", "lang")],
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)).alias("tokens"),
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.log10(size).alias("length"), share(r"\p{Lu}").alias("capitals"), share(r"[^\p{L}\s]").alias("signs"),
        (share(r"\n") * 100).alias("lines"),
    )
    page = ["source", "lang", "length", "capitals", "signs", "lines"]
    steps = PipelineModel([
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=TEXT_FEATURES),
        Normalizer(inputCol="counts", outputCol="text_features"),
        FeatureHasher(inputCols=page, outputCol="page_features", numFeatures=PAGE_FEATURES),
    ])
    return steps.transform(rows).drop("tokens", "counts", *page)


def evidence(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Add the log-odds that each view gives a document, as ``text_odds`` and ``page_odds``."""
    for view, model in models.items():
        model = model.copy().setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
        rows = model.transform(rows).withColumn(f"{view}_odds", vector_to_array("_raw")[1]).drop("_raw")
    return rows


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample with features: (id, label, part, ...); label is null where none is known.

    Of the labelled rows, part 0 is kept for calibration. An id with labels of both kinds counts as bad.
    """
    ids = docs.select("id").filter("id is not null").distinct()
    ids = materialise(ids.join(labels.groupBy("id").agg(F.min("label").alias("label")), "id", "left"))
    known, every = ids.agg(F.count("label"), F.count("*")).first()
    share = F.when(F.col("label").isNotNull(), LABELLED / max(known, 1)).otherwise(UNLABELLED / max(every - known, 1))
    chosen = ids.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < share)
    rows = docs.join(F.broadcast(chosen), "id").withColumn("part", F.pmod(F.hash("id"), F.lit(5)))
    return materialise(with_features(rows)).coalesce(FIT_TASKS)


def fit(view: str, rows: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=f"{view}_features", labelCol="label", regParam=1e-4, maxIter=30).fit(rows)


def co_train(rows: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> dict[str, LogisticRegressionModel]:
    """One model per view after so many rounds of exchanging labels."""
    labelled = rows.filter("label is not null and part <> 0").cache()
    pool = rows.filter("label is null").cache()
    models = {view: fit(view, labelled) for view in VIEWS}
    limit = F.log(F.lit(sure / (1 - sure)))
    for _ in range(rounds - 1):
        judged = evidence(pool, models)
        taught = {
            view: judged.filter(F.abs(f"{other}_odds") >= limit)
            .withColumn("label", (F.col(f"{other}_odds") > 0).cast("double")).select(*rows.columns)
            for view, other in (VIEWS, VIEWS[::-1])
        }
        models = {view: fit(view, labelled.unionByName(taught[view])) for view in VIEWS}
    labelled.unpersist()
    pool.unpersist()
    return models


def calibrate(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The prior log-odds of a good document, and per view the line that turns its odds into true ones."""
    seen = materialise(evidence(rows, models).select("label", *[f"{view}_odds" for view in VIEWS])).coalesce(FIT_TASKS)
    good, number = seen.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if not 0 < good < number:
        return 0.0, {view: (1.0, 0.0) for view in VIEWS}
    lines = {}
    for view in VIEWS:
        column = VectorAssembler(inputCols=[f"{view}_odds"], outputCol="odds").transform(seen)
        line = LogisticRegression(featuresCol="odds", labelCol="label", regParam=1e-3).fit(column)
        lines[view] = (float(line.coefficients[0]), float(line.intercept))
    return math.log(good / (number - good)), lines


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents (id, text, source, lang) from labels (id, label 0 or 1).

    Returns (id, text_score, page_score, score, good): the calibrated probability of each view, that of
    both together, and whether it reaches one half. Every row is scored over its whole text; null texts
    count as empty and null attributes as unknown. Without labels of both kinds there is nothing to
    learn, and all scores are null.
    """
    docs = docs.select("id", "text", "source", "lang")
    train = training_rows(docs, labels.select("id", F.col("label").cast("double")))
    if train.filter("label is not null and part <> 0").select("label").distinct().count() < 2:
        nothing = F.lit(None).cast("double")
        return docs.select("id", *[nothing.alias(c) for c in ("text_score", "page_score", "score")], F.lit(None).cast("boolean").alias("good"))
    models = co_train(train)
    prior, lines = calibrate(train.filter("label is not null and part = 0"), models)
    odds = {view: F.col(f"{view}_odds") * slope + shift for view, (slope, shift) in lines.items()}
    chance = lambda x: 1 / (1 + F.exp(-x))
    both = chance(odds["text"] + odds["page"] - prior)
    return evidence(with_features(docs), models).select(
        "id", chance(odds["text"]).alias("text_score"), chance(odds["page"]).alias("page_score"),
        both.alias("score"), (both >= 0.5).alias("good"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").withColumnRenamed("doc_id", "id")
    labels = read_corpus_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return score_quality(docs, labels).withColumnRenamed("id", "doc_id")
