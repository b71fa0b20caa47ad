"""Passenger cohort analysis and passenger-table profiling. Each job is ``f(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import word_frequency
from quarry.operators import cohorts as K
from quarry.operators import encoding as E
from quarry.operators import profiling as P
from quarry.operators.levels import distinct_levels
from quarry.operators.outcome_model import held_out_probability
from quarry.operators.relational import union_all
from quarry.session import output_path
from quarry.sources.sinks import route_rows, write_routed_csv, write_table
from quarry.sources.tables import Tables

OUTCOME = "survived"
# Fixed indicator levels per attribute for the one-hot table.
ONE_HOT_LEVELS = {"sex": ["female", "male"], "pclass": [1, 2, 3], "embarked": ["C", "Q", "S"]}
# Attributes summarised level by level against the outcome.
LEVEL_ATTRIBUTES = ("sex", "pclass", "embarked", "sib_sp", "parch")


def _passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).passengers


def survival_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival overall, by sex, by class and by both, in one cube aggregation."""
    p = _passengers(spark, tables_dir)
    cube = p.cube("sex", "pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(OUTCOME).cast("bigint").alias("survivors"),
        F.grouping_id("sex", "pclass").alias("_gid"),
    )
    grouping = (
        F.when(F.col("_gid") == 3, F.lit("all"))
        .when(F.col("_gid") == 1, F.lit("sex"))
        .when(F.col("_gid") == 2, F.lit("pclass"))
        .otherwise(F.lit("sex_pclass"))
    )
    return cube.select(
        grouping.alias("grouping"), "sex", "pclass", "n", "survivors", (F.col("survivors") / F.col("n")).alias("rate")
    )


def age_band_survival(spark: SparkSession, tables_dir: str, unknown_band: str = "18-59") -> DataFrame:
    """Survival by age band; unknown ages take ``unknown_band``."""
    p = _passengers(spark, tables_dir)
    return K.outcome_rate(p, OUTCOME, [K.band("age", unknown=unknown_band).alias("age_band")])


def travel_alone_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival of passengers travelling alone (no siblings, spouses, parents or children aboard)."""
    p = _passengers(spark, tables_dir)
    alone = ((F.col("sib_sp") + F.col("parch")) == 0).cast("int").alias("travel_alone")
    return K.outcome_rate(p, OUTCOME, [alone])


def gratis_fare_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival of passengers who paid no fare versus the others."""
    p = _passengers(spark, tables_dir)
    return K.outcome_rate(p, OUTCOME, [(F.col("fare") == 0).cast("int").alias("gratis")])


def fare_group_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival by fare group within class: above the class's Q3, below its Q1, or between."""
    grouped = K.quartile_groups(_passengers(spark, tables_dir), "fare", ["pclass"])
    rates = K.outcome_rate(grouped, OUTCOME, ["pclass", "fare_group", "q1", "q3"])
    return rates.select("pclass", "fare_group", "q1", "q3", "n", "survivors", "rate")


def title_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival by the title found in the passenger's name."""
    p = _passengers(spark, tables_dir)
    return K.outcome_rate(p, OUTCOME, [K.title_of("name").alias("title")])


def survival_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every studied cohort as one long table (dimension, level), written as a table."""
    p = _passengers(spark, tables_dir)
    grouped = K.quartile_groups(p, "fare", ["pclass"])
    dims = {
        "all": F.lit("all"),
        "sex": F.col("sex"),
        "pclass": F.col("pclass").cast("string"),
        "age_band": K.band("age"),
        "travel_alone": ((F.col("sib_sp") + F.col("parch")) == 0).cast("int").cast("string"),
        "gratis": (F.col("fare") == 0).cast("int").cast("string"),
        "title": K.title_of("name"),
        "pclass_fare_group": F.concat_ws("|", F.col("pclass").cast("string"), F.col("fare_group")),
    }
    levels = F.array(*[F.struct(F.lit(d).alias("dimension"), e.alias("level")) for d, e in dims.items()])
    long = grouped.select(OUTCOME, F.explode(levels).alias("d")).select("d.*", OUTCOME)
    report = K.outcome_rate(long, OUTCOME, ["dimension", "level"])
    return write_table(report, "survival_cohort_report")


def name_word_frequency(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words in passenger names, punctuation removed."""
    return word_frequency(_passengers(spark, tables_dir), "name", k)


def passenger_port_split(spark: SparkSession, tables_dir: str, buckets: tuple[str, ...] = ("S", "C")) -> DataFrame:
    """Route passengers into one header-CSV folder per port bucket (others to 'other'), appending.

    Folders are ``<output root>/exports/passenger_port_split/bucket=<b>``.
    """
    p = _passengers(spark, tables_dir)
    routed = p.withColumn("bucket", route_rows(F.col("embarked"), list(buckets)))
    write_routed_csv(routed, output_path(spark, "exports", "passenger_port_split"), "bucket", mode="append")
    return routed.select("passenger_id", "bucket")


def passenger_age_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ages."""
    return P.histogram(_passengers(spark, tables_dir), "age", bins)


def fare_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of fare per class."""
    out = P.boxplot_stats(_passengers(spark, tables_dir), "fare", ["pclass"])
    return out.select("pclass", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def age_density_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of age for survivors and for the others."""
    return P.density_curve(_passengers(spark, tables_dir), "age", [OUTCOME])


def fare_age_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of fare on age per class."""
    return P.grouped_trend(_passengers(spark, tables_dir), "age", "fare", ["pclass"])


def passenger_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each categorical attribute against the outcome, level by level."""
    p = _passengers(spark, tables_dir)
    long = p.select(OUTCOME, *[F.col(a).cast("string").alias(a) for a in LEVEL_ATTRIBUTES]).unpivot(
        [OUTCOME], list(LEVEL_ATTRIBUTES), "attribute", "level"
    )
    rates = K.outcome_rate(long, OUTCOME, ["attribute", "level"])
    total = F.sum("n").over(Window.partitionBy("attribute"))
    return rates.select("attribute", "level", "n", "survivors", "rate", (F.col("n") / total).alias("share"))


def passenger_table_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive table by outcome: numeric summaries and level counts, with missing counts."""
    p = _passengers(spark, tables_dir)
    numeric = ["age", "fare", "sib_sp", "parch"]
    categorical = ["sex", "pclass", "embarked"]
    num = P.describe_columns(p, numeric, [OUTCOME]).withColumn("kind", F.lit("numeric"))
    missing = p.groupBy(OUTCOME).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in numeric + categorical]
    ).unpivot([OUTCOME], numeric + categorical, "column_name", "missing")
    num = num.join(missing, [OUTCOME, "column_name"], "left").select(
        F.col("column_name").alias("variable"), "kind", F.lit(None).cast("string").alias("level"), OUTCOME,
        "n", "missing", "mean", "sd", "median", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        F.lit(None).cast("double").alias("pct"),
    )
    long = p.select(OUTCOME, *[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
        [OUTCOME], categorical, "variable", "level"
    )
    counts = long.groupBy("variable", "level", OUTCOME).agg(F.count(F.lit(1)).alias("n"))


    within = Window.partitionBy("variable", OUTCOME)
    observed = F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).over(within)
    cat = counts.select(
        "variable", F.lit("categorical").alias("kind"), "level", OUTCOME,
        "n", F.lit(None).cast("bigint").alias("missing"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "median", "q1", "q3", "iqr")],
        F.when(F.col("level").isNotNull(), F.round(F.lit(100.0) * F.col("n") / observed, 1)).alias("pct"),
    )
    return num.unionByName(cat)


def fare_by_age_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare distribution for passengers with known versus missing age."""
    p = _passengers(spark, tables_dir).withColumn("age_missing", F.col("age").isNull())
    d = P.describe_columns(p, ["fare"], ["age_missing"])
    return d.select("age_missing", "n", "mean", "sd", "q1", "median", "q3")


def passenger_codes(spark: SparkSession, tables_dir: str, sib_sp_cap: int = 3) -> DataFrame:
    """Integer codes: level ranks of sex and port, capped siblings, a cabin-known level."""
    p = _passengers(spark, tables_dir)
    cabin_known = F.col("cabin").isNotNull() & (F.col("cabin") != F.lit(""))
    return p.select(
        "passenger_id",
        E.level_code("sex", distinct_levels(p, "sex")).alias("sex_code"),
        E.level_code("embarked", distinct_levels(p, "embarked")).alias("embarked_code"),
        E.cap("sib_sp", sib_sp_cap).cast("int").alias("sib_sp_capped"),
        F.when(cabin_known, F.lit(1)).otherwise(F.lit(2)).alias("cabin_level"),
    )


def passenger_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicators for every level of sex, class and port."""
    p = _passengers(spark, tables_dir)
    cols = [c for attr, levels in ONE_HOT_LEVELS.items() for c in E.one_hot(attr, levels)]
    return p.select("passenger_id", *cols)


def passenger_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummy-encoded sex, class and port, each without its rarest level."""
    p = _passengers(spark, tables_dir).select("passenger_id", OUTCOME, "sex", "pclass", "embarked", "age", "fare")
    return E.dummy_encode(p, ["sex", "pclass", "embarked"])


def fare_min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare and age scaled to [0, 1] by their minimum and maximum."""
    p = _passengers(spark, tables_dir).select("passenger_id", "fare", "age")
    return E.min_max_scale(p, ["fare", "age"]).select("passenger_id", "fare_scaled", "age_scaled")


def survival_traits() -> list[Column]:
    """What the survival model knows of a passenger, as yes/no columns."""
    age, fare, family = F.col("age"), F.col("fare"), F.col("sib_sp") + F.col("parch")
    title, third = K.title_of("name"), F.col("pclass") == 3
    return [
        *[F.col(c) == level for c, levels in ONE_HOT_LEVELS.items() for level in levels],
        *[title == t for t in K.TITLES],
        age.isNull(), age < 6, age < 13, age < 18, age >= 35, age >= 60,
        family == 0, family > 3, fare == 0, *[fare >= f for f in (8, 16, 32, 64)],
        F.col("cabin").isNotNull(), third & (F.col("sex") == "female"), third & (age < 13),
    ]


def passenger_survival_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's chance of survival from all studied traits, by a model fitted on other passengers.

    Writes the share of right guesses per fold, beside that of always guessing the commoner outcome, as table
    ``passenger_survival_folds``.
    """
    fold = F.pmod(F.xxhash64("passenger_id"), F.lit(5)).cast("int") + 1
    scored = held_out_probability(_passengers(spark, tables_dir), OUTCOME, survival_traits(), fold)
    scored = write_table(scored.select("passenger_id", "fold", OUTCOME, "probability"), "passenger_survival_model")
    right = ((F.col("probability") > 0.5).cast("int") == F.col(OUTCOME)).cast("double")
    rate = F.avg(OUTCOME)
    write_table(scored.groupBy("fold").agg(F.avg(right).alias("right"), F.greatest(rate, 1 - rate).alias("commoner")), "passenger_survival_folds")
    return scored
