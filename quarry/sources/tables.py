"""Declared schemas of the raw tables and a loader that reads them without inference.

Reading with a declared schema keeps jobs stable when a file's physical types drift and lets the
Parquet reader prune columns and push filters straight into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # retail
    "daily_sales": _schema(
        ("id", L), ("date", T.DateType()), ("store_nbr", L), ("item_nbr", L),
        ("unit_sales", D), ("onpromotion", B), ("loaded_at", T.TimestampType()),
    ),
    "store_traffic": _schema(("date", T.DateType()), ("store_nbr", L), ("transactions", I)),
    "stores": _schema(("store_nbr", L), ("city", S), ("state", S), ("type", S), ("cluster", I)),
    "products": _schema(("item_nbr", L), ("family", S), ("class", I), ("perishable", I)),
    "oil_prices": _schema(("date", T.DateType()), ("dcoilwtico", D)),
    "holidays_events": _schema(
        ("date", T.DateType()), ("type", S), ("locale", S), ("locale_name", S),
        ("description", S), ("transferred", B),
    ),
    # college
    "students": _schema(
        ("student_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("contact", S),
    ),
    "teachers": _schema(("teacher_id", L), ("first_name", S), ("last_name", S)),
    "departments": _schema(("department_id", L), ("department_name", S)),
    "courses": _schema(("course_id", L), ("course_name", S), ("department_id", L), ("teacher_id", L)),
    "enrolments": _schema(("course_id", L), ("student_id", L), ("degree", D)),
    # passengers
    "passengers": _schema(
        ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S),
        ("age", D), ("sib_sp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S),
        ("embarked", S),
    ),
}

RETAIL_TABLES = ("daily_sales", "products", "stores", "store_traffic", "holidays_events", "oil_prices")
COLLEGE_TABLES = ("students", "teachers", "departments", "courses", "enrolments")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).daily_sales`` reads that table with its schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
