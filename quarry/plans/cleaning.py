"""Turning texts that stand for missing values into real nulls, in all raw tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.encoding import is_missing, normalize_nulls, quoted
from quarry.session import output_path
from quarry.sources.tables import SCHEMAS, table_path


def clean_table(spark: SparkSession, source: str, target: str) -> list[tuple[str, int, int, int]]:
    """Write the cleaned copy of one Parquet table: (column, rows, nulls before, nulls after) of each column.

    The counts are observed while the rows pass by on their way to the copy, so the table is read once.
    """
    table = spark.read.parquet(source)
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(table.schema.fields):
        empty = quoted(f.name).isNull()
        after = is_missing(f.name) if f.dataType.typeName() == "string" else empty
        counts += [F.count_if(empty).alias(f"before_{i}"), F.count_if(after).alias(f"after_{i}")]
    seen = Observation()
    normalize_nulls(table.observe(seen, *counts)).write.parquet(target)
    found = seen.get
    return [(c, found["rows"], found[f"before_{i}"], found[f"after_{i}"]) for i, c in enumerate(table.columns)]


def raw_tables_null_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells of every column of the raw tables, before and after empty and ``NULL`` texts became nulls.

    Each run writes its copies to a new folder ``null_cleanup/<run>/<table>.parquet`` of the output folder, which
    can serve as ``tables_dir`` of any job, this one included. The catalog's tables ``clean_<table>``
    then point to them.
    """
    folder = output_path(spark, "null_cleanup", uuid.uuid4().hex)
    report = []
    for name in SCHEMAS:
        target = table_path(folder, name)
        report += [(name, *counts) for counts in clean_table(spark, table_path(tables_dir, name), target)]
    for name in SCHEMAS:
        # The tables are external, so dropping an old one leaves its files alone.
        spark.sql(f"DROP TABLE IF EXISTS clean_{name}")
        spark.catalog.createTable(f"clean_{name}", path=table_path(folder, name), source="parquet")
    return spark.createDataFrame(report, "table_name string, column_name string, rows bigint, nulls_before bigint, nulls_after bigint")


RAW_TABLES_NULL_CLEANUP_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls_before, "
    + (f"count(*) - count(CASE WHEN {f.name} NOT IN ('', 'NULL') THEN 1 END)" if f.dataType.typeName() == "string" else f"count(*) - count({f.name})")
    + f" AS nulls_after FROM {table}"
    for table, schema in SCHEMAS.items()
    for f in schema.fields
)
