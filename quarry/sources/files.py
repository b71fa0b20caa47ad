"""Sources besides the raw Parquet tables: CSV and text files, literal tables and databases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.sinks import read_csv
from quarry.sources.tables import COLLEGE_TABLES, SCHEMAS, load_table

# Session setting that points the college jobs at a database instead of the Parquet copies.
COLLEGE_JDBC_URL_KEY = "spark.quarry.college.jdbc.url"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, index_col: str | None = None) -> DataFrame:
    """Header CSV with a declared schema (or inferred types); an unnamed leading row-id column can
    be given a name with ``index_col``."""
    df = read_csv(spark, path, schema)
    if index_col and df.columns and df.columns[0] in ("", "_c0"):
        df = df.withColumnRenamed(df.columns[0], index_col)
    return df


def scan_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """A text file as one row per line (``value``), or one row per file when ``whole``."""
    return spark.read.text(path, wholetext=whole)


def values_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A literal lookup table."""
    return spark.createDataFrame(list(rows), schema)


def jdbc_schema(schema: T.StructType) -> str:
    """``customSchema`` text so a database read gets the declared Spark types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table (or ``(query) alias``) in parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if schema is not None:
        reader = reader.option("customSchema", jdbc_schema(schema))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def load_college_tables(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None) -> dict[str, DataFrame]:
    """The five college tables with their declared schemas, from a database when a URL is given
    (argument or the ``quarry.college.jdbc.url`` setting), else from the Parquet copies."""
    url = jdbc_url or spark.conf.get(COLLEGE_JDBC_URL_KEY, None)
    if url:
        return {name: scan_jdbc(spark, url, name, SCHEMAS[name]) for name in COLLEGE_TABLES}
    return {name: load_table(spark, tables_dir, name) for name in COLLEGE_TABLES}
