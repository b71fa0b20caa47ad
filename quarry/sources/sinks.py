"""Sinks: tables in the output folder, header CSV folders, and routed (partitioned) exports.

Tables are written as Parquet under ``<output root>/tables/<name>`` and registered in the session
catalog as external tables, so a rerun replaces the files in place instead of failing on a managed
location that already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import output_path

# CSV options that keep text exactly as stored (Spark trims padding on write by default).
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_location(spark: SparkSession, name: str) -> str:
    return output_path(spark, "tables", name)


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    path: str | None = None,
    read_schema: T.StructType | None = None,
) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing it by default) and return the stored rows
    (read back with ``read_schema`` when given, which avoids inferring it from the files)."""
    spark = df.sparkSession
    location = path or table_location(spark, name)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    if not partition_by:
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=location, source="parquet")
        else:
            spark.catalog.refreshTable(name)
    reader = spark.read.schema(read_schema) if read_schema is not None else spark.read
    return reader.parquet(location)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a named (temporary) view and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def declare_table(spark: SparkSession, name: str, columns: str) -> None:
    """Declare table ``name`` with these typed columns, unless the catalog has it already."""
    location = table_location(spark, name).replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def insert_select(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of a declared table and return them as read back.

    Columns go in by position, whatever their names, and are converted to the declared types. Types that
    would lose their meaning, such as text for a number, are an error.
    """
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Header CSV folder; text padding and NULLs survive a read back with the declared schema."""
    writer = df.write.mode(mode).options(**CSV_EXACT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV folder; with no schema the column types are inferred (opt-in)."""
    reader = spark.read.options(**CSV_EXACT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def route_rows(column: Column, buckets: Sequence[str], other: str = "other") -> Column:
    """Bucket label: the first bucket equal to ``column``, else ``other`` (NULL included)."""
    expr = None
    for b in buckets:
        expr = F.when(column == F.lit(b), F.lit(b)) if expr is None else expr.when(column == F.lit(b), F.lit(b))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def write_routed_csv(df: DataFrame, path: str, bucket_col: str, mode: str = "append") -> None:
    """One header-CSV folder per bucket value (``<path>/<bucket_col>=<value>``), appended on rerun."""
    write_csv(df, path, mode=mode, partition_by=[bucket_col])
