"""Reading the corpus tables and shipping small files and arrays to the tasks."""

from __future__ import annotations

import uuid

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<tables_dir>/<name>.parquet``, in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shipped_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a small model file on the driver's machine, for use in tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later passes then neither recompute it nor depend on the executors that did.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """Rows with their position in a global order, from 0, and how many there are.

    Rows are range-partitioned and sorted, then written once, so that numbers never change. Numbers
    within a partition are local; the rows before each partition, one small row a partition, are added.
    """
    local = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lined_up = df.repartitionByRange(*order).sortWithinPartitions(*order)
    lined_up = materialise(lined_up.withColumns({"_part": F.spark_partition_id(), "_local": local}))
    counts = lined_up.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    size = lined_up.count()
    joined = lined_up.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    return joined.drop("_part", "_local", "_offset"), size
