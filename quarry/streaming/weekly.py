"""Incremental weekly roll-ups: Structured Streaming jobs and a batch-by-batch upsert.

Sale lines arrive late (up to months after the sale) and some are delivered twice. A weekly table is
therefore kept together with the lines behind it: a batch stores its lines, works out the weeks that it
touches anew, and then becomes valid with one small commit record. Whatever a stopped batch has left behind
is never read, so a restart neither loses nor double counts anything.

The streams keep their progress beside their output, keyed by the input files, so a stream resumes where
it stopped, also in a new application, and starts afresh when files that it has read were rewritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import week_of_year, year_week
from quarry.session import output_path
from quarry.sources.tables import SCHEMAS, table_path

SALES_GRAIN = ["yyyyww", "ww", "store_nbr", "item_nbr", "onpromotion"]
LINE_COLUMNS = "id long, ww int, store_nbr long, item_nbr long, onpromotion boolean, unit_sales double, part string, yyyyww int"
WEEK_COLUMNS = ("ww int, store_nbr long, item_nbr long, onpromotion boolean, sold double, returned double, lines long, valued long, "
                "part string, yyyyww int")
# Size of the files that one micro-batch of a backlog takes in.
BATCH_BYTES = 2 * 1024**3
COMMIT_COLUMNS = "number int, batch string, part string, contents array<string>, own_weeks array<int>, weeks array<int>"


def _tag(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class WeeklySalesState:
    """Weekly totals per store, item and promotion state, merged batch by batch.

    ``lines`` and ``weeks`` hold what every merge has written, in a part of its own. The commit records say
    which parts count: of each batch its latest lines, and of each week its latest totals. Merging a batch
    again replaces it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def commits(self) -> list[Row]:
        """The commit records in order; one small record per merge."""
        path = f"{self.root}/commits"
        if not _exists(self.spark, path):
            return []
        return self.spark.read.schema(COMMIT_COLUMNS).parquet(path).orderBy("number").collect()

    def merge(self, sales: DataFrame, batch: str, contents: Sequence[str] = ()) -> None:
        """Add raw sale lines as ``batch``, or replace what this batch had before.

        Lines repeated within or between batches count once. ``contents`` is kept in the commit record.
        """
        commits = self.commits()
        latest = {c.batch: c for c in commits}
        part = f"m{len(commits)}-{uuid.uuid4().hex}"
        lines = sales.withColumns({"ww": week_of_year("date"), "yyyyww": year_week("date")}).dropDuplicates(["id"])
        lines = lines.select("id", "ww", "store_nbr", "item_nbr", "onpromotion", "unit_sales", "yyyyww").repartition("yyyyww")
        lines.write.partitionBy("yyyyww").parquet(f"{self.root}/lines/part={part}")
        every = self.spark.read.schema(LINE_COLUMNS).parquet(f"{self.root}/lines")
        own_weeks = [r[0] for r in every.filter(F.col("part") == part).select("yyyyww").distinct().collect()]
        weeks = sorted({*own_weeks, *(latest[batch].own_weeks if batch in latest else ())})
        counted = [part, *(c.part for c in latest.values() if c.batch != batch)]
        u = F.col("unit_sales")
        totals = every.filter(F.col("part").isin(counted) & F.col("yyyyww").isin(weeks)).dropDuplicates(["id"]).groupBy(*SALES_GRAIN).agg(
            F.sum(F.when(u >= 0, u)).alias("sold"), F.sum(F.when(u < 0, u)).alias("returned"),
            F.count(F.lit(1)).alias("lines"), F.count(u).alias("valued"))
        totals.repartition("yyyyww").write.partitionBy("yyyyww").parquet(f"{self.root}/weeks/part={part}")
        self.commit((len(commits), batch, part, list(contents), own_weeks, weeks))

    def commit(self, record: tuple) -> None:
        """Make a merge count, in one step: the record is a single file that appears as a whole."""
        self.spark.createDataFrame([record], COMMIT_COLUMNS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def grain(self) -> DataFrame:
        """Units sold and returned, lines and valued lines per week, store, item and promotion state."""
        valid = {week: c.part for c in self.commits() for week in c.weeks}
        if not valid:
            return self.spark.createDataFrame([], WEEK_COLUMNS).drop("part")
        pairs = F.broadcast(self.spark.createDataFrame(list(valid.items()), "yyyyww int, part string"))
        weeks = self.spark.read.schema(WEEK_COLUMNS).parquet(f"{self.root}/weeks")
        return weeks.filter(F.col("part").isin(*set(valid.values()))).join(pairs, ["yyyyww", "part"], "left_semi").drop("part")


def weekly_sales_from_state(state: WeeklySalesState) -> DataFrame:
    """Weekly sales and returns per (week, store, item, promotion state) with any valued line."""
    g = state.grain().filter(F.col("valued") > 0)
    return g.select(
        "yyyyww", "ww", "store_nbr", "item_nbr", "onpromotion",
        F.col("sold").alias("weekly_sales"), F.col("returned").alias("weekly_returns"),
    )


def store_weeks_from_state(state: WeeklySalesState) -> DataFrame:
    """Per (week, store): units sold, units returned, distinct lines and distinct items."""
    g = state.grain()
    per_item = g.groupBy("yyyyww", "store_nbr", "item_nbr").agg(
        F.sum("sold").alias("sold"), F.sum("returned").alias("returned"), F.sum("lines").alias("lines")
    )
    return per_item.groupBy("yyyyww", "store_nbr").agg(
        F.coalesce(F.sum("sold"), F.lit(0.0)).alias("units_sold"),
        F.coalesce(F.sum("returned"), F.lit(0.0)).alias("units_returned"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("items"),
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _file_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a stream of files: ``<name>.parquet`` may be one file or a folder that keeps
    receiving new files, which later micro-batches pick up.

    Every micro-batch has a cost of its own, so files are taken together up to ``BATCH_BYTES``.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def _generation(spark: SparkSession, path: str, root: str) -> str:
    """The folder under ``root`` for progress over the present input files.

    It keeps a list of the files that it has been used for. New files continue it; once a file of the
    list has changed or gone, its results no longer hold and the next folder is taken.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    number = 0
    while _exists(spark, known := f"{root}/{number}/input_files"):
        seen = spark.read.schema(files.schema).parquet(known)
        if seen.subtract(files).isEmpty():
            break
        number += 1
    else:
        seen = files.limit(0)
    new = files.subtract(seen)
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(known)
    return f"{root}/{number}"


def weekly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sale lines and maintain weekly per-store sales, returns, line and item counts.

    Each micro-batch is merged with :class:`WeeklySalesState`; the stream runs until the
    available input is processed (``availableNow``) and resumes from its checkpoint when started
    again. Late lines update the week they belong to.
    """
    root = output_path(spark, "streams", "weekly_sales", _tag(tables_dir))
    root = _generation(spark, table_path(tables_dir, "daily_sales"), root)
    state = WeeklySalesState(spark, root)
    query = (
        _file_stream(spark, tables_dir, "daily_sales")
        .writeStream.foreachBatch(lambda batch, epoch: state.merge(batch, f"epoch {epoch}"))
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store_weeks_from_state(state)


def weekly_traffic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream store traffic and keep weekly transaction totals per store.

    Identical traffic rows are dropped by the stream's de-duplication state and the weekly sums
    are a stateful streaming aggregation; each trigger rewrites the (small, per store and week)
    result table. Progress and state live in the checkpoint, so a restart resumes exactly.
    """
    root = output_path(spark, "streams", "weekly_traffic", _tag(tables_dir))
    root = _generation(spark, table_path(tables_dir, "store_traffic"), root)
    rows = _file_stream(spark, tables_dir, "store_traffic").dropDuplicates(["date", "store_nbr", "transactions"])
    weekly = rows.groupBy(year_week("date").alias("yyyyww"), "store_nbr").agg(
        F.sum(F.col("transactions").cast("bigint")).alias("weekly_transactions")
    )
    query = (
        weekly.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _epoch: batch.write.mode("overwrite").parquet(f"{root}/result"))
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/result").select("yyyyww", "store_nbr", "weekly_transactions")


def weekly_sales_upsert(spark: SparkSession, tables_dir: str, days_per_merge: int = 92) -> DataFrame:
    """Merge daily load batches (sale lines grouped by the day of ``loaded_at``) into the weekly table, in order.

    Every merge records its days with a checksum of their rows, so a rerun or a restart after a stop
    skips what is done, and merges days again whose rows have changed since. New days come one or a
    few at a time; of a backlog, one merge may carry ``days_per_merge`` days.
    """
    state = WeeklySalesState(spark, output_path(spark, "upserts", "weekly_sales", _tag(tables_dir)))
    sales = spark.read.schema(SCHEMAS["daily_sales"]).parquet(table_path(tables_dir, "daily_sales"))
    day = F.to_date("loaded_at")
    rows = F.sum(F.xxhash64(*sales.columns).cast("decimal(38,0)"))
    checks = {str(r.day): f"{r.day} {r.n} {r.rows}" for r in
              sales.groupBy(day.alias("day")).agg(F.count("*").alias("n"), rows.alias("rows")).orderBy("day").collect()}
    merged = {c.batch: c.contents for c in state.commits()}
    days_of = {batch: [text.split(" ")[0] for text in contents] for batch, contents in merged.items()}
    todo = {batch: days for batch, days in days_of.items() if merged[batch] != [checks.get(d) for d in days]}
    new = sorted(set(checks) - {d for days in days_of.values() for d in days})
    todo |= {new[i]: new[i : i + days_per_merge] for i in range(0, len(new), max(1, days_per_merge))}
    for batch, days in sorted(todo.items()):
        of_batch = sales.filter((F.col("loaded_at") >= F.lit(days[0])) & day.isin([F.lit(d).cast("date") for d in days]))
        state.merge(of_batch, batch, [checks[d] for d in days if d in checks])
    return weekly_sales_from_state(state)
