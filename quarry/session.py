"""Session construction and the shared folders a job writes to.

Jobs never invent machine-local scratch paths: durable outputs go under the folder named by the
``quarry.output.dir`` setting (falling back to the session's warehouse folder) and lineage cuts go
to the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.quarry.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect it: ANSI on, UTC, adaptive execution."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def output_root(spark: SparkSession) -> str:
    """Folder for tables and exports that jobs write (shared storage on a cluster)."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "quarry")


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; registered with the context if it is not yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_scoped_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the output root for state that belongs to one run."""
    return output_path(spark, *parts, uuid.uuid4().hex)
