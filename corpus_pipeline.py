"""From raw documents to a shuffled training mix.

Each stage takes (spark, docs, tables_dir) and returns documents: those in a known language, one of
each group of near-duplicates, those without benchmark questions, the mix of sources, and at last
the mix dealt out to shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table
from quarry.llm.decontamination import benchmark_matches
from quarry.llm.language_id import language_of, language_samples
from quarry.llm.mixing import mixed_documents
from quarry.llm.sharding import assign_shards
from quarry.llm.simhash import near_duplicates
from quarry.session import checkpoint_root


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between two languages go."""
    samples = language_samples(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    return docs.filter(~language_of(F.col("text"), samples, spark)["rejected"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, once."""
    first = near_duplicates(docs).select(F.col("component_id").alias("doc_id")).filter("doc_id is not null").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, not even with other values."""
    found = benchmark_matches(docs, read_corpus_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources at their target weights; documents may repeat, and the last of a source be cut."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix with the shard and slot of every row in a reproducible shuffle."""
    marked = docs.withColumn("_text", F.crc32("text"))
    return assign_shards(marked, ["doc_id", "source", "_text"]).drop("_text")


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
