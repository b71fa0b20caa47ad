"""A reproducible shuffle into shards whose places can be computed.

Rows are numbered in a global order. A Feistel network permutes the numbers: it is a bijection on
the next even power of two, and numbers that leave the range go through it again until they are back
inside (cycle walking), which keeps it a bijection on the rows. The permuted number gives the shard
and the slot, so where a row lies, and which row lies in a slot, follow from arithmetic alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import numbered, read_corpus_table

SHARDS = 8
ROUNDS = 6
SEED = 42


def _rounds(numbers: np.ndarray, half: int, keys: list[int], inverse: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = numbers >> np.uint64(half), numbers & mask
    for key in reversed(keys) if inverse else keys:
        if inverse:
            left, right = right, left
        x = (right + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        left ^= (x >> np.uint64(32)) & mask
        if not inverse:
            left, right = right, left
    return left << np.uint64(half) | right


def permute(numbers: np.ndarray, size: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """The place of each number under a permutation of 0 to ``size`` - 1, or with ``inverse`` the number at it."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = np.random.default_rng(seed).integers(0, 1 << 62, ROUNDS).tolist()
    placed = _rounds(np.asarray(numbers).astype(np.uint64), half, keys, inverse)
    while (outside := placed >= size).any():
        placed[outside] = _rounds(placed[outside], half, keys, inverse)
    return placed.astype(np.int64)


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; columns of these names are replaced.

    Shard sizes differ by at most one row and slots run from 0 without gaps. The result depends on
    the rows and the seed only, if ``order`` tells different rows apart; equal rows are
    interchangeable. Nulls come first in the order.
    """
    kept = rows.drop("shard", "slot")
    lined_up, size = numbered(kept, [F.col(c).asc_nulls_first() for c in order], "_number")

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = lined_up.withColumn("_place", place("_number"))
    shard, slot = F.col("_place") % shards, F.expr(f"_place div {int(shards)}")
    return placed.select(*kept.columns, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a shuffle over eight shards of equal length."""
    text = F.col("text")
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
    )
    placed = assign_shards(docs, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
