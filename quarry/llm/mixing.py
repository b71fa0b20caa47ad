"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source has a target number of words. Blocks of equal size are seats, sources are parties: the
highest quotients of target and 1, 3, 5, ... win the next block, which gives integer quotas near the
targets. A source's documents are spread over shards by a seeded hash, and its quota is apportioned
to these in the same way by their words, within the limit of copies. In a shard, words are taken from
the front of the seeded order of its documents, so all but one document per shard are taken whole, or
not at all, or twice.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import materialise, read_corpus_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 50_000
SEED = 42


def sainte_lague(votes: np.ndarray, seats: int, room: np.ndarray | None = None) -> np.ndarray:
    """Seats of each party by highest quotients votes / (2k + 1); ties go to the earlier party.

    No party gets more seats than its ``room``; seats without room stay free.
    """
    votes = np.asarray(votes, dtype=float)
    room = np.full(len(votes), seats) if room is None else room
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    # With a divisor that is a little too large, rounding gives all seats but a few.
    won = np.maximum(0, np.floor(votes / votes.sum() * seats - 0.5)).astype(np.int64)
    won = np.minimum(won, room)
    quotients = [(-votes[i] / (2 * won[i] + 1), i) for i in range(len(votes)) if won[i] < room[i]]
    heapq.heapify(quotients)
    for _ in range(seats - int(won.sum())):
        if not quotients:
            break
        party = heapq.heappop(quotients)[1]
        won[party] += 1
        if won[party] < room[party]:
            heapq.heappush(quotients, (-votes[party] / (2 * won[party] + 1), party))
    return won


def shard_words(words: np.ndarray, quota: int, most: float, block: int) -> np.ndarray:
    """How many words each shard gives to a source's ``quota`` of blocks, none above ``most`` times its own.

    Blocks that no shard has room for are made up of smaller parts, so that the quota is met.
    """
    limit = np.floor(most * words).astype(np.int64)
    blocks = sainte_lague(words, quota, limit // block)
    room = limit - blocks * block
    left = (quota - blocks.sum()) * block
    return blocks * block + np.clip(left - (np.cumsum(room) - room), 0, room)


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is cut is shared again."""
    caps, weights = most * np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    shares, capped = np.zeros(len(caps)), np.zeros(len(caps), dtype=bool)
    while not capped.all():
        left = total - caps[capped].sum()
        shares = np.where(capped, caps, left * weights / weights[~capped].sum())
        over = ~capped & (shares > caps)
        if not over.any():
            break
        capped |= over
    return np.minimum(shares, caps)


def rotating_weights(number: int) -> list[float]:
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(number)]


def mix_sources(
    sizes: DataFrame,
    weights: Callable[[int], Sequence[float]] = rotating_weights,
    volume: float = 1.5,
    most: float = 2.0,
    block: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words the mix takes from every row of (id, source, size, tie).

    ``weights`` gives the weights of the sources in code point order, null last; together they share
    ``volume`` times all words, none more than ``most`` times its own. Adds ``source_size``,
    ``target`` and ``taken``. No row gives more than ``most`` times its size, rounded up to whole
    copies; rows without words give none. The seed and the ids decide, not the order of rows;
    ``tie`` orders rows that share an id. Only one row per source reaches the driver.
    """
    spark = sizes.sparkSession
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    if not per_source:
        return sizes.select("*", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"))
    per_source.sort(key=lambda r: (r.source is None, r.source or ""))
    held = [r.source_size for r in per_source]
    targets = capped_shares(held, weights(len(held)), volume * sum(held), most)
    # Blocks are small enough for the smallest source to come near its target too.
    block = int(min([block, *(max(1, t // 4) for t in targets if t > 0)]))
    quotas = np.minimum(sainte_lague(targets, round(targets.sum() / block)), np.floor(most * np.array(held) / block))
    table = spark.createDataFrame(
        [(r.source, r.source_size, float(t), int(q)) for r, t, q in zip(per_source, targets, quotas)],
        "source string, source_size long, target double, quota long",
    )
    shards = max(1, sum(r.n for r in per_source) // SHARD_DOCUMENTS)
    place = F.xxhash64(F.lit(seed), "id")
    rows = sizes.withColumns({"shard": F.pmod(place, F.lit(shards)), "place": place})

    def apportion(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("shard", ignore_index=True)
        return cells[["source", "shard", "words"]].assign(
            wanted=shard_words(cells["words"].to_numpy(), int(cells["quota"].iloc[0]), most, block))

    cells = rows.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    cells = cells.join(table, cells["source"].eqNullSafe(table["source"])).select(cells["source"], "shard", "words", "quota")
    cells = cells.groupBy("source").applyInPandas(apportion, "source string, shard long, words long, wanted long")
    cells = cells.join(table, cells["source"].eqNullSafe(table["source"])).select(
        cells["source"].alias("cell_source"), F.col("shard").alias("cell_shard"), "words", "source_size", "target", "wanted",
    )
    order = Window.partitionBy("source", "shard").orderBy("place", "id", "size", "tie")
    placed = rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    begin = F.col("end") - F.col("size")
    in_part = F.greatest(F.lit(0), F.least(F.col("size"), F.expr("wanted % words") - begin))
    taken = F.when(F.col("words") > 0, F.expr("wanted div words") * F.col("size") + in_part).otherwise(0)
    joined = placed.join(cells, placed["source"].eqNullSafe(cells["cell_source"]) & (placed["shard"] == cells["cell_shard"]))
    return joined.select(*sizes.columns, "source_size", "target", taken.cast("long").alias("taken"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, tie) of every row: its words, and a checksum that orders rows with one id."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.crc32(text_col), F.lit(-1)).alias("tie"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document that is taken more than once has several rows; one that is taken in part ends after so
    many words. Documents without words are not in the mix.
    """
    copy = F.row_number().over(Window.partitionBy("_id").orderBy("_tie"))
    sizes = materialise(document_sizes(docs, id_col, text_col, source_col))
    mix = mix_sources(sizes).withColumns({"_id": F.col("id"), "_tie": F.col("tie")}).withColumn("_copy", copy)
    mix = mix.filter("taken > 0").select("_id", "_copy", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    keyed = docs.withColumns({"_id": F.col(id_col), "_tie": F.coalesce(F.crc32(text_col), F.lit(-1))}).withColumn("_copy", copy)
    rounds = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    rows = keyed.join(mix, ["_id", "_copy"]).withColumn("_round", F.explode(rounds))
    left = (F.col("_taken") - (F.col("_round") - 1) * F.col("_size")).cast("int")
    parts = F.split(text_col, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col("_size"), F.col(text_col)).otherwise(F.array_join(F.slice(parts, 1, F.greatest(left, F.lit(1))), ""))
    return rows.withColumn(text_col, text).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 3, 1, 2, ... takes from every document."""
    sizes = materialise(document_sizes(read_corpus_table(spark, tables_dir, "documents")))
    return mix_sources(sizes).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
