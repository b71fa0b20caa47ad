"""Removal of passages that already occur earlier in the corpus.

A window is a fixed number of consecutive words. Counting every window exactly would shuffle the
whole corpus several times over, so a count-min sketch goes first: each partition counts its windows
in the cells of a sketch, the partition sketches add up to one, and its estimates never fall short
of the true counts. Only windows that the sketch takes for repeated are then grouped exactly, so no
repeat is lost and most unique windows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table
from quarry.llm.words import Windows, grouped_texts

# The sketch has two rows of about two cells a word, up to this power of two. Merged it keeps one bit a
# cell, at most 32 MB a row, and that is what every task holds. Beyond that size more unique windows
# pass the sketch; the exact grouping then has more to do, and the result is the same.
MAX_CELL_BITS = 28
BLOCK_BITS = 16
# Cells, and windows taken for repeated, that a task holds before it counts or settles them.
HELD_CELLS, HELD_WINDOWS = 8_000_000, 1_000_000


def sketch_cells(first: np.ndarray, second: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each window in either row; the second row's cells come behind the first's."""
    shift = np.uint64(64 - cell_bits)
    return (first >> shift).astype(np.uint32), (second >> shift).astype(np.uint32) + np.uint32(1 << cell_bits)


def packed(cells: np.ndarray) -> bytes:
    """Rising cell numbers as gaps, low bytes before high ones, which compress well in a shuffle."""
    return np.diff(cells, prepend=np.uint16(0)).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def unpacked(gaps: bytes) -> np.ndarray:
    planes = np.frombuffer(gaps, dtype=np.uint8).reshape(2, -1)
    return np.cumsum(planes.T.copy().view("<u2").ravel(), dtype=np.uint16)


def counted_blocks(cells: np.ndarray) -> pd.DataFrame:
    """Cells by block, those that occur once apart from those that occur more often."""
    cells.sort()
    new = np.append(True, cells[1:] != cells[:-1])[: len(cells)]
    again = np.append(~new[1:], False)[: len(cells)]
    cells, again = cells[new], again[new]
    blocks, within = cells >> np.uint32(BLOCK_BITS), cells.astype(np.uint16)
    bounds = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)])
    parts = list(zip(bounds, np.append(bounds[1:], len(blocks))))
    return pd.DataFrame({
        "block": blocks[bounds].astype(np.int32),
        "once": [packed(within[a:b][~again[a:b]]) for a, b in parts],
        "more": [packed(within[a:b][again[a:b]]) for a, b in parts],
    })


def partition_sketch(width: int, cell_bits: int):
    """A task that counts the windows of its texts: per block of cells, those seen once and more often."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, held, size = Windows(width), [], 0
        for _, texts in grouped_texts(batches):
            first, second, _, _ = windows.of(texts)
            held += sketch_cells(first, second, cell_bits)
            size += 2 * len(first)
            if size > HELD_CELLS:
                yield counted_blocks(np.concatenate(held))
                held, size = [], 0
        if size:
            yield counted_blocks(np.concatenate(held))

    return sketch


def merge_sketches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the partition sketches block by block; one bit per cell says if its count passes one."""
    counts: dict[int, np.ndarray] = {}
    for part in parts:
        for block, once, more in zip(part["block"], part["once"], part["more"]):
            if block not in counts:
                counts[block] = np.zeros(1 << BLOCK_BITS, dtype=np.uint8)
            cells = unpacked(once)
            counts[block][cells] = np.minimum(counts[block][cells] + 1, 2)
            counts[block][unpacked(more)] = 2
    for block, cells in counts.items():
        yield pd.DataFrame({"block": [block], "repeated": [np.packbits(cells > 1).tobytes()]})


def repeated_cells(docs: DataFrame, width: int, cell_bits: int) -> np.ndarray:
    """The merged sketch as packed bits. Its size depends on ``cell_bits`` alone."""
    parts = docs.select("text").mapInPandas(partition_sketch(width, cell_bits), "block int, once binary, more binary")
    merged = parts.repartition("block").mapInPandas(merge_sketches, "block int, repeated binary")
    bits = np.zeros((2 << cell_bits) // 8, dtype=np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator(prefetchPartitions=True):
        bits[row.block * size : (row.block + 1) * size] = np.frombuffer(row.repeated, dtype=np.uint8)
    return bits


def settle(first, second, doc, start) -> pd.DataFrame:
    """Decide what one task can: of equal windows only the earliest still needs the other tasks.

    Windows count as equal if 96 bits of their hashes are. The rest do repeat an earlier window; they leave as ranges of starts without hashes. A window
    that a third of all documents share thus reaches the exact grouping once per task.
    """
    order = np.lexsort((start, doc, first))
    first, second, doc, start = (x[order] for x in (first, second, doc, start))
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)]
    leader = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[leader]) | (start != start[leader])
    at = np.flatnonzero(new)
    at = at[np.lexsort((start[at], doc[at]))]
    pending = pd.DataFrame({
        "settled": False, "more": 0, "doc": doc[at], "begin": start[at],
        "first": first[at].view(np.int64), "second": second[at].view(np.int32),
    })
    order = np.lexsort((start[later], doc[later]))
    doc, start = doc[later][order], start[later][order]
    at = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[: len(doc)])
    ends = start[np.append(at[1:], len(doc)) - 1][: len(at)] if len(doc) else start
    known = pd.DataFrame({
        "settled": True, "more": ends - start[at], "doc": doc[at], "begin": start[at],
        "first": doc[at], "second": start[at].astype(np.int32),
    })
    return pd.concat([pending, known], ignore_index=True)


def suspected_windows(width: int, cell_bits: int, sketch):
    """A task that passes on the windows that the merged sketch takes for repeated."""

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(zstandard.decompress(sketch.value), dtype=np.uint8)
        windows, held, size = Windows(width), [], 0
        for rows, texts in grouped_texts(batches):
            first, second, text, start = windows.of(texts)
            keep = np.ones(len(first), dtype=bool)
            for cells in sketch_cells(first, second, cell_bits):
                keep &= (bits[cells >> np.uint32(3)] >> (~cells & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
            held.append((first[keep], second[keep].astype(np.uint32), rows["doc"].to_numpy()[text[keep]], start[keep]))
            size += int(keep.sum())
            if size > HELD_WINDOWS:
                yield settle(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield settle(*map(np.concatenate, zip(*held)))

    return suspects


def repeated_ranges(docs: DataFrame, width: int) -> DataFrame:
    """Ranges of window starts whose words also stand earlier: (doc, begin, how many more follow)."""
    words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    cell_bits = min(MAX_CELL_BITS, max(BLOCK_BITS, words.bit_length() + 1))
    bits = zstandard.compress(repeated_cells(docs, width, cell_bits), 3)
    sketch = docs.sparkSession.sparkContext.broadcast(bits)
    suspects = docs.filter("doc is not null").mapInPandas(
        suspected_windows(width, cell_bits, sketch),
        "settled boolean, more long, doc long, begin long, first long, second int",
    )
    place = F.rank().over(Window.partitionBy("first", "second", "settled").orderBy("doc", "begin"))
    return suspects.withColumn("place", place).filter("settled or place > 1").select("doc", "begin", "more")


def drop_covered(width: int):
    """A task that removes the words that its ranges of windows cover."""

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in grouped_texts(batches):
            kept = []
            for words, ranges in zip(texts, rows["ranges"]):
                if ranges is not None and len(ranges):
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, [x["begin"] for x in ranges], 1)
                    np.add.at(change, [x["begin"] + x["more"] + width for x in ranges], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept.append(words)
            yield pd.DataFrame({
                "doc": rows["doc"],
                "n_words": np.array([len(x) for x in texts], dtype=np.int64),
                "n_removed": np.array([len(x) - len(y) for x, y in zip(texts, kept)], dtype=np.int64),
                "kept_text": [b" ".join(x).decode() for x in kept],
            })

    return drop


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without words of windows that start earlier: (id, n_words, n_removed, kept_text).

    A window is ``width`` consecutive words; it is earlier in a document with a smaller id, or in the
    same one at a smaller position. All windows are judged on the input. Kept words are joined by
    single spaces. A null or empty text has no words. Ids are whole numbers; rows that repeat an id
    count as one document, each getting its row, and a document with a null id stays as it is. Other
    columns are neither read nor returned.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    ranges = repeated_ranges(texts, width)
    ranges = ranges.groupBy("doc").agg(F.collect_list(F.struct("begin", "more")).alias("ranges"))
    kept = texts.join(ranges, "doc", "left").mapInPandas(
        drop_covered(width), "doc long, n_words long, n_removed long, kept_text string"
    )
    return kept.withColumnRenamed("doc", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that stand earlier, as counts and a digest."""
    kept = remove_repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
