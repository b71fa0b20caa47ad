"""Benchmark questions in a corpus, also with other numbers, names and units.

Windows of words are hashed and joined with those of the benchmark, in two forms. Plain words, without
case and outer punctuation, find a question's own text, however short it is. In templates every number,
unit and capitalised word is replaced by a placeholder of its type, so a question that only had its
values changed still meets its original. Such a match counts only if the values
are changed consistently: equal values stand where the benchmark has equal ones. Different values of
the benchmark may become equal by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import materialise, read_corpus_table
from quarry.llm.words import WordHashes, Windows, grouped_texts

# Words in a window; a benchmark item with fewer words is one window of its own length. Where values are
# changed, so many words must be ordinary ones for a match to mean something.
WIDTH, ORDINARY = 13, 7
# Items with fewer words, such as "Yes", stand in any text and are not looked for.
LEAST_WORDS = 4
# The filter of benchmark windows that every task holds: so many cells (a power of two), one bit each.
FILTER_BITS = 26

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER_WORDS = """one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty
sixty seventy eighty ninety hundred thousand million billion half double twice""".split()
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce
ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour
hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees
meter meters metre metres kilometer kilometers kilometre kilometres mph kmh watt watts volt volts""".split()
# A number may carry its ending or its unit.
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*(?:st|nd|rd|th|%|" + "|".join(UNITS) + ")?", re.I)
PLACEHOLDERS = {None: 0, "number": 1, "unit": 2, "name": 3}
TYPE_BITS = 3


def placeholder(word: str) -> str | None:
    """The type of value that a word without outer punctuation is, if any."""
    if NUMBER.fullmatch(word) or word.lower() in NUMBER_WORDS:
        return "number"
    if word.lower() in UNITS:
        return "unit"
    return "name" if word[:1].isupper() else None


def bare(word: bytes) -> str:
    text = word.decode()
    return EDGES.sub("", text) or text


def word_code(word: bytes) -> int:
    """A hash of the bare word without case, whose lowest two bits are the type of value that it is, if any."""
    text = bare(word)
    return xxhash.xxh64_intdigest(text.casefold().encode()) & ~TYPE_BITS | PLACEHOLDERS[placeholder(text)]


def plain(codes: np.ndarray) -> np.ndarray:
    return codes | np.uint64(TYPE_BITS)


def template(codes: np.ndarray) -> np.ndarray:
    """Small numbers for placeholders, else the codes of the words."""
    types = codes & np.uint64(TYPE_BITS)
    return np.where(types > 0, types, codes)


def searched_windows(
    windows: Windows, texts: list[list[bytes]], codes: np.ndarray, lengths: np.ndarray, chosen=None
) -> Iterator[pd.DataFrame]:
    """Windows as (text, begin, first, second, slots), first of plain words, then of templates.

    ``slots`` are the values in a template; plain windows have none. Templates without values, or with
    too few ordinary words, are left out. ``chosen`` filters by hash.
    """
    for form in (plain, template):
        first, second, text, begin = windows.of_hashes(form(codes), lengths)
        if chosen is not None:
            near = chosen(first)
            first, second, text, begin = first[near], second[near], text[near], begin[near]
        slots, keep = [[]] * len(first), np.ones(len(first), dtype=bool)
        if form is template:
            for i, (t, b) in enumerate(zip(text.tolist(), begin.tolist())):
                words = texts[t][b : b + windows.width]
                slots[i] = [bare(w).casefold() for w in words if windows.hashes[w] & TYPE_BITS]
                keep[i] = 0 < len(slots[i]) <= len(words) - ORDINARY
        yield pd.DataFrame({
            "text": text, "begin": begin, "first": first.view(np.int64), "second": second.view(np.int64),
            "slots": pd.Series(slots, dtype=object),
        })[keep]


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item, width, item_begin, first, second, item_slots) for every window of the items (item, text)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(word_code)
        every = {width: Windows(width, hashes) for width in range(1, WIDTH + 1)}
        for rows, texts in grouped_texts(batches):
            widths = np.array([min(len(words), WIDTH) for words in texts])
            for width in np.unique(widths[widths >= LEAST_WORDS]):
                own = np.flatnonzero(widths == width)
                of_width = [texts[i] for i in own]
                for found in searched_windows(every[width], of_width, *hashes.of_texts(of_width)):
                    item = rows["item"].to_numpy()[own[found["text"].to_numpy(dtype=np.int64)]]
                    found = found.assign(item=item, width=int(width))
                    found = found.rename(columns={"slots": "item_slots", "begin": "item_begin"})
                    yield found[["item", "width", "item_begin", "first", "second", "item_slots"]]

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInPandas(cut, f"item {kind}, width int, item_begin long, first long, second long, item_slots array<string>")


def window_filter(windows: DataFrame) -> np.ndarray:
    """One bit per cell that some benchmark window hashes to; the size is fixed by FILTER_BITS."""
    cell = F.shiftrightunsigned("first", 64 - FILTER_BITS)
    blocks = windows.select((cell / 4096).cast("int").alias("block"), (cell % 4096).cast("int").alias("cell"))
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    for row in blocks.groupBy("block").agg(F.collect_set("cell").alias("cells")).toLocalIterator():
        bits[row.block * 4096 + np.array(row.cells)] = True
    return np.packbits(bits)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item or a variant of it: (id, item, windows, verbatim).

    ``windows`` counts the windows in which the document matches the item, and ``verbatim`` tells if
    the words are the item's own in one of them, in any case; otherwise the values must be consistent
    over all windows of the place. An item of fewer than 13 words must stand in the document as a whole,
    even if it is a single word; with other values it is found from eight words on. Null and empty
    texts match nothing, and repeated rows count once. Other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    windows = materialise(benchmark_windows(items).distinct())
    widths = [row.width for row in windows.select("width").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(window_filter(windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, hashes = shared.value, WordHashes(word_code)
        every = [Windows(width, hashes) for width in widths]

        def chosen(first: np.ndarray) -> np.ndarray:
            cells = first >> np.uint64(64 - FILTER_BITS)
            return (bits[cells >> np.uint64(3)] >> (~cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for rows, texts in grouped_texts(batches):
            codes, lengths = hashes.of_texts(texts)
            for of_width in every:
                for found in searched_windows(of_width, texts, codes, lengths, chosen):
                    doc = rows["doc"].to_numpy()[found["text"].to_numpy(dtype=np.int64)]
                    yield found.assign(doc=doc, width=of_width.width)[["doc", "width", "begin", "first", "second", "slots"]]

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    suspects = texts.filter("doc is not null").mapInPandas(
        search, f"doc {kind}, width int, begin long, first long, second long, slots array<string>"
    )
    matches = suspects.join(windows, ["width", "first", "second"]).groupBy(
        "doc", "item", (F.col("begin") - F.col("item_begin")).alias("offset")
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "item_slots")))).alias("pairs"),
        F.countDistinct("begin").alias("windows"), F.max(F.expr("slots = item_slots")).alias("verbatim"),
    )
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))
    return (
        matches.filter(consistent | F.col("verbatim"))
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
        .agg(F.sum("windows").alias("windows"), F.max("verbatim").alias("verbatim"))
    )


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, verbatim or with changed values."""
    docs, benchmark = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
