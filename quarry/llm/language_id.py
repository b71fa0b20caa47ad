"""Language identification by compression.

A text compresses best next to text of its own language. For every language a sample of labelled
texts becomes a raw-content dictionary for zstandard; a new text is compressed with each of them and
gets the language with the smallest total. When the runner-up comes close, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
# The sample per language: this many texts, of which so many characters each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 400
# Texts are compressed in blocks, so that the dictionary and not the text's own start stays decisive.
BLOCK_CHARS = 4_000
LEVEL = 6
# A text this short saves too few bytes to tell languages apart. It is compressed next to each of
# several parts of the sample instead, and the sizes are added up.
SHORT_CHARS, SAMPLE_PARTS, LEAST_PART = 200, 16, 2_000
# A lead of the best language over the second, as a share of the second's size, below which a text is rejected.
NARROW_MARGIN = 0.01


def letters(text: str | None) -> str:
    """The words of a text in lower case without digits and signs; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return words if any(map(str.isalpha, words)) else ""


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of rows (id, text, lang), the same in each run.

    Each sampled text gives one piece of its words, from any place in it.
    The rows of a language are ranked by a hash of their id. Its rows are counted first, so that only
    those with low hashes, a few times the sample, meet in the task that ranks them.
    """
    place = F.xxhash64("id")
    order = Window.partitionBy("lang").orderBy(place, "id", "text")
    usable = labelled.filter("lang is not null and text is not null").select("id", "lang", "text").filter(F.col("text").rlike(r"\p{L}"))
    sizes = usable.groupBy("lang").agg((F.lit(4.0 * SAMPLE_TEXTS) / F.count("*")).alias("share"))
    low = usable.join(F.broadcast(sizes), "lang").filter(place / 2.0**64 + 0.5 <= F.col("share"))
    # A piece from anywhere in the text, chosen by another hash of the id.
    words = F.trim(F.regexp_replace("text", r"[^\p{L}]+", " "))
    begin = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1
    low = low.withColumn("text", words).withColumn("text", F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)))
    sample = low.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_TEXTS)
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.place)):
        texts.setdefault(row.lang, []).append(letters(row.text))
    return {lang: " ".join(parts).encode() for lang, parts in texts.items()}


def compressor(sample: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)


@lru_cache(maxsize=4)
def compressors(samples: tuple[tuple[str, bytes], ...], parts: int) -> list[tuple[str, list]]:
    """Per language, compressors for so many parts of its sample."""
    cut = lambda sample, size: [sample[i : i + size] for i in range(0, len(sample), size)]
    size = lambda sample: max(LEAST_PART, -(-len(sample) // parts))
    return [(lang, [compressor(x) for x in cut(sample, size(sample))]) for lang, sample in samples]


def classify(text: str | None, samples: tuple[tuple[str, bytes], ...], narrow: float) -> tuple[str, float]:
    """(language, score): a score under one half marks a lead below ``narrow``."""
    words = letters(text)
    if not words or not samples:
        return UNDETERMINED, 0.0
    blocks = [words[i : i + BLOCK_CHARS].encode() for i in range(0, len(words), BLOCK_CHARS)]
    made = compressors(samples, SAMPLE_PARTS if len(words) <= SHORT_CHARS else 1)
    sizes = sorted((sum(len(c.compress(b)) for c in cs for b in blocks) / len(cs), lang) for lang, cs in made)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    lead = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], lead / (lead + narrow)


def language_of(text: Column, samples: dict[str, bytes], spark: SparkSession, narrow: float = NARROW_MARGIN) -> Column:
    """A struct (lang, score, rejected) for a column of texts, each judged whole.

    The language is always a learned one, except ``und`` (score 0, rejected) for a null text or one
    without letters. A tie goes to the first language in order and is rejected.
    """
    shared = spark.sparkContext.broadcast(tuple(sorted(samples.items())))

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = pd.DataFrame([classify(t, shared.value, narrow) for t in part], columns=["lang", "score"])
            yield found.assign(rejected=found["score"] < 0.5)

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    A fifth of the documents, chosen by a checksum of the id, is held out so that accuracy can be
    measured on it.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = language_samples(docs.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), samples, spark).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )
