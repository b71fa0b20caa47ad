"""Near-duplicate texts by 64-bit SimHash fingerprints that differ in at most three bits.

Comparing all fingerprints is out of reach, and a plain bucket per group of bits misses pairs that
differ within the group. The binary Golay code closes that gap: every 23-bit word lies within three
bits of exactly one codeword, and a word together with its few codewords at distance four shares a
codeword with each word that differs from it in one bit.

Three differing bits over four blocks of 16 leave one block equal. The other 48 bits form two
segments, and one of these differs in at most one bit. So two linked fingerprints share the value of
a block and a codeword of a segment: 28 bits of key, in place of the 16 that the block alone gives.
Fingerprints that meet under a key are verified by counting their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.corpus import materialise, read_corpus_table

MAX_BITS = 3
BLOCKS, SEGMENTS = 4, 2
GOLAY_BITS, CHECK_BITS = 23, 11
GOLAY_POLYNOMIAL = 0b110001110101
# Buckets up to this size are compared pair by pair at once; larger ones grow links from a seed.
SMALL_BUCKET = 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text: each bit is the majority among the hashes of its word shingles.

    A to Z are lower-cased; a text of fewer words than ``shingle`` is one shingle; without words it is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.append(0, ends[:-1] + 1)
    k = min(shingle, len(words)) - 1
    hashed = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins.tolist(), ends[k:].tolist())]
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[i : i + (1 << 16)], dtype="<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashed), bitorder="little").view("<i8")[0])


def document_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint) of every row."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.int64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(prints, "id long, fingerprint long")


@lru_cache(maxsize=1)
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the single bits, and per remainder the error patterns that lead to its codewords.

    A remainder has one pattern of up to two bits, or one of three and five of four bits.
    """
    units = []
    for i in range(GOLAY_BITS):
        rest = 1 << i
        for bit in range(GOLAY_BITS - 1, CHECK_BITS - 1, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_POLYNOMIAL << (bit - CHECK_BITS)
        units.append(rest)
    patterns: dict[int, list[int]] = {0: [0]}
    close = {0}
    for weight in range(1, 5):
        for bits in combinations(range(GOLAY_BITS), weight):
            rest = 0
            for i in bits:
                rest ^= units[i]
            if rest not in close:
                patterns.setdefault(rest, []).append(sum(1 << i for i in bits))
        if weight == 2:
            close = set(patterns)
    table = np.array([(patterns[r] * 6)[:6] if len(patterns[r]) == 1 else patterns[r] for r in range(1 << CHECK_BITS)])
    return np.array(units), table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, six a word; a word with one only repeats it."""
    units, errors = golay_errors()
    rest = np.zeros(len(words), dtype=np.int64)
    for i, unit in enumerate(units):
        rest ^= np.where(words >> i & 1, unit, 0)
    return (words[:, None] ^ errors[rest]) >> CHECK_BITS


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints: (row number, key)."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    blocks = [(unsigned >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(BLOCKS)]
    rows, keys = [], []
    for i, block in enumerate(blocks):
        x, y, z = (b for j, b in enumerate(blocks) if j != i)
        for j, segment in enumerate((x | (y & 0x7F) << 16, y >> 8 | (z << 8 & 0x7FFF00))):
            near = codeword_indices(segment)
            new = np.ones(near.shape, dtype=bool)
            new[:, 1:] = near[:, 1:] != near[:, :1]
            row, column = np.nonzero(new)
            rows.append(row)
            keys.append(((i * SEGMENTS + j) << 28) | block[row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            part = batch.iloc[at : at + 10_000]
            rows, keys = fingerprint_keys(part["fingerprint"].to_numpy())
            yield pd.DataFrame({
                "key": keys, "node": part["node"].to_numpy()[rows], "fingerprint": part["fingerprint"].to_numpy()[rows],
            })


def spanning_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a large bucket, without listing all of its pairs."""
    links, open_ = [], np.arange(len(nodes))
    while len(open_):
        frontier, open_ = [open_[0]], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            near = np.bitwise_count(prints[open_] ^ prints[at]) <= max_bits
            links += [(nodes[at], nodes[i]) for i in open_[near]]
            frontier += open_[near].tolist()
            open_ = open_[~near]
    return links


def linked(max_bits: int):
    """A task that verifies what meets under a key; its rows come sorted by key."""

    def bucket_links(part: pd.DataFrame) -> pd.DataFrame:
        keys, nodes = part["key"].to_numpy(), part["node"].to_numpy()
        prints = part["fingerprint"].to_numpy().view(np.uint64)
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(begins, append=len(keys))
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        a, b = [], []
        for apart in range(1, min(SMALL_BUCKET, int(sizes.max()))):
            near = (keys[apart:] == keys[:-apart]) & small[apart:]
            near &= np.bitwise_count(prints[apart:] ^ prints[:-apart]) <= max_bits
            a.append(nodes[:-apart][near])
            b.append(nodes[apart:][near])
        for begin, size in zip(begins[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            links = spanning_links(nodes[begin : begin + size], prints[begin : begin + size], max_bits)
            if links:
                x, y = np.array(links).T
                a.append(x)
                b.append(y)
        none = [np.empty(0, np.int64)]
        found = pd.DataFrame({"a": np.concatenate(a + none), "b": np.concatenate(b + none)})
        return found.drop_duplicates()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iloc[-1]
            cut = int(np.searchsorted(batch["key"].to_numpy(), last))
            if cut:
                yield bucket_links(pd.concat([*held, batch.iloc[:cut]]))
                held = []
            elif held and held[-1]["key"].iloc[-1] != last:
                yield bucket_links(pd.concat(held))
                held = []
            held.append(batch.iloc[cut:])
        if held:
            yield bucket_links(pd.concat(held))

    return link


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every document: (id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``max_bits`` (3 or fewer) bits; a
    group is all that links reach, named by its smallest id. Null, empty and blank texts share the
    fingerprint 0 and are linked like others. Repeated rows each get their row, and rows with a null
    id have no group. Equal fingerprints are merged first, so copies never meet in a bucket. Other
    columns are neither read nor returned.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    prints = materialise(document_fingerprints(docs, shingle, id_col, text_col))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("node")).filter("node is not null"))
    buckets = distinct.mapInPandas(keyed, "key long, node long, fingerprint long")
    links = buckets.repartition("key").sortWithinPartitions("key").mapInPandas(linked(max_bits), "a long, b long")
    groups = distinct.join(connected_components(links), "node", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    known = prints.join(groups, "fingerprint", "left")
    return known.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents by fingerprints of three-word shingles."""
    return near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
