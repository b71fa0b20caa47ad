"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings, modulo a prime. The hash of any
span follows from two entries, so two spans are compared in constant time and the longest common
extension of two positions is found by binary search. A fingerprint keeps the hash of the whole text
and the smallest hashes among its spans of fixed length; two fingerprints tell what share of spans
their texts have in common, wherever these stand. Short texts also keep hashes of shorter spans, by which
they are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import numbered, read_corpus_table

# Two primes below 2**31, each with a base, so that products fit in 64 bits.
MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_299_709_003))
SPAN_CHARS = 24
# Texts below the first length also keep spans of the second one.
SHORT_TEXT, SHORT_SPAN_CHARS = 96, 4
KEPT_HASHES = 64
# Documents that one task pairs with their successors at a time.
RUN_DOCUMENTS = 5_000


class Powers:
    """Powers of a base and of its inverse modulo a prime, extended as longer texts come."""

    def __init__(self, prime: int, base: int):
        self.prime, self.base, self.inverse = prime, base, pow(base, -1, prime)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        while len(self.up) < size:
            n = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, n, self.prime)) % np.uint64(self.prime)])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, n, self.prime)) % np.uint64(self.prime)])


POWERS = [Powers(prime, base) for prime, base in MODULI]


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)


class PrefixHashes:
    """The prefix arrays of a text, given by its code points."""

    def __init__(self, codes: np.ndarray, moduli: int = len(MODULI)):
        self.size = len(codes)
        self.sums = []
        values = codes.astype(np.uint64) + np.uint64(1)
        for powers in POWERS[:moduli]:
            powers.grow(self.size + 1)
            terms = np.cumsum(values * powers.up[: self.size] % np.uint64(powers.prime), dtype=np.uint64)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), terms % np.uint64(powers.prime)]))

    def spans(self, begin, end, which: int = 0):
        """Hashes of the spans from ``begin`` to ``end`` (numbers or arrays) modulo one of the primes."""
        powers, sums, prime = POWERS[which], self.sums[which], np.uint64(POWERS[which].prime)
        return (sums[end] + prime - sums[begin]) % prime * powers.down[begin] % prime

    def same(self, begin: int, other: PrefixHashes, at: int, length: int) -> bool:
        """Whether both texts read alike over ``length`` characters from the two positions."""
        pairs = range(min(len(self.sums), len(other.sums)))
        return all(self.spans(begin, begin + length, i) == other.spans(at, at + length, i) for i in pairs)

    def common_extension(self, begin: int, other: PrefixHashes, at: int) -> int:
        """How many characters both texts share from the two positions on."""
        low, high = 0, min(self.size - begin, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(begin, other, at, middle) else (low, middle - 1)
        return low


def smallest(hashes: np.ndarray, number: int) -> np.ndarray:
    """The smallest distinct values, in order."""
    if len(hashes) > 8 * number:
        least = np.unique(np.partition(hashes, 4 * number)[: 4 * number])
        if len(least) >= number:
            return least[:number]
    return np.unique(hashes)[:number]


def kept_spans(prefixes: PrefixHashes, width: int) -> str:
    """The smallest hashes of the spans of one width, 8 hex digits each; a shorter text is one span."""
    width = min(width, prefixes.size)
    begin = np.arange(prefixes.size - width + 1)
    hashes = prefixes.spans(begin, begin + width) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return smallest(hashes, KEPT_HASHES).astype(">u4").tobytes().hex()


def fingerprint(prefixes: PrefixHashes) -> str:
    """Hex digits: 16 for the whole text, then 8 for each kept span hash. An empty text gives 16 zeros.

    In short texts a hyphen follows, and then the hashes of shorter spans.
    """
    size = prefixes.size
    if not size:
        return "0" * 16
    whole = "".join(f"{int(prefixes.spans(0, size, i)):08x}" for i in range(2))
    short = "-" + kept_spans(prefixes, SHORT_SPAN_CHARS) if size < SHORT_TEXT else ""
    return whole + kept_spans(prefixes, SPAN_CHARS) + short


def likeness(one: str, other: str) -> float:
    """The share of spans that two fingerprinted texts have in common, from 0 to 1 for equal texts.

    Estimated from the smallest hashes of both together; a text of which half was replaced is at 0.5. Texts
    of less than seven characters with a replaced half share no span.
    """
    if one == other:
        return 1.0
    kept = [x[16:].split("-") for x in (one, other)]
    which = min(map(len, kept)) - 1
    a, b = ({x[which][i : i + 8] for i in range(0, len(x[which]), 8)} for x in kept)
    union = sorted(a | b)[:KEPT_HASHES]
    if not a or not b:
        return 0.0
    shared = sum(x in a and x in b for x in union) / len(union)
    return 2 * shared / (1 + shared)


def half_replaced(codes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The text with its second half replaced by as much of the start of the following text."""
    half = len(codes) // 2
    return np.concatenate([codes[: len(codes) - half], following[:half]])


RESULT = """id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
near_edited double, near_next double, common_prefix long"""


def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint the texts of sorted runs, each against its edited form and the next text in the run.

    The last row of a run is the first of the next run; it only serves as a successor.
    """
    run, previous = None, None
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if row.run != run:
                run, previous = row.run, None
            elif previous is None:
                continue
            codes = code_points(row.text)
            prefixes = PrefixHashes(codes)
            own = fingerprint(prefixes)
            if previous is not None:
                last_id, last_codes, last_prefixes, last_own = previous
                edited = half_replaced(last_codes, codes)
                edited_prefixes = PrefixHashes(edited)
                edited_own = fingerprint(edited_prefixes)
                rows.append((
                    last_id, len(last_codes), hashlib.sha256(edited.tobytes().decode("utf-32-le").encode()).hexdigest(),
                    last_own, edited_own, likeness(last_own, edited_own), likeness(last_own, own),
                    last_prefixes.common_extension(0, edited_prefixes, 0),
                ))
            previous = None if row.successor else (row.id, codes, prefixes, own)
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in RESULT.replace("\n", " ").split(", ")])


def compare_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, its half-replaced form, and how alike both and the next text are.

    The next text is that of the document with the next smaller id; after the last comes the first.
    Returns (id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    common_prefix). Null texts count as empty. Rows that share an id follow each other in the order of
    their texts' checksums; rows with a null id are left out; a single row is followed by itself. The
    first id of every run of documents reaches the driver, 8 bytes for each 5,000 documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    lined_up, size = numbered(rows.select("id"), [F.desc("id")], "number")
    heads = lined_up.filter(F.col("number") % RUN_DOCUMENTS == 0).select("id").distinct()
    heads = np.sort(heads.toPandas()["id"].to_numpy(dtype=np.int64))
    shared = rows.sparkSession.sparkContext.broadcast(heads)

    @F.pandas_udf("array<long>")
    def runs(ids: pd.Series) -> pd.Series:
        """The run of each id; the first id of a run also follows the last one of the run before."""
        heads = shared.value
        run = np.searchsorted(heads, ids.to_numpy())
        first = heads[np.minimum(run, len(heads) - 1)] == ids.to_numpy()
        return pd.Series([[r, (r + 1) % len(heads)] if f else [r] for r, f in zip(run.tolist(), first)])

    tie = F.crc32(F.coalesce("text", F.lit("")))
    dealt = rows.select("id", "text", F.posexplode(runs("id")).alias("place", "run"))
    dealt = dealt.withColumns({"successor": F.col("place") == 1, "tie": tie})
    dealt = dealt.repartition("run").sortWithinPartitions("run", "successor", F.desc("id"), "tie")
    return dealt.select("run", "successor", "id", "text").mapInPandas(compare, RESULT).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to a half-replaced and to an unrelated text."""
    return compare_fingerprints(read_corpus_table(spark, tables_dir, "documents"))
