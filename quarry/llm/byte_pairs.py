"""Byte-pair encoding and decoding of whole texts, from the last token of every prefix.

A byte-pair tokenizer merges neighbouring symbols by rank, which looks at a whole word at once. Its
answer can also be read off left to right. The encoding of any prefix ends in exactly one token, and
a token may end a prefix if and only if it stays whole right after the last token of what precedes
it. So one pass over a word stores the last token of every prefix: an automaton names the tokens that
end at each byte, and a test of neighbouring tokens picks the right one. Following the stored tokens
backwards gives the ids. The time grows with the length of a word, however long it is.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table, shipped_file

# Words remembered with their ids, and the longest such word: together they bound a task's memory.
MAX_WORDS, MAX_WORD_CHARS = 150_000, 64
NONE = 0xFFFFFFFF
# All characters, and how this family of tokenizers cuts a text into words; {l} and {n} stand for letters and numbers.
EVERY = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
CUTS = r"'(?:s|t|re|ve|m|ll|d)| ?(?:[{l}]++|[{n}]++|[^\s{l}{n}]++)|\s+(?!\S)|\s+"


def character_runs(name: str) -> list[tuple[int, int]]:
    """First and last code point of all runs of characters to which the tokenizers library gives a Unicode property."""
    from tokenizers import Regex, pre_tokenizers

    runs = pre_tokenizers.Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True).pre_tokenize_str(EVERY)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def marked(runs: Iterable[tuple[int, int]]) -> np.ndarray:
    """For every code point whether it lies in one of the runs."""
    found = np.zeros(0x110000, bool)
    for first, last in runs:
        found[first : last + 1] = True
    return found


class WordCutter:
    """Cuts texts into words. Where the library and ``regex`` disagree on what is a letter or a
    number, because they follow different editions of Unicode, the library's runs hold."""

    def __init__(self, letters: list[tuple[int, int]], numbers: list[tuple[int, int]]):
        self.usual = regex.compile(CUTS.format(l=r"\p{L}", n=r"\p{N}"))
        ranges = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs) for runs in (letters, numbers))
        self.exact = regex.compile(CUTS.format(**dict(zip("ln", ranges))))
        self.disputed = np.zeros(0x110000, bool)
        for name, runs in (("L", letters), ("N", numbers)):
            own = ((ord(run[0]), ord(run[-1])) for run in regex.findall(rf"\p{{{name}}}+", EVERY))
            self.disputed |= marked(own) != marked(runs)

    def __call__(self, text: str) -> list[str]:
        exact = not text.isascii() and self.disputed[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any()
        return (self.exact if exact else self.usual).findall(text)


class Vocabulary:
    """The tokens of a byte-level tokenizer file, which is all that decoding needs."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import pre_tokenizers

        spec = json.loads(tokenizer)
        # The file writes bytes as letters: printable ones as themselves, the others from U+0100 on.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        hidden = sorted(set(map(chr, range(256))) - set(alphabet))
        self.plain = str.maketrans(dict(zip((c for c in alphabet if ord(c) > 255), hidden)))
        self.merges = spec["model"]["merges"]
        self.tokens = {i: t.translate(self.plain) for t, i in spec["model"]["vocab"].items()}
        self.added = spec["added_tokens"]
        bytes_of = {i: t.encode("latin-1") for i, t in self.tokens.items()} | {t["id"]: t["content"].encode() for t in self.added}
        self.bytes_of = np.array([bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)], dtype=object)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, dtype="<u4")
        return b"".join(self.bytes_of[numbers[numbers < len(self.bytes_of)]].tolist()).decode("utf-8", "replace")


class BytePairCoder(dict):
    """Texts to token ids, for a byte-level tokenizer file of the tokenizers library.

    As a dictionary it maps words to their packed ids and fills itself on first use.
    """

    def __init__(self, tokenizer: bytes, letters: tuple, numbers: tuple):
        known = Vocabulary(tokenizer)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in known.merges)
        self.ranks = {(a.translate(known.plain), b.translate(known.plain)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = known.tokens
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in known.added}
        if len({t for t in self.tokens.values() if len(t) == 1}) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        if any(t[k] for t in known.added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self.endings = ahocorasick.Automaton()
        for i, token in self.tokens.items():
            self.endings.add_word(token, (i, len(token)))
        self.endings.make_automaton()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.grown: dict[int, tuple[list, list] | None] = {}
        self.cut = WordCutter(letters, numbers)

    def edges(self, token: int) -> tuple[list, list] | None:
        """How the first and the last symbol of a token grow while it is merged; None if it never comes whole.

        Each entry is (symbol, rank of the merge that ends it).
        """
        if token not in self.grown:
            parts, first, last = list(self.tokens[token]), [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, NONE), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == NONE:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (self.tokens[token], NONE)
            self.grown[token] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self.grown[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether both tokens stay whole when ``token`` stands right after ``before`` (NONE: at the start of a word).

        They do not if a merge across the boundary comes while both its symbols are there. Merges go by
        rank, and of equal ones the leftmost is first.
        """
        if len(self.pairs) > MAX_WORDS:
            self.pairs.clear()
        found = self.pairs[before, token] = self.edges(token) is not None and (before == NONE or not any(
            rank < left_end and rank <= right_end and rank != NONE
            for left, left_end in self.edges(before)[1]
            for right, right_end in self.edges(token)[0]
            for rank in (self.ranks.get((left, right), NONE),)
        ))
        return found

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word."""
        symbols = word.encode().decode("latin-1")
        last = array("I", [NONE]) * (len(symbols) + 1)
        fits, done = self.pairs.get, 0
        for end, (token, length) in self.endings.iter(symbols):
            if end >= done:
                before = last[end + 1 - length]
                if before == NONE and length <= end:
                    continue
                if (known := fits((before, token))) is None:
                    known = self.follows(before, token)
                if known:
                    last[end + 1], done = token, end + 1
        ids, at = array("I"), len(symbols)
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        ids.reverse()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(word) <= MAX_WORD_CHARS:
            if len(self) > MAX_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; special strings give their own ids."""
        parts = self.marks.split(text) if self.marks else [text]
        words = (self.special[part] if i % 2 else b"".join(map(self.__getitem__, self.cut(part))) for i, part in enumerate(parts))
        return b"".join(words)


@lru_cache(maxsize=2)
def load_coder(tokenizer: bytes, letters: tuple, numbers: tuple) -> BytePairCoder:
    """The coder of a tokenizer file; kept by the Python worker between tasks."""
    return BytePairCoder(tokenizer, letters, numbers)


@lru_cache(maxsize=2)
def load_vocabulary(tokenizer: bytes) -> Vocabulary:
    return Vocabulary(tokenizer)


class TokenColumns:
    """Column functions that encode and decode with one tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self.file: Broadcast = shipped_file(spark, tokenizer_path)
        self.runs = tuple(character_runs("L")), tuple(character_runs("N"))

    def ids(self, text: Column) -> Column:
        """Token ids, packed as little-endian 32-bit numbers as training loaders read them.

        Whole texts of any length are encoded, without begin, end or padding tokens. A null or empty
        text has no ids.
        """
        file, runs = self.file, self.runs

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = load_coder(file.value, *runs)
            for texts in batches:
                yield texts.map(coder.encode)

        return encode(F.coalesce(text, F.lit("")))

    def text(self, ids: Column) -> Column:
        """The text of packed token ids, special tokens included; unknown ids are left out, null gives ''."""
        file = self.file

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = load_vocabulary(file.value)
            for packed in batches:
                yield packed.map(vocabulary.decode)

        return decode(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, tokens: TokenColumns, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) of every row; repeated rows each get theirs, and other columns are not read."""
    encoded = docs.select(F.col(id_col), tokens.ids(F.col(text_col)).alias("ids"))
    return encoded.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of ids and text."""
    tokens = TokenColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_documents(read_corpus_table(spark, tables_dir, "documents"), tokens)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(tokens.text(F.col("ids")), 256).alias("decoded_sha256")
    )
