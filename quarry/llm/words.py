"""Words of texts as arrays of hashes, and rolling hashes of word windows.

Words are runs of bytes other than space and the control characters tab to carriage return, which
is what ``bytes.split()`` yields on UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import xxhash

# Remembered words are dropped beyond this number, to bound a task's memory.
MAX_WORDS = 400_000
# Texts are taken together until they have this many words.
GROUP_WORDS = 200_000
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """A dictionary from words to 64-bit hashes that fills itself on first use."""

    def __init__(self, of: Callable[[bytes], int] = xxhash.xxh64_intdigest):
        self.of = of

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        found = self[word] = self.of(word)
        return found

    def array(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))

    def of_texts(self, texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of the texts in one array, and how many words each text has."""
        return np.concatenate([self.array(words) for words in texts]), np.array([len(words) for words in texts])


class RollingHash:
    """Polynomial hashes, modulo 2**64, of all windows of ``width`` words."""

    def __init__(self, width: int, base: int):
        self.width, self.base, self.inverse = width, base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The hash of the window starting at each word but the last ``width - 1``."""
        n = len(hashes)
        if n < self.width:
            return np.empty(0, dtype=np.uint64)
        if n > len(self.powers):
            ones = lambda x: np.concatenate([np.ones(1, np.uint64), np.full(2 * n, x, np.uint64)])
            self.powers = np.multiply.accumulate(ones(self.base))
            self.inverses = np.multiply.accumulate(ones(self.inverse))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:n], dtype=np.uint64)])
        return (sums[self.width :] - sums[: -self.width]) * self.inverses[: n - self.width + 1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """A second hash of each word, made from the first."""
    x = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def grouped_texts(batches: Iterable, text: str = "text") -> Iterator[tuple]:
    """Bounded groups of rows with their words: (rows, list of word lists)."""
    for batch in batches:
        begin, size, words = 0, 0, []
        for i, value in enumerate(batch[text]):
            words.append(value.split() if value else [])
            size += len(words[-1])
            if size >= GROUP_WORDS:
                yield batch.iloc[begin : i + 1], words
                begin, size, words = i + 1, 0, []
        if words:
            yield batch.iloc[begin:], words


class Windows:
    """All windows of ``width`` consecutive words in a group of texts, with two hashes each."""

    def __init__(self, width: int, hashes: WordHashes | None = None):
        self.width = width
        self.hashes = WordHashes() if hashes is None else hashes
        self.first, self.second = (RollingHash(width, base) for base in BASES)

    def of(self, texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first hash, second hash, text number, word position) of every window within one text."""
        return self.of_hashes(*self.hashes.of_texts(texts))

    def of_hashes(self, every: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for texts given by the hashes of all their words and by their lengths."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        start = np.arange(len(every)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = np.flatnonzero(start + self.width <= lengths[text]) if len(every) else np.empty(0, np.int64)
        if not len(inside):
            none = np.empty(0, np.uint64)
            return none, none, inside, inside
        return (
            self.first.of(every)[inside], self.second.of(mixed(every))[inside], text[inside], start[inside]
        )
