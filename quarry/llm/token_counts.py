"""Token counts of whole texts from a tokenizer compiled into a finite-state transducer.

A byte-pair tokenizer repeatedly merges neighbouring symbols, which looks at a whole word at once.
The same answer can be read off left to right: the last token of every prefix is unique, and whether
a token may follow another depends on these two alone. That makes the tokenizer a deterministic
transducer. Its states hold the pieces that are still open, and its transitions carry the number of
tokens that a character adds. States are compiled when the data first reach them, so the table stays
as small as the language in use.

No piece spans a space or line break from the left, so every such cut leads back to the start state
whatever came before. The chunks between cuts therefore have constant state maps: all chunks of a
batch run through the table side by side, their maps compose by addition, and one prefix scan over
the chunks gives the count of every text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table, shipped_file

SPACE = "▁"
# The table has a row per state and a column per frequent character; column 0 is for all others.
# An entry is the next state times ROOM plus the tokens added plus BIAS (merging takes tokens back).
COLUMNS, ROOM, BIAS = 128, 128, 64
# The table is rebuilt beyond this many states, to bound a task's memory.
MAX_STATES = 400_000
# Characters of a chunk that run side by side; the rest of a longer chunk runs alone.
ABREAST = 48
# Characters taken at a time, up to the next cut.
SLICE_CHARS = 2_000_000


class TokenTransducer:
    """Counts the tokens that a byte-pair vocabulary with scores and byte fallback gives a text."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {p[:i] for p in scores for i in range(1, len(p))}
        self.letters = {c for p in scores for c in p}
        self.spines: dict[str, tuple[list, list]] = {}
        self.has_cuts = not any(SPACE in p.lstrip(SPACE) for p in scores)
        self.has_line_cuts = "\n" not in self.letters
        self.reset()

    def reset(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.open: list[tuple] = []
        self.pairs: dict[tuple[str, str], bool] = {}
        self.rare: dict[tuple[int, str], int] = {}
        self.columns = np.full(0x110000, -1, dtype=np.int16)
        self.used_columns = 1
        self.table = np.zeros((1 << 14, COLUMNS), dtype=np.int32)
        self.number((("", "", 0),))

    def number(self, pieces: tuple) -> int:
        """The state with these open pieces: (text so far, token before it, that token's relative count)."""
        found = self.numbers.get(pieces)
        if found is None:
            found = self.numbers[pieces] = len(self.open)
            self.open.append(pieces)
            if found == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        return found

    def spine(self, token: str) -> tuple[list, list] | None:
        """How the first and the last symbol of ``token`` grow by merging; None if it never comes whole.

        Each entry is (symbol, lowest score among the merges that it needs), from one character on.
        """
        if token not in self.spines:
            parts = [(c, float("inf")) for c in token]
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                scored = [(self.scores.get(a[0] + b[0]), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                score, at = max((x for x in scored if x[0] is not None), default=(None, 0))
                if score is None:
                    break
                (a, s), (b, t) = parts[-at], parts[1 - at]
                parts[-at : 2 - at] = [(a + b, min(s, t, score))]
                if at == 0:
                    first.append(parts[0])
                if 1 - at == len(parts):
                    last.append(parts[-1])
            self.spines[token] = (first, last) if len(parts) == 1 else None
        return self.spines[token]

    def follows(self, before: str, token: str) -> bool:
        """Whether both tokens stay whole when ``token`` stands right after ``before``.

        Walks through the merges on both sides of the boundary in order; a merge across it that
        scores better than the next one on either side (or as well as the next on the right) wins.
        """
        right = self.spine(token)
        if not before or right is None:
            return right is not None
        ends, starts, i, j = self.spine(before)[1], right[0], 0, 0
        while True:
            across = self.scores.get(ends[i][0] + starts[j][0])
            left_next = ends[i + 1][1] if i + 1 < len(ends) else None
            right_next = starts[j + 1][1] if j + 1 < len(starts) else None
            if left_next is not None and (right_next is None or left_next >= right_next):
                if across is not None and across > left_next:
                    return False
                i += 1
            elif right_next is not None:
                if across is not None and across >= right_next:
                    return False
                j += 1
            else:
                return across is None

    def compile(self, state: int, char: str) -> int:
        """The transition of ``state`` on ``char``: open pieces grow, and one token ends here."""
        grown, token, total = [], char, 0
        for text, before, count in self.open[state]:
            text += char
            if text in self.prefixes:
                grown.append((text, before, count))
            if text in self.scores or len(text) == 1:
                fits = self.pairs.get((before, text))
                if fits is None:
                    fits = self.pairs[before, text] = self.follows(before, text)
                if fits:
                    token, total = text, count + (1 if text in self.scores else len(text.encode()))
        pieces = [(text, before, count - total) for text, before, count in grown]
        pieces.append(("", token if char in self.letters else "", 0))
        return self.number(tuple(pieces)) * ROOM + total + BIAS

    def step(self, state: int, char: str) -> int:
        """The transition of ``state`` on ``char``, compiled on first use."""
        column = self.columns[ord(char)]
        if column <= 0:
            key = (state, char)
            if key not in self.rare:
                self.rare[key] = self.compile(state, char)
            return self.rare[key]
        found = int(self.table[state, column])
        if not found:
            found = self.compile(state, char)
            self.table[state, column] = found
        return found

    def assign_columns(self, codes: np.ndarray) -> np.ndarray:
        """The table column of every character; new characters take free columns, then column 0."""
        columns = self.columns[codes]
        if (columns < 0).any():
            for code in np.unique(codes[columns < 0]):
                free = self.used_columns < COLUMNS
                self.columns[code] = self.used_columns if free else 0
                self.used_columns += free
            columns = self.columns[codes]
        return columns

    def chunk_counts(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of every chunk; chunks begin at ``starts`` and run through the table side by side."""
        columns = self.assign_columns(codes)
        lengths = np.diff(starts, append=len(codes))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.zeros(len(starts), dtype=np.int64)
        total = np.zeros(len(starts), dtype=np.int64)
        for k in range(min(ABREAST, int(lengths[0]))):
            active = int(np.searchsorted(-lengths, -k, side="left"))
            at = starts[:active] + k
            column = columns[at]
            found = self.table.reshape(-1).take(state[:active] * COLUMNS + column)
            missing = np.flatnonzero(found == 0)
            if len(missing):
                keys, back = np.unique(state[missing] << 21 | codes[at[missing]], return_inverse=True)
                found[missing] = np.array([self.step(x >> 21, chr(x & 0x1FFFFF)) for x in keys.tolist()])[back]
            state[:active] = found // ROOM
            total[:active] += found % ROOM - BIAS
        for i in range(int(np.searchsorted(-lengths, -ABREAST, side="left"))):
            now = int(state[i])
            for code in codes[starts[i] + ABREAST : starts[i] + lengths[i]].tolist():
                now, added = divmod(self.step(now, chr(code)), ROOM)
                total[i] += added - BIAS
        counts = np.empty_like(total)
        counts[order] = total
        return counts

    def slices(self, texts: Sequence[str | None]) -> Iterator[tuple[list[int], str, list[int]]]:
        """Groups of text parts of bounded size: (text numbers, joined parts, where each begins)."""
        numbers, parts, begins, size = [], [], [], 0
        for number, text in enumerate(texts):
            text = SPACE + text.replace(" ", SPACE) if text else ""
            at = 0
            while at < len(text):
                end = len(text)
                if self.has_cuts and end - at > SLICE_CHARS:
                    end = text.find(SPACE, at + SLICE_CHARS)
                    while 0 < end < len(text) and text[end - 1] == SPACE:
                        end = text.find(SPACE, end + 1)
                    end = end if end > 0 else len(text)
                numbers.append(number)
                parts.append(text[at:end])
                begins.append(size)
                size += end - at
                at = end
                if size >= SLICE_CHARS:
                    yield numbers, "".join(parts), begins
                    numbers, parts, begins, size = [], [], [], 0
        if parts:
            yield numbers, "".join(parts), begins

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Tokens of whole texts; null and empty texts have none."""
        totals = np.zeros(len(texts), dtype=np.int64)
        for numbers, joined, begins in self.slices(texts):
            if len(self.open) > MAX_STATES:
                self.reset()
            codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
            cuts = np.zeros(len(codes), dtype=bool)
            cuts[begins] = True
            if self.has_cuts:
                space = codes == ord(SPACE)
                cuts[1:] |= space[1:] & ~space[:-1]
            if self.has_line_cuts:
                line = codes == ord("\n")
                cuts[1:] |= line[1:] != line[:-1]
            starts = np.flatnonzero(cuts)
            scan = np.concatenate([[0], np.cumsum(self.chunk_counts(codes, starts))])
            bounds = np.append(np.searchsorted(starts, begins), len(starts))
            np.add.at(totals, numbers, np.diff(scan[bounds]))
        return totals


@lru_cache(maxsize=2)
def load_transducer(model: bytes) -> TokenTransducer:
    """The transducer of a sentencepiece byte-pair model; kept by the Python worker between tasks."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = (
        i for i in range(sp.get_piece_size())
        if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
    )
    return TokenTransducer({sp.id_to_piece(i): sp.get_score(i) for i in ordinary})


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every text: (id, n_bytes, n_tokens, over_limit).

    Begin and end tokens are not counted, and strings that look like special tokens are ordinary
    text. A null text counts as empty (0 bytes, 0 tokens); repeated rows each get their row; other
    columns of ``docs`` are neither read nor returned, so their names cannot clash. Texts of any
    length are counted whole.
    """
    model = shipped_file(docs.sparkSession, model_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = load_transducer(model.value)
        for batch in batches:
            tokens = transducer.count(batch.pop("text").tolist())
            yield batch.assign(n_tokens=tokens)

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, flagging those beyond a 4,096-token context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus_table(spark, tables_dir, "documents"), model)
