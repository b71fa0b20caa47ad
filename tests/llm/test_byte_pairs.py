"""Token ids against the tokenizers library, which the operator must equal exactly."""

import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.byte_pairs import BytePairCoder, TokenColumns, Vocabulary, character_runs, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", " ", "  \n\t two  spaces ", "It's we'll I'M don't", "a" * 5000 + " " * 300 + "b", "Straße 東京 🙂🙂 naïve", "x<|endoftext|>y<|endoftext|>",
    "\x00\x1c\x85   z", "1234567 ½ ² Ⅷ", "՘࢏\U000323b0 new letters Ᲊ", "antidisestablishmentarianism" * 40, "'re're 's", "﻿á",
]


@pytest.fixture(scope="module")
def coder():
    with open(PATH, "rb") as file:
        return BytePairCoder(file.read(), character_runs("L"), character_runs("N"))


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, "rb") as file:
        return Vocabulary(file.read())


def test_ids_and_texts_equal_the_library(coder, vocabulary):
    library, draw = Tokenizer.from_file(PATH), random.Random(1)
    letters = "aeinrst  '\n.,0189ÄßéЖ中🙂́​<|>" + "Ⱟ꟎\U00010940"
    made_up = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)]
    for text in TEXTS + made_up:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = coder.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids), text
        assert vocabulary.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_any_ids_decode_as_in_the_library(vocabulary):
    library, draw = Tokenizer.from_file(PATH), random.Random(2)
    for _ in range(500):
        ids = [draw.randrange(50_300) for _ in range(8)]
        assert vocabulary.decode(struct.pack("<8I", *ids)) == library.decode(ids, skip_special_tokens=False)


def test_columns_handle_odd_rows(spark):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (2, None, "y"), (None, "", None), (3, "long " * 100_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tokens = TokenColumns(spark, PATH)
    encoded = encode_documents(docs, tokens)
    found = encoded.withColumn("text", tokens.text(F.col("ids"))).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.text) for r in found) == sorted((r[0] or 0, n, r[1] or "") for r, n in zip(rows, (2, 2, 0, 0, 100_001)))
    assert encode_documents(docs.limit(0), tokens).count() == 0
