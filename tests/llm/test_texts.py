"""Token counts, repeated passages, fingerprints, near-duplicates and languages against plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest

from quarry.llm.components import connected_components
from quarry.llm.language_id import UNDETERMINED, document_languages, language_of, language_samples
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.simhash import codeword_indices, fingerprint, fingerprint_keys, near_duplicates
from quarry.llm.text_fingerprints import PrefixHashes, code_points, compare_fingerprints, likeness
from quarry.llm.token_counts import count_tokens

WORDS = "the cat sat on a mat while seven small dogs ran past it and barked at every bird".split()


def made_up_texts(seed=1):
    """Random sentences, with nulls, blanks, copies, shared passages, odd characters and a long text."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))
    shared = say(45)
    texts = [None, "", "  \n", "日本語のテキスト", "<s> x </s>  ▁ é😀\tTAB", say(5000), "x" * 70000]
    texts += [say(rng.randrange(1, 90)) for _ in range(40)]
    texts += [f"{say(9)} {shared}\n{say(12)}" for _ in range(6)] + [texts[10]] * 4
    texts += [f"{shared} {shared}", say(300)]
    return texts + [texts[-1] + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators also give to results."""
    rows = [(i, text, "clash", 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_tokens int").repartition(5)


def test_token_counts_equal_the_tokenizer(docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, model).collect()}
    for i, text in enumerate(made_up_texts()):
        tokens = len(tokenizer.encode(text or ""))
        assert found[i] == (len((text or "").encode()), tokens, tokens > 4096)


def test_repeated_passages_equal_brute_force(docs):
    seen, expected = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered[start : start + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, c in zip(words, covered) if not c).decode()
        expected[i] = (len(words), sum(covered), kept)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 200


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 500)
    near = codeword_indices(words)
    for bit in range(23):
        assert (near[:, :, None] == codeword_indices(words ^ (1 << bit))[:, None, :]).any((1, 2)).all()
    prints = rng.integers(-(2**63), 2**63 - 1, 300)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in prints], dtype=np.uint64)
    keys = []
    for x in (prints, (prints.view(np.uint64) ^ flips).view(np.int64)):
        rows, key = fingerprint_keys(x)
        keys.append([set(key[rows == i]) for i in range(len(x))])
    assert all(a & b for a, b in zip(*keys))


def test_near_duplicates_equal_brute_force(spark, docs):
    prints = np.array([fingerprint(t.encode() if t else None, 3) for t in made_up_texts()], dtype=np.int64).view(np.uint64)
    group = list(range(len(prints)))
    for _ in prints:
        for i in range(len(prints)):
            group[i] = min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints.tolist(), group))}
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint(b"The  Cat\nsat", 3) == spark.sql("select xxhash64('the cat sat')").first()[0]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 101), (100, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_prefix_hashes_find_common_extensions():
    one, other = (PrefixHashes(code_points(t)) for t in ("xxthe same text, then this", "the same text, then that"))
    assert one.common_extension(2, other, 0) == len("the same text, then th")
    assert one.same(2, other, 0, 10) and not one.same(0, other, 0, 3)


def test_fingerprints_follow_the_next_document(docs):
    found = {r.doc_id: r for r in compare_fingerprints(docs).collect()}
    texts = [t or "" for t in made_up_texts()]
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[i - 1]
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        assert found[i].near_next == likeness(found[i].fingerprint, found[i - 1 if i else len(texts) - 1].fingerprint)
    assert len({r.fingerprint for r in found.values()}) == len(set(texts))
    assert found[5].near_edited > 0.3 > found[5].near_next


def test_short_texts_are_like_their_edited_form(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n)) for n in range(8, 130)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in compare_fingerprints(docs).collect():
        span = 4 if r.n_chars < 96 else 24
        unchanged = (r.n_chars - r.n_chars // 2 - span + 1) / (r.n_chars - span + 1)
        assert r.near_edited > unchanged - 0.12 and r.near_edited > 0.1 > r.near_next


def test_languages_on_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_small).filter("held_out").join(docs.filter("lang is not null"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97


def test_language_of_odd_texts(spark):
    learned = [(1, "the house and the garden of the king", "en"), (2, "das Haus und der Garten des Königs", "de"), (3, None, "fr")]
    samples = language_samples(spark.createDataFrame(learned, "id long, text string, lang string"))
    odd = spark.createDataFrame([(None,), ("12 %%",), ("der Garten und das Haus des Königs",)], "text string")
    found = [r[0] for r in odd.coalesce(1).select(language_of(odd["text"], samples, spark)).collect()]
    assert [r.lang for r in found] == [UNDETERMINED, UNDETERMINED, "de"]
    assert [r.rejected for r in found] == [True, True, False]
