"""Mixing, sharding, decontamination, quality and archive derivatives."""

import gzip
import zlib

import numpy as np
import pytest

from quarry.llm.decontamination import benchmark_matches
from quarry.llm.language_id import language_samples
from quarry.llm.mixing import capped_shares, document_mix, document_sizes, mix_sources, mixed_documents, sainte_lague
from quarry.llm.quality_classifier import score_quality
from quarry.llm.sharding import assign_shards, permute
from quarry.llm.warc_derivatives import build_derivatives, derivatives, digest, page_text, split_headers

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_highest_quotients_win():
    assert sainte_lague(np.array([53, 24, 23]), 7).tolist() == [3, 2, 2]
    votes, seats = np.array([700.0, 5, 41, 0, 254]), 57
    won = np.zeros(5, dtype=int)
    for _ in range(seats):
        won[np.argmax(votes / (2 * won + 1))] += 1
    assert sainte_lague(votes, seats).tolist() == won.tolist()


def test_excess_over_the_cap_is_shared_again():
    assert capped_shares([10, 100, 100], [3, 1, 2], 180, 2).tolist() == pytest.approx([20, 160 / 3, 320 / 3])


def test_mix_comes_near_its_targets(spark, odd_dir):
    rows = document_mix(spark, odd_dir).toPandas()
    sizes = document_sizes(spark.read.parquet(f"{odd_dir}/documents.parquet")).toPandas()
    rows = rows.merge(sizes[["id", "source"]], left_on="doc_id", right_on="id")
    total = rows.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (total["size"] == total["source_size"]).all()
    assert (total["taken"] - total["target"]).abs().max() <= 16
    assert (rows["taken"] <= 2 * rows["size"]).all()


def test_no_shard_gives_more_than_its_copies(spark, monkeypatch):
    """A small source at its limit of two copies, over several shards, one document each at times."""
    monkeypatch.setattr("quarry.llm.mixing.SHARD_DOCUMENTS", 50)
    rows = [(i, "a" if i % 10 == 0 else "b", 3 + i % 7, 0) for i in range(1000)]
    mix = mix_sources(spark.createDataFrame(rows, "id long, source string, size long, tie long")).toPandas()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    taken = mix.groupby(mix["id"] % 10 == 0).agg({"taken": "sum", "target": "first"})
    assert (taken["taken"] - taken["target"]).abs().max() <= 16


def test_mixed_documents_hold_what_is_taken(spark):
    rows = [(i, None if i == 3 else f"w{i}\n" * (i + 1), "en", None if i % 3 else "a", 1) for i in range(40)] + [(5, "again", "en", "b", 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    taken = mix_sources(document_sizes(docs)).agg({"taken": "sum"}).first()[0]
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    assert sum(len(r.text.split()) for r in mix.collect()) == taken
    assert mixed_documents(docs.limit(0)).count() == 0


def test_permutation_is_a_bijection_with_an_inverse():
    for size in (1, 2, 3, 5, 64, 1000):
        placed = permute(np.arange(size), size)
        assert sorted(placed) == list(range(size))
        assert (permute(placed, size, inverse=True) == np.arange(size)).all()


def test_shards_do_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(i // 2, None if i % 9 else "x", "old") for i in range(101)], "id long, text string, shard string")
    placed = [sorted(map(str, assign_shards(rows.repartition(n), ["id", "text"]).collect())) for n in (1, 7)]
    assert placed[0] == placed[1]
    one = assign_shards(rows, ["id", "text"]).toPandas()
    assert all(sorted(g) == list(range(len(g))) and len(g) in (12, 13) for _, g in one.groupby("shard")["slot"])
    assert assign_shards(rows.limit(0), ["id"]).count() == 0


def test_benchmark_questions_with_other_values(spark):
    """The questions are made up for the test."""
    item = "Tom has 3 apples and gives 2 apples to Kim so how many apples does Tom keep"
    docs = [
        (1, "so Anna has 12 apples and gives 5 apples to Bert so how many apples does Anna keep today"),
        (2, "so Anna has 12 apples and gives 5 apples to Bert so how many apples does Carl keep today"),
        (3, None), (4, ""), (5, item), (5, item), (6, "apples and more apples " * 3000),
    ]
    found = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found.collect()) == [(1, 7, False), (5, 7, True)]


def test_changed_values_may_coincide(spark):
    """The questions are made up for the test."""
    item = "Tom has 3 apples and then he buys 2 apples so how many apples does he have"
    variant = "Tom has 4 apples and then he buys 4 apples so how many apples does he have"
    frames = [spark.createDataFrame([(1, text)], f"{name} long, text string") for name, text in (("doc_id", variant), ("item_id", item))]
    assert [r.verbatim for r in benchmark_matches(*frames).collect()] == [False]


def test_benchmark_text_is_found_whatever_its_words(spark):
    """Short, full of values, and in other case; the questions are made up for the test."""
    items = [
        "What is the capital of Peru?",
        "Add 3 4 5 6 7 8 9 10 11 12 13 and 14 now",
        "Which river flows from Lake Tana through the old towns of Sudan to Egypt",
        None, "",
    ]
    docs = [f"so {items[0]} he asked", f"please {items[1]} if you can", f"quiz: {items[2].lower()} or not", "what is the capital of Chile", None]
    frames = [spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string") for name, texts in (("doc_id", docs), ("item_id", items))]
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in benchmark_matches(*frames).collect()) == [(i, i, True) for i in range(3)]


def test_quality_needs_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(i, "fine words here" if i % 3 else "%%% $$$ &&&", None, None) for i in range(90)],
                                 "id long, text string, source string, lang string")
    labels = docs.filter("id < 60").selectExpr("id", "cast(id % 3 > 0 as int) as label")
    found = {r.id: r.good for r in score_quality(docs, labels).collect()}
    assert found == {i: i % 3 > 0 for i in range(90)}
    assert {r.good for r in score_quality(docs, labels.filter("label = 1")).collect()} == {None}


def test_archive_derivatives_refer_to_their_response(spark):
    """The page and its server are made up for the test."""
    page = b"<title>A &amp; B</title><script>var x='<p>'</script><p>One<br>two <a href='/next'>more</a><!-- never closed"
    http = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n" + page
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(http)}\r\n\r\n"
    record = head.encode() + http + b"\r\n\r\n"
    rows = build_derivatives(spark.createDataFrame([(record,), (None,), (b"junk",)], "record binary")).collect()
    assert [r.warc_type for r in rows] == ["metadata", "conversion"]
    assert {(r.refers_to, r.target_uri, r.payload_digest) for r in rows} == {("<urn:1>", "http://a.example/", digest(page))}
    assert rows[1].content == "One\ntwo more"
    assert "title: A & B" in rows[0].content and "http-header-server: made-up" in rows[0].content and "outlink: /next" in rows[0].content
    for row in rows:
        _, fields, block = split_headers(bytes(row.record))
        assert block[: int(fields["content-length"])].decode() == row.content
        assert fields["warc-block-digest"] == digest(row.content.encode()) and fields["warc-refers-to"] == "<urn:1>"
    assert derivatives(b"") == [] and page_text("") == ""


def test_small_sources_come_near_their_target(spark):
    rows = [(0, "a", 6, 0)] + [(i, "b", 500, 0) for i in range(1, 20)]
    mix = mix_sources(spark.createDataFrame(rows, "id long, source string, size long, tie long")).toPandas()
    assert mix.loc[mix["id"] == 0, ["target", "taken"]].to_numpy().tolist() == [[12, 12]]


def test_values_in_words_and_with_units(spark):
    """The questions are made up for the test; a one-word item stands in any text."""
    item = "she walks 5km to the old mill and then buys thirteen eggs for her two sons there"
    variant = "she walks 8km to the old mill and then buys fifteen eggs for her two sons there"
    docs = spark.createDataFrame([(1, variant), (2, "Yes they said")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string")
    assert [(r.doc_id, r.verbatim) for r in benchmark_matches(docs, items).collect()] == [(1, False)]


@pytest.mark.parametrize("headers, payload, text", [
    ("Content-Type: text/html; charset=idna", b"\xffa..b", "\N{REPLACEMENT CHARACTER}a..b"),
    ("Content-Type: image/png", b"\x89PNG", None),
    ("Content-Encoding: br", b"\x1b\x03", None),
    ("Content-Encoding: deflate", zlib.compress(b"<p>bare")[2:-4], "bare"),
    ("Content-Encoding: gzip", gzip.compress(b"<p>" + b"cut off " * 400)[:-9], "cut off"),
    ("Content-Encoding: gzip", gzip.compress(b"<p>one ") + gzip.compress(b"two"), "one two"),
])
def test_responses_in_odd_encodings(headers, payload, text):
    """The responses are made up for the test."""
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    made = derivatives(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n" + http)
    assert made[0][0] == "metadata" and [r[6][: len(text)] for r in made[1:]] == [text] if text else len(made) == 1


def test_language_samples_come_from_anywhere(spark):
    """Texts that open with a long number still teach their language."""
    rows = spark.createDataFrame([(i, "7" * 500 + " " + ("der und die " if i % 2 else "the and of ") * 80, "de" if i % 2 else "en") for i in range(40)], "id long, text string, lang string")
    samples = language_samples(rows)
    assert set(samples) == {"de", "en"} and b"und" in samples["de"] and b"the" in samples["en"] and b"7" not in samples["en"]
