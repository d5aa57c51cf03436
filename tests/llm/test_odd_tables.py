"""Every operator and pipeline stage on empty tables and on rows with nulls, empty, very long and repeated texts."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dabbalake.llm import alignment, archive, bpe, classifier, exact_duplicates, language, line_duplicates, near_duplicates, packing, quality, spelling, token_file, tool_calls

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, bucket int, kept boolean"
# texts made up for the test; the extra columns clash with names used inside the operators
SENTENCE = "The lazy brown dog sleeps near the old river bank today. "
VARIED = " ".join(f"word{i} goes to place{i * 7 % 61}." for i in range(60))
TEXTS = [None, "", " \n\t ", "é", "…", "123 456", SENTENCE, VARIED, VARIED, VARIED + " More.", "x" * 300_000, " ".join(f"w{i}" for i in range(60_000)) + ".", "Ein kurzer Satz mit acht Worten steht hier."]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None, None, "d", 1, None) for i, t in enumerate(TEXTS)]
    rows += [rows[7], (None, VARIED, "en", "s", 1, None, None, True), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def token_shards(docs, folder):
    token_file.write(docs, BYTE_BPE, folder, end_id=0)
    return token_file.read(docs.sparkSession, folder)


def aligned(docs, _):
    found = alignment.align(docs, BYTE_BPE, PIECES)
    return alignment.score(found, alignment.translations(found))


OPERATORS = {
    "aligned tokens": aligned,
    "unshared lines": lambda d, folder: line_duplicates.deduplicate(d, folder, min_documents=3),
    "near duplicates": lambda d, _: near_duplicates.classes(d),
    "exact duplicates": lambda d, _: exact_duplicates.find(d),
    "quality": lambda d, _: quality.judge(d),
    "token shards": token_shards,
    "language": lambda d, _: language.predict(d, language.train(d, BYTE_BPE)),
    "encoding": lambda d, _: bpe.decode(bpe.encode(d, BYTE_BPE), BYTE_BPE),
    "scores": lambda d, _: classifier.score(classifier.features(d), classifier.train(classifier.features(d), d.select("doc_id", (F.col("doc_id") % 2).alias("quality")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(odd, tmp_path, name):
    assert OPERATORS[name](odd, f"{tmp_path}/full").count() == len(TEXTS) + 3
    assert OPERATORS[name](odd.limit(0), f"{tmp_path}/empty").count() == 0


def test_spelling_variants(odd):
    found = {r.word: tuple(r)[1:] for r in spelling.variants(spelling.count_words(odd)).collect()}
    assert found["place"] == (None, "place", 300, 0, None) and "word" not in found
    assert spelling.variants(spelling.count_words(odd.limit(0))).count() == 0


def test_packing_holds_every_token(odd):
    found = packing.pack(packing.cut(odd, BYTE_BPE, end_id=0), pieces_per_task=20)
    lengths = bpe.encode(odd, BYTE_BPE).agg(F.sum(F.col("n_tokens") + 1)).first()[0]
    assert found.agg(F.sum("length")).first()[0] == lengths
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where("n > 1024 or n <> end").count() == 0
    assert packing.pack(packing.cut(odd.limit(0), BYTE_BPE, end_id=0)).count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages(spark, odd, stage):
    run = dict(corpus_pipeline.STAGES)[stage]
    found = run(spark, odd, "")
    assert found.count() > 0
    if stage != "packing":
        assert found.columns == odd.columns
    assert run(spark, odd.limit(0), "").count() == 0


def test_sequences_hold_the_ids_of_their_pieces(odd):
    found = packing.pack(packing.cut(odd, BYTE_BPE, end_id=0, keep_ids=True), pieces_per_task=20)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(found).collect()}
    encoded = {(r.doc_id, r.n_tokens + 1): bytes(r.ids) + bytes(4) for r in bpe.encode(odd, BYTE_BPE).collect()}
    for r in found.collect():
        ids = encoded[r.doc_id, r.doc_tokens][4 * r.start : 4 * (r.start + r.length)]
        assert bytes(r.ids) == ids == whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]


def test_single_documents_are_fetched_from_shards(odd, tmp_path):
    token_file.write(odd, BYTE_BPE, f"{tmp_path}/shards", end_id=0)
    every = [(r.doc_id, r.n_tokens, bytes(r.ids)) for r in token_file.read(odd.sparkSession, f"{tmp_path}/shards").collect()]
    found = [(r.doc_id, r.n_tokens, bytes(r.ids)) for r in token_file.fetch(odd.sparkSession, f"{tmp_path}/shards", [7, 0, 11, 999, 7]).collect()]
    assert sorted(found) == sorted(x for x in every if x[0] in (0, 7, 11)) and len(found) == 4
    assert token_file.fetch(odd.sparkSession, f"{tmp_path}/shards", []).count() == 0


def test_archive(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u\r\nX: y", "", "x"), (None, "u", "", None), (3, "u", "é" * 100_000, "x"), (4, None, "é" * 100_000, None), (5, "v", "b", "x"), (5, "v", "b", "x")], "page_id long, url string, html string, digest string")
    archive.write(pages, f"{tmp_path}/full")
    rows = archive.records(spark, f"{tmp_path}/full").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows if r.page_id != 1) == [
        (0, 0, "response", None), (2, 0, "response", None), (3, 200_000, "revisit", 4), (4, 200_000, "response", None), (5, 1, "response", None), (5, 1, "response", None),
    ]
    (one,) = (r for r in rows if r.page_id == 1)
    assert (one.record_type, one.refers_to, bytes(one.payload)) == ("revisit", 2, b"")
    archive.write(spark.createDataFrame([(1, "http://a", "é"), (2, "http://b", "é")], "page_id long, url string, html string"), f"{tmp_path}/two", captured=dt.datetime(2026, 5, 4, 3, 2, 1))
    whole = {r.page_id: bytes(r.record).decode() for r in archive.serialised(spark, f"{tmp_path}/two").collect()}
    sha1 = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    assert whole == {
        2: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 2026-05-04T03:02:01Z\r\nWARC-Target-URI: http://b\r\nWARC-Payload-Digest: sha1:{sha1}\r\nContent-Length: 2\r\n\r\né\r\n\r\n",
        1: f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2026-05-04T03:02:01Z\r\nWARC-Target-URI: http://a\r\nWARC-Payload-Digest: sha1:{sha1}\r\nWARC-Refers-To: <urn:page:2>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    }
    archive.write(pages.limit(0), f"{tmp_path}/empty")
    assert archive.records(spark, f"{tmp_path}/empty").count() == 0


def test_tool_calls(spark):
    # calls made up for the test: a chain, a cycle, a repeated identifier, and one row for each fault
    calls = spark.createDataFrame(
        [(1, 5, "c", "add", '{"b":2, "a":1.50}', "b"), (1, 1, "a", "add", '{"a":1}', None), (1, 3, "b", "add", '{"a":1}', "a"), (1, 9, "a", "add", '{"a":7}', None)]
        + [(2, 1, "x", "add", '{"a":1}', "y"), (2, 2, "y", "add", '{"a":1}', "x"), (3, 1, "n", "add", '{"a":1}', None)]
        + [(4, 1, None, "add", '{"a":1}', None), (4, 2, "p", None, "{}", None), (4, 3, "q", "add", "{", None), (4, 4, "r", "add", "{}", None), (4, 5, "s", "add", '{"a":"1"}', None), (4, 6, "t", "add", '{"a":1,"z":0}', None), (4, 7, "u", "add", None, "gone"), (None, None, "v", "add", "[1]", None), (5, 1, "w", "add", '{"a":1}', "gone")],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs string",
    )
    results = spark.createDataFrame([(1, 2, "a", "one"), (1, 8, "a", "late"), (1, 4, "b", "two"), (1, 6, "c", None), (2, 3, "x", "1"), (2, 4, "y", "2"), (6, 1, "lost", "3"), (1, 7, "w", "other conversation"), (6, 2, None, None)], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "a", "number", True), ("add", "b", "integer", False)], "tool string, field string, type string, required boolean")
    rows = tool_calls.link(calls, results, schemas).collect()
    assert [(r.conv_id, r.turn, r.call_id, r.record) for r in rows if r.status == "no_call"] == [
        (1, 7, "w", '{"id":"w","result":"other conversation"}'), (6, 1, "lost", '{"id":"lost","result":"3"}'), (6, 2, None, "{}"),
    ]
    rows = [r for r in rows if r.status != "no_call"]
    assert len(rows) == calls.count()
    assert [(r.call_id, r.depth, r.status) for r in rows if r.conv_id == 1] == [("a", 0, "ok"), ("a", 0, "ok"), ("b", 1, "ok"), ("c", 2, "ok")]
    assert {r.call_id: r.status for r in rows if r.conv_id != 1} == {
        "x": "circular", "y": "circular", "n": "unanswered", None: "no_identifier", "p": "unknown_tool", "q": "malformed_arguments",
        "r": "missing_field", "s": "wrong_type", "t": "unknown_field", "u": "malformed_arguments", "v": "malformed_arguments", "w": "unknown_dependency",
    }
    assert next(r.record for r in rows if r.call_id == "c") == '{"arguments":{"a":1.5,"b":2},"id":"c","name":"add","needs":"b"}'
    assert next(r.record for r in rows if r.turn == 1) in '{"arguments":{"a":1},"id":"a","name":"add","result":"one"}'
    assert tool_calls.link(calls.limit(0), results.limit(0), schemas.limit(0)).count() == 0
