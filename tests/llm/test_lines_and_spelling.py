"""Shared lines, spelling variants and token alignment on small hand-made inputs."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from dabbalake.llm import alignment, line_duplicates, spelling, words

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_shared_lines_go_and_others_stay(spark, tmp_path):
    texts = ["Menu\nfirst", "  MENU \t\nsecond\n", "menu", "Ménu\n\nfirst", "MÉNU\nmenu\nmenu", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in line_duplicates.deduplicate(docs, f"{tmp_path}/run", batches=3, min_documents=4).collect()}
    # only A to Z are lower-cased, and the empty line has no key
    assert found == {0: (2, 1, "first"), 1: (3, 1, "second\n"), 2: (1, 1, ""), 3: (3, 0, "Ménu\n\nfirst"), 4: (3, 2, "MÉNU"), 5: (1, 0, ""), 6: (1, 0, "")}


def test_runs_are_merged_and_batches_count_once(spark, tmp_path):
    folder, expected = f"{tmp_path}/index", {}
    for batch in range(10):
        held = [k for k in range(20) if k % (batch + 1) == 0]
        for k in held:
            expected[k] = expected.get(k, 0) + 1
        found = spark.createDataFrame([(k,) for k in held], "key long")
        for _ in range(2):  # the second time changes nothing
            line_duplicates.add(found, folder, f"b{batch}", min_documents=4)
    _, runs = line_duplicates.live_runs(spark, folder)
    assert sorted(run.level for run in runs) == [0, 2]
    assert sorted(sum((run.batches for run in runs), [])) == [f"b{k}" for k in range(10)]
    assert {r.key for r in line_duplicates.shared_lines(spark, folder, 4).collect()} == {k for k, n in expected.items() if n >= 4}
    for run in runs:
        for part in spark.read.parquet(run.path).rdd.glom().collect():
            assert [r.key for r in part] == sorted(r.key for r in part)


def test_variants_follow_their_forms(spark):
    # misspellings made up for the test
    counts = {"necessary": 40, "neccessary": 10, "neccesssary": 3, "necessery": 3, "letter": 9, "better": 9, "latter": 9, "leter": 4, "ångström": 8, "angström": 4, "alone": 5}
    found = {r.word: tuple(r)[1:] for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {
        "necessary": (None, "necessary", 40, 2, None),
        "neccessary": ("necessary", "necessary", 10, 2, 40),
        "neccesssary": ("neccessary", "necessary", 3, 1, 10),
        "necessery": ("necessary", "necessary", 3, 1, 40),
        "letter": (None, "letter", 9, 3, None),
        "better": (None, "better", 9, 1, None),
        "latter": (None, "latter", 9, 1, None),
        "leter": ("letter", "letter", 4, 1, 9),
        "ångström": (None, "ångström", 8, 1, None),
        "angström": ("ångström", "ångström", 4, 1, 8),
        "alone": (None, "alone", 5, 0, None),
    }


def test_long_chain_of_forms_ends_at_one_root(spark):
    words = ["a" * (5 + k) for k in range(12)]
    found = spelling.variants(spark.createDataFrame([(w, 3 * 2**k) for k, w in enumerate(words)], "word string, n long")).collect()
    assert {r.root for r in found} == {words[-1]}
    assert {r.n_near for r in found if r.word not in (words[0], words[-1])} == {2}


def test_forgotten_stretches_are_learned_again(monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice('abcde')}w{min(rng.randrange(900), rng.randrange(900))}" for _ in range(100)) for _ in range(60)]
    data, offsets = words.text_bytes(pa.array(texts))
    files = open(BYTE_BPE, encoding="utf-8").read(), open(PIECES, "rb").read()
    _, groups, links = alignment.Aligner(*files).of(data, offsets)
    monkeypatch.setattr(alignment, "KEPT_STRETCHES", 700)
    aligner = alignment.Aligner(*files)
    for first, _, part, edges in words.chunks(pa.array(texts), 2500):
        _, found, linked = aligner.of(part, edges)
        assert found == groups[first : first + len(found)] and linked == links[first : first + len(found)]
    assert 0 < len(aligner.keys) <= 1000


def test_groups_cover_the_same_bytes(spark):
    texts = ["The  cat", "日本𓀀 x", "a ", " ", "▁", "x\r\n y<|endoftext|>", "é  　 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligner = alignment.Aligner(open(BYTE_BPE, encoding="utf-8").read(), open(PIECES, "rb").read())

    def spell(tokens, ids):
        return b"".join(tokens.bytes[tokens.starts[i] :][: tokens.sizes[i]].tobytes() for i in ids)

    for r in alignment.align(docs, BYTE_BPE, PIECES).collect():
        text = texts[r.doc_id]
        if "▁" in text:  # read back as a space
            assert (r.n_a, r.groups) == (0, "")
            continue
        assert r.n_a == len(aligner.a.encode(f" {text}", add_special_tokens=False).ids) and r.n_b == len(aligner.b.encode(text))
        spelt = b""
        for group in r.groups.split(";"):
            a, b = ([int(i) for i in side.split(",")] for side in group.split("|"))
            assert spell(aligner.spelt_a, a) == spell(aligner.spelt_b, b)
            spelt += spell(aligner.spelt_a, a)
        assert spelt.decode() == f" {text}"
