"""The data structures and models behind the text operators, against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dabbalake.llm import boosted_trees, bpe, exact_duplicates, language, near_duplicates, packing, quality, tokens, words
from dabbalake.llm.bag_min_hash import signature
from dabbalake.llm.elias_fano import EliasFano
from dabbalake.llm.fuse_filter import FuseFilter

BYTE_BPE, WORD_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 10**12], list(range(0, 90_000, 3)), sorted(random.Random(1).choices(range(10**6), k=5000))])
def test_elias_fano(values):
    code = EliasFano.encode(np.array(values, dtype=np.int64))
    assert code.all().tolist() == values
    assert all(code.select(i) == values[i] for i in range(0, len(values), 97))
    with pytest.raises(IndexError):
        code.select(len(values))
    if len(values) > 1000:
        assert 8 * sum(map(len, (code.lower, code.upper, code.samples))) < len(values) * (3 + np.log2(values[-1] / len(values) + 1))


@pytest.mark.parametrize("size", [0, 1, 2, 7, 100, 60_000])
def test_fuse_filter(size):
    keys = np.random.default_rng(size).integers(0, 2**64, 2 * size, dtype=np.uint64)
    made = FuseFilter.build(np.concatenate([keys[:size], keys[: size // 2]]))
    assert made.may_hold(keys[:size]).all()
    assert made.may_hold(keys[size:]).mean() < 0.01 if size > 1000 else True
    assert len(made.table) <= 1.35 * size if size > 1000 else True


def test_signatures_estimate_weighted_similarity():
    rng, off = np.random.default_rng(3), []
    for _ in range(40):
        elements = rng.integers(0, 2**63, 60, dtype=np.uint64)
        a, b = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
        off.append(np.mean(signature(elements, a, 256) == signature(elements, b, 256)) - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(off)) < 0.02


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 64) for _ in range(500)), reverse=True)
    places, offsets = packing.best_fit(np.array(lengths), 64)
    room: list[int] = []
    for length, place, offset in zip(lengths, places.tolist(), offsets.tolist(), strict=True):
        fits = [r for r in room if r >= length]
        if place == len(room):
            assert not fits
            room.append(64)
        assert offset == 64 - room[place] and (not fits or room[place] == min(fits))
        room[place] -= length


def test_ids_equal_the_tokenizers_library():
    rng = random.Random(2)
    parts = [*"ab 'sstllre.,!? \n\t\xa0 　\x85\x1c12³éèà́ΣσΑ<|>", "<|endoftext|>", "'ll", "'re", "  ", "日本", "😀", "\r\n", "hello", " world"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)]
    vocabulary = bpe.Vocabulary(open(BYTE_BPE, encoding="utf-8").read())
    for path, known in ((BYTE_BPE, tokens.PieceIds(vocabulary.encode, limit=5000)), (BYTE_BPE, tokens.library_ids(BYTE_BPE, open(BYTE_BPE, encoding="utf-8").read())), (WORD_BPE, tokens.library_ids(WORD_BPE, open(WORD_BPE, encoding="utf-8").read()))):
        library = Tokenizer.from_file(path)
        for first, end, data, offsets in words.chunks(pa.array(texts), 10_000):
            ids, at = known.of(data, offsets)
            for i in range(first, end):
                expected = library.encode(texts[i], add_special_tokens=False).ids
                assert ids[at[i - first] : at[i - first + 1]].tolist() == expected, texts[i]
                if path == BYTE_BPE:
                    assert vocabulary.decode(np.array(expected, dtype=np.int64)).decode() == library.decode(expected, skip_special_tokens=False)


def test_words_longer_than_a_block_have_stable_hashes():
    text = "a " + "b" * (words.BLOCK + 10) + " c a"
    data, offsets = words.text_bytes(pa.array([text]))
    starts, ends, _ = words.word_spans(data, offsets)
    hashes = words.span_hashes(data, starts, ends)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3


def all_segmentations(word: bytes, share: dict[bytes, float]) -> float:
    """Probability of a word as the plain sum over every way to cut it."""
    ways = [1.0]
    for j in range(1, len(word) + 1):
        ways.append(sum(ways[i] * share.get(word[i:j], 0) for i in range(j)))
    return ways[-1]


def test_word_scores_sum_over_all_segmentations():
    rng = random.Random(4)
    pieces = sorted({bytes([b]) for b in range(256)} | {bytes(rng.choices(b"abc", k=rng.randint(2, 12))) for _ in range(300)} | {b"x" * 50, b"government"})
    weights = np.array([[rng.random(), rng.random()] for _ in pieces])
    weights /= weights.sum(axis=0)
    model = language.Model.of_pieces(["p", "q"], pieces, weights)
    held = [b"government", b"governments", "日本語".encode(), b"x" * 120, *(bytes(rng.choices(b"abcd", k=rng.randint(1, 90))) for _ in range(200))]
    data, offsets = words.text_bytes(pa.array([" ".join(x.decode() for x in held)]))
    starts, ends, _ = words.word_spans(data, offsets)
    for column in (0, 1):
        share = dict(zip(pieces, weights[:, column].tolist(), strict=True))
        expected = np.log([all_segmentations(x, share) for x in held])
        assert np.allclose(language.word_scores(model, data, starts, ends - starts)[:, column], expected)
        # the whole text, with long words cut where no piece lies across
        assert np.allclose(language.Scorer(model).of(data, offsets)[0, column], expected.sum())


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = boosted_trees.fit(x[:3000], y[:3000])
    assert ((trees.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_hot_group_of_near_copies_is_one_class(spark):
    # a made-up text in 400 versions, each with another word changed, among unrelated texts; copies of one version
    rng = random.Random(8)
    base = [f"t{rng.randrange(10**6)}" for _ in range(120)]
    versions = [" ".join([*base[:i], f"new{n}", *base[i + 1 :]]) for n, i in ((n, rng.randrange(120)) for n in range(400))]
    other = [" ".join(f"u{rng.randrange(10**6)}" for _ in range(120)) for _ in range(100)]
    texts = [*versions, *[versions[7]] * 50, *other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert Counter(found.values()) == Counter({0: 450} | {450 + k: 1 for k in range(100)})


def test_close_pair_beside_more_central_documents(spark):
    base = [f"w{i}" for i in range(4000)]

    def changed(*places: int) -> str:
        return " ".join(f"x{i}" if i in places else word for i, word in enumerate(base))

    texts = {i: changed(100 * i) for i in range(1, 20)} | {100: changed(2200), 101: changed(2200, 2250)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # one changed word leaves 0.9975 in common, two leave 0.995
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs, similarity=0.996).collect()}
    assert found == {i: i for i in texts} | {101: 100}


def test_snapshot_filters_pass_every_known_text(spark):
    known = spark.range(3000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    batch = spark.range(2500, 6000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    maybe = exact_duplicates.screen(batch, exact_duplicates.build_filters(known, 5), 5)
    assert maybe.join(known, "digest").count() == 500
    assert maybe.count() < 560


def test_punctuated_boilerplate_lines_fail():
    # made-up notices, each after a line of prose that mentions the same thing
    lines = [
        "She said that the rights of the heirs were reserved.", "All rights reserved.",
        "The library was released in May and soon had a new license.", "Released under the MIT License.",
        "My aunt uses butter for her cookies.", "This website uses cookies.",
        "They subscribe to the theory.", "Subscribe to our newsletter!",
        "He learned JavaScript at school.", "Please enable JavaScript to continue.",
    ]
    text = "\n".join(lines).encode()
    columns, _, failed = quality.verdicts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), quality.Rules())
    assert failed.tolist() == [False, True] * 5
    assert columns["lost_chars"].tolist() == [sum(len(x.replace(" ", "")) for x in lines[1::2])] and not columns["kept"][0]


def test_clean_lines_of_all_scripts_pass():
    samples = {
        "zh": ("今天 天气 很好， 我们 一起 去 公园 散步。", "首页 新闻 联系 我们"),
        "ja": ("今日は とても 良い 天気 です から、 公園 へ 行き ます。", "ホーム ニュース お問い合わせ"),
        "hi": ("आज मौसम बहुत अच्छा है और हम सब बगीचे में टहलने जा रहे हैं।", "मुख्य पृष्ठ समाचार संपर्क"),
        "ar": ("هل تعرف أين تقع المكتبة الكبيرة التي زرناها معا في الصيف الماضي؟", "الرئيسية الأخبار اتصل بنا"),
        "ur": ("آج موسم بہت اچھا ہے اور ہم سب مل کر باغ میں سیر کریں گے۔", "صفحہ اول خبریں رابطہ"),
        "ru": ("Вчера мы долго гуляли по старому городу и говорили о новых книгах.", "Главная новости отдел"),
    }
    for tag, (sentence, menu) in samples.items():
        text = "\n".join([sentence, f"{sentence} ({tag})", f"{tag} {sentence}", menu]).encode()
        columns, _, failed = quality.verdicts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), quality.Rules(max_repeat_share=1))
        assert failed.tolist() == [False, False, False, True] and columns["kept"][0], tag
