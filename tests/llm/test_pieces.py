"""Encoding against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import sentencepiece

from quarry.llm.pieces import PieceModel, _coder, _loaded, default_model, encode_documents


def odd_texts():
    draw = random.Random(2)
    texts = ["", " ", "  a", "a\nb \n  c", "▁x ▁", "\x00a", "日本語 🎉🎉", "aaaaaaaaa", " " * 37 + "x" + " " * 50,
             "<s> </s> <unk> <0x0A>", "À ñandú\r\n", "ab" * 2000]
    return texts + ["".join(draw.choices("etaoin shrdlu  Éßñ Ж\n.-_=*#01", k=draw.randint(1, 60))) for _ in range(3000)]


def test_same_ids_and_text_as_the_library():
    with open(default_model(), "rb") as file:
        model = file.read()
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), PieceModel(model)
    texts = odd_texts()
    for text, ids in zip(texts, pieces.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert pieces.decode(ids) == library.decode(expected)


def long_words():
    """Made-up words without spaces: random, repetitive and mixed."""
    draw = random.Random(3)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ACGT", "etaoinshr", "日本語中国人的一是不了在", "-=_*#.",
                 "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ßñéЖабвгд\x00🎉"]
    words = ["".join(draw.choices(a, k=draw.choice([129, 300, 1000]))) for a in alphabets for _ in range(60)]
    parts = ["ation", "the", "ing", "ha", "ah", "er", "tion", "aa", "a", "=-", "International", "ment"]
    words += ["".join(draw.choices(parts, k=draw.choice([60, 400]))) for _ in range(300)]
    return words + [p * 500 for p in parts] + ["a" * n for n in range(129, 160)]


def test_long_words_encode_like_the_library():
    with open(default_model(), "rb") as file:
        model = file.read()
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), PieceModel(model)
    words = long_words()
    for word, ids in zip(words, pieces.encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_bos=True, add_eos=True), repr(word)


def test_rounds_do_not_grow_with_the_word(monkeypatch):
    with open(default_model(), "rb") as file:
        pieces = PieceModel(file.read())
    rounds, find = [], pieces.pairs.find
    monkeypatch.setattr(pieces.pairs, "find", lambda keys: rounds.append(len(keys)) or find(keys))
    counts = []
    for length in (5_000, 80_000):
        rounds.clear()
        pieces.encode(["".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=length)), "ha" * (length // 2)])
        counts.append(len(rounds))
    assert counts[1] < 2 * counts[0]


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "Hello there", 5), (1, None, 6)], "doc_id long, text string, n_tokens int")
    rows = {r["row"]["n_tokens"]: r for r in encode_documents(docs).collect()}
    assert rows[5]["decoded"] == "Hello there" and rows[5]["n_tokens"] == len(rows[5]["token_ids"]) // 4
    assert (rows[6]["decoded"], rows[6]["n_tokens"]) == ("", 2)
    assert encode_documents(docs.limit(0)).count() == 0


def test_a_task_leaves_no_words_in_memory():
    with open(default_model(), "rb") as file:
        model = file.read()
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a few words"])], ["row", "text"])
    assert sum(part.num_rows for part in _coder(model)(iter([batch]))) == 1
    assert not _loaded(model).known
