"""Token ids and decoded texts against the tokenizers library itself.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from airshed.llm.bpe import Encoder, decode, default_vocabulary, encode

BITS = [
    " ", "  ", "\n", "the ", "Internationally", "it's", "'s", "'", "’", "!!", "é", "́", "日本語", "😀", "42", "<|endoftext|>",
    "<|ENDOFTEXT|>", "<|startoftext|>", " ", "　", "\x1c", "\x85", "Σας", "İ", "ß", "x" * 9, "ab" * 5, ". ", "한국", "하",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(BITS, k=rng.randint(0, 40))) for _ in range(300)]
    made += ["", "a", "the" * 900, "a" * 3000, "ab" * 1500 + "!" * 500 + "'s", "日本" * 700 + " 'sthe" + "’" * 300]
    made += ["".join(rng.choices("theinganor", k=2500)) for _ in range(6)]
    return made


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_joined_pieces_are_the_whole_words_tokens(library):
    with open(default_vocabulary(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    rng = random.Random(4)
    for letters in ("a", "ab", "the", "theinganor", "aeiou!"):
        for _ in range(80):
            word = "".join(rng.choices(letters, k=rng.randint(2, 120)))
            cut = rng.randint(1, len(word) - 1)
            left, right = (encoder.tokens(word[:cut], False), False), (encoder.tokens(word[cut:], True), True)
            assert encoder.join(left, right) == (encoder.tokens(word, True), True)
            inner = encoder.join(left, (encoder.tokens(word[cut:], False), False))
            assert inner == (encoder.tokens(word, False), False)


@pytest.mark.parametrize("part", [1 << 16, 50])
def test_ids_and_texts_are_the_librarys(spark, texts, library, part):
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(-1, None, "x", None), (0, texts[0], "x", None), (None, "a b", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row long")
    found = decode(encode(docs, part=part, decoded_into="row"), into="decoded").collect()
    assert len(found) == len(rows)
    for r in found:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected, r.text
        assert r.decoded == r.row == library.decode(expected, skip_special_tokens=False)


def test_vocabulary_that_keeps_white_space(spark, texts):
    path = default_vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in decode(encode(docs, path, part=50), path).collect():
        assert r.ids == library.encode(r.text, add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs)).count() == 0
