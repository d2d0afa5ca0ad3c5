"""Packed sequences: tokens of whole texts, each in exactly one place."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lifeboat.llm import packing
from lifeboat.llm.tokens import WordTokenizer

# made-up texts with letters, marks and white space that tokenizers treat in special ways
ODD = [
    "It's we'll 'tis don''t", "a.b.c ... end?!", "İstanbul ΟΔΟΣ ß ﬁ Å Å é é יִ", "x<|endoftext|>y <|startoftext|>", "tab\tnew\n\nline\r\n\x0b\x85 z",
    "12,345.67 m² ½", "word#### $$$word", "", " ", "日本語 テキスト 한국어", "👍🏽ok 👍", "\x00\x1c\x1f a\xa0b", "ä ̈b",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = [piece for text in ODD for piece in text.split(" ")] + ["the", "Words", "of.", "plain,", "TEXT"]
    return ODD + [rng.choice([" ", "\n", "  "]).join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(300)]


def test_words_encode_as_the_tokenizer_encodes_whole_texts(definition, texts):
    plain = Tokenizer.from_str(definition)
    words = WordTokenizer(definition)
    for start in range(0, len(texts), 40):
        some = texts[start : start + 40]
        for text, ids in zip(some, words.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert words.encode([None]) == [b""]


def test_every_token_lies_in_one_full_sequence(spark, definition, texts):
    plain = Tokenizer.from_str(definition)
    rows = [(i, text) for i, text in enumerate(texts)] + [(900, "long words " * 9000), (901, None), (None, "no id"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", packing.F.lit("x"))
    pieces = packing.packed(docs.coalesce(1), definition).collect()
    whole = {}
    for doc, text in rows:
        whole.setdefault(doc, []).append(plain.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT])
    joined = {}
    for p in sorted(pieces, key=lambda p: p.start):
        joined.setdefault((p.doc_id, p.doc_tokens), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert joined == {(doc, len(ids)): ids for doc, found in whole.items() for ids in found}
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + len(p.ids) // 4
    short = [n for n in lengths.values() if n != packing.SEQUENCE_TOKENS]
    assert all(n & (n - 1) == 0 for n in short) and sum(short) < packing.SEQUENCE_TOKENS
    assert packing.packed(docs.limit(0), definition).count() == 0


def test_costs_are_balanced():
    rng = random.Random(8)
    pieces = [(i, 0, bytes(4 * n), n) for i, n in enumerate(rng.choices([20, 50, 300, 900, 2500], k=400))]
    rooms = [4096] * (sum(p[3] for p in pieces) // 4096)
    placed, rest = packing.pack(pieces, rooms)
    assert sum(len(p[2]) for p, _, _ in placed) == 4 * sum(rooms)
    assert sum(len(p[2]) for p in rest) // 4 == sum(p[3] for p in pieces) - sum(rooms)
    long = [sum(len(p[2]) > 4 * 2000 for p, at, _ in placed if at == s) for s in range(len(rooms))]
    assert max(long) - min(long) <= 1
