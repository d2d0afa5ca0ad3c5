"""Documents packed whole: every token in one place, sequences nearly as few as possible."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lifeboat.llm import best_fit
from lifeboat.llm.byte_tokens import ByteTokenizer

# made-up texts with letters, marks and white space that tokenizers treat in special ways
ODD = [
    "It's we'll 'tis don''t", "a.b.c ... end?!", "İstanbul ΟΔΟΣ ß ﬁ Å é é", "x<|endoftext|>y <|endoftext|>", "tab\tnew\n\n\nline\r\n\x0b\x85 z",
    "  two  spaces   three ", "12,345.67 m² ½", "", " ", "\n\n", "日本語 テキスト 한국어", "👍🏽ok 👍", "\x00\x1c\x1f a\xa0b", "x" * 3000,
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("plain", [False, True])
def test_texts_encode_as_their_definition_says(definition, plain):
    wanted = Tokenizer.from_str(definition)
    wanted.encode_special_tokens = plain
    words, rng = ByteTokenizer(definition, plain), random.Random(4)
    for text in ODD + ["".join(rng.choices(ODD[:-1] + [" ", "\n", "the"], k=8)) for _ in range(200)]:
        assert words.encode(text).tolist() == wanted.encode(text, add_special_tokens=False).ids, text
    assert words.encode(None).tolist() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_is_the_plain_rule(sizes):
    held, expected = [], []
    for size in sorted(sizes, reverse=True):
        room = [(30 - full, at) for at, full in enumerate(held) if 30 - full >= size]
        least = min(room, default=(0, None))
        at = least[1] if room else len(held)
        if not room:
            held.append(0)
        expected.append((size, held[at]))
        held[at] += size
    bins, offsets, filled = best_fit.best_fit(sizes, 30)
    assert sorted(filled) == sorted(held)
    assert sorted(zip(sizes, offsets)) == sorted(expected)
    assert filled == [sum(s for s, b in zip(sizes, bins) if b == at) for at in range(len(filled))]


def checked(pieces, docs, definition):
    """Assert that every document is whole and every sequence gapless; return the sequences' lengths."""
    words = Tokenizer.from_str(definition)
    wanted = sorted((words.encode(text or "", add_special_tokens=False).ids + [2] for _, text in docs), key=str)
    by_sequence, by_doc = defaultdict(list), defaultdict(dict)
    for row in pieces:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        by_sequence[row.sequence_id].append((row.offset, len(ids)))
        by_doc[row.doc_id][row.piece] = (row.start, ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= best_fit.SEQUENCE_TOKENS
    found = []
    for parts in by_doc.values():
        whole = []
        for n in range(len(parts)):
            assert parts[n][0] == len(whole)
            assert n == 0 or len(parts[n][1]) == best_fit.SEQUENCE_TOKENS
            whole += parts[n][1]
        found.append(whole)
    assert sorted(found, key=str) == wanted
    return [sum(length for _, length in parts) for parts in by_sequence.values()]


def test_documents_are_packed_whole_into_few_sequences(spark, definition):
    rng = random.Random(5)
    texts = ODD + [None] + [" ".join(rng.choices(["word", "of", "naïve", "text,"], k=rng.randrange(1, 1500))) for _ in range(1500)]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, sequence_id string").repartition(3)
    pieces = best_fit.packed_whole(frame, definition).collect()
    held = checked(pieces, docs, definition)
    _, _, together = best_fit.best_fit([len(row.ids) // 4 for row in pieces], best_fit.SEQUENCE_TOKENS)
    assert len(held) <= 1.01 * len(together)


def test_rounds_in_several_groups_keep_every_piece(spark, definition, monkeypatch):
    monkeypatch.setattr(best_fit, "GROUP_SEQUENCES", 5)
    docs = [(n, "word " * (300 if n % 2 else 650)) for n in range(60)]
    halves = [spark.createDataFrame(docs[side::2], "doc_id long, text string").coalesce(1) for side in (0, 1)]
    held = checked(best_fit.packed_whole(halves[0].union(halves[1]), definition).collect(), docs, definition)
    assert len(held) < 50  # 30 long documents, each of which leaves room for a short one of another task


def test_repeated_ids_and_no_documents(spark, definition):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    packed = best_fit.packed_whole(rows, definition).collect()
    assert sorted((row.doc_id or 0, len(row.ids) // 4, row.piece) for row in packed) == [(0, 1, 0), (1, 3, 0), (1, 3, 0)]
    assert len({(row.sequence_id, row.offset) for row in packed}) == 3
    assert best_fit.packed_whole(rows.limit(0), definition).collect() == []
