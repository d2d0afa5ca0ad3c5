"""Aligned tokens against a plain alignment with the tokenizers' own offsets."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lifeboat.llm import alignment

# made-up texts with letters, marks and white space that tokenizers treat in special ways
ODD = [
    "It's we'll 'tis don''t", "İstanbul ΟΔΟΣ ß ﬁ é é", "x<|endoftext|>y </s> <s> <0x41>", "tab\tnew\n\n\nline\r\n\x0b\x85 z", " lead", "trail ",
    "  two  spaces   three ", "12,345.67 m² ½", "", " ", "\n\n", "日本語 テキスト 한국어", "👍🏽ok 👍", "\x00\x1c\x1f a\xa0b", "lower ▁ line", None,
]


@pytest.fixture(scope="module")
def tools():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def spans(pieces):
    at, found = 0, []
    for token, data in pieces:
        found.append((token, at, at + len(data)))
        at += len(data)
    return found


def by_hand(texts, definition, model):
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    letters = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    rows, links = [], []
    for text in texts:
        data = (" " + (text or "")).encode()
        found = a.encode(data.decode(), add_special_tokens=False)
        in_a = spans([(i, bytes(map(letters.get, token))) for i, token in zip(found.ids, found.tokens)])
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        in_b = spans([(i, bytes([i - 3]) if 3 <= i < 259 else piece.replace("▁", " ").encode()) for i, piece in pieces])
        joined = b"".join(bytes([i - 3]) if 3 <= i < 259 else piece.replace("▁", " ").encode() for i, piece in pieces)
        if not text or joined != data:
            rows.append((0, 0, 0, ""))
            links.append(Counter())
            continue
        ends = sorted({end for *_, end in in_a} & {end for *_, end in in_b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (in_a, in_b)))
            start = end
        rows.append((len(in_a), len(in_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(Counter((i, j) for i, s, e in in_a for j, t, f in in_b if s < f and t < e))
    counts = Counter(pair for some in links for pair in some)
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    result = []
    for (n_a, n_b, n_groups, digest), some in zip(rows, links):
        n_best = sum(n for pair, n in some.items() if counts[pair] == best[pair[0]])
        result.append((n_a, n_b, n_groups, some.total(), n_best, sum(n * counts[pair] for pair, n in some.items()), digest))
    return result


def test_alignment_matches_a_plain_one_also_in_small_ranges(spark, tools, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_CHARACTERS", 60)
    monkeypatch.setattr(alignment, "FAN", 2)
    monkeypatch.setattr(alignment, "BATCH_PAIRS", 300)
    rng = random.Random(6)
    words = [word for text in ODD if text for word in text.split(" ")] + ["the", "tokenization", "unbelievable,", "x" * 200, "a" * 300]
    texts = ODD + [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80)]
    rows = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, n_a string")
    found = alignment.aligned(rows.repartition(3), *tools).collect()
    assert [tuple(row)[1:] for row in sorted(found)] == by_hand(texts, *tools)


def test_fragments_join_alike_in_any_order(tools):
    texts, rng = alignment.aligner(*tools), random.Random(7)
    [(a, b)] = texts.tokens([" " + " ".join(rng.choices(["Übergrößen", "tokenization", "don't", "日本語", "x1y2"], k=60))])
    for _ in range(30):
        cuts = sorted(rng.sample(range(int(a.ends[-1])), 6))
        parts = [alignment.fragment(a.part(x, y), b.part(x, y), texts.letters) for x, y in zip([-1, *cuts], [*cuts, 1 << 60])]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [alignment.joined(parts[at], parts[at + 1], texts.letters)]
        found, wanted = texts.finished(parts[0]), alignment.closed(a, b, texts.letters)
        assert found[:4] == wanted[:4]
        assert all(np.array_equal(x, y) for x, y in zip(found[4:], wanted[4:]))


def test_repeated_ids_many_equal_links_and_no_documents(spark, tools):
    rows = spark.createDataFrame([(1, "no " * 400), (1, "no " * 400), (None, None)], "doc_id long, text string")
    found = sorted(tuple(row)[1:] for row in alignment.aligned(rows, *tools).collect())
    assert found == sorted(by_hand(["no " * 400] * 2 + [None], *tools))
    assert alignment.aligned(rows.limit(0), *tools).collect() == []
