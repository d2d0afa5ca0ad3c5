"""Near-duplicate groups against comparing every pair of shingle sets."""

import random
import re

import numpy as np
import pytest

from lifeboat.llm import groups, minhash


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingle_set(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def expected(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(n)] for n in (60, 120, 300, 7, 5, 90)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one\xa0two", "a b c d", "a b c d e"]
    for text in base:
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    ids = rng.sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts))


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, percent):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(minhash.near_duplicates(docs, percent)) == expected(rows, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(minhash, "POSTINGS_PER_BLOCK", 3)
    monkeypatch.setattr(minhash, "SHINGLES_PER_BLOCK", 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(minhash.near_duplicates(docs, 85)) == expected(rows, 85)


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(None, "a b c", "x"), (None, "a b c", "y"), (4, "a b c", None), (4, "a b c", None), (3, "A b c", "z")],
        "doc_id long, text string, component_id string",
    )
    rows = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert rows == [(3, 1, 3, True), (4, 1, 3, False), (4, 1, 3, False), (None, 1, None, True), (None, 1, None, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_members_of_a_component_are_reached_through_others():
    near = {(0, 2), (1, 2), (3, 4)}

    def linked(one, others):
        return np.array([(min(one, x), max(one, x)) in near for x in others], bool)

    assert sorted(groups.stars(6, linked)) == [(1, 0), (2, 0), (4, 3)]
