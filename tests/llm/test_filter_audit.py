"""The filter audit against filters that really run one after another."""

import random
import re
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from lifeboat.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part string"


def fails(letter, doc, docs):
    doc_id, text, _ = doc
    text = text or ""
    words = WORD.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, _ in docs),
    }[letter]


def by_hand(docs, labels):
    failed = [{letter for letter in "ABCDE" if fails(letter, doc, docs)} for doc in docs]
    good = {doc_id for doc_id, quality, _ in labels if doc_id is not None and quality == 1}
    toxic = {doc_id for doc_id, _, toxic in labels if doc_id is not None and toxic == 1}
    rows, shares = {}, {}
    for part in {source or "" for _, _, source in docs}:
        own = [at for at, doc in enumerate(docs) if (doc[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order, 1):
                removed = {at for at in left if letter in failed[at]}
                left -= removed
                ids = [docs[at][0] for at in removed]
                rows[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    sum(letter in failed[at] for at in own) - len(removed),
                    sum(failed[at] == {letter} for at in own),
                    sum(doc_id in good for doc_id in ids),
                    sum(doc_id in toxic for doc_id in ids),
                ]
                shares[part, letter] = shares.get((part, letter), 0) + len(removed)
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def made_up_documents():
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(200)] + ["NATO", "é", "#tag", "日本"]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([20, 200, 204])], k=rng.choice([5, 49, 50, 80]))) for _ in range(40)]
    texts += ["", None, "A", " \t", "x\n" * 60]
    docs = [(n, rng.choice(texts), rng.choice(["web", "books", None, ""])) for n in range(150)]
    docs += [docs[3], (3, docs[9][1], "web"), (None, docs[5][1], "web"), (None, None, None)]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    return docs, labels


def test_all_orders_match_filters_run_one_by_one(spark):
    docs, labels = made_up_documents()
    frame = spark.createDataFrame([(*doc, "clash") for doc in docs], SCHEMA).repartition(5)
    found = filter_audit.filter_orders(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == 3 * 120 * 5
    assert set(rows) == by_hand(docs, labels)


def test_no_documents_and_no_labels(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(none, labels).collect() == []
    one = filter_audit.filter_orders(spark.createDataFrame([(1, "a", "s", "")], SCHEMA), labels).where("filter_order = 'ABCDE'")
    assert [(row.step, row.kept, row.removed, row.shapley) for row in one.orderBy("step").collect()] == [
        (1, 0, 1, 120), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0), (5, 0, 0, 0),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB é日👍\t\n\x0b\x1c\xa0#$|"), max_size=30), min_size=1, max_size=6))
def test_one_pass_counts_what_patterns_count(texts):
    found = filter_audit.measures([text.encode() for text in texts])
    for text, counts in zip(texts, found):
        words = WORD.findall(text)
        assert counts == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))
