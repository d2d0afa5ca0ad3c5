"""What each quality filter removes, in every order in which the filters can run.

One pass of a finite-state transducer over the UTF-8 bytes of a text counts its words,
capitals, code points and symbols, and marks where words begin and end. The words go
into a hash table that compares them in full, which gives the number of distinct ones.
Then only counts of documents remain: how many of each part fail which filters. They are
enough to follow the filters in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.word_hashes import text_slices

FILTERS = "ABCDE"
FEWEST_WORDS = 50  # A: fewer words
FEWEST_DISTINCT = 65  # B: fewer distinct words, in percent
MOST_CAPITALS = 5  # C: more capitals among the code points, in percent
SYMBOLS = b"#$%&*|"  # D: any of these
#: E: the text is identical to one with a smaller doc_id.

WORD_STARTS, WORD_ENDS, CODE_POINT, CAPITAL, SYMBOL = (1 << bit for bit in range(5))
MEASURES = "doc_id long, part string, failed int, text_key binary"


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1 inside a word, 0 outside), and what is put out when
    a byte is read in a state."""
    space = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
    put_out = np.zeros((2, 256), np.uint8)
    put_out[0, ~space] |= WORD_STARTS
    put_out[1, space] |= WORD_ENDS
    put_out[:, (np.arange(256) & 0xC0) != 0x80] |= CODE_POINT
    put_out[:, ord("A") : ord("Z") + 1] |= CAPITAL
    put_out[:, list(SYMBOLS)] |= SYMBOL
    return (~space).astype(np.uint8), put_out


NEXT_STATE, PUT_OUT = _transducer()


def measures(texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
    """Words, distinct words, capitals, code points and symbols of each text.

    The state after a byte depends on that byte alone, so all bytes are looked up at
    once. A line feed after each text ends its last word.
    """
    data = b"\n".join([*texts, b""])
    read = np.frombuffer(data, np.uint8)
    states = np.zeros(len(read), np.uint8)
    states[1:] = NEXT_STATE[read[:-1]]
    found = PUT_OUT[states, read]
    ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], ends])

    def places(event: int) -> np.ndarray:
        return np.flatnonzero(found & event)

    def counts(at: np.ndarray) -> list[int]:
        return np.diff(np.searchsorted(at, bounds)).tolist()

    starts, stops = places(WORD_STARTS), places(WORD_ENDS)
    first = np.searchsorted(starts, bounds).tolist()
    distinct = [
        len(set(map(data.__getitem__, map(slice, starts[low:high].tolist(), stops[low:high].tolist()))))
        for low, high in zip(first, first[1:])
    ]
    points = [n - 1 for n in counts(places(CODE_POINT))]
    return list(zip(np.diff(first).tolist(), distinct, counts(places(CAPITAL)), points, counts(places(SYMBOL))))


def failures(words: int, distinct: int, capitals: int, points: int, symbols: int) -> int:
    """The filters A to D that a text with these counts fails, as bits in the order of ``FILTERS``."""
    return (
        (words < FEWEST_WORDS)
        | (100 * distinct < FEWEST_DISTINCT * words) << 1
        | (100 * capitals > MOST_CAPITALS * points) << 2
        | (symbols > 0) << 3
    )


def _measured(docs: DataFrame) -> DataFrame:
    """Each document with the filters it fails for itself, and a digest that stands for its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for start, stop in text_slices(column):
                texts = column[start:stop].cast(pa.binary()).to_pylist()
                failed = [failures(*counts) for counts in measures(texts)]
                keys = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(failed, pa.int32()), pa.array(keys, pa.binary())],
                    ["doc_id", "part", "failed", "text_key"],
                )

    text, part = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in (("text", "text"), ("source", "part")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, part).mapInArrow(run, MEASURES)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: ``(part, failed, good, toxic, n)``.

    Copies are counted before they meet: of a text, a row per part and label is left,
    with its smallest doc_id, however often the text occurs.
    """
    good, toxic = (F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(alias) for name, alias in (("quality", "good"), ("toxic", "toxic")))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").groupBy("doc_id").agg(good, toxic)
    marked = _measured(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["text_key", "part", "failed", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    with_id = F.col("doc_id").isNotNull()
    copies = by_id.groupBy(*kind).agg(
        F.min(F.when(with_id, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(with_id, F.col("n"))).alias("n"),
        F.sum(F.when(~with_id, F.col("n"))).alias("n_without_id"),
    )
    firsts = copies.groupBy("text_key").agg(F.min("first.doc_id").alias("first_id"))
    is_first = F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    kept = (is_first + F.coalesce("n_without_id", F.lit(0))).alias("n")
    repeats = (F.coalesce("n", F.lit(0)) - is_first).alias("n")
    as_kept, as_repeat = F.struct("failed", kept), F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), repeats)
    split = copies.join(firsts, "text_key").select("part", "good", "toxic", F.inline(F.array(as_kept, as_repeat)))
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Follow the filters over ``docs`` (doc_id, text, source) in each of their orders.

    Returns a row per part (a source; null is the empty string), filter_order and step with
    the documents kept after it, removed by it, redundant (failing it, but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed by it, with
    ``quality`` or ``toxic`` 1 in ``labels``), and shapley: what its filter removes, summed
    over all orders.

    A null text is empty. A document without doc_id counts as the first of its text, and so do
    all rows that share the smallest doc_id. Of several labels for one doc_id, any 1 counts.
    Other columns are ignored; no documents give no rows.
    """
    bits = [1 << place for place in range(len(FILTERS))]
    # What a filter removes depends only on which filters ran before it, not on their order.
    steps = [(before, own) for own in bits for before in range(1 << len(FILTERS)) if not before & own]
    step = F.explode(F.array(*(F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in steps)))
    failed, before, own, n = (F.col(name) for name in ("failed", "before", "own", "n"))
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    removed = fails & ~gone
    share = F.lit(factorial(len(FILTERS))) / F.bit_count(failed)

    def total(condition, value=n):
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    counted = (
        failure_counts(docs, labels)
        .withColumns({"step": step})
        .select("*", "step.*")
        .groupBy("part", "before", "own")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(removed).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(failed == own).alias("unique_fails"),
            total(removed & F.col("good")).alias("good_lost"),
            total(removed & F.col("toxic")).alias("toxic_lost"),
            total(fails, n * share.cast("long")).alias("shapley"),
        )
    )
    orders = [
        ("".join(FILTERS[at] for at in order), place + 1, sum(bits[at] for at in order[:place]), bits[order[place]])
        for order in permutations(range(len(FILTERS)))
        for place in range(len(FILTERS))
    ]
    orders = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int")
    return counted.join(orders, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
