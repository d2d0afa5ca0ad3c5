"""Near-duplicate documents by MinHash signatures joined on their coordinates.

A document is posted under its signature's coordinate values. Two documents
whose signatures agree in at least ``need`` of all coordinates also agree in one
of the first ``COORDINATES - need + 1``, so only that prefix is posted. Inside a
posting list the agreeing coordinates are counted, skipping documents that the
list has already connected. What passes is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.groups import in_blocks, stars, units
from lifeboat.llm.word_hashes import shingles, text_slices, word_hashes
from lifeboat.operators.components import checkpointed, connected_components

WORDS = 5
COORDINATES = 32
MISSED = 1e-5  # share of links at exactly the wanted similarity that signatures may miss
POSTINGS_PER_BLOCK = 8_000
SHINGLES_PER_BLOCK = 1_000_000

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64)
_FACTORS[0] |= np.uint64(1)


def needed_matches(percent: int) -> int:
    """The largest number of agreeing coordinates that documents ``percent``
    similar reach in all but a share ``MISSED`` of cases."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES):
        below += math.comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if below > MISSED:
            return max(matches, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in text_slices(texts):
        values, first = shingles(*word_hashes(texts[start:end]), WORDS)
        yield from (np.unique(values[a:b]) for a, b in zip(first, first[1:]))


def _signature(values: np.ndarray) -> np.ndarray:
    return np.array([(values * a + b).min() >> np.uint64(32) for a, b in _FACTORS.T])


def _signed(prefix: int):
    places = np.arange(prefix, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, postings, marks, known = [], [], [], [], {}
            for values in shingle_sets(batch.column("text")):
                counts.append(len(values))
                digests.append(digest := hashlib.blake2b(values, digest_size=16).digest())
                if digest not in known:
                    full = _signature(values) if len(values) else np.zeros(COORDINATES, np.uint64)
                    known[digest] = ((full[:prefix] << np.uint64(8)) | places).astype(np.int64), full.astype(np.uint8).tobytes()
                postings.append(known[digest][0])
                marks.append(known[digest][1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(postings, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["id", "n_shingles", "digest", "postings", "marks"],
            )

    return sign


def _pairs(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])


def _candidates(need: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            marks = np.frombuffer(b"".join(unit["marks"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            found = list(stars(len(marks), lambda one, others: (marks[others] == marks[one]).sum(axis=1) >= need))
            if found:
                yield _pairs(unit["id"].to_numpy(), found)

    return find


class _Sets:
    """Which documents of a unit are similar, by their full shingle sets."""

    def __init__(self, texts: pa.Array, percent: int):
        sets = list(shingle_sets(texts))
        self.percent, self.sizes = percent, np.array([len(x) for x in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.among = np.empty(0, np.int64)
        self.seen = np.zeros(int(codes.max(initial=0)) + 1, bool)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        if not len(self.among) or 2 * len(others) < len(self.among):
            self.among = others
            self.codes = np.concatenate([self.sets[x] for x in others])
            self.starts = np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]])
        self.seen[self.sets[one]] = True
        shared = np.add.reduceat(self.seen[self.codes], self.starts, dtype=np.int64)
        self.seen[self.sets[one]] = False
        shared = shared[np.searchsorted(self.among, others)]
        return 100 * shared >= self.percent * (self.sizes[one] + self.sizes[others] - shared)


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            found = list(stars(unit.num_rows, _Sets(unit["text"].combine_chunks(), percent).linked))
            if found:
                yield _pairs(unit["id"].to_numpy(), found)

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) that are linked, directly or through
    others, by shingle sets at least ``percent`` percent similar.

    Returns one row per row of ``docs``: doc_id, n_shingles (distinct shingles
    of five words), component_id (the smallest doc_id of the group) and kept
    (whether the document is that one). A text of one to four words is one
    shingle; a null text, or one without words, has none and links with
    nothing. A row without doc_id is its own group, with a null component_id,
    and is kept. Repeated rows are in one group and all alike. Other columns are
    ignored.

    Documents with equal shingle sets stand for each other, so only different
    texts are compared. Groups too large for a task are compared block by block;
    the number of comparisons in a group of near copies that don't link still
    grows with the square of its different texts.
    """
    need = needed_matches(percent)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(
        rows.mapInArrow(_signed(COORDINATES - need + 1), "id long, n_shingles long, digest binary, postings array<long>, marks binary")
    )
    usable = signed.where("id is not null and n_shingles > 0")
    classes = checkpointed(
        usable.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("postings").alias("postings"), F.first("marks").alias("marks"))
    )
    posted = classes.select("id", "marks", F.explode("postings").alias("key"), F.lit(1).alias("one"))
    maybe = in_blocks(posted, "one", POSTINGS_PER_BLOCK).drop("one").mapInArrow(_candidates(need), "a long, b long")
    groups = connected_components(maybe).join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
    groups = groups.select(F.col("component").alias("key"), F.col("node").alias("id"), "n_shingles")
    compared = in_blocks(groups, "n_shingles", SHINGLES_PER_BLOCK, details=rows)
    links = connected_components(compared.select("key", "block", "other_block", "id", "text").mapInArrow(_confirmed(percent), "a long, b long"))
    named = classes.join(links.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one document of each near-duplicate group,
    the one with the smallest doc_id. Of repeated rows all but one go too; rows
    without doc_id stay."""
    groups = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.where("doc_id is null").unionByName(docs.where("doc_id is not null").join(groups, "doc_id", "left_anti").dropDuplicates(["doc_id"])).select(docs.columns)
