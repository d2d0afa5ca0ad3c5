"""Removal of lines that many documents share.

Line hashes live in sorted runs on levels: every batch of documents adds a run,
and when a level has ``FANOUT`` of them they are merged into one run of the next
level. So a growing corpus rewrites each hash only a few times, and a batch is
checked against few runs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed
from lifeboat.session import work_dir

FANOUT = 4
BATCHES = 4
SPACE = b" \t\n\x0b\x0c\r"
KEY = ["key_high", "key_low"]


class LineRuns:
    """The runs under ``folder``; ``levels`` lists each level's runs, and can be
    saved and given back to continue with later batches.

    A run has a row per line key: the number of its documents and the largest
    doc_id among them. Merged runs leave their parts' files in place.
    """

    def __init__(self, spark: SparkSession, folder: str, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.levels = spark, folder, levels or []

    def _write(self, keys: DataFrame, level: int) -> None:
        path = os.path.join(self.folder, f"level-{level}", uuid.uuid4().hex)
        keys.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_keys`` as a run. All rows of a document belong in one batch."""
        once = lines.select("doc_id", *KEY).distinct()
        self._write(once.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper")), 0)

    def shared(self, least_documents: int) -> DataFrame:
        """The keys found in at least so many documents, with the document that keeps them."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= least_documents)


def line_keys(docs: DataFrame, least_length: int) -> DataFrame:
    """The distinct line keys of each document: doc_id, text_hash, key_high, key_low,
    places (the numbers of its lines with that key).

    A key is a 128-bit hash of the line without white space at its ends and with
    A-Z in lower case; keys of fewer than ``least_length`` characters are left out,
    as are rows without text or doc_id.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, places = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate(text.split(b"\n")):
                    key = line.strip(SPACE).lower()
                    if len(key) >= least_length and (len(key) >= 4 * least_length or len(key.decode(errors="replace")) >= least_length):
                        found.setdefault(key, []).append(place)
                rows += [row] * len(found)
                digests += map(xxhash.xxh3_128_digest, found)
                places += found.values()
            halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            own = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", *KEY, "places"],
            )

    usable = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return usable.where("doc_id is not null and text is not null").mapInArrow(keys, "doc_id long, text_hash long, key_high long, key_low long, places array<int>")


def without_shared_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that many documents share.

    A line whose key (see ``line_keys``) is in at least ``least_documents`` documents
    stays only in the one with the largest doc_id. The other lines stay, joined by
    newlines, in their order. Adds a struct ``lines`` with n_lines (before) and
    n_dropped; an existing column of that name is replaced, all others stay.

    The documents are added to ``runs`` batch by batch, and then each line is
    anti-joined with them, since a later batch can decide an earlier line. With
    runs of earlier corpora their lines count too. A null text stays null and counts
    as one empty line; a row without doc_id stays whole. Rows with one doc_id are
    one document.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, work_dir(spark, "line-runs", uuid.uuid4().hex))
    lines = checkpointed(line_keys(docs, least_length))
    for batch in range(BATCHES):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
    lost = lines.join(runs.shared(least_documents), KEY).where("doc_id <> keeper")
    lost = lost.groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("_lost"))
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    split = docs.drop("lines").join(lost, same, "left").withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    text = F.when(F.col("_lost").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    counts = F.struct(F.size("_lines").cast("long").alias("n_lines"), F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"))
    return split.withColumns({"text": text, "lines": counts}).drop("_doc_id", "_text_hash", "_lost", "_lines")
