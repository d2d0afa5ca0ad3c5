"""Documents packed whole into as few token sequences as possible.

Each task packs its own documents by best fit: longest first, each into the
fullest sequence that has room. Sequences that are then nearly full are finished.
The others are merged in rounds, as if each were one document, until they fit in
one group or no longer become fewer. Only their sizes take part in the rounds, not
their tokens.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.byte_tokens import byte_tokenizer
from lifeboat.llm.word_hashes import text_slices
from lifeboat.operators.components import checkpointed
from lifeboat.session import work_dir

SEQUENCE_TOKENS = 1024
NEARLY_FULL = 8  # a sequence with less room than this takes no part in later rounds
POOL_TOKENS = 4_000_000
GROUP_SEQUENCES = 20_000  # merged in one task
LEAST_GAIN = 0.01  # rounds end when they save a smaller share of the sequences
END_OF_TEXT = 2

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("room", pa.int32()),
    ]
)
PART = pa.struct([("sequence_id", pa.int64()), ("base", pa.int64())])
MERGED = pa.schema([("parts", pa.list_(PART)), ("tokens", pa.int32())])
MERGED_TYPES = "parts array<struct<sequence_id: bigint, base: bigint>>, tokens int"

Piece = tuple[int | None, int, int, bytes]  # doc_id, piece, start, ids


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Pack items of ``sizes``, none over ``capacity``, into bins.

    Returns each item's bin, its offset there, and how much each bin holds.
    """
    bins, offsets, held = [0] * len(sizes), [0] * len(sizes), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(held)
            held.append(0)
        bins[item], offsets[item] = at, held[at]
        held[at] += size
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << room - size
    return bins, offsets, held


def cut(doc: int | None, ids: bytes) -> list[Piece]:
    """A document's pieces, all of them full but the first."""
    tokens = len(ids) // 4
    ends = [*range((tokens - 1) % SEQUENCE_TOKENS + 1, tokens + 1, SEQUENCE_TOKENS)]
    return [(doc, n, start, ids[4 * start : 4 * end]) for n, (start, end) in enumerate(zip([0, *ends], ends))]


def _packed_by_task(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all documents in sequences of their task, with the room left in each."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = byte_tokenizer(definition.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        tokens = 0

        def packed(last: bool) -> pa.RecordBatch:
            """Take the nearly full sequences out of the pool, or all when it is the ``last`` time."""
            nonlocal pool, tokens, next_id
            bins, offsets, held = best_fit([len(piece[3]) // 4 for piece in pool], SEQUENCE_TOKENS)
            rows, rest = [], []
            for piece, at, offset in zip(pool, bins, offsets):
                room = SEQUENCE_TOKENS - held[at]
                if last or room < NEARLY_FULL:
                    rows.append((*piece, next_id + at, offset, room))
                else:
                    rest.append(piece)
            next_id += len(held)
            pool, tokens = rest, sum(len(piece[3]) // 4 for piece in rest)
            return batch_of(rows)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, stop in text_slices(texts):
                whole = []
                for doc, text in zip(ids[start:stop].to_pylist(), texts[start:stop].to_pylist()):
                    first, *others = cut(doc, words.encode(text).tobytes() + end)
                    pool.append(first)
                    tokens += len(first[3]) // 4
                    for piece in others:
                        whole.append((*piece, next_id, 0, 0))
                        next_id += 1
                yield batch_of(whole)
                if tokens >= POOL_TOKENS:
                    yield packed(last=False)
                    if tokens >= POOL_TOKENS // 2:  # mostly documents that fit with no others
                        yield packed(last=True)
        yield packed(last=True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    types = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long, room int"
    return rows.mapInArrow(run, types)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best fit of all sequences of one group, each as one item."""
    parts, sizes = [], []
    for batch in batches:
        parts += batch.column("parts").to_pylist()
        sizes += batch.column("tokens").to_pylist()
    bins, offsets, held = best_fit(sizes, SEQUENCE_TOKENS)
    merged: list[list[dict]] = [[] for _ in held]
    for some, at, offset in zip(parts, bins, offsets):
        merged[at] += [part | {"base": part["base"] + offset} for part in some]
    yield pa.RecordBatch.from_arrays([pa.array(merged, MERGED.field(0).type), pa.array(held, pa.int32())], schema=MERGED)


def merged_sequences(sequences: DataFrame) -> DataFrame:
    """Merge ``sequences`` (sequence_id, tokens) that aren't full, in rounds.

    Returns for each its sequence_id, the ``merged_id`` of the sequence it became part
    of, and its ``base`` there. Groups are dealt anew in every round and hold about
    ``GROUP_SEQUENCES`` each.
    """
    part = F.struct("sequence_id", F.lit(0).cast("long").alias("base"))
    rest = checkpointed(sequences.select(F.array(part).alias("parts"), F.col("tokens").cast("int").alias("tokens")))
    finished, count, level = [], rest.count(), 0
    while count:
        groups = math.ceil(count / GROUP_SEQUENCES)
        dealt = rest.repartition(groups, F.xxhash64(F.col("parts")[0]["sequence_id"], F.lit(level)))
        packed = checkpointed(dealt.mapInArrow(_merge, MERGED_TYPES))
        open_ = F.col("tokens") <= SEQUENCE_TOKENS - NEARLY_FULL
        finished.append(packed.where(~open_))
        rest, before, level = packed.where(open_), count, level + 1
        count = rest.count()
        if groups == 1 or count > (1 - LEAST_GAIN) * before:
            break
    for some in finished:
        rest = rest.union(some)
    return rest.select(F.col("parts")[0]["sequence_id"].alias("merged_id"), F.inline("parts"))


def packed_whole(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``tokenizer`` is a byte-level tokenizer's definition as JSON text. A document's
    tokens are its text's, without added special tokens, and one that ends it. Only
    documents longer than a sequence are cut, into full pieces after a first one that
    may be shorter. Returns a row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), ids (little-endian unsigned 32-bit numbers), sequence_id, offset.

    A null text is empty, and so only its end is packed. Null and repeated doc_ids
    are allowed; each row is a document. Other columns are ignored. No documents give no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packed", uuid.uuid4().hex)
    _packed_by_task(docs, tokenizer).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    full = F.col("room") < NEARLY_FULL
    left = pieces.where(~full)
    firsts = left.where("offset = 0").select("sequence_id", (SEQUENCE_TOKENS - F.col("room")).alias("tokens"))
    moved = left.join(merged_sequences(firsts), "sequence_id").withColumn("offset", F.col("offset") + F.col("base"))
    columns = ["doc_id", "piece", "start", "ids"]
    return pieces.where(full).select(*columns, "sequence_id", "offset").union(
        moved.select(*columns, F.col("merged_id").alias("sequence_id"), "offset")
    )
