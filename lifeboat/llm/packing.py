"""Documents packed into token sequences of equal cost.

Attention costs grow with the square of a document's length, so sequences of one
length can differ much in cost. Each task packs its documents pool by pool,
longest first, always into the cheapest sequence that has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.tokens import word_tokenizer
from lifeboat.llm.word_hashes import text_slices

SEQUENCE_TOKENS = 4096
POOL_SEQUENCES = 128
END_OF_TEXT = 2
QUADRATIC_COST = 1 / 2048  # attention costs as much as the rest of the network at this document length
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int | None, int, bytes, int]  # doc_id, start, ids, doc_tokens


def pack(pieces: list[Piece], rooms: list[int]) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """Place ``pieces`` into sequences with room for ``rooms`` tokens.

    Returns the placed pieces with the number of their sequence and their offset
    there, and what found no room. A piece is cut only where no sequence has room
    for all of it, or where it is longer than a sequence.
    """
    room, filled, cost = np.array(rooms), np.zeros(len(rooms), np.int64), np.zeros(len(rooms))
    longest, placed, rest = max(rooms, default=0), [], []
    waiting = []
    for doc, start, ids, total in pieces:
        step = 4 * longest or len(ids)
        waiting += [(doc, start + at // 4, ids[at : at + step], total) for at in range(0, len(ids), step)]
    waiting.sort(key=lambda piece: -len(piece[2]))
    for doc, start, ids, total in waiting:
        while ids:
            length = len(ids) // 4
            fits = room >= length
            open_ = fits if fits.any() else room > 0
            if not open_.any():
                rest.append((doc, start, ids, total))
                break
            at = int(np.where(open_, cost, np.inf).argmin())
            taken = min(length, int(room[at]))
            placed.append(((doc, start, ids[: 4 * taken], total), at, int(filled[at])))
            room[at] -= taken
            filled[at] += taken
            cost[at] += taken + QUADRATIC_COST * taken * taken
            start, ids = start + taken, ids[4 * taken :]
    return placed, rest


def powers_of_two(tokens: int) -> list[int]:
    return [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of ``SEQUENCE_TOKENS`` tokens.

    ``tokenizer`` is a tokenizer's definition as JSON text. A document's tokens are
    its text's, without special tokens, and one that ends it. Returns a row per
    piece of a document: doc_id, start (the document's tokens before it), ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    Every sequence is full, but for the last few of a task, which have powers of two.

    A null text is empty, and so only its end is packed. Null and repeated doc_ids
    are allowed; each row is a document. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        tokens = 0

        def flush(rooms: list[int]) -> pa.RecordBatch:
            nonlocal pool, tokens, next_id
            placed, pool = pack(pool, rooms)
            tokens -= sum(rooms)
            rows = [(*piece, next_id + at, offset) for piece, at, offset in placed]
            next_id += len(rooms)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, stop in text_slices(texts):
                for doc, found in zip(ids[start:stop].to_pylist(), words.encode(texts[start:stop].to_pylist())):
                    found += end
                    pool.append((doc, 0, found, len(found) // 4))
                    tokens += len(found) // 4
                if tokens >= POOL_SEQUENCES * SEQUENCE_TOKENS:
                    yield flush([SEQUENCE_TOKENS] * (tokens // SEQUENCE_TOKENS))
        yield flush([SEQUENCE_TOKENS] * (tokens // SEQUENCE_TOKENS) + powers_of_two(tokens % SEQUENCE_TOKENS))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
