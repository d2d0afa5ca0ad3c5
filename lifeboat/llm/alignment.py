"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes; places where tokens of both end cut it into groups,
and tokens that overlap are linked. Very long texts are aligned in byte ranges by many
tasks. A range ends wherever its length says, also within a token, and gives a fragment:
the tokens up to the first common end, the closed groups between common ends, and the
tokens after the last. Joining two fragments closes the group between them. It is
associative, so fragments are joined in a tree.

How often a link is found in the corpus comes from counts of all documents, which are
joined back to batches of documents rather than to every single link.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lifeboat.llm.byte_tokens import byte_tokenizer
from lifeboat.llm.word_hashes import text_slices
from lifeboat.operators.components import checkpointed
from lifeboat.session import work_dir

RANGE_CHARACTERS = 64_000  # longer texts are aligned in several ranges
FAN = 8  # fragments joined at once
BATCH_PAIRS = 3_000_000  # different links of the documents that are counted together

_SPACE = re.compile(r"(?<=\S) ")  # no token of either tokenizer goes on over such a space
_NOTHING = np.empty(0, np.uint32)


class Tokens(NamedTuple):
    """Token ids and where each token ends in the text's bytes."""

    ids: np.ndarray = _NOTHING
    ends: np.ndarray = np.empty(0, np.int64)

    def part(self, after: int, to: int) -> Tokens:
        """The tokens that end after one byte offset and up to another."""
        low, high = np.searchsorted(self.ends, [after, to], side="right")
        return Tokens(self.ids[low:high], self.ends[low:high])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))


class Groups(NamedTuple):
    """Closed groups: their ids as text, and the different links with their numbers."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    written: bytes = b""
    pairs: np.ndarray = _NOTHING
    times: np.ndarray = _NOTHING

    def __add__(self, other: Groups) -> Groups:
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, other.times]), len(pairs)).astype(np.uint32)
        return Groups(*(x + y for x, y in zip(self[:4], other[:4])), pairs, times)


class Fragment(NamedTuple):
    """The alignment of a byte range. Without a common end, ``head`` has all tokens."""

    head: tuple[Tokens, Tokens]
    cut: bool
    groups: Groups
    tail: tuple[Tokens, Tokens]


OPEN = (Tokens(), Tokens())


def _letters() -> np.ndarray:
    """Each id's digits and a mark after them, by mark and id, in six bytes filled up with zeros."""
    table = np.zeros((3, 1 << 16, 6), np.uint8)
    for at, mark in enumerate(b",|;"):
        for width in range(1, 6):
            ids = np.arange(10 ** (width - 1) if width > 1 else 0, min(10**width, 1 << 16))
            for place in range(width):
                table[at, ids, place] = ids // 10 ** (width - 1 - place) % 10 + ord("0")
            table[at, ids, width] = mark
    return table


def closed(a: Tokens, b: Tokens, letters: np.ndarray) -> Groups:
    """The groups of tokens that begin and end together."""
    if not len(a.ids):
        return Groups()
    reached = np.searchsorted(b.ends, a.ends)  # the B token in which each A token ends
    common = b.ends[reached] == a.ends
    last_a, last_b = np.flatnonzero(common), reached[common]
    ends_b = np.zeros(len(b.ids), bool)
    ends_b[last_b] = True
    group_a, group_b = np.cumsum(common) - common, np.cumsum(ends_b) - ends_b
    lines = np.empty((len(a.ids) + len(b.ids), letters.shape[2]), np.uint8)
    b_before = np.concatenate([[0], last_b[:-1] + 1])
    lines[np.arange(len(a.ids)) + b_before[group_a]] = letters[common.astype(int), a.ids]
    lines[np.arange(len(b.ids)) + last_a[group_b] + 1] = letters[2 * ends_b, b.ids]
    first = np.concatenate([[0], (reached + common)[:-1]])  # the B token in which each A token begins
    links = reached - first + 1
    at_b = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - first, links)
    pairs, times = np.unique(np.repeat(a.ids, links) << np.uint32(16) | b.ids[at_b], return_counts=True)
    return Groups(len(a.ids), len(b.ids), len(last_a), lines[lines != 0].tobytes(), pairs, times.astype(np.uint32))


def fragment(a: Tokens, b: Tokens, letters: np.ndarray) -> Fragment:
    """The fragment of a range whose tokens are ``a`` and ``b``."""
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), False, Groups(), OPEN)
    first, last = int(common[0]), int(common[-1])
    head, middle, tail = ((a.part(x, y), b.part(x, y)) for x, y in ((-1, first), (first, last), (last, 1 << 62)))
    return Fragment(head, True, closed(*middle, letters), tail)


def joined(left: Fragment | None, right: Fragment | None, letters: np.ndarray) -> Fragment | None:
    """The fragment of two ranges, one after the other; None if either has no tokens to align."""
    if left is None or right is None:
        return None
    between = left.tail if left.cut else left.head
    between = (between[0] + right.head[0], between[1] + right.head[1])
    if not left.cut:
        return right._replace(head=between)
    if not right.cut:
        return left._replace(tail=between)
    return Fragment(left.head, True, left.groups + closed(*between, letters) + right.groups, right.tail)


def ranges(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Byte ranges of a long ``text``: ``(context, base, low, high)``.

    A range holds the tokens that end after byte ``low`` and up to ``high``. ``context`` is
    the text around it between two spaces where both tokenizers can begin, from byte ``base`` on.
    A word over which several ranges would end has only one end.
    """
    start, begin, base, low = 0, 0, 0, 0
    while begin < len(text):
        end = min(begin + RANGE_CHARACTERS, len(text))
        found = _SPACE.search(text, end)
        stop = found.start() if found else len(text)
        following = text.rfind(" ", start + 1, end + 1)
        while following > 0 and text[following - 1].isspace():
            following = text.rfind(" ", start + 1, following)
        if following <= 0:
            end = following = stop
        high = base + len(text[start:end].encode())
        yield text[start:stop], base, low, high
        base += len(text[start:following].encode())
        start, begin, low = following, end, high


class Aligner:
    """Aligns texts by a byte-level tokenizer (A) and one of pieces with byte fallback (B).

    Ids must be below 65,536.
    """

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = byte_tokenizer(definition, plain=True), SentencePieceProcessor(model_proto=model)
        self.length_a = np.zeros(max(self.a.token_bytes) + 1, np.int64)
        self.length_a[list(self.a.token_bytes)] = list(map(len, self.a.token_bytes.values()))
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode() for n, piece in enumerate(pieces)
        ]
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.letters = _letters()

    def tokens(self, texts: list[str]) -> list[tuple[Tokens, Tokens] | None]:
        """Both tokenizers' tokens of each text, which begins with a space; None where they
        don't give back the text's bytes (the byte-level ones always do)."""
        found = []
        for text, ids_b in zip(texts, self.b.encode([text[1:] for text in texts], num_threads=1)):
            if b"".join(map(self.bytes_b.__getitem__, ids_b)) != text.encode():
                found.append(None)
                continue
            ids_a, ids_b = self.a.encode(text), np.array(ids_b, np.uint32)
            found.append((Tokens(ids_a, np.cumsum(self.length_a[ids_a])), Tokens(ids_b, np.cumsum(self.length_b[ids_b]))))
        return found

    def whole(self, texts: list[str]) -> list[Groups]:
        """The groups of each text, without any for a text that can't be aligned."""
        return [closed(*both, self.letters) if both else Groups() for both in self.tokens([" " + text for text in texts])]

    def range(self, context: str, base: int, low: int, high: int) -> Fragment | None:
        [both] = self.tokens([context])
        return both and fragment(*(Tokens(x.ids, x.ends + base).part(low, high) for x in both), self.letters)

    def finished(self, whole: Fragment | None) -> Groups:
        """The groups of a text whose ranges have all been joined."""
        return closed(*whole.head, self.letters) + whole.groups if whole else Groups()


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner that this process has already built for earlier tasks."""
    return Aligner(definition, model)


RECORDS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()),
        ("batch", pa.int64()),
        ("pairs", pa.binary()),
        ("times", pa.binary()),
    ]
)
RECORD_TYPES = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, batch long, pairs binary, times binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Records:
    """Rows of aligned documents, numbered in batches."""

    def __init__(self, kind: int):
        self.batch, self.held = (2 * TaskContext.get().partitionId() + kind) << 32, 0

    def of(self, ids: list[int | None], found: list[Groups]) -> pa.RecordBatch:
        rows = []
        for doc, groups in zip(ids, found):
            digest = hashlib.sha256(groups.written[:-1]).hexdigest() if groups.n_groups else ""
            if self.held > BATCH_PAIRS:
                self.batch, self.held = self.batch + 1, 0
            self.held += len(groups.pairs)
            times = np.minimum(groups.times, 255).astype(np.uint8)
            many = groups.times[times == 255]
            rows.append((doc, *groups[:3], digest, self.batch, groups.pairs.tobytes(), times.tobytes() + many.tobytes()))
        columns = zip(*rows) if rows else [[]] * len(RECORDS)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORDS)], schema=RECORDS)


def _links(pairs: pa.Array, times: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents' different links, their numbers there, and where each document's begin."""
    keys, numbers = pairs.to_pylist(), []
    for key, written in zip(keys, times.to_pylist()):
        n = len(key) // 4
        number = np.frombuffer(written, np.uint8, n).astype(np.int64)
        number[number == 255] = np.frombuffer(written, np.uint32, offset=n)
        numbers.append(number)
    first = np.concatenate([[0], np.cumsum([len(number) for number in numbers])]).astype(np.int64)
    return np.frombuffer(b"".join(keys), np.uint32), np.concatenate([np.empty(0, np.int64), *numbers]), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch have which link."""
    for rows in batches:
        numbers = rows.column("batch").to_numpy()
        for number in np.unique(numbers):
            keys = rows.column("pairs").filter(pa.array(numbers == number)).to_pylist()
            pairs, docs = np.unique(np.frombuffer(b"".join(keys), np.uint32), return_counts=True)
            columns = [np.full(len(pairs), number), pairs.astype(np.int64), docs.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["batch", "pair", "docs"])


def _with_counts(rows: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a batch with sums over their links, whose corpus-wide counts are ``known``."""
    rows, known = rows.combine_chunks(), known.sort_by("pair")
    pairs, times, first = _links(rows.column("pairs"), rows.column("times"))
    place = np.searchsorted(known.column("pair").to_numpy(), pairs)
    sums = []
    for value in (1, known.column("best").to_numpy().astype(np.int64), known.column("count").to_numpy()):
        total = np.concatenate([[0], np.cumsum(times * (value if isinstance(value, int) else value[place]))])
        sums.append(pa.array(total[first[1:]] - total[first[:-1]], pa.int64()))
    kept = [rows.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.Table.from_arrays([*kept, *sums, rows.column("groups_sha256")], names)


def _long_documents(docs: DataFrame, tools) -> DataFrame:
    """Records of long documents, whose ranges are aligned by different tasks."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row += 1
                for part, some in enumerate(ranges(" " + text)):
                    names = ["row", "part", "doc_id", "context", "base", "low", "high"]
                    values = pa.array([row]), pa.array([part]), pa.array([doc], pa.int64()), *(pa.array([x]) for x in some)
                    yield pa.RecordBatch.from_arrays(list(values), names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = aligner(*tools.value)
        for batch in batches:
            for row, part, doc, *some in zip(*(column.to_pylist() for column in batch.columns)):
                found = pickle.dumps(texts.range(*some))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([part]), pa.array([doc], pa.int64()), pa.array([found])], ["row", "part", "doc_id", "fragment"]
                )

    def join(rows: pa.Table) -> pa.Table:
        rows, letters = rows.sort_by("part"), aligner(*tools.value).letters
        whole = reduce(lambda x, y: joined(x, y, letters), map(pickle.loads, rows.column("fragment").to_pylist()))
        first = rows.slice(0, 1)
        part = pa.array([first.column("part")[0].as_py() // FAN])
        return pa.table([first.column("row"), part, first.column("doc_id"), pa.array([pickle.dumps(whole)])], ["row", "part", "doc_id", "fragment"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, records = aligner(*tools.value), Records(1)
        for batch in batches:
            found = [texts.finished(pickle.loads(whole)) for whole in batch.column("fragment").to_pylist()]
            yield records.of(batch.column("doc_id").to_pylist(), found)

    parts = docs.mapInArrow(split, "row long, part long, doc_id long, context string, base long, low long, high long")
    types = "row long, part long, doc_id long, fragment binary"
    fragments = checkpointed(parts.repartition("row", "part").mapInArrow(align, types))
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(join, types)
        last //= FAN
    return fragments.mapInArrow(finish, RECORD_TYPES)


def aligned(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the tokens of two tokenizers over all ``docs`` (doc_id, text).

    ``definition`` is the JSON text of a byte-level tokenizer (A), ``model`` the contents of a
    sentencepiece model with byte fallback (B). Both read a text with a space before it, and
    take mentions of special tokens as plain text. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links as frequent as any of their A token, by the documents
    that have them), count_sum (the links' numbers of documents, added up) and groups_sha256,
    a digest of the groups' ids written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose bytes the tokens don't give back, have no tokens:
    zeros, and an empty digest. Null and repeated doc_ids are allowed; each row is a document.
    Other columns are ignored. No documents give no rows.
    """
    spark = docs.sparkSession
    tools = spark.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, records = aligner(*tools.value), Records(0)
        for batch in batches:
            column = batch.column("text")
            for start, stop in text_slices(column):
                yield records.of(batch.column("doc_id")[start:stop].to_pylist(), texts.whole(column[start:stop].to_pylist()))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > RANGE_CHARACTERS
    folder = work_dir(spark, "alignment", uuid.uuid4().hex)
    records = rows.where(~long).mapInArrow(align, RECORD_TYPES).union(_long_documents(rows.where(long), tools))
    records.write.option("compression", "zstd").parquet(folder)
    records = spark.read.parquet(folder)
    used = records.select("batch", "pairs").mapInArrow(_count, "batch long, pair long, docs long")
    counts = used.groupBy("pair").agg(F.sum("docs").alias("count"))
    of_token = Window.partitionBy(F.shiftright("pair", 16))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_token))
    known = used.join(counts, "pair").select("batch", "pair", "count", "best")
    return records.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(_with_counts, ALIGNED)
