"""Web pages in Zstandard-compressed WARC archives, and back.

An archive starts with a skippable frame that holds a dictionary built from its
own records, followed by one frame for each record, so that any record can be
read alone and small pages still compress well. A page whose payload another page has
already is a revisit record that refers to it.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed

ARCHIVE_BYTES = 256 << 20  # of records, before compression
DICTIONARY_BYTES = 100 << 10
SAMPLE_BYTES = 4 << 20
LEAST_SHARED_BYTES = 100
DICTIONARY_FRAME = 0x184D2A5D
FRAME_START = struct.pack("<I", 0xFD2FB528)
RECORD_ID = "<urn:x-page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = page["url"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        head |= {"WARC-Refers-To": RECORD_ID.format(page["refers_to"]), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few records to learn from
        return None


def _write_archive(folder: str, records: Iterator[bytes]) -> tuple[str, int] | None:
    """Write one archive of up to ``ARCHIVE_BYTES``; its path and number of records."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return None
    dictionary = _dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        if dictionary:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for record in sample:
            out.write(compressor.compress(record))
            count += 1
        while size < ARCHIVE_BYTES and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            size += len(record)
            count += 1
    return f"{folder}/{name}", count


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    ``folder`` is a path or URI that all executors reach; ``date`` is the records' WARC-Date.
    Returns the archives: path, records. Only archives listed there count: a task
    that runs again writes new ones, and leaves its earlier ones unused.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    100 bytes, that of the smallest page_id is a response and the others are revisits
    of it; repeated rows of that page_id are all responses. A null page_id is allowed,
    but never referred to. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = rows.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("first", "n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for batch in batches for page in _rows(batch))
        while made := _write_archive(folder, records):
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "records"), made))])

    return checkpointed(linked.mapInArrow(write, "path string, records long"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(batch.num_rows):
        yield batch.slice(at, 1).to_pylist()[0]


def _header(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(source: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, in order; a revisit's payload is None."""
    start, dictionary = source.read(4), None
    if start == struct.pack("<I", DICTIONARY_FRAME):
        data = source.read(struct.unpack("<I", source.read(4))[0])
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data) if data.startswith(FRAME_START) else data)
    else:
        source.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)
    while stream.readline():
        head = _header(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        http = _header(block)
        page = lambda name: int(x) if (x := head.get(name, "")[len("<urn:x-page:") : -1]) else None
        yield {
            "page_id": page("warc-record-id"),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": page("warc-refers-to"),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": int(http["content-length"]),
            "payload": None if head["warc-type"] == "revisit" else block.read(),
        }


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_RECORD_TYPES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all ``archives`` (path, ...), each archive read as a stream by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = FileSystem.from_uri(path)
                held, size = [], 0
                with files.open_input_file(name) as source:
                    for record in read_records(source):
                        held.append(record)
                        size += record["payload_bytes"]
                        if size >= SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=_RECORD_TYPES)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_RECORD_TYPES)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
