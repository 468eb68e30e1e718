"""Zstandard-compressed WARC archives: a writer of page records and a validating reader.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame for each record, so a record can be decoded by itself.  Pages
with equal payloads are stored once: the page with the smallest id becomes a
``response`` record and the others ``revisit`` records that refer to it.

Executors write and read archives through ``pyarrow.fs`` in the shared folder.  Each
attempt of a task writes files of its own, and only files that a finished task
names are read, so a lost executor leaves no half archive behind in the result.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.tables import BROADCAST_IDS, sample_ids
from quotecast.sources.tables import materialize, new_work_folder, read_table

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
SAMPLE_PAGES = 300
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 15


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A compression dictionary for pages, empty if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit holds the HTTP headers of its page only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"{ID_PREFIX}{'' if page_id is None else page_id}"
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else name),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(data: bytes, what: str) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name, and what follows them."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError(f"{what}: the headers don't end")
    first, *lines = head.decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError(f"{what}: a header line has no colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(data: bytes, what: str = "record") -> dict:
    """Validate one record and return its fields; raises ``ValueError`` where it breaks the format."""
    version, head, rest = _headers(data, what)
    if not version.startswith("WARC/1."):
        raise ValueError(f"{what}: starts with {version[:20]!r}, not with a WARC version")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - head.keys()
    if missing:
        raise ValueError(f"{what}: lacks {', '.join(sorted(missing))}")
    if not head["content-length"].isdigit() or rest[int(head["content-length"]) :] != b"\r\n\r\n":
        raise ValueError(f"{what}: its length isn't the {head['content-length']} bytes stated")
    _, http, payload = _headers(rest[:-4], what)
    size, kind = int(http.get("content-length", len(payload))), head["warc-type"]
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and (len(payload) != size or digest and payload_digest(payload) != digest):
        raise ValueError(f"{what}: its payload isn't the one stated")
    return {
        "record_id": head["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": head.get("warc-target-uri"),
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "payload_bytes": size, "payload_digest": digest, "payload": payload if kind != "revisit" else None,
    }


def read_frames(source) -> Iterator[bytes]:
    """The records of an archive, one frame at a time, from an open binary file."""
    data = source.read(8)
    dictionary = None
    if data[:4] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:8])[0]
        content = source.read(size)
        if len(content) != size:
            raise ValueError("the dictionary is cut off")
        if content[:4] == FRAME_MAGIC:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := source.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(READ_BYTES)):
                raise ValueError("the last record is cut off")
        data = frame.unused_data
        yield b"".join(parts)


def _write(folder: str, dictionary, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        words = dictionary.value
        known = zstandard.ZstdCompressionDict(words) if words else None
        compressor = zstandard.ZstdCompressor(dict_data=known)
        out, path, records, size = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["archive", "records"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{path}")
                    start = DICTIONARY_MAGIC + struct.pack("<I", len(words)) + words if words else b""
                    size = out.write(start)
                page_id, url, payload, refers_to = row
                size += out.write(compressor.compress(build_record(page_id, url, payload, refers_to, date)))
                records += 1
                if size >= archive_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return run


_FIELDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _read(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{root}/{name}") as source:
                    for number, data in enumerate(read_frames(source)):
                        record = parse_record(data, f"{name}, record {number}")
                        if not with_payload:
                            record["payload"] = None
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if len(held) == 1000 or size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, _FIELDS)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _FIELDS)

    return run


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns the archives' names in ``folder`` with their number of records.  A
    null html is an empty payload.  Of equal payloads of at least
    ``revisit_from`` bytes, the smallest ``page_id`` is a response and the others
    revisit it; rows that repeat this id are responses, too.  A page without url
    is filed under its id.  Rows without ``page_id`` are responses whose name ends
    after its prefix.  No pages give no archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    short = rows.where(F.octet_length("payload").between(1, SAMPLE_BYTES)).select("page_id", "payload")
    sample = short.join(sample_ids(short.select("page_id"), SAMPLE_PAGES), "page_id", "left_semi")
    payloads = sorted(bytes(r["payload"]) for r in sample.collect())
    dictionary = spark.sparkContext.broadcast(train_dictionary(payloads))

    digests = materialize(rows.where(F.octet_length("payload") >= revisit_from).select("page_id", F.sha2("payload", 256).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = materialize(digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    if again.count() <= BROADCAST_IDS // 10:
        again = F.broadcast(again)
    # The digest also tells apart rows that share a page_id.
    marked = rows.withColumn("digest", F.sha2("payload", 256)).join(again, ["page_id", "digest"], "left")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return materialize(
        marked.select("page_id", "url", "payload", "refers_to").mapInArrow(
            _write(folder, dictionary, date, archive_bytes), "archive string, records long"
        ),
        "archives",
    )


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the named archives in ``folder``; a malformed record is an error.

    Revisits have the size and digest of the full payload, but a null payload.
    """
    names = archives.select("archive")
    # One task for each archive.
    return names.repartition(max(1, names.count())).mapInArrow(
        _read(folder, with_payload),
        "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    target = new_work_folder(spark, "warc")
    records = read_archives(write_archives(read_table(spark, folder, "pages"), target), target, with_payload=False)

    def page(name: str):
        return F.substring_index(name, ":", -1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
