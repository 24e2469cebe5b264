"""Web archives of Zstandard-compressed records, written and read by Spark tasks.

An archive begins with a skippable frame that holds the compression dictionary,
followed by one frame per WARC record, so any record can be decoded on its own.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.llm.words import in_parts

#: Payloads below this many bytes are stored again rather than referred to.
REPEATED_FROM = 100
#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 8 << 20
#: Pages that the dictionary is trained on at most, and the bytes taken of each.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES = 500, 8192
DICTIONARY_BYTES = 32 << 10

_DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame, which readers pass over. It serves Spark's text writer as line end.
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
_READ_BYTES = 16 << 10
_DATE = "1970-01-01T00:00:00Z"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        # Line ends and other control characters would end the header early.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if kind == "response":
        block += payload
    else:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
        }
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n"))}


def _parse(record: bytes) -> dict:
    """The fields of one record, after checking its lengths and digest."""
    version, _, rest = record.partition(b"\r\n")
    head, end, body = rest.partition(b"\r\n\r\n")
    if version != b"WARC/1.1" or not end:
        raise ValueError("not a WARC/1.1 record")
    fields = _headers(head)
    length = int(fields["content-length"])
    if len(body) != length + 4 or body[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    http, _, payload = body[:length].partition(b"\r\n\r\n")
    size = int(_headers(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length or digest")
    number = lambda name: int(fields[name][len("<urn:page:") : -1])
    return {
        "page_id": number("warc-record-id"),
        "url": fields["warc-target-uri"],
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to") if revisit else None,
    }


def records(archive: bytes) -> Iterator[dict]:
    """The records of an archive in order; a damaged one raises ValueError."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY_FRAME and at == 0 and size:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size]))
            at += 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, start = [], at
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"the frame at byte {start} is cut short")
            piece = view[at : at + _READ_BYTES]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise ValueError(f"no Zstandard frame at byte {start}") from error
            at += len(piece)
        at -= len(frame.unused_data)
        yield _parse(b"".join(parts))


def train_dictionary(pages: DataFrame, html_column: str = "html") -> bytes:
    """A compression dictionary from a bounded choice of pages; empty if they are too few.

    Pages are chosen by a hash of ``page_id`` and ``url``, so only the chosen ones are read.
    """
    key = F.xxhash64("page_id", "url")
    # Some more than are wanted, as chosen pages may be empty.
    every = max(1, pages.count() // (4 * DICTIONARY_PAGES))
    chosen = (
        pages.where((F.pmod(key, F.lit(every)) == 0) & (F.length(html_column) > 0))
        .select(F.substring(html_column, 1, DICTIONARY_PAGE_BYTES).alias("html"))
        .limit(DICTIONARY_PAGES)
    )
    samples = [row.html.encode("utf-8", "surrogatepass") for row in chosen.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:  # raised for samples with too little in common
        return b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to archives in a new folder.

    The payload is the html in UTF-8, empty for null. Among equal payloads of
    ``REPEATED_FROM`` bytes or more, the page with the smallest id is stored in full
    and the others refer to it; rows that repeat that id are each stored in full.
    Other columns are ignored. An empty table writes no archive.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = F.octet_length("html") >= REPEATED_FROM
    first = pages.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Only payloads that occur again need their first page looked up.
    first = first.where("n > 1").select("digest", "first")
    refers_to = F.when(long & (F.col("first") != F.col("page_id")), F.col("first"))
    rows = pages.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    dictionary = train_dictionary(pages.withColumn("html", F.col("html").cast("string")))
    leading = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=known)
        done = lambda frames: pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])
        frames, size = [leading], 0
        for columns in in_parts(batches, 64):
            for row in zip(*columns):
                frames.append(compressor.compress(_record(*row)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield done(frames)
                    frames, size = [leading], 0
        if len(frames) > 1:
            yield done(frames)

    # Spark's text writer puts out the bytes as they are: one row, and so one archive, per file.
    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", _EMPTY_FRAME.decode()).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with checked lengths and digests.

    ``payload`` is null for revisits; ``refers_to`` names the page that has it.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                part = []
                for record in records(content.as_buffer()):
                    part.append(record)
                    if len(part) == 64:
                        yield pa.RecordBatch.from_pylist(part, schema)
                        part = []
                if part:
                    yield pa.RecordBatch.from_pylist(part, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        unpack,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
