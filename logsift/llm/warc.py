"""Web archives of Zstandard-compressed WARC records with a shared dictionary."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key
from logsift.plans.workspace import new_folder

#: Marks the skippable frame at the start of an archive that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
FRAME, ZSTD_DICTIONARY = 0xFD2FB528, 0xEC30A437
#: Pages from which a dictionary is trained, as an expected number, and its size.
TRAINING_PAGES, DICTIONARY_BYTES = 400, 1 << 16
#: Uncompressed bytes after which a new archive begins.
ARCHIVE_BYTES = 1 << 25
LEVEL = 3
DIGEST_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 of the payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC/1.1 record of an HTTP response. A revisit keeps the HTTP header but leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    address = "".join(c for c in url or "" if c.isprintable()) or "about:blank"
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {address}",
               f"WARC-Date: {datetime.fromtimestamp(0, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
               f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {DIGEST_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of one record, with lengths and line ends checked."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ArchiveError("a record must start with a WARC/1.x header")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ArchiveError(f"not a header line: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ArchiveError(f"missing header: {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"the block of {headers['warc-record-id']} doesn't have the declared length {length}")
    return headers, rest[:-4]


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame with the archive's dictionary, compressed."""
    packed = zstandard.ZstdCompressor(level=19).compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: one frame each, decoded with the dictionary of the leading frame, if any."""
    at, options = 0, {}
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        held, at = data[8: 8 + size], 8 + size
        if len(held) != size:
            raise ArchiveError("the dictionary frame is cut short")
        if held[:4] == struct.pack("<I", FRAME):
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        if held[:4] != struct.pack("<I", ZSTD_DICTIONARY):
            raise ArchiveError("the leading frame holds no dictionary")
        options = {"dict_data": zstandard.ZstdCompressionDict(held)}
    decoder, view = zstandard.ZstdDecompressor(**options), memoryview(data)
    while at < len(data):
        frame = decoder.decompressobj()
        parts, size = [], 1 << 16
        while not frame.eof and at < len(data):
            parts.append(frame.decompress(view[at: at + size]))
            at += min(size, len(data) - at)
        if not frame.eof:
            raise ArchiveError("the last frame is cut short")
        at -= len(frame.unused_data)
        yield parse_record(b"".join(parts))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, created if it doesn't exist."""
    if folder.startswith("file:"):
        store, root = fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    else:
        store, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    store.create_dir(root, recursive=True)
    return store, root


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a random sample of the pages; empty if there is too little to learn from."""
    share = min(1.0, TRAINING_PAGES / max(1, pages.count()))
    draw = (F.xxhash64("page_id", F.substring("html", 1, 64)) / 2.0**63 + 1) / 2
    samples = [r[0].encode()[: 1 << 16] for r in pages.where("html <> ''").where(draw <= share).select("html").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 16 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to archives in `folder`; return their paths.

    Of pages with equal payloads, the one with the largest id is written in full; the others become revisits
    that refer to it. Every attempt of a task writes archives of its own, and only those of the attempt that
    succeeds are returned, so a lost executor leaves no torn or doubled archive among them.
    """
    digested = pages.select(id_key("page_id").alias("page_id"), F.col("url").cast("string").alias("url"),
                            F.coalesce("html", F.lit("")).alias("html"))
    digested = digested.withColumn("digest", F.sha1("html"))
    first = (digested.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("first_id")))
    rows = digested.join(first, F.col("digest") == F.col("same")).select("page_id", "url", "html", "digest", "first_id")
    dictionary = pages.sparkSession.sparkContext.broadcast(_dictionary(pages))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        attempt, made = TaskContext.get().taskAttemptId(), 0
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary.value)} if dictionary.value else {}
        packer, out, size, name = zstandard.ZstdCompressor(level=LEVEL, **options), None, 0, ""

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name]})

        for part in parts:
            for page_id, url, html, digest, first_id in zip(*part.columns):
                payload, number = html.as_buffer().to_pybytes(), page_id.as_py()
                if out is None:
                    name, made = f"pages-{attempt:06d}-{made:04d}.warc.zst", made + 1
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(dictionary_frame(dictionary.value) if dictionary.value else b"")
                base32 = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                refers_to = None if number == first_id.as_py() else first_id.as_py()
                data = record(number, url.as_py(), payload, base32, refers_to)
                out.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    out, size = None, 0
        if out is not None:
            yield close()

    return rows.mapInArrow(write, "archive string")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives given as rows with their `content`, as Spark's `binaryFile` source reads them.

    Returns `record_id`, `record_type`, `target_uri`, `payload_digest`, `refers_to`, `payload_bytes` (that of
    the full payload, also for revisits) and `payload` (null for revisits). Raises `ArchiveError` for a broken
    frame, header or length, and for a payload that doesn't match its digest.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for content in part.column(0):
                held, size = [], 0
                for headers, block in read_archive(content.as_buffer()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    declared = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
                    full = int(declared[0]) if declared else len(payload)
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    response = headers["warc-type"] == "response"
                    if response and (len(payload) != full or digest and payload_digest(payload) != digest):
                        raise ArchiveError(f"the payload of {headers['warc-record-id']} doesn't match its header")
                    held.append((headers["warc-record-id"].strip("<>"), headers["warc-type"],
                                 headers.get("warc-target-uri"), digest or None,
                                 headers.get("warc-refers-to", "").strip("<>") or None, full,
                                 payload if response else None))
                    size += len(block)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return archives.select("content").mapInArrow(
        read, "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
              "payload_bytes long, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write `pages` to archives in the session's shared folder and read every record back.

    Returns per row: `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. A null page
    is an empty payload. Rows that repeat the largest id of their payload are all written in full. An empty
    table gives an empty result. Extra columns are not read.
    """
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "archives")
    names = write_archives(pages, folder)
    written = new_folder(spark, "archive-names")
    names.write.parquet(written)
    _store(folder)  # exists even if there are no pages
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    content = content.withColumn("archive", F.element_at(F.split("path", "/"), -1))
    records = read_archives(content.join(spark.read.parquet(written), "archive", "left_semi"))

    def number(name: str):
        value = F.regexp_extract(name, r"(-?\d+)$", 1).cast("long")
        return F.nullif(value, F.lit(-(2**63)))

    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
