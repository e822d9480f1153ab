"""Writing and reading Zstandard web archives (`.warc.zst`).

An archive begins with a skippable frame that holds the compression dictionary.
Each record then has a frame of its own, so a reader can start at any of them.
Archives are written by Spark's own text writer, which commits files only when
their task has succeeded and reaches every store that Spark reaches. It puts a
separator after each row; an empty skippable frame serves as that separator, and
every Zstandard reader passes over it.

A payload that occurs again is stored once. The page with the smallest id is the
response, and the others are revisits that refer to it. Rows that repeat that
smallest id are responses too. A page without an id is a response unless a page
with an id has the same payload. A missing payload is empty.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary()), ("problem", pa.string())])


def sha1_base32(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def header(fields: dict[str, object], first: str) -> bytes:
    """Header lines without line breaks inside values; fields without a value are left out."""
    lines = [first, *(f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record; a revisit keeps the length of its payload in the reply's header, not the payload."""
    revisit = refers_to is not None
    reply = header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, "HTTP/1.1 200 OK")
    block = reply if revisit else reply + payload
    return header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }, "WARC/1.1") + block + b"\r\n\r\n"


def train(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary for records like the samples; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", samples: int = 400) -> None:
    """Write columns `page_id`, `url` and `payload` (binary) as archives, one per task.

    The dictionary is learnt from the first 8 KB of `samples` payloads. Pages are
    matched by digest with the repeated digests alone; adaptive execution splits a
    payload that a large share of the pages have.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .where("n > 1 AND first_id IS NOT NULL").drop("n"))
    rows = pages.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))).drop("first_id")
    starts = pages.select(F.substring("payload", 1, 8192).alias("start")).limit(samples).toArrow()["start"].to_pylist()
    dictionary = train([record(0, "", start, "", None, date) for start in starts])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        begin = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            columns = (batch.column(name) for name in ("page_id", "url", "payload", "digest", "refers_to"))
            written = [packer.compress(record(page.as_py(), url.as_py(), payload.as_py(), sha1_base32(digest.as_py()),
                                              refers_to.as_py(), date))
                       for page, url, payload, digest, refers_to in zip(*columns, strict=True)]
            if written:
                yield pa.record_batch([pa.array(begin + written, pa.binary())], ["frame"])
                begin = []

    (rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))


def frames_of(data: bytes, step: int = 16_384) -> Iterator[bytes | str]:
    """Decoded frames of an archive, using the dictionary in its leading frame.

    Where no frame can be decoded, what is wrong comes as text, once for the whole
    stretch up to the next frame that starts after it.
    """
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", (data[at : at + 8] + bytes(8))[:8])
        if magic in SKIPPABLE and at + 8 + size <= len(data):
            if magic == DICTIONARY_MAGIC and at == 0:
                held = data[8 : 8 + size]
                try:
                    if held[:4] == zstandard.FRAME_HEADER:
                        held = zstandard.ZstdDecompressor().decompress(held)
                    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
                except zstandard.ZstdError:
                    yield "the dictionary cannot be read"
            at += 8 + size
            continue
        frame, parts, start = decoder.decompressobj(), [], at
        try:
            while not frame.eof and at < len(data):
                chunk = data[at : at + step]
                parts.append(frame.decompress(chunk))
                at += len(chunk) - len(frame.unused_data)
            problem = None if frame.eof else "the archive ends inside a frame"
        except zstandard.ZstdError:
            problem = "a frame cannot be decoded"
        if problem:
            yield problem
            at = data.find(zstandard.FRAME_HEADER, start + 1)
            if at < 0:
                return
        else:
            yield b"".join(parts)


def fields_of(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in rest)
    return first, {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse(data: bytes) -> dict:
    """A record's fields; `problem` says what is wrong with its headers, lengths or digest."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, fields = fields_of(head)
    row = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1.") or not end or not row["record_type"] or not row["record_id"]:
        return row | {"problem": "not a WARC record"}
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        return row | {"problem": "its length is not as stated"}
    payload, block = rest[: int(length)], rest[: int(length)]
    stated = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        reply, _, payload = block.partition(b"\r\n\r\n")
        length = fields_of(reply)[1].get("content-length", str(len(payload)))
        if not length.isdecimal():
            return row | {"problem": "its payload's length is not a number"}
        stated = int(length)
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": stated}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    digest = sha1_base32(hashlib.sha1(payload).hexdigest())
    if stated != len(payload):
        return row | {"problem": "its payload's length is not as stated"}
    if (row["payload_digest"] or digest) != digest:
        return row | {"problem": "its payload's digest is not as stated"}
    return row | {"payload_digest": digest}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under `path`, each archive read by one task.

    A damaged record keeps its place, with what is wrong in `problem`; where a frame
    cannot be decoded, the row has nothing else, and reading goes on with the next frame. Without
    `payloads` they are checked but not returned.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for data in frames_of(archive.as_py()):
                    row = {"problem": data} if isinstance(data, str) else parse(data)
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(data)
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    kinds = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
             "payload_bytes long, payload binary, problem string")
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, kinds)
