"""WARC archives: written through Spark, read back by byte ranges.

Every record is a gzip member of its own. Spark's text writer puts them into
files, so a task that is repeated on another executor leaves no half or double
file. It ends each row with a separator; a gzip member always ends with a zero
byte here (the top byte of its length), so that byte is left to the separator
and the files are plain concatenated members.

The reader cuts files into byte ranges. A task scans its range for the bytes
that start a gzip member, takes a candidate as a record only if it decodes to a
WARC header, and owns the records that start inside its range, reading past the
end for the last one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAGIC = b"\x1f\x8b\x08"
_RECORD_ID = "<urn:page:%s>"
_STEP = 1 << 16


def _member(data: bytes) -> bytes:
    """``data`` as gzip members of which the last ends with a zero byte."""
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + _member(b"")


def build_record(record_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """A response record, or the revisit of another: the same HTTP header without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID % ("" if record_id is None else record_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _RECORD_ID % refers_to
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return _member(head.encode() + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", min_bytes: int = 0) -> None:
    """Write one record per row into new files in ``folder``.

    Of the rows with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest id is the response and the others are revisits of it. A
    null body is an empty payload.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur again are joined; adaptive execution splits a very common one.
    repeated = (
        rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response")
    )
    rows = rows.join(repeated, "digest", "left").select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [build_record(*(v.as_py() for v in row)) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])

    rows.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\0").text(folder)


def read_range(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The decoded records whose members start from ``start`` up to ``stop``, not included."""
    at, base, held = start, start, b""

    def bytes_at(offset: int, size: int) -> bytes:
        """Up to ``size`` bytes, from a block that moves along the file."""
        nonlocal base, held
        if not base <= offset <= offset + size <= base + len(held):
            base, held = offset, file.read_at(max(size, 64 * _STEP), offset)
        return held[offset - base : offset - base + size]

    while at < stop:
        found = bytes_at(at, _STEP).find(_MAGIC)
        if found < 0:
            at += _STEP - len(_MAGIC) + 1
            continue
        at += found
        if at >= stop:
            return
        unpacker, parts, end, size = zlib.decompressobj(31), [], at, 0
        try:
            while not unpacker.eof and (piece := bytes_at(end, _STEP)):
                parts.append(unpacker.decompress(piece))
                end += len(piece) - len(unpacker.unused_data)
                size += len(parts[-1])
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    break
        except zlib.error:
            parts = []
        record = b"".join(parts)
        if unpacker.eof and record.startswith(b"WARC/"):
            yield record
            at = end
        else:
            at += 1


def parse_record(record: bytes) -> dict:
    """Fields, HTTP length and payload of a decoded record; checks the payload against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    key = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "record_id": key("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": key("WARC-Refers-To"),
        "payload_digest": digest, "payload_bytes": sizes[0] if sizes else len(payload), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


RECORD = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 32 << 20) -> DataFrame:
    """The records of all archives in ``folder`` (a URI that pyarrow can open on every executor).

    Returns ``record_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``. A revisit has no payload, but its size and digest.
    Bytes that belong to no complete record are passed over.
    """
    store, path = fs.FileSystem.from_uri(folder)
    files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file and f.size and not f.base_name.startswith((".", "_"))]
    ranges = [(f.path, i, min(i + range_bytes, f.size)) for f in files for i in range(0, f.size, range_bytes)]
    tasks = spark.createDataFrame(ranges, "path string, start bigint, stop bigint")
    if ranges:
        tasks = tasks.repartition(len(ranges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for task in batch.to_pylist():
                with store.open_input_file(task["path"]) as file:
                    rows, size = [], 0
                    for record in read_range(file, task["start"], task["stop"]):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return tasks.mapInArrow(run, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")
