"""Web pages as WARC archives in seekable Zstandard files.

Records are compressed in independent frames. Each file ends with a seek table, a skippable frame that lists
the sizes of the frames, so any Zstandard tool reads the file whole, and one frame can be read alone. An index maps each
record to its file, its frame, and its place in the frame.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm import files
from rivulet.llm.shipping import ship_package
from rivulet.plans.materialize import stored

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = T.StructType([
    T.StructField("record", T.LongType()), T.StructField("archive", T.StringType()), T.StructField("frame", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("length", T.LongType())])


class SeekableWriter:
    """Writes parts of at least ``frame_bytes`` as frames of their own, and the seek table at the end."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES) -> None:
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.waiting, self.size, self.frames = [], 0, []

    def add(self, part: bytes) -> tuple[int, int]:
        """The frame in which the part will lie, and its place there."""
        if self.size >= self.frame_bytes:
            self.end_frame()
        self.waiting.append(part)
        self.size += len(part)
        return len(self.frames), self.size - len(part)

    def end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.stream.write(frame)
        self.frames.append((len(frame), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class SeekableReader:
    """Reads single frames of a file by its seek table; keeps the last one."""

    def __init__(self, file) -> None:
        self.file = file
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("not a seekable Zstandard file without frame checksums")
        table = np.frombuffer(file.read_at(8 * count, size - 9 - 8 * count), "<u4").reshape(-1, 2).astype(np.int64)
        self.sizes, self.starts = table[:, 0], np.cumsum(table[:, 0]) - table[:, 0]
        self.number, self.content = -1, b""

    def frame(self, number: int) -> bytes:
        if number != self.number:
            compressed = self.file.read_at(int(self.sizes[number]), int(self.starts[number]))
            self.number, self.content = number, zstandard.ZstdDecompressor().decompress(compressed)
        return self.content


def _name(record: int | None) -> str:
    return f"<urn:page:{'' if record is None else record}>"


def _number(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name != _name(None) else None


def encode_record(record: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  date: str) -> bytes:
    """A page as a WARC response, or as a revisit without its payload if it ``refers_to`` an equal one.

    White space and control characters in the address are percent-encoded, since they would end the header.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    url = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(record)), ("WARC-Date", date),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([] if refers_to is None else [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _name(refers_to))]),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def decode_record(content: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """The header fields of a record, the length of its payload, and the payload itself (a revisit: none)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    return fields, length, payload if fields["WARC-Type"] == "response" else None


def write_archives(df: DataFrame, record: str, url: str, payload: str, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record per row to archives in ``folder`` and returns their index.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the largest ``record`` (an integer) is stored as a response and
    the others as revisits that refer to it; rows that share that largest number are all responses. A null payload is
    empty. A null number is never referred to. Only rows whose payload occurs twice or more are looked up, and a very frequent
    payload is split over tasks. Every task writes one archive, frame by frame.

    The index has ``record``, ``archive`` (a file name), ``frame``, ``offset`` in the frame and ``length``. It is stored, and
    holds what finished tasks wrote: files of lost tasks are never read.
    """
    spark = df.sparkSession
    ship_package(spark)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(df[payload].cast("binary"), F.lit(b""))
    pages = df.select(df[record].cast("long").alias("record"), df[url].cast("string").alias("url"), body.alias("payload"),
                      F.sha1(body).alias("digest"))
    equal = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.max("record").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(equal, "digest", "left").select(
        "record", "url", "payload", "digest", F.when(~F.col("record").eqNullSafe(F.col("original")), F.col("original"))
        .alias("refers_to"))

    def tasks(batches):
        writer = None
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                number, address, content, digest, refers_to = row
                if writer is None:
                    archive, stream = files.create(folder, ".warc.zst")
                    writer = SeekableWriter(stream)
                encoded = encode_record(number, address, content, b32encode(bytes.fromhex(digest)).decode(), refers_to, date)
                rows.append((number, archive, *writer.add(encoded), len(encoded)))
            yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, row, strict=True)) for row in rows],
                                             pa.schema([(f.name, pa.string() if f.name == "archive" else pa.int64()) for f in INDEX]))
        if writer:
            writer.close()

    return stored(spark, pages.mapInArrow(tasks, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, all or a selection; only frames that hold them are read.

    Returns ``record``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    and ``payload``, null for a revisit. A payload that doesn't match its digest stops the job.
    """
    ship_package(index.sparkSession)
    schema = ("record long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")

    def tasks(batches):
        archive, reader = None, None
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["archive"] != archive:
                    archive = place["archive"]
                    reader = SeekableReader(files.opened(folder, archive))
                content = reader.frame(place["frame"])[place["offset"]:place["offset"] + place["length"]]
                fields, length, payload = decode_record(content)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if payload is not None and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {archive}")
                rows.append((_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                             _number(fields.get("WARC-Refers-To")), length, digest, payload))
                size += len(payload or b"")
                if size > 16 << 20:
                    yield _table(rows)
                    rows, size = [], 0
            yield _table(rows)

    def _table(rows):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                          [part.split()[0] for part in schema.split(", ")])

    return index.mapInArrow(tasks, schema)

