"""Web archives as seekable Zstandard bundles.

A bundle is a file of WARC records, compressed in independent frames of about
a megabyte, with a seek table in a footer frame. Any Zstandard tool can
decompress it whole, and a reader that knows a record's frame and offset
fetches that frame alone. Tasks write bundles side by side; the index that
maps record ids to bundle, frame and offset is the only thing Spark gathers.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.text import blocks
from civiclake.session import scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SMALLEST_REVISIT = 100

# Framing of the footer: a skippable frame that ends with the frame count, a flag byte and a closing number.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1

INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class BundleWriter:
    """Appends records to one bundle, closing a frame whenever it is full."""

    def __init__(self, folder: str, name: str):
        self.path = f"{folder}/{name}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Stores a record; returns its frame and its offset in the decompressed frame."""
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), len(self.open)
        self.open += record
        return place

    def _end_frame(self) -> None:
        packed = zstandard.compress(bytes(self.open), 3)
        self.out.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.size += len(packed)
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, path: str):
        store, inside = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inside)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, size = self.frames[number]
        return zstandard.decompress(self.file.read_at(packed, start), max_output_size=size)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    digits = (urn or "")[10:-1]
    return int(digits) if digits else None


def format_record(page_id, url, html, digest, size, refers_to, date) -> bytes:
    """One WARC record: a response with its payload, or a revisit that points to another page's response."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Payload-Length: {size}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_urn(refers_to)}")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body += b"" if revisit else html.encode()
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The record at ``start``: its header fields, its payload, and where the next record begins."""
    split = data.index(b"\r\n\r\n", start)
    lines = data[start:split].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    end = split + 4 + int(fields["Content-Length"])
    return fields, data[data.index(b"\r\n\r\n", split + 4) + 4 : end], end + 4


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Adds ``digest``, ``size`` and, for repeated payloads, the page that holds the response.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the smallest id responds and the others refer to it. Rows that repeat the
    smallest id all respond, as do pages without an id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select(
        "page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size")
    )
    first = (
        sized.filter(F.col("size") >= smallest)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 AND first IS NOT NULL")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return sized.join(first, "digest", "left").select(*sized.columns, refers_to.alias("refers_to"))


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes every page as a record under ``folder``; returns the index of record ids.

    Each task attempt writes files of its own, and the index names only those
    of the attempts that succeeded, so a lost executor leaves unused files but
    no wrong or missing records. The index is stored beside the bundles. An
    empty table gives an empty index and no bundle.
    """
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in blocks(batches, "html"):
            index = []
            for row in batch.to_pylist():
                if bundle is None:
                    bundle = BundleWriter(folder, uuid.uuid4().hex)
                record = format_record(**row, date=date)
                index.append((row["page_id"], bundle.path, *bundle.add(record), len(record)))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = list(zip(*index, strict=True))
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            names = ["page_id", "bundle", "frame", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if bundle is not None:
            bundle.close()

    mark_revisits(pages).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Reads the records that an index (or any selection of its rows) names.

    Only the frames that hold them are fetched, each once. Digest and length
    of a response are computed from the payload that was read; a revisit
    carries those of the payload it refers to, and an empty one of its own.
    """
    wanted = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, path = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != path:
                    path = row["bundle"]
                    reader = BundleReader(path)
                data = reader.frame(row["frame"])
                rows = []
                for offset in row["offsets"]:
                    fields, payload, _ = parse_record(data, offset)
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": _page(fields["WARC-Record-ID"]),
                            "url": fields.get("WARC-Target-URI"),
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page(fields.get("WARC-Refers-To")),
                            "payload_bytes": int(fields["Payload-Length"]) if revisit else len(payload),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            "payload": payload if payloads else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return wanted.mapInArrow(read, RECORD_SCHEMA)


_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def selected(index: DataFrame, condition: Column) -> DataFrame:
    """Random access: the records whose index rows meet a condition."""
    return read_records(index.filter(condition))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and reports every record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    index = write_bundles(pages, scratch_path(spark, "archive"))
    return read_records(index, payloads=False).drop("payload")
