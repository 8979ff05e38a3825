"""Seekable WARC archives compressed with Zstandard.

A bundle is a series of independent Zstandard frames with some records each,
followed by a seek table in a skippable frame. Any Zstandard reader sees one
WARC file; a reader that knows the table can open one frame. An index maps each
record to its bundle, frame and place in the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.llm.tables import keyed, materialise
from wavestat.session import new_run_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Numbers of the Zstandard seekable format: skippable frame, end of the table, and size of the table's footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, FOOTER_BYTES = 0x184D2A5E, 0x8F92EAB1, 9
# Header fields beyond the standard, which allows them.
PAGE_FIELD, REFERS_FIELD = "Page-ID", "Refers-To-Page-ID"
INDEX = "id long, bundle string, frame int, frame_start long, frame_bytes long, place long, record_bytes long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: bytes, id: int | None, url: str | None, payload: bytes, refers_to: tuple[bytes, int | None] | None, date: str) -> bytes:
    """One WARC record, named by its 16-byte ``key``. A revisit names the key and id of its response and leaves the payload out, not its HTTP header.

    Page ids, which may be missing or repeat, have header fields of their own.
    """
    name = lambda key: f"<urn:uuid:{uuid.UUID(bytes=bytes(key))}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(key)}", f"WARC-Date: {date}"]
    if id is not None:
        head.append(f"{PAGE_FIELD}: {id}")
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to[0])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        if refers_to[1] is not None:
            head.append(f"{REFERS_FIELD}: {refers_to[1]}")
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record in some whole records."""
    at = 0
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = fields(data[at:end])
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield head, fields(http), payload
        at = end + 4 + len(block) + 4


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for a folder as Spark names it, and the folder's path there."""
    scheme, colon, rest = folder.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}{colon}{rest}")


class BundleWriter:
    """Writes one bundle; ``add`` gives each record's place in its frame."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=level)
        self.waiting: list[bytes] = []
        self.waiting_bytes, self.written = 0, 0
        self.frames: list[tuple[int, int]] = []

    def add(self, data: bytes) -> int:
        place = self.waiting_bytes
        self.waiting.append(data)
        self.waiting_bytes += len(data)
        return place

    def end_frame(self) -> tuple[int, int]:
        """Write the waiting records as one frame and return its start and size."""
        frame = self.compressor.compress(b"".join(self.waiting))
        start = self.written
        self.stream.write(frame)
        self.frames.append((len(frame), self.waiting_bytes))
        self.written += len(frame)
        self.waiting, self.waiting_bytes = [], 0
        return start, len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


def seek_table(stream, size: int) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of a bundle, from the table at its end."""
    stream.seek(size - FOOTER_BYTES)
    frames, _, magic = struct.unpack("<IBI", stream.read(FOOTER_BYTES))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    stream.seek(size - FOOTER_BYTES - 8 * frames)
    table, start = stream.read(8 * frames), 0
    found = []
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((start, packed))
        start += packed
    return found


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a WARC record for each row into bundles in ``folder`` and return their index.

    ``folder`` is reachable from every executor. Of rows with equal payloads the one
    with the largest id is the response and the others revisit it; of several with that id
    it is one, and a row without an id only if all lack it. A null payload is empty. A retried task writes new bundles; those that the index does not name
    are leftovers of lost tasks. ``read_record`` opens a single record by its index row.
    """
    rows = keyed(pages, "warc").select("key", F.col("row")[id].cast("long").alias("id"), F.col("row")[url].alias("url"), F.col("row")[html].alias("html"))
    payloads = rows.select("key", "id", F.sha1(F.coalesce("html", F.lit(""))).alias("sha"))
    groups = payloads.groupBy("sha").agg(F.max(F.struct("id", "key")).alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = payloads.join(groups, "sha").where("key != response.key").select("key", F.col("response.key").alias("first"), F.col("response.id").alias("first_id"))
    rows = rows.join(materialise(revisits, "warc"), "key", "left")

    def write(batches):
        store, root = open_store(folder)
        store.create_dir(root)
        writer, name = None, ""
        pending: list[tuple[int, int, int]] = []

        def frame() -> pa.RecordBatch:
            number = len(writer.frames)
            start, size = writer.end_frame()
            ids, places, sizes = zip(*pending)
            pending.clear()
            same = lambda value, kind: pa.array([value] * len(ids), kind)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), same(name, pa.string()), same(number, pa.int32()), same(start, pa.int64()), same(size, pa.int64()), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["id", "bundle", "frame", "frame_start", "frame_bytes", "place", "record_bytes"])

        for batch in batches:
            for k in range(batch.num_rows):
                key, page, address, payload, first, first_id = (c[k].as_py() for c in batch.columns)
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                data = record(key, page, address, (payload or "").encode(), first and (first, first_id), date)
                pending.append((page, writer.add(data), len(data)))
                if writer.waiting_bytes >= FRAME_BYTES:
                    yield frame()
                    if writer.written >= BUNDLE_BYTES:
                        writer.close()
                        writer = None
        if writer is not None:
            if pending:
                yield frame()
            writer.close()

    return materialise(rows.mapInArrow(write, INDEX), "warc")


def read_record(folder: str, entry) -> tuple[dict[str, str], dict[str, str], bytes]:
    """One record by its index row, reading and unpacking only the frame that holds it."""
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/{entry['bundle']}") as stream:
        stream.seek(entry["frame_start"])
        data = zstandard.ZstdDecompressor().decompress(stream.read(entry["frame_bytes"]))
    return next(parse(data[entry["place"]:entry["place"] + entry["record_bytes"]]))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of the bundles that an index names.

    Returns ``id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type`` and
    ``refers_to``. A response's size and digest are measured on the payload that was
    read, and differing header values are an error; a revisit's are those of its header.
    """
    def frames(batches):
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}") as stream:
                    table = seek_table(stream, stream.size())
                starts, sizes = zip(*table)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(table)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], ["bundle", "start", "size"])

    def read(batches):
        store, root = open_store(folder)
        unpack = zstandard.ZstdDecompressor()
        number = lambda head, field: int(head[field]) if field in head else None
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{root}/{frame['bundle']}") as stream:
                    stream.seek(frame["start"])
                    data = unpack.decompress(stream.read(frame["size"]))
                out = []
                for head, http, payload in parse(data):
                    size, sha = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and (size, sha) != (len(payload), digest(payload)):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {frame['bundle']}")
                    out.append((number(head, PAGE_FIELD), size, sha, head["WARC-Type"], number(head, REFERS_FIELD)))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = index.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
    return found.repartition("bundle", "start").mapInArrow(read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every row in a fresh folder of the shared work folder and list what the archives hold."""
    folder = new_run_folder(pages.sparkSession, "warc")
    index = write_archives(pages, folder, id=id, url=url, html=html)
    return read_archives(index, folder).withColumnRenamed("id", id)
