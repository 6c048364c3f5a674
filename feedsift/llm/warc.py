"""Web page archives: WARC records in seekable Zstandard bundles.

A bundle groups records into frames that are compressed on their own, and
ends with a seek table (the Zstandard seekable format: a skippable frame
with the packed and unpacked size of every frame). A reader opens any
frame without unpacking those before it. The index maps every record to
its bundle, its frame and its offset inside the unpacked frame, and
``fetch_records`` reads chosen records that way.

A page whose payload equals that of another becomes a ``revisit`` record
that names the page holding the payload, its address and its date.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.salting import salted_lookup
from feedsift.sources.workspace import Stages

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
MIN_SHARED_BYTES = 1000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of their own
INDEX = "page_id string, record_id string, bundle string, frame int, offset int, length int"
RECORDS = ("page_id string, record_type string, url string, refers_to string, payload binary, "
           "payload_bytes bigint, payload_digest string")


def link_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, refers_to, refers_to_url) from (page_id, url, html).

    Of pages with equal payloads of at least ``min_bytes``, all but the one
    with the largest page_id refer to that one. NULL html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", html.cast("binary").alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")})
    shared = (sized.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "url")).alias("_holder"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    linked = salted_lookup(sized, shared, "digest", F.col("page_id"), "left")
    other = F.col("page_id") != F.col("_holder.page_id")
    return linked.withColumns({"refers_to": F.when(other, F.col("_holder.page_id")),
                               "refers_to_url": F.when(other, F.col("_holder.url"))}).drop("_holder")


def _uri(url: str) -> str:
    """``url`` as a header value: blanks and control characters are escaped."""
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in url)


def _record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: str,
            refers_to: str | None, refers_to_url: str | None) -> tuple[str, bytes]:
    """(record id, bytes) of one WARC record."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    kind = "response" if refers_to is None else "revisit"
    block = _HTTP + payload if refers_to is None else _HTTP
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {_DATE}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Payload-Length: {size}",
    ]
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if url is not None:
        head.append(f"WARC-Target-URI: {_uri(url)}")
    if refers_to_url is not None:
        head.append(f"WARC-Refers-To-Target-URI: {_uri(refers_to_url)}")
    if refers_to is not None:
        head += [f"Refers-To-Page-ID: {refers_to}", f"WARC-Refers-To-Date: {_DATE}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return record_id, "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes one bundle; ``add`` returns the record's frame and offset in it."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.open and self.filled + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.filled
        self.open.append(record)
        self.filled += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.open))
        self.stream.write(packed)
        self.frames.append((len(packed), self.filled))
        self.written += len(packed)
        self.open, self.filled = [], 0

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


def seek_table(source) -> list[tuple[int, int]]:
    """(start, packed size) of every frame of an open bundle, from its footer."""
    end = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    packed = [p for p, _ in struct.iter_unpack("<II", source.read_at(8 * count, end - 9 - 8 * count))]
    starts = [0]
    for size in packed:
        starts.append(starts[-1] + size)
    return list(zip(starts, packed))


def read_frame(source, start: int, packed: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(source.read_at(packed, start))


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record that starts at ``offset``."""
    body = frame.index(b"\r\n\r\n", offset) + 4
    lines = frame[offset:body - 4].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(fields["Content-Length"])
    return fields, frame[body:end], end + 4


def write_bundles(linked: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``link_revisits`` under ``folder``; returns the index (see INDEX).

    Every task writes bundles of its own under fresh names. A task that is
    run again leaves the earlier file behind, and the index does not name it.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, payload, size, digest, refers_to, refers_to_url in batch.itertuples(index=False):
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None))
                record_id, record = _record(page_id, url, payload, size, digest, refers_to, refers_to_url)
                rows.append((page_id, record_id, name, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(rows, columns=["page_id", "record_id", "bundle", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    text = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}  # pandas has no whole number that is missing
    columns = ["page_id", "url", "payload", "payload_bytes", "digest", "refers_to", "refers_to_url"]
    written = linked.withColumns(text).select(*columns).mapInPandas(write, INDEX)
    return written.withColumn("page_id", F.col("page_id").cast("bigint"))


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """All records (see RECORDS) of the bundles that ``index`` names, frame by frame."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["bundle"]:
                with files.open_input_file(f"{root}/{name}") as source:
                    for start, packed in seek_table(source):
                        yield _records(_split(read_frame(source, start, packed)))

    names = index.select("bundle").distinct()
    records = names.repartition(max(1, names.count())).mapInPandas(read, RECORDS)
    return records.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """The records (see RECORDS) that the rows of ``index`` name; of the bundles only their frames are read.

    ``index`` is any selection of rows of the index, such as those of some
    pages. A row given twice returns its record twice.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, rows in batch.groupby("bundle", sort=False):
                with files.open_input_file(f"{root}/{name}") as source:
                    frames = seek_table(source)
                    for frame, places in rows.groupby("frame", sort=False)["offset"]:
                        unpacked = read_frame(source, *frames[frame])
                        yield _records(parse_record(unpacked, at)[:2] for at in places)

    places = index.select("bundle", "frame", "offset").repartition("bundle", "frame").sortWithinPartitions("bundle", "frame")
    records = places.mapInPandas(fetch, RECORDS)
    return records.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def _split(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a frame."""
    at = 0
    while at < len(frame):
        fields, block, at = parse_record(frame, at)
        yield fields, block


def _records(parsed: Iterable[tuple[dict[str, str], bytes]]) -> pd.DataFrame:
    columns: dict[str, list] = {name: [] for name in (
        "page_id", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest")}
    for fields, block in parsed:
        revisit = fields["WARC-Type"] == "revisit"
        for name, value in (
            ("page_id", fields.get("Page-ID")),
            ("record_type", fields["WARC-Type"]),
            ("url", fields.get("WARC-Target-URI")),
            ("refers_to", fields.get("Refers-To-Page-ID")),
            ("payload", None if revisit else block[len(_HTTP):]),
            ("payload_bytes", int(fields["Payload-Length"])),
            ("payload_digest", base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()),
        ):
            columns[name].append(value)
    return pd.DataFrame(columns)


def archive_pages(pages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of pages written and read back.

    Size and digest of a response are measured on the payload as read; a
    revisit has no payload and keeps those in its header.
    """
    stages = Stages(pages.sparkSession, "warc")
    bundles = f"{stages.folder}/bundles"
    index = stages.store(write_bundles(link_revisits(pages), bundles), "index")
    return read_bundles(index, bundles).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
