"""Web archives in seekable Zstandard files: WARC records that can be read one at a time.

Records are packed into frames that decompress on their own. Each file ends with a seek table,
which lists the size of every frame, so a reader can jump to any of them; ``locate_records``
gives the frame of a record and its place in it. Any Zstandard tool unpacks a whole file to
plain WARC text, as it skips the table.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.joins import broadcast_if_small
from ledgerloom.session import checkpoint_dir, read_table

#: The seekable format: a skippable frame that ends with the number of frames, a flag byte and a magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("record_id string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")
PLACE_SCHEMA = "record_id string, page_id long, frame int, frame_start long, frame_bytes long, offset long, length long"


def record_id(page: int) -> str:
    """A fixed identifier for the record of a page."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}"


def build_record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a whole HTTP response, or only its headers if an earlier page has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{record_id(page)}>", f"WARC-Date: {date}", f"WARC-Page-ID: {page}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Refers-To-Page-ID: {refers_to}",
                  f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(text: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``(offset, length, headers, block)`` of each record in unpacked WARC text."""
    at = 0
    while at < len(text):
        stop = text.index(b"\r\n\r\n", at)
        lines = text[at:stop].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        yield at, stop + 4 + size + 4 - at, headers, text[stop + 4:stop + 4 + size]
        at = stop + 4 + size + 4


class Bundle:
    """An archive file in the making: finished frames and the sizes for its seek table."""

    def __init__(self, level: int):
        import zstandard

        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames, self.sizes, self.open, self.raw = [], [], [], 0

    def add(self, record: bytes, frame_bytes: int) -> None:
        self.open.append(record)
        self.raw += len(record)
        if self.raw >= frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.raw))
            self.open, self.raw = [], 0

    def content(self) -> bytes:
        """The whole file but for the magic number that ends it."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table) + 4) + table


def read_seek_table(content: bytes) -> list[tuple[int, int]]:
    """``(start, size)`` of every frame of an archive file, from the table at its end."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    sizes = [size for size, _ in struct.iter_unpack("<II", content[-9 - 8 * count:-9])]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, where that is another page.

    Payloads of fewer than ``least_bytes`` bytes refer to nothing.
    """
    hashed = pages.withColumn("_hash", F.unhex(F.sha2("payload", 256)))
    first = hashed.where(F.length("payload") >= least_bytes).groupBy("_hash").agg(
        F.min("page_id").alias("_first"), F.max("page_id").alias("_last")).where("_first < _last")
    return hashed.join(broadcast_if_small(first.drop("_last")), "_hash", "left").withColumn(
        "refers_to", F.when(F.col("page_id") > F.col("_first"), F.col("_first"))).drop("_hash", "_first")


def write_archives(pages: DataFrame, path: str, url: str = "url", html: str = "html", key: str = "page_id",
                   date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0, frame_bytes: int = 1 << 20,
                   file_bytes: int = 32 << 20, level: int = 3) -> None:
    """Write a WARC record for every row of ``pages`` to new archive files in the folder ``path``.

    Pages whose payload is that of a page with a smaller key become ``revisit`` records, which hold
    no payload but name that page. ``frame_bytes`` and ``file_bytes`` are sizes before compression
    after which a frame or file is closed; a longer page is still kept whole. Null html is an empty
    payload, and null urls are left out. Repeated rows give a record each; rows without a key are an
    error. Other columns are not read. An empty table gives a folder without records.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary")).alias("payload"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, held = Bundle(level), 0
        for batch in batches:
            for page, url, payload, first in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                record = build_record(int(page), url, bytes(payload), int(first) if first else None, date)
                bundle.add(record, frame_bytes)
                held += len(record)
                if held >= file_bytes:
                    yield pd.DataFrame({"content": [bundle.content()]})
                    bundle, held = Bundle(level), 0
        if held:
            yield pd.DataFrame({"content": [bundle.content()]})

    # As text, so that keys of any size pass beside nulls.
    found = find_revisits(rows, least_bytes).withColumn("refers_to", F.col("refers_to").cast("string"))
    files = found.mapInPandas(pack, "content binary")
    # Spark writes one row to a file and ends it with the separator: here, the magic number of the seek table.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option(
        "encoding", "ISO-8859-1").option("lineSep", struct.pack("<I", SEEKABLE).decode("latin-1")).text(path)


def _read_files(spark: SparkSession, path: str, schema: str, rows_of) -> DataFrame:
    """Apply ``rows_of(frame number, start, size, unpacked text)`` to every frame of every archive file."""
    names = [part.split()[0] for part in schema.split(", ")]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for number, (start, size) in enumerate(read_seek_table(content)):
                    text = zstandard.ZstdDecompressor().decompress(content[start:start + size])
                    frame = pd.DataFrame(rows_of(number, start, size, text), columns=names, dtype=object)
                    yield frame.assign(path=name)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInPandas(unpack, f"{schema}, path string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records in the archive files of a folder (or in one file), one row each.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` always tell of the
    full payload.
    """
    def rows(number: int, start: int, size: int, text: bytes) -> list[tuple]:
        found = []
        for _, _, headers, block in parse_records(text):
            http, payload = block.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)", http)[1])
            revisit = headers["WARC-Type"] == "revisit"
            found.append((headers["WARC-Record-ID"].strip("<>"), int(headers["WARC-Page-ID"]),
                          headers.get("WARC-Target-URI"), headers["WARC-Type"],
                          int(headers["WARC-Refers-To-Page-ID"]) if revisit else None,
                          headers["WARC-Payload-Digest"].removeprefix("sha1:"), length, None if revisit else payload))
        return found

    return _read_files(spark, path, READ_SCHEMA, rows)


def locate_records(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: its file, its frame there, and its place in the unpacked frame."""
    def rows(number: int, start: int, size: int, text: bytes) -> list[tuple]:
        return [(headers["WARC-Record-ID"].strip("<>"), int(headers["WARC-Page-ID"]), number, start, size, offset, length)
                for offset, length, headers, _ in parse_records(text)]

    return _read_files(spark, path, PLACE_SCHEMA, rows)


def fetch_records(spark: SparkSession, places: DataFrame) -> DataFrame:
    """``record_id, record``: the WARC text of the records in ``places`` (rows of ``locate_records``).

    Only the files named there are read, and in them only the frames that hold a record.
    """
    paths = [row["path"] for row in places.select("path").distinct().collect()]
    if not paths:
        return places.select("record_id", F.lit(None).cast("binary").alias("record"))

    def cut(files: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        found = []
        for content in files["content"]:
            for (start, size), rows in wanted.groupby(["frame_start", "frame_bytes"]):
                text = zstandard.ZstdDecompressor().decompress(content[start:start + size])
                found += [(r.record_id, text[r.offset:r.offset + r.length]) for r in rows.itertuples()]
        return pd.DataFrame(found, columns=["record_id", "record"])

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.groupBy("path").cogroup(places.groupBy("path")).applyInPandas(cut, "record_id string, record binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    path = os.path.join(checkpoint_dir(spark), f"archives-{uuid.uuid4().hex}")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
