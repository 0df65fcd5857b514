"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is a sequence of independent frames, each with a few whole records. A
skippable frame after them maps record ids to frames and offsets within these, and
another one, the seek table, gives the frames' sizes. A reader finds both from the
end of the file and unpacks no frame but the one it needs. Spark's own text writer
and file reader move the bundles, so any store that Spark reaches will do and a lost
task leaves no partial file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Collection, Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.common import shared_folder

#: Unpacked bytes after which a frame and a bundle end.
FRAME_BYTES, BUNDLE_BYTES = 2**18, 2**24
#: Smaller payloads are stored each time; equal larger ones once.
REVISIT_BYTES = 1000

SKIPPABLE, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
#: One record in the index: number, frame, offset in the frame, length.
ENTRY = struct.Struct("<qIQQ")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, moment: str) -> bytes:
    """One WARC record. A revisit has no payload, but tells its size and digest."""
    kind = "response" if refers_to is None else "revisit"
    target = "".join(c if c.isprintable() else "%" + c.encode().hex() for c in url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {moment}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {size}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content of one record; ``ValueError`` if it isn't whole."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or not mark or rest[size:] != b"\r\n\r\n":
        raise ValueError("damaged WARC record")
    return fields, rest[:size]


def bundle(records: list[tuple[int, bytes]]) -> bytes:
    """Pack records with their numbers into a bundle."""
    pack, body, table, index = zstandard.ZstdCompressor(level=3), [], [], []
    frame: list[bytes] = []

    def close() -> None:
        if frame:
            raw = b"".join(frame)
            body.append(pack.compress(raw))
            table.append(struct.pack("<II", len(body[-1]), len(raw)))
            frame.clear()

    for number, data in records:
        index.append(ENTRY.pack(number, len(table), sum(map(len, frame)), len(data)))
        frame.append(data)
        if sum(map(len, frame)) >= FRAME_BYTES:
            close()
    close()
    entries = b"".join(index)
    body.append(struct.pack("<II", SKIPPABLE, len(entries)) + entries)
    table.append(struct.pack("<II", len(body[-1]), 0))
    footer = b"".join(table) + struct.pack("<IBI", len(table), 0, SEEK_TABLE_END)
    return b"".join(body) + struct.pack("<II", SKIPPABLE, len(footer)) + footer


def read_bundle(data: bytes, wanted: Collection[int] | None = None) -> Iterator[tuple[int, int, int, bytes]]:
    """Number, frame, offset and bytes of each record, found through the seek table and the index.

    With ``wanted`` only records of these numbers, and only their frames are unpacked.
    """
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEK_TABLE_END:
        raise ValueError("no seek table")
    sizes = list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))
    starts = [0]
    for packed, _ in sizes:
        starts.append(starts[-1] + packed)
    unpack, opened, raw = zstandard.ZstdDecompressor(), -1, b""
    for number, frame, offset, size in ENTRY.iter_unpack(data[starts[-2] + 8 : starts[-1]]):
        if wanted is not None and number not in wanted:
            continue
        if frame != opened:
            raw, opened = unpack.decompress(data[starts[frame] : starts[frame + 1]]), frame
        yield number, frame, offset, raw[offset : offset + size]


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, refers_to`` of each page.

    Of equal payloads of at least 1,000 bytes, the one with the greatest page id is
    stored and the others refer to it. If that id has several payloads, the digest
    tells which one is meant.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha1(payload)
    full = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), digest.alias("payload_digest"))
    stored = (
        full.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    named = full.select("page_id", "payload_digest").join(stored, F.col("payload_digest") == F.col("digest")).where("page_id <> stored_id")
    revisits = named.select(F.col("page_id").alias("revisit_id"), "digest", F.col("stored_id").alias("refers_to")).distinct()
    same = (F.col("page_id") == F.col("revisit_id")) & (F.col("payload_digest") == F.col("digest"))
    return full.join(revisits, same, "left").drop("revisit_id", "digest")


def write_archive(pages: DataFrame, path: str, moment: str) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) as bundles under ``path``, which must not exist.

    A null html is an empty payload. Pages without an id are always stored whole, as
    are repeated ids of the stored page. ``moment`` is the records' date, as in
    ``2024-05-01T00:00:00Z``.
    """

    def bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size, number = [], 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                content = b"" if refers_to is not None else row.payload
                data = record(page_id, row.url, content, row.payload_bytes, row.payload_digest, refers_to, moment)
                waiting.append((number if page_id is None else page_id, data))
                size, number = size + len(data), number + 1
                if size >= BUNDLE_BYTES:
                    yield pd.DataFrame({"bundle": [bundle(waiting)[:-4]]})
                    waiting, size = [], 0
        if waiting:
            yield pd.DataFrame({"bundle": [bundle(waiting)[:-4]]})

    rows = with_revisits(pages).withColumn("page_id", F.col("page_id").cast("string")).withColumn("refers_to", F.col("refers_to").cast("string"))
    made = rows.mapInPandas(bundles, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
    # One bundle per file. The writer ends each value with the line separator: the last four bytes of the seek table.
    end = struct.pack("<I", SEEK_TABLE_END).decode("latin-1")
    made.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def read_archive(spark: SparkSession, path: str, page_ids: Collection[int] | None = None) -> DataFrame:
    """All records under ``path``, or those of ``page_ids``: ids, url, payload and where each lies (``file, frame, offset``).

    A search for ids unpacks only the frames that hold them. Unknown ids give no row, repeated ones all their records.
    A revisit has a null payload. A payload that doesn't match its digest or a damaged bundle raises ``ValueError``.
    """

    wanted = None if page_ids is None else frozenset(page_ids)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda text: int(text[len("<urn:page:") : -1]) if text and text != "<urn:page:>" else None
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for _, frame, offset, raw in read_bundle(data, wanted):
                    fields, payload = parse_record(raw)
                    if wanted is not None and number(fields["WARC-Record-ID"]) not in wanted:
                        continue  # a record without an id, whose number in the index is its place
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {file} is damaged")
                    rows.append((
                        number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["WARC-Payload-Length"]), digest, kind,
                        number(fields.get("WARC-Refers-To")), payload if kind == "response" else None, file, frame, offset,
                    ))
                made = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "file", "frame", "offset"])
                yield made.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(
        records,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, file string, frame int, offset long",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    path = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, "2024-05-01T00:00:00Z")
    return read_archive(spark, path).drop("payload")
