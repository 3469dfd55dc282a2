"""Web archives: write pages as WARC records, and read archives back even if damaged.

Each record is a gzip member of its own, so a reader can start at any of them. After a
record that fails its checks, the reader looks for the next member, or in
uncompressed archives for the next version line, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_workspace

#: Shorter payloads are always stored, since a reference to them would save nothing.
MIN_SHARED_BYTES = 100
PIECE_BYTES = 8192
#: An archive is read by one task, so it holds at most this many records.
ARCHIVE_RECORDS = 5000
#: Digests by other algorithms are not checked.
DIGESTS = ("md5", "sha1", "sha256")
VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
_NEXT_RECORD = re.compile(b"WARC/1\\.[01]\r\n")
_NEXT = re.compile(re.escape(MEMBER) + b"|" + _NEXT_RECORD.pattern)
RECORD = (
    "archive string, start long, stop long, problem string, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def record(
    page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes, date: str | None = None
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date or now(),
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Payload-Length": str(size),
        "Content-Length": str(len(payload)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + lines.encode() + b"\r\n" + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write every row of pages (page_id, url, html) as one record.

    Of equal payloads of MIN_SHARED_BYTES or more, the one with the smallest page_id is
    stored and the others refer to it. Null html is an empty payload. Rows that share the
    smallest page_id are all stored. Zero bytes, which gzip readers skip, part the members.
    """
    date = now()

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                payload = row["html"] if row["refers_to"] is None else b""
                body = record(row["page_id"], row["url"], row["digest"], row["size"], row["refers_to"], payload, date)
                packer = zlib.compressobj(6, wbits=31)
                out.append(packer.compress(body) + packer.flush())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html").cast("long")})
    copies = rows.where(f"size >= {MIN_SHARED_BYTES}").groupBy("digest")
    copies = copies.agg(F.min("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored"))
    members = rows.join(copies, "digest", "left").withColumn("refers_to", refers_to).mapInArrow(members_of, "member binary")
    lines = members.select(F.col("member").cast("string")).write
    lines.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _sound(data: bytes, digest: str) -> bool:
    """Whether the data have this digest, written as algorithm:value in hex or base 32."""
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() not in DIGESTS:
        return True
    found = hashlib.new(algorithm.lower(), data).digest()
    return value.lower() == found.hex() or value.upper() == base64.b32encode(found).decode()


def _parsed(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record at this place; ValueError if it is damaged."""
    blank = data.find(b"\r\n\r\n", at)
    lines = data[at : max(blank, at)].decode("utf-8", "replace").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    if not re.fullmatch(r"WARC/1\.[01]", lines[0]) or not headers.get("Content-Length", "").isdigit():
        raise ValueError("broken headers")
    stop = blank + 4 + int(headers["Content-Length"])
    payload = data[blank + 4 : stop]
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    # The payload of a revisit is elsewhere; that of an HTTP message is only part of the record.
    whole = headers.get("WARC-Type") != "revisit" and not headers.get("Content-Type", "").startswith("application/http")
    if not _sound(payload, headers.get("WARC-Block-Digest", "")) or whole and not _sound(payload, headers.get("WARC-Payload-Digest", "")):
        raise ValueError("wrong digest")
    return headers, payload, stop + 4


def _unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at this place, read piece by piece."""
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof:
        if at >= len(data):
            raise ValueError("cut off")
        parts.append(reader.decompress(data[at : at + PIECE_BYTES]))
        at += PIECE_BYTES
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data)


def salvaged(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(start, stop, problem, headers, payload) of each record and of each quarantined gap.

    All records and gaps of one gzip member have the member's start and stop. With packed
    false, the data hold no gzip members.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        if data[at] in b"\0" and gap is None:
            at += 1
            continue
        try:
            if packed and data.startswith(MEMBER, at):
                body, stop = _unpacked(data, at)
                found = ((at, stop, *rest) for _, _, *rest in salvaged(body, packed=False))
            else:
                headers, payload, stop = _parsed(data, at)
                found = [(at, stop, None, headers, payload)]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = (_NEXT if packed else _NEXT_RECORD).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, problem, {}, b""
            gap = None
        yield from found
        at = stop
    if gap is not None:
        yield gap, len(data), problem, {}, b""


def _page(text: str) -> int | None:
    """The page_id in a record's name; records of other writers have none."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", text)
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under path, and a row with `problem` for every damaged gap.

    Repeated records stay. What a record does not state is null; so is everything but the
    place and the problem of a gap. A payload's digest has no prefix if it is by SHA-256.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                rows, size = [], 0
                for start, stop, problem, headers, payload in salvaged(data):
                    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
                    page, refers = (_page(headers.get(h, "")) for h in ("WARC-Record-ID", "WARC-Refers-To"))
                    stated = headers.get("Payload-Length", "")
                    length = int(stated) if stated.isdigit() else None if problem else len(payload)
                    kind = headers.get("WARC-Type")
                    url = headers.get("WARC-Target-URI")
                    rows.append((name, start, stop, problem, page, url, kind, refers, digest, length, payload))
                    size += len(payload)
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(read, RECORD)


_KINDS = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split() for field in RECORD.split(", ")]
    columns = [pa.array([row[i] for row in rows], _KINDS[kind]) for i, (_, kind) in enumerate(fields)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    path = f"{new_workspace(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    found = read_archives(spark, path).where("problem IS NULL")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
