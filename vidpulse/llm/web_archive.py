"""Web archives in ZIP packages: WARC records with an index, read by range.

A package is a ZIP file with two members stored as they are, a WARC file whose
records are compressed each for itself, and an index with each record's place.
A reader finds the members through the package's directories and then reads just
the bytes of the index and of the records it wants.  Spark's text sink writes the
packages; the line feed it puts behind each is the ZIP file's comment.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_BYTES = 16 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT = 100
"""Payloads below this many bytes are stored again rather than referred to."""

_INDEX_SCHEMA = "path string, url string, page_id long, offset long, length long"
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if `first` is the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_uri(url)}")
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _uri(url: str) -> str:
    """The URL with spaces and control characters escaped, so that it keeps to its line."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), url)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers and HTTP headers, names in lower case, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _package(records: list[tuple[dict, bytes]], date: str) -> bytes:
    out, index, at = io.BytesIO(), [], 0
    for entry, record in records:
        key = "-" if entry["url"] is None else _uri(entry["url"])
        index.append(f"{key} {re.sub('[^0-9]', '', date)} {json.dumps(entry | {'offset': at, 'length': len(record)})}\n")
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.comment = b"\n"
        for name, parts in ((RECORDS, [r for _, r in records]), (INDEX, [line.encode() for line in sorted(index)])):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.writelines(parts)
    return out.getvalue()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for every row of pages (page_id, url, html) to packages in a new folder.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of LEAST_REVISIT bytes or more, the least page_id stores it and the
    others refer to it.  Rows that repeat that page_id, and rows without an id,
    store it too.  Other columns are left out.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_ones = pages.where(F.octet_length("payload") >= LEAST_REVISIT)
    firsts = long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(firsts, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, digest, first = (batch[c][row].as_py() for c in ("page_id", "url", "payload", "digest", "first"))
                record = gzip.compress(warc_record(page_id, url, payload, digest, first, date), 5, mtime=0)
                held.append(({"url": url, "page_id": page_id}, record))
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([_package(held, date)[:-1]], pa.binary())], ["file"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_package(held, date)[:-1]], pa.binary())], ["file"])

    files = pages.mapInArrow(write, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def stored_members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP file, from its central directory.

    Reads the end of the file, the directory and the members' local headers
    only.  Compressed members are left out, as their bytes cannot be used in place.
    """
    size = file.seek(0, 2)
    tail = _read(file, max(0, size - 65_557), size)
    at = tail.rfind(_END)
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(_END, 0, at)
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP file, or cut short")
    length, start = struct.unpack_from("<II", tail, at + 12)
    end = size - len(tail) + at
    locator = _read(file, max(0, end - 20), end)
    if locator[:4] == _LOCATOR64:
        place = struct.unpack_from("<Q", locator, 8)[0]
        record = _read(file, place, place + 56)
        if record[:4] != _END64:
            raise ValueError("damaged ZIP64 directory")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, found, at = _read(file, start, start + length), {}, 0
    while at < len(directory):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, header = _wide(extra, [full, packed, header])
        if method == 0:
            local = _read(file, header, header + 30)
            found[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replaces those of the values that are all ones by the ZIP64 field's, which has only these."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def _read(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def _open(path: str) -> BinaryIO:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(path, url, page_id, offset, length) of every record in the packages of a folder.

    The folder must be in a store that Python workers can open.  Filter the rows
    to read only some records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["path"].to_pylist():
                with _open(name) as file:
                    members = stored_members(file)
                    begin, length = members[INDEX]
                    lines = _read(file, begin, begin + length).decode().splitlines()
                entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
                base = members[RECORDS][0]
                columns = [[name] * len(entries), *([e[c] for e in entries] for c in ("url", "page_id")), [base + e["offset"] for e in entries], [e["length"] for e in entries]]
                types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "url", "page_id", "offset", "length"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    return files.mapInArrow(read, _INDEX_SCHEMA)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the places that an index names, by range reads.

    payload_bytes and payload_digest are those of the full payload, also for a
    revisit, whose own payload is empty.  Without `with_payload` it is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for place in batch.slice(start, 256).to_pylist():
                    if place["path"] != name:
                        name, file = place["path"], _open(place["path"])
                    record = gzip.decompress(_read(file, place["offset"], place["offset"] + place["length"]))
                    rows.append(_described(place, *parse_record(record), with_payload))
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORD)

    return index.mapInArrow(read, _RECORD_SCHEMA)


_ARROW_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _described(place: dict, warc: dict[str, str], http: dict[str, str], payload: bytes, with_payload: bool) -> dict:
    response = warc["warc-type"] == "response"
    digest = hashlib.sha256(payload).hexdigest() if response else warc["warc-payload-digest"].removeprefix("sha256:")
    refers = None if response else int(warc["warc-refers-to"].strip("<>").rpartition(":")[2])
    size = len(payload) if response else int(http["content-length"])
    return {"page_id": place["page_id"], "url": place["url"], "record_type": warc["warc-type"], "refers_to": refers, "payload_bytes": size, "payload_digest": digest, "payload": payload if with_payload else None}
