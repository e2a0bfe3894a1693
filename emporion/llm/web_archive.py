"""Web archives packaged as ZIP files, read record by record in place.

A package holds WARC files below archive/ and their indexes below indexes/ as
stored (not compressed) members; each WARC record is compressed on its own. The reader parses the ZIP directory,
ZIP64 included, learns from the index where records lie, and reads just those
bytes. Nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, open_file, read_table, write_file, written

ARCHIVES, INDEXES = "archive/", "indexes/"
DATA, INDEX = "data.warc.gz", "index.jsonl"  # in packages written here
PACKAGE_BYTES = 32 << 20
DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit names its response and leaves the payload out."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a compressed record, with the HTTP length as ``Payload-Length``, and its payload."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return fields | {"Payload-Length": http_fields["Content-Length"]}, payload


def package(records: list[bytes]) -> bytes:
    """A ZIP package of compressed records and the index that locates them."""
    at, lines = 0, []
    for r in records:
        lines.append(json.dumps({"filename": DATA, "offset": at, "length": len(r)}))
        at += len(r)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        file.writestr(zipfile.ZipInfo(ARCHIVES + DATA), b"".join(records))
        file.writestr(zipfile.ZipInfo(INDEXES + INDEX), "\n".join(lines))
    return out.getvalue()


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Name to (position, length) of each stored member, from the central directory."""

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, at = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, at):
        locator = read(tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        wide = read(struct.unpack("<Q", locator[8:16])[0], 56)
        count, length, at = struct.unpack("<QQQ", wide[32:56])
    found, directory, place = {}, read(at, length), 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[place + 10 : place + 12])
        packed, plain, name, extra, comment = struct.unpack("<LLHHH", directory[place + 20 : place + 34])
        header, = struct.unpack("<L", directory[place + 42 : place + 46])
        title = directory[place + 46 : place + 46 + name].decode()
        fields, more = directory[place + 46 + name : place + 46 + name + extra], 0
        while more + 4 <= len(fields):
            tag, long = struct.unpack("<HH", fields[more : more + 4])
            if tag == 1:  # 64-bit values, present for those fields that are full
                wide = iter(struct.unpack(f"<{long // 8}Q", fields[more + 4 : more + 4 + long // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            more += 4 + long
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
            found[title] = (header + 30 + own_name + own_extra, packed)
        place += 46 + name + extra + comment
    return found


def read_package(file, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of all archives, each read from its own range.

    Records that several indexes list are read once. An archive that no index
    lists, or a listed one that is not stored, is an error.
    """
    found, places = members(file, size), {}
    for name, (at, length) in found.items():
        if name.startswith(INDEXES):
            file.seek(at)
            for line in file.read(length).splitlines():
                place = json.loads(line)
                places[ARCHIVES + place["filename"], int(place["offset"])] = int(place["length"])
    listed = {name for name, _ in places}
    held = {name for name, (_, length) in found.items() if name.startswith(ARCHIVES) and length}
    if listed != held:
        raise ValueError(f"archives and indexes of the package differ: {sorted(listed ^ held)}")
    for (name, offset), length in places.items():
        file.seek(found[name][0] + offset)
        yield parse_record(file.read(length))


def write_packages(pages: DataFrame, folder: str, key: str, url: str, body: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row into packages below ``folder``; returns their paths.

    Among equal payloads of at least ``least_bytes`` the row with the largest
    key is the response and the others revisit it. Null bodies are empty; rows
    that repeat the largest key are all responses, as are rows with null keys.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    marked = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(body).alias("body"), F.sha1(payload).alias("sha1"))
    repeated = (
        marked.where(F.coalesce(F.octet_length("body"), F.lit(0)) >= least_bytes)
        .groupBy("sha1").agg(F.max("key").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    )
    rows = marked.join(written(repeated, folder, "repeated"), "sha1", "left").select(
        "key", "url", "body", F.when(F.col("key") != F.col("response"), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/packages/{uuid.uuid4().hex}.wacz"
            write_file(path, package(held))
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for page, address, text, other in zip(*(column for column in batch.columns)):
                held.append(record(page.as_py(), address.as_py(), (text.as_py() or "").encode(), other.as_py()))
                size += len(held[-1])
                if size >= PACKAGE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return written(rows.mapInArrow(write, "path string"), folder, "list")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the listed packages; a response's digest is taken from its payload."""

    def page(reference: str) -> int | None:
        return int(reference[10:-1]) if len(reference) > 11 else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_file(path) as file:
                    for fields, payload in read_package(file, file.size()):
                        whole = fields["WARC-Type"] == "response"
                        rows.append({
                            "page_id": page(fields["WARC-Record-ID"]),
                            "payload_bytes": len(payload) if whole else int(fields["Payload-Length"]),
                            "payload_digest": digest(payload) if whole else fields["WARC-Payload-Digest"][5:],
                            "record_type": fields["WARC-Type"],
                            "refers_to": None if whole else page(fields["WARC-Refers-To"]),
                        })
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    spread = packages.repartition(max(1, packages.count()))  # one package per task
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each record as read back."""
    pages = read_table(spark, folder, "pages")
    return read_packages(write_packages(pages, new_folder(spark, "web_archive"), "page_id", "url", "html"))
