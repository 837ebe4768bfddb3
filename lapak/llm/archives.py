"""Web archives: write pages as WARC records in ZIP packages, and read records back by range.

A package is a ZIP file whose members are stored as they are: the records,
compressed one by one, and an index with the place of every record. So a reader
needs only the end of the file, its central directory and the index to fetch any
record; nothing is unpacked. Packages above 4 GB use the ZIP64 structures.
Packages of other writers are read as well: with several archives and indexes, and
index lines that start with a key and a time.

Pages with the same payload are archived once: the page with the smallest id
keeps the payload, later ones are short ``revisit`` records that refer to it.

Tasks write packages through the file system that the folder's address names,
under names of their own, and return those names. Only returned packages are
read, so files left by a lost executor do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.common import as_bytes, stored
from lapak.session import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads shorter than this are always kept in full.
LEAST_REVISIT = 100
#: A package is closed once its records pass this size, so that one task reads it in bounded memory.
PACKAGE_BYTES = 256 << 20
#: Neighbouring records are fetched together up to this size.
READ_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary, record_id string, refers_to_record string")


# ---- ZIP structures --------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """A stored member of a ZIP file: where its data starts, and its size."""
    start: int
    size: int


def read_members(file) -> dict[str, Member]:
    """The stored members of a ZIP file, found through its central directory."""
    length = file.size()
    tail_size = min(length, 65_557)
    tail = file.read_at(tail_size, length - tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    entries, size, start = struct.unpack_from("<HII", tail, at + 10)
    locator = tail.rfind(b"PK\x06\x07", 0, at)
    if locator == at - 20:
        (end64,) = struct.unpack_from("<Q", tail, locator + 8)
        entries, size, start = struct.unpack_from("<QQQ", file.read_at(56, end64), 32)
    directory, members, at = file.read_at(size, start), {}, 0
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, full, header = _wide_values(extra, packed, full, header)
        if method == 0:
            name_there, extra_there = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members[name] = Member(header + 30 + name_there + extra_there, full)
        at += 46 + name_size + extra_size + comment_size
    return members


def _wide_values(extra: bytes, packed: int, full: int, header: int) -> tuple[int, int, int]:
    """Replace the values that do not fit 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            full = next(values) if full == 0xFFFFFFFF else full
            packed = next(values) if packed == 0xFFFFFFFF else packed
            header = next(values) if header == 0xFFFFFFFF else header
        at += 4 + size
    return packed, full, header


# ---- records ---------------------------------------------------------------------

def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    """The page in a record id that this module wrote."""
    found = re.fullmatch("<urn:page:(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has the payload's size and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by their names in lower case."""
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """The RECORD_FIELDS of one WARC record.

    The payload is what follows the HTTP header, as it was sent. It is checked if
    the record has its SHA-256 in hex; for a digest of another kind, its SHA-256 takes
    the place. A revisit keeps the digest it came with. Page ids are null in records
    that another program wrote.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    payload, http, kind = rest[:int(fields["content-length"])], {}, fields["warc-type"]
    if payload.startswith(b"HTTP/"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head.split(b"\r\n")[1:])
    given = fields.get("warc-payload-digest", "")
    digest, size = given.removeprefix("sha256:"), http.get("content-length")
    if kind == "revisit":
        size, payload = int(size) if size else None, None
    else:
        size, actual = len(payload), hashlib.sha256(payload).hexdigest()
        if re.fullmatch("sha256:[0-9a-f]{64}", given) and actual != digest and "transfer-encoding" not in http:
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
        digest = actual
    record_id, refers_to, url = fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri")
    if url and (record_id or "").startswith("<urn:page:"):
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return _page_id(record_id), url, kind, _page_id(refers_to), digest, size, payload, record_id, refers_to


def read_index(file, members: dict[str, Member]) -> Iterator[tuple[Member, list[tuple[int, int]]]]:
    """Every archive of a package, with the (offset, length) of its records in order."""
    archives = {name.rpartition("/")[2]: member for name, member in members.items() if name.startswith("archive/")}
    places: dict[str, set[tuple[int, int]]] = {name: set() for name in archives}
    for name, member in members.items():
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            continue
        lines = file.read_at(member.size, member.start)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if line and not line.startswith(b"!"):
                place = json.loads(line if line.startswith(b"{") else line.split(b" ", 2)[2])
                archive = place["filename"].rpartition("/")[2] if "filename" in place else next(iter(archives))
                places[archive].add((int(place["offset"]), int(place["length"])))
    for name, found in places.items():
        yield archives[name], sorted(found)


class _Package:
    """A package being written, record by record."""

    def __init__(self, system: fs.FileSystem, folder: str):
        self.name = f"{uuid.uuid4().hex}.wacz"
        self.file = system.open_output_stream(f"{folder}/{self.name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> None:
        data = zlib.compress(make_record(page_id, url, payload, refers_to), 1, 31)
        self.records.write(data)
        self.index.append(json.dumps({"id": page_id, "url": url, "offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> pa.RecordBatch:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return pa.RecordBatch.from_arrays([pa.array([self.name]), pa.array([len(self.index)], pa.int64())], ["package", "records"])


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        package = None
        for batch in batches:
            ids, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for row in zip(ids, urls, as_bytes(batch.column(2)), refers):
                package = package or _Package(system, path)
                package.add(row[0], row[1], row[2] or b"", row[3])
                if package.size > PACKAGE_BYTES:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return run


def _read_records(file, archive: Member, places: list[tuple[int, int]]) -> Iterator[list[tuple]]:
    """Records at the given places, those fetched together at a time."""
    first = 0
    while first < len(places):
        start, last = places[first][0], first
        while last + 1 < len(places) and sum(places[last + 1]) - start <= READ_BYTES:
            last += 1
        chunk = file.read_at(sum(places[last]) - start, archive.start + start)
        records = [chunk[at - start:at - start + size] for at, size in places[first:last + 1]]
        yield [parse_record(data if data.startswith(b"WARC/") else zlib.decompress(data, 31)) for data in records]
        first = last + 1


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.string())
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    for archive, places in read_index(file, read_members(file)):
                        for records in _read_records(file, archive, places):
                            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*records), kinds)], names)

    return run


def _address(path: str) -> str:
    return path if "://" in path else "file:///" + path.removeprefix("file:").lstrip("/")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of (page_id, url, html) in packages in ``folder``; returns (package, records).

    A missing html is an empty payload. Rows that repeat an id are archived each;
    those with the smallest id of their payload all keep it.
    """
    system, path = fs.FileSystem.from_uri(_address(folder))
    system.create_dir(path, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    payloads = stored(payloads, "payload-digests")
    first = stored(payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    revisits = payloads.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    same = (pages["page_id"] == revisits["page_id"]) & (F.sha2(pages["html"].cast("binary"), 256) == revisits["digest"])
    rows = pages.join(revisits, same, "left").select(pages["page_id"], "url", "html", "refers_to")
    return stored(rows.mapInArrow(_write(_address(folder)), "package string, records long"), "packages")


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every indexed record of the listed packages, as RECORD_FIELDS; revisits have no payload."""
    spread = packages.select("package").repartition(max(1, packages.count()), "package")
    return spread.mapInArrow(_read(_address(folder)), RECORD_FIELDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive the pages under the shared checkpoint folder and read all records back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
