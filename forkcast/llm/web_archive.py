"""Web pages as WARC records in ZIP packages, and a reader that takes ranges of them.

A package holds two stored (not compressed) members: ``archive/data.warc.gz``,
in which each record is a gzip member of its own, and ``indexes/data.jsonl``,
with a line for each page that says where its record lies. So a reader needs
the package's directory and its index to read any record with one ranged
read; nothing is extracted. Other packages with this layout can be read too,
also beyond 4 GB or 65,535 members (ZIP64).

Of pages with equal content, the one with the smallest id is a ``response``
record with the content; the others are ``revisit`` records that name it.

Spark tasks write the packages straight to the shared folder, through the
file systems that Arrow knows. A package is listed only once its task has
succeeded, so what a lost executor leaves behind is never read.

A null page is an empty one. Null ids come last, and if a content has no
other id, all its pages are responses, as are those that share the smallest
one. An empty table makes no packages and reads as no records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import file_at, written
from forkcast.operators.joins import join_checked
from forkcast.sources.workspace import fresh_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/data.jsonl"
#: A task starts another package once one has this many bytes.
PACKAGE_BYTES = 256 << 20
#: Neighbouring records are read together up to this many bytes.
READ_AT_ONCE = 4 << 20
RECORD_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

END, END_64_PLACE, END_64, ENTRY, MEMBER = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
LONGEST_COMMENT = 65_535


def payload_digest(payload: bytes) -> str:
    """The bare SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in headers.items())]
    head = b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", b""])
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> tuple[bytes, dict]:
    """A page's gzipped record and its index entry; with ``refers_to`` it is a revisit, without content."""
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    entry = {"id": page_id, "url": url, "type": headers["WARC-Type"], "digest": headers["WARC-Payload-Digest"]}
    return _record(headers, http + (payload if refers_to is None else b"")), entry


def write_packages(pages: Iterator[tuple], folder: str, date: str, package_bytes: int) -> Iterator[tuple[str, int]]:
    """Write ``(id, url, payload, refers_to)`` rows into packages; yields each one's path and number of pages."""
    system, root = file_at(folder)
    system.create_dir(root, recursive=True)
    row = next(pages, None)
    while row:
        name, entries, place = f"pages-{uuid.uuid4().hex}.zip", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date}
                place += archive.write(_record(info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                while row and place < package_bytes:
                    record, entry = page_record(*row, date)
                    entries.append(json.dumps(entry | {"offset": place, "length": len(record)}))
                    place += archive.write(record)
                    row = next(pages, None)
            package.writestr(INDEX, "".join(f"{entry}\n" for entry in entries))
        yield f"{folder}/{name}", len(entries)


class Stored(NamedTuple):
    """A stored member of a package: the place of its first byte, and its length."""

    start: int
    length: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and places of a directory entry; those that are all ones stand in its ZIP64 field, in this order."""
    while len(extra) >= 4:
        kind, length = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = struct.iter_unpack("<Q", extra[4 : 4 + length // 8 * 8])
            return [next(wide)[0] if value == 0xFFFFFFFF else value for value in values]
        extra = extra[4 + length :]
    return values


def _directory(package: pa.NativeFile) -> bytes:
    """The bytes of a package's central directory."""
    size = package.size()
    tail_start = max(0, size - LONGEST_COMMENT - 22 - 20)
    tail = package.read_at(size - tail_start, tail_start)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    entries, length, start = struct.unpack_from("<10xHII", tail, end)
    if (entries == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[max(0, end - 20) : end].startswith(END_64_PLACE):
        (place,) = struct.unpack_from("<8xQ", tail, end - 20)
        record = package.read_at(56, place)
        if not record.startswith(END_64):
            raise ValueError("the package's ZIP64 end record is not where it should be")
        length, start = struct.unpack_from("<40xQQ", record)
    return package.read_at(length, start)


def stored_members(package: pa.NativeFile) -> dict[str, Stored]:
    """The stored members of a ZIP package by name, from its central directory; compressed ones are left out."""
    directory, place, found = _directory(package), 0, {}
    while directory.startswith(ENTRY, place):
        method, packed, size, name_length, extra_length, comment_length, at = struct.unpack_from("<10xH8xIIHHH8xI", directory, place)
        name_end = place + 46 + name_length
        extra = directory[name_end : name_end + extra_length]
        size, packed, at = _wide(extra, [size, packed, at])
        if method == 0:
            found[directory[place + 46 : name_end].decode("utf-8", "replace")] = Stored(at, packed)
        place = name_end + extra_length + comment_length
    return found


def member_range(package: pa.NativeFile, member: Stored) -> Stored:
    """Where a member's content lies, past its own header."""
    header = package.read_at(30, member.start)
    if not header.startswith(MEMBER):
        raise ValueError("a member's header is not where the directory says")
    return Stored(member.start + 30 + sum(struct.unpack_from("<26xHH", header)), member.length)


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or an answer's head, by lower-case name."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("latin-1").lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _id(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix(RECORD_ID)


def parse_record(raw: bytes) -> dict:
    """A gzipped page record: id, url, type, the page it refers to, and size, digest and content of its payload.

    Size and digest of a response are those of the content found; a content
    that doesn't have the stated digest is an error. A revisit's are stated
    in the record, since its content lies elsewhere.
    """
    head, _, block = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    found = {
        "id": _id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": _id(fields.get("warc-refers-to")),
        "payload_bytes": len(payload),
        "payload_digest": stated,
        "payload": payload,
    }
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": int(_fields(http)["content-length"]), "payload": None}
    if payload_digest(payload) != stated:
        raise ValueError(f"record {found['id']} is damaged: its content doesn't have the stated digest")
    return found


def read_package(path: str, wanted: Callable[[dict], bool] | None = None) -> Iterator[dict]:
    """The records of a package whose index entry is ``wanted``; neighbours are read together."""
    system, place = file_at(path)
    with system.open_input_file(place) as package:
        members = stored_members(package)
        archive, index = (member_range(package, members[name]) for name in (ARCHIVE, INDEX))
        run: list[tuple[int, int]] = []

        def records() -> Iterator[dict]:
            start = run[0][0]
            block = package.read_at(sum(length for _, length in run), archive.start + start)
            return (parse_record(block[offset - start : offset - start + length]) for offset, length in run)

        for line in package.read_at(index.length, index.start).splitlines():
            entry = json.loads(line)
            if wanted and not wanted(entry):
                continue
            if run and (sum(run[-1]) != entry["offset"] or sum(run[-1]) - run[0][0] >= READ_AT_ONCE):
                yield from records()
                run.clear()
            run.append((entry["offset"], entry["length"]))
        if run:
            yield from records()


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``payload`` and ``refers_to``: the smallest id with the same content, null for that one itself."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload")).withColumn("_digest", F.sha1("payload"))
    copied = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("_digest")
        .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .select("_digest", "_first")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to")
    return join_checked(rows, copied, "_digest", "left").select("id", "url", "payload", refers_to)


def write_archives(pages: DataFrame, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages; returns ``path`` and ``pages`` of each.

    Pages whose content has fewer than ``least_bytes`` bytes are always
    responses. Characters that a URL can't hold are escaped.
    """
    folder = fresh_dir(pages.sparkSession, "web-archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    printable = "".join(map(chr, range(33, 127)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                address = quote(url.as_py() or "", safe=printable)
                yield page_id.as_py() or "", address, payload.as_py(), refers_to.as_py()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, count in write_packages(rows(batches), folder, date, package_bytes):
            yield pa.RecordBatch.from_pydict({"path": [path], "pages": [count]})

    first = with_first_copy(pages, least_bytes)
    texts = first.select(F.col("id").cast("string"), F.col("url").cast("string"), "payload", F.col("refers_to").cast("string"))
    return written(texts.mapInArrow(write, "path string, pages long"), "web-archive-list")


def read_archives(packages: DataFrame, payloads: bool = True, wanted: Callable[[dict], bool] | None = None) -> DataFrame:
    """The records of the packages in ``path``, read by range.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, with ``payloads``, ``payload``, which revisits
    lack. ``wanted`` gets an index entry (``id``, ``url``, ``type``,
    ``digest``) and says whether its record is read at all.
    """
    fields = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"][: 6 + payloads]

    def batch_of(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], kind) for n, kind in zip(names, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for record in read_package(path, wanted):
                    held.append(record)
                    size += len(record["payload"] or b"") if payloads else 0
                    if len(held) == 4096 or size > READ_AT_ONCE:
                        yield batch_of(held)
                        held, size = [], 0
                if held:
                    yield batch_of(held)

    spread = packages.select("path").repartition(max(1, packages.count()))
    return spread.mapInArrow(read, fields + (", payload binary" if payloads else ""))
