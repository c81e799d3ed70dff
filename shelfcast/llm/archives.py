"""Web archives in ZIP packages: pages written as WARC records, and read back by range.

A package holds its members uncompressed: ``archive/data.warc.gz`` with one
gzip member for each record, and ``indexes/index.cdxj`` with one line for each
record that says where it lies. A reader finds both through the package's
central directory and then fetches only the bytes of the records it wants.

Packages of other tools can be read too: with several archive members, plain or
compressed ones, and with indexes in any order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut, text_of

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package that has grown to this size is closed and another one begun.
PACKAGE_BYTES = 1 << 30
#: Records that lie together are fetched together, up to this size.
RANGE_BYTES = 4 << 20
TASK_RANGES = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                 "payload_bytes bigint, payload binary, record_id string, intact boolean")


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``; the last names the page that holds an equal payload, if another does.

    Of equal payloads of at least ``least_bytes`` bytes the one with the smallest ``page_id`` is kept.
    """
    records = pages.select("page_id", "url", text_of(pages, "html").cast("binary").alias("payload"))
    records = records.withColumn("digest", F.sha1("payload"))
    first = (records.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same"))
             .agg(F.min("page_id").alias("first_id")))
    other = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    return records.join(first, records["digest"] == first["same"], "left").select(
        "page_id", "url", "payload", "digest", other.alias("refers_to"))


def _record(row, date: str) -> bytes:
    """One WARC record, compressed; revisits hold the HTTP header alone."""
    payload = bytes(row.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(row.refers_to)
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{_urn(row.page_id)}>",
            "WARC-Date": date,
            "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(row.digest))}
    if row.url is not None:
        head["WARC-Target-URI"] = json.dumps(row.url, ensure_ascii=False)[1:-1]  # line ends would end the field
    if revisit:
        head |= {"WARC-Refers-To": f"<{_urn(row.refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _urn(page_id: int | None) -> str:
    return f"urn:page:{'' if pd.isna(page_id) else int(page_id)}"


def _page_id(urn: str | None) -> int | None:
    """The page that a record id names; ids of other tools name none."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_references`` to packages in ``folder`` on shared storage; gives their ``path``.

    A task that fails leaves a package that no returned path names.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with storage.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                index, at = [], 0
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        record = _record(row, date)
                        data.write(record)
                        index.append(f"{_urn(row.page_id)} {json.dumps({'offset': at, 'length': len(record)})}\n")
                        at += len(record)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as lines:
                    lines.write("".join(index).encode())
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return cut(records.mapInPandas(written, "path string"))


class Member(NamedTuple):
    """A stored member of a package: its first byte in the file and its size."""

    start: int
    size: int


def members(file: BinaryIO) -> dict[str, Member]:
    """The stored members of a ZIP file by name, from its central directory; packages over 4 GB included."""
    size = file.seek(0, 2)
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # the large form of the end record has the true numbers
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:  # fields that are too large for the entry follow in this order
            kind, size = struct.unpack_from("<HH", extra)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                full, packed, header = (next(large) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + size :]
        if method == 0:
            file.seek(header + 26)
            own_name, own_extra = struct.unpack("<HH", file.read(4))
            found[name] = Member(header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def _entries(file: BinaryIO, found: dict[str, Member]) -> list[tuple[int, int]]:
    """First byte and length of every record that the package's indexes list, in the order in which they lie."""
    archives = [name for name in found if name.startswith("archive/")]
    indexes = [name for name in found if name.startswith("indexes/") and not name.endswith(".idx")]
    if archives and not indexes:
        raise ValueError("a package without a stored index")
    entries = set()
    for name in indexes:
        file.seek(found[name].start)
        lines = _plain(file.read(found[name].size)).splitlines()
        for line in lines:
            if line.startswith(b"!") or b"{" not in line:
                continue  # a heading
            entry = json.loads(line[line.index(b"{") :])
            archive = f"archive/{entry['filename']}" if "filename" in entry else archives[0]
            entries.add((found[archive].start + int(entry["offset"]), int(entry["length"])))
    return sorted(entries)


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each package's records lie, a range of neighbours at a time."""
    for batch in batches:
        for path in batch["path"]:
            storage, at = fs.FileSystem.from_uri(path)
            with storage.open_input_file(at) as file:
                entries = _entries(file, members(file))
            ranges: list[tuple[int, list[int], list[int]]] = []
            for start, length in entries:
                if not ranges or start + length - ranges[-1][0] > RANGE_BYTES:
                    ranges.append((start, [], []))
                ranges[-1][1].append(start - ranges[-1][0])
                ranges[-1][2].append(length)
            if ranges:
                yield pd.DataFrame(ranges, columns=["start", "offsets", "lengths"]).assign(path=path)


def _fields(head: str) -> dict[str, str]:
    """Header fields by their names in lower case."""
    parts = (line.partition(":") for line in head.split("\r\n")[1:])
    return {name.lower(): value.removeprefix(" ") for name, _, value in parts}


def _given_digest(value: str | None) -> str | None:
    """A SHA-1 digest in base32, also when it is written in hexadecimal digits; null for other kinds."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() not in ("sha1", "sha-1"):
        return None
    return _base32(bytes.fromhex(digest)) if len(digest) == 40 else digest.upper()


def _parsed(record: bytes) -> tuple:
    head, _, block = _plain(record).partition(b"\r\n\r\n")
    fields = _fields(head.decode("utf-8", "replace"))
    payload, size = block[: int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http.decode("latin-1")).get("content-length")
    name, url, given = fields["warc-record-id"], fields.get("warc-target-uri"), _given_digest(fields.get("warc-payload-digest"))
    if url is not None and name.startswith(f"<{_urn(None)}"):
        url = json.loads(f'"{url}"')
    known = (_page_id(name), url, fields["warc-type"], _page_id(fields.get("warc-refers-to")))
    if fields["warc-type"] == "revisit":
        return *known, given, int(size) if size else None, None, name, None
    own = _base32(hashlib.sha1(payload).digest())
    return *known, own, len(payload), payload, name, None if given is None else own == given


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            storage, path = fs.FileSystem.from_uri(row.path)
            with storage.open_input_file(path) as file:
                file.seek(row.start)
                data = file.read(int(row.offsets[-1] + row.lengths[-1]))
            found = [_parsed(data[at : at + length]) for at, length in zip(row.offsets, row.lengths)]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64", "intact": "boolean"})


def read_packages(packages: DataFrame) -> DataFrame:
    """All records that the indexes of the packages in ``path`` list, one row each.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload. They
    are taken from the payload itself, and ``intact`` tells whether the record's
    own digest agrees (null where it has none). Revisits have no ``payload``;
    their digest and size are the ones that the record states. ``page_id`` and
    ``refers_to`` are null in packages of other tools, whose records go by
    ``record_id``. A package without records gives no rows; one whose index is
    missing or compressed by the package itself is an error.
    """
    ranges = cut(packages.mapInPandas(_ranges, "path string, start bigint, offsets array<bigint>, lengths array<bigint>"))
    # Ranges are short rows that stand for much data, so their number decides on the tasks.
    return ranges.repartition(1 + ranges.count() // TASK_RANGES, "path", "start").mapInPandas(_records, RECORD_SCHEMA)
