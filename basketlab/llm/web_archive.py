"""Web pages as WARC records in ZIP archives, and a reader that never extracts them.

An archive is a ZIP file with two stored (uncompressed) members: the WARC data,
whose records are gzip members of their own, and an index with the place of
each record. The reader asks the file for byte ranges only: the end of the
ZIP file, its central directory (also in ZIP64 form), the index, and then runs
of neighbouring records. Archives can lie in any store that Arrow opens.

A page whose payload equals that of an earlier page is written as a revisit
record, which refers to the page that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.session import materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 4 << 20
LEVEL = 3
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES_DDL = "path string, records long, bytes long"
RECORDS_DDL = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, sound boolean, path string, offset long, length long")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload or, with ``refers_to``, a revisit without it."""
    http = HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Stream:
    """What the ZIP writer needs of a file in a store: to write on, never back."""

    def __init__(self, file):
        self.write, self.flush = file.write, file.flush


def _write_archive(path: str, records: Iterator[tuple[int | None, bytes]], full: int) -> tuple[str, int, int]:
    """Fill one archive until it holds ``full`` bytes or ``records`` ends."""
    store, place = open_store(path)
    index, at = [], 0
    with store.open_output_stream(place) as file, zipfile.ZipFile(_Stream(file), "w", zipfile.ZIP_STORED) as packed:
        with packed.open(DATA, "w", force_zip64=True) as member:
            for page_id, raw in records:
                squeeze = zlib.compressobj(LEVEL, wbits=31)
                data = squeeze.compress(raw) + squeeze.flush()
                member.write(data)
                index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
                at += len(data)
                if at >= full:
                    break
        packed.writestr(INDEX, "\n".join(index))
    return path, len(index), at


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z", least_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write all pages (page_id, url, html) as archives under ``folder``; (path, records, bytes) of each.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id holds the payload and the others revisit it. A null html is an
    empty payload. Each try of a task writes files of new names, and only those
    of tries that ended well are listed. ``date`` is written into every record.
    A task starts a new archive whenever one has reached ``archive_bytes``.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
                         F.sha1(payload.cast("binary")).alias("sha1"))
    first = known.filter(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    linked = known.join(first, "sha1", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((page, record(page, url, html.encode("utf-8", "replace"), first, date)) for batch in batches
                for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for start in rows:
            # A generator around ``rows`` would close it when an archive is full; a chain leaves it open.
            done = _write_archive(f"{folder}/{uuid.uuid4().hex}.wacz", chain([start], rows), archive_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in done], names=["path", "records", "bytes"])

    return materialize(linked.mapInArrow(write, ARCHIVES_DDL))


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file lies: its start and length."""

    def at(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_at = max(0, size - 65_557 - 76)
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # ZIP64: the true numbers stand in a record of their own
        wide = at(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    table, place, found = at(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", table, place + 10)
        packed, plain, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", table, place + 20)
        header, = struct.unpack_from("<I", table, place + 42)
        name = table[place + 46:place + 46 + name_n].decode()
        extra = table[place + 46 + name_n:place + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            own = struct.unpack("<HH", at(header + 26, 4))
            found[name] = header + 30 + sum(own), packed
        place += 46 + name_n + extra_n + note_n
    return found


def parse(raw: bytes) -> tuple:
    """(page_id, url, type, refers_to, payload length, digest, soundness) of one unpacked record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = int(http.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    sound = fields["WARC-Type"] == "revisit" or (len(payload) == stated and digest(payload) == sha1)
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), stated,
            sha1, sound)


def read_archive(path: str) -> Iterator[tuple]:
    """Every record of an archive and its place in the WARC data, read run by run."""
    store, place = open_store(path)
    with store.open_input_file(place) as file:
        parts = members(file, file.size())
        file.seek(parts[INDEX][0])
        entries = [json.loads(line) for line in file.read(parts[INDEX][1]).splitlines()]
        base, run, run_at = parts[DATA][0], b"", 0
        for i, entry in enumerate(entries):
            start, length = entry["offset"], entry["length"]
            if start + length > run_at + len(run):
                end = start + length
                for later in entries[i + 1:i + 4096]:
                    if later["offset"] != end or end - start >= READ_BYTES:
                        break
                    end += later["length"]
                file.seek(base + start)
                run, run_at = file.read(end - start), start
            data = run[start - run_at:start - run_at + length]
            yield *parse(zlib.decompress(data, 31)), path, start, length


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives listed in column ``path``.

    ``sound`` tells whether a response's payload has the length and digest that
    its record states.
    """
    names = [c.split()[0] for c in RECORDS_DDL.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORDS_DDL.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for row in read_archive(path):
                    rows.append(dict(zip(names, row, strict=True)))
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS_DDL)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared folder of the session."""
    from basketlab.session import checkpoint_dir

    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    store, place = open_store(folder)
    store.create_dir(place)
    return folder
