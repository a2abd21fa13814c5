"""Legacy ARC archives converted to WARC.

An ARC file starts with a record that names its version and the fields of all later header
lines; each record is a header line and as many bytes as it declares. The converter gives every
record what WARC asks for: an identifier made from the archive's name and the record's place, a
timestamp, a type, and SHA-1 digests. Of records with equal payloads one is written in full as
``response``; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordwatch.sources.stages import stored

# Header fields by ARC version, as in the format's definition.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 4


@dataclass
class ArcRecord:
    """One document of an ARC file; ``number`` counts from 0 after the version record."""

    number: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes

    def http(self) -> tuple[bytes, bytes]:
        """HTTP headers (with their closing empty line) and payload; other blocks are all payload."""
        if self.block.startswith(b"HTTP/"):
            ends = [(i, n) for mark, n in ((b"\r\n\r\n", 4), (b"\n\n", 2)) if (i := self.block.find(mark)) >= 0]
            if ends:
                at, n = min(ends)
                return self.block[: at + n], self.block[at + n :]
        return b"", self.block


def read_arc(stream) -> Iterator[ArcRecord]:
    """Records of an open ARC file, plain or gzipped, one at a time.

    The version record decides how header lines are read. Bytes missing at the end of the file
    or a header line without a length raise ValueError.
    """
    lines = gzip.GzipFile(fileobj=stream) if stream.read(2) == b"\x1f\x8b" else stream
    stream.seek(0)
    fields, number = None, 0
    while line := lines.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        try:
            length = int(values[-1])
        except ValueError:
            raise ValueError(f"ARC header line without a length: {line[:80]!r}") from None
        block = lines.read(length)
        if len(block) != length:
            raise ValueError(f"ARC record {number} is cut short")
        if fields is None:
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if not values[0].startswith("filedesc:") or version not in ARC_FIELDS:
                raise ValueError("not an ARC file of version 1 or 2")
            fields = ARC_FIELDS[version]
            continue
        # Blanks inside a URL shift the fields, so they are counted from the end.
        tail = len(fields) - 1
        held = dict(zip(fields, [" ".join(values[:-tail]), *values[-tail:]]))
        yield ArcRecord(number, held["URL"], held["IP-address"], held["Archive-date"], held["Content-type"], block)
        number += 1


def sha1(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(archive: str, number: int) -> str:
    """An identifier that a repeated conversion gives again."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}"


def timestamp(date: str) -> str:
    """WARC form of a 14-digit ARC date; missing parts count as the earliest."""
    digits = re.sub(r"\D", "", date)[:14]
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _open(path: str):
    source, name = fs.FileSystem.from_uri(path)
    return io.BufferedReader(source.open_input_file(name))


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record, compressed for itself."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _warc_record(record: ArcRecord, own: str, refers_to: str | None) -> bytes:
    head, payload = record.http()
    block = record.block if refers_to is None else head
    url = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", record.url)
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{own}>"),
        ("WARC-Date", timestamp(record.date)),
        ("WARC-Target-URI", url),
        ("WARC-IP-Address", record.ip),
        ("WARC-Payload-Digest", f"sha1:{sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response" if head else record.content_type),
    ]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return _member(headers, block)


def _header(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return found[1].decode("utf-8", "replace").strip() if found else None


def convert(archives: DataFrame, folder: str, order_header: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Convert ARC files to WARC files below ``folder``; returns their ``path``.

    ``archives`` has a column ``path`` of URIs. Of equal payloads of at least ``least_bytes``
    bytes, the one with the greatest number in the HTTP header ``order_header`` is the response;
    without such a number the latest one is. Shorter payloads are all written in full. Each file
    is converted by one task, a record at a time.
    """

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with _open(path) as stream:
                    for r in read_arc(stream):
                        head, payload = r.http()
                        place = _header(head, order_header) if order_header else None
                        place = int(place) if place and re.fullmatch(r"-?\d{1,18}", place) else None
                        rows.append((path, r.number, record_id(path, r.number), sha1(payload), len(payload), place, timestamp(r.date)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        ["path", "number", "record", "digest", "bytes", "place", "date"],
                    )

    def write(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refers = {n: to for b in batches for n, to in zip(b.column("number").to_pylist(), b.column("refers_to").to_pylist())}
        path = key[0].as_py()
        target, base = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with _open(path) as stream, target.open_output_stream(f"{base}/{name}", compression=None) as out:
            info = f"software: recordwatch\r\nformat: WARC File Format 1.1\r\nconvertedFrom: {path.rsplit('/', 1)[-1]}\r\n".encode()
            out.write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<{record_id(path, -1)}>"), ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/warc-fields")], info))
            for r in read_arc(stream):
                out.write(_warc_record(r, record_id(path, r.number), refers[r.number]))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    target, base = fs.FileSystem.from_uri(folder)
    target.create_dir(base, recursive=True)
    records = stored(archives.select("path").mapInArrow(survey, "path string, number int, record string, digest string, bytes long, place long, date string"), "arc-records")
    full = (
        records.filter(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
        .agg(F.max(F.struct("place", "date", "record")).alias("best"), F.count("*").alias("n")).filter("n > 1")
        .select("digest", "bytes", F.col("best.record").alias("full"))
    )
    refers = F.when(F.col("full") != F.col("record"), F.col("full")).alias("refers_to")
    plan = records.join(full, ["digest", "bytes"], "left").select("path", "number", refers)
    # A stated number of partitions keeps small plans of large archives from meeting in one task.
    spread = plan.repartition(max(1, archives.count()), "path")
    return stored(spread.groupBy("path").applyInArrow(write, "path string"), "warc-files")


def read_warc(archives: DataFrame, http_header: str | None = None) -> DataFrame:
    """Response and revisit records of WARC files, given by their ``path``.

    Returns (record, record_type, url, date, refers_to, payload_digest, payload_bytes, header):
    the digest as the record states it, the bytes that the record holds itself, and the value of
    one HTTP header. A response whose payload does not match its digest raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with _open(path) as stream, gzip.GzipFile(fileobj=stream) as lines:
                    while line := lines.readline():
                        if not line.strip():
                            continue
                        fields = {}
                        while (line := lines.readline()).strip():
                            name, _, value = line.decode("utf-8", "replace").partition(":")
                            fields[name.lower()] = value.strip()
                        block = lines.read(int(fields["content-length"]))
                        if fields["warc-type"] not in ("response", "revisit"):
                            continue
                        head, payload = ArcRecord(0, "", "", "", "", block).http()
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response" and sha1(payload) != digest:
                            raise ValueError(f"{path}: payload of {fields['warc-record-id']} is damaged")
                        rows.append((
                            fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                            digest, len(payload), _header(head, http_header) if http_header else None,
                        ))
                if rows:
                    names = ["record", "record_type", "url", "date", "refers_to", "payload_digest", "payload_bytes", "header"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, zip(*rows))], names)

    return archives.select("path").mapInArrow(
        read, "record string, record_type string, url string, date string, refers_to string, payload_digest string, payload_bytes long, header string"
    )
