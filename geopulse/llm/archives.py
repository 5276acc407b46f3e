"""Convert legacy ARC web archives to WARC and read WARC files back.

An ARC file starts with a version block, which says how many fields the header
line of a record has. A record is that line and as many bytes as it declares.
The converter gives every record what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a record type and a payload digest. Of records
with equal payloads the newest stays a response; the others become revisits
that refer to it.

Files are read and written by the tasks, record by record, over any file system
that Arrow can open. A file is written under a temporary name and then moved to
its place, so a repeated task leaves one whole file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import written

# Fields of a record's header line by version of the file; URLs may hold spaces, the other fields not.
ARC_FIELDS = {b"1": 5, b"2": 10}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 1


@dataclass(frozen=True)
class ArcRecord:
    number: int
    url: str
    ip: str
    date: str
    content_type: str
    content: bytes


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextmanager
def opened(path: str) -> Iterator[BinaryIO]:
    """A file to read, unpacked if its name ends in .gz."""
    system, place = _located(path)
    with system.open_input_stream(place, compression=None, buffer_size=1 << 20) as raw:
        yield gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


@contextmanager
def created(path: str) -> Iterator[Callable[[bytes], None]]:
    """Write a file as compressed members, one per call; it appears under its name when complete."""
    system, place = _located(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as raw:
        yield lambda member: raw.write(gzip.compress(member, LEVEL, mtime=0))
    system.move(unfinished, place)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2, its version block first.

    Blank lines between records are skipped. A header line with too few fields
    or a length that is no number ends in a ValueError, as what follows it
    can't be found. A file without bytes has no records.
    """
    fields, number = ARC_FIELDS[b"1"], 0
    lines = stream if hasattr(stream, "peek") else gzip.io.BufferedReader(stream)
    while line := lines.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)
        if number == 0:
            parts = line.rstrip(b"\r\n").split(b" ")
        if len(parts) < ARC_FIELDS[b"1"] or not parts[-1].isdigit():
            raise ValueError(f"record {number}: not an ARC header line: {line[:200]!r}")
        content = lines.read(int(parts[-1]))
        if number == 0:
            fields = ARC_FIELDS.get(content[:1])
            if fields is None:
                raise ValueError(f"unknown ARC version: {content[:80]!r}")
        url, ip, date, kind = (p.decode("utf-8", "replace") for p in parts[:4])
        yield ArcRecord(number, url, ip, date, kind, content)
        number += 1


def http_payload(content: bytes) -> tuple[bytes, bytes] | None:
    """Head and body of an HTTP response; None for anything else."""
    if not content.startswith(b"HTTP/"):
        return None
    head, gap, body = content.partition(b"\r\n\r\n")
    return head + gap, body


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(arc: str, number: int) -> str:
    """The same identifier for a record whenever its file is converted."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc.rpartition("/")[2]}#{number}')}"


def iso_date(date: str) -> str:
    """14 digits to an ISO timestamp; missing digits mean the earliest moment."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def warc_record(arc: str, record: ArcRecord, newer: dict | None = None) -> bytes:
    """One ARC record as a WARC record; ``newer`` is the capture that an equal payload is left to."""
    head = {"WARC-Type": "resource", "WARC-Record-ID": f"<{record_id(arc, record.number)}>", "WARC-Date": iso_date(record.date)}
    block, response = record.content, http_payload(record.content)
    if record.number == 0:
        head |= {"WARC-Type": "warcinfo", "WARC-Filename": record.url.removeprefix("filedesc://")}
        block = b"conversionSoftware: geopulse\r\noriginalFormat: ARC\r\n"
        kind = "application/warc-fields"
    else:
        head |= {"WARC-Target-URI": record.url, "WARC-IP-Address": record.ip}
        kind = record.content_type
        head["WARC-Payload-Digest"] = f"sha1:{payload_digest(response[1] if response else block)}"
    if response:
        head["WARC-Type"], kind = "response", "application/http; msgtype=response"
    if response and newer:
        head |= {
            "WARC-Type": "revisit",
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": f"<{newer['id']}>",
            "WARC-Refers-To-Target-URI": newer["url"],
            "WARC-Refers-To-Date": iso_date(newer["date"]),
        }
        block = response[0]
    head |= {"Content-Type": kind, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record."""
    lines = stream if hasattr(stream, "peek") else gzip.io.BufferedReader(stream)
    while line := lines.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = {}
        while (line := lines.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head, lines.read(int(head["content-length"]))


def _per_file(files: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str, names: list[str], types: list[pa.DataType]) -> DataFrame:
    """``rows`` of each row of ``files``, whose first column is a path; handed over in batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for given in batches:
            for one in given.to_pylist():
                for row in rows(*one.values()):
                    held.append(row)
                    if len(held) == 5000:
                        yield batch()
        if held:
            yield batch()

    return files.mapInArrow(run, schema)


def convert(arcs: DataFrame, out: str, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files whose ``path`` ``arcs`` lists into WARC files in the folder ``out``.

    Returns the ``path`` of every WARC file. Files must have different names.
    Payloads of at least ``least_bytes`` that several records share are stored once,
    with the newest capture; of captures in the same second, with the one of the
    largest identifier.
    """
    files = arcs.select("path").distinct()
    files = files.repartition(max(1, files.count()))

    def payloads(path: str) -> Iterator[tuple]:
        with opened(path) as stream:
            for record in read_arc(stream):
                response = http_payload(record.content) if record.number else None
                if response and len(response[1]) >= least_bytes:
                    yield path, record.number, record_id(path, record.number), record.url, record.date, payload_digest(response[1])

    text = pa.string()
    found = _per_file(
        files,
        payloads,
        "path string, number long, id string, url string, date string, digest string",
        ["path", "number", "id", "url", "date", "digest"],
        [text, pa.int64(), text, text, text, text],
    )
    found = written(found, "arc-payloads")
    newest = found.groupBy("digest").agg(F.max(F.struct("date", "id", "url")).alias("newer"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    older = found.join(newest, "digest").filter("id <> newer.id")
    left_out = older.groupBy("path").agg(F.collect_list(F.struct("number", "newer")).alias("older"))

    def rewrite(path: str, older: list[dict] | None) -> Iterator[tuple]:
        newer = {x["number"]: x["newer"] for x in older or ()}
        name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        target = f"{out}/{name}.warc.gz"
        with opened(path) as stream, created(target) as write:
            for record in read_arc(stream):
                write(warc_record(path, record, newer.get(record.number)))
        yield (target,)

    work = files.join(left_out, "path", "left").select("path", "older").repartition(max(1, files.count()))
    return written(_per_file(work, rewrite, "path string", ["path"], [text]), "warc-files")


def read_captures(warcs: DataFrame) -> DataFrame:
    """The web captures in the WARC files whose ``path`` ``warcs`` lists.

    One row per response or revisit: ``record_id``, ``record_type``, ``url``, ``date``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and for a revisit the
    ``refers_to_date`` of the response that holds it. A revisit whose response is
    in none of the files has a null size.
    """

    def captures(path: str) -> Iterator[tuple]:
        with opened(path) as stream:
            for head, block in read_warc(stream):
                kind = head["warc-type"]
                if kind == "response":
                    payload = (http_payload(block) or (b"", block))[1]
                    size, digest = len(payload), payload_digest(payload)
                elif kind == "revisit":
                    size, digest = None, head["warc-payload-digest"].removeprefix("sha1:")
                else:
                    continue
                refers = head.get("warc-refers-to")
                yield head["warc-record-id"][1:-1], kind, head["warc-target-uri"], head["warc-date"], size, digest, refers and refers[1:-1]

    files = warcs.select("path").distinct()
    text = pa.string()
    names = ["record_id", "record_type", "url", "date", "size", "payload_digest", "refers_to"]
    schema = "record_id string, record_type string, url string, date string, size long, payload_digest string, refers_to string"
    rows = _per_file(files.repartition(max(1, files.count())), captures, schema, names, [text] * 4 + [pa.int64()] + [text] * 2)
    rows = written(rows, "captures")
    # Only payloads that a revisit refers to are looked up.
    held = rows.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("size").alias("_size"), F.col("date").alias("refers_to_date")
    )
    revisits = rows.filter("record_type = 'revisit'").join(held, "refers_to", "left")
    columns = ["record_id", "record_type", "url", "date", F.coalesce("size", "_size").alias("payload_bytes"), "payload_digest", "refers_to_date"]
    first = rows.filter("record_type = 'response'").withColumns({"_size": F.lit(None).cast("long"), "refers_to_date": F.lit(None).cast("string")})
    return first.select(*columns).union(revisits.select(*columns))
