"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a ``filedesc:`` record that names its version.  Version 1
puts five fields into the line before each record and version 2 ten; the last
one declares the record's length.  ``convert_archives`` reads every archive twice:

1. ``index_archives`` parses the records and lists identifier, date, type and
   digests of each, as WARC will call them.
2. Where several records hold the same payload, one of them is chosen to keep it.
3. Each archive is read again, along with these decisions in the same order,
   and written as WARC, so no payload is shuffled and one record at a time is in memory.

Identifiers follow from an archive's path and the record's number, so a task
that runs again writes the same records.  It writes them to a file with a new
name; the ``parts`` table, which Spark commits once, lists the files that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.token_files import _open, _uri

#: Fields of the line before each record, by version of the archive.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: What a revisit record says about itself: its payload is the one of the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows that a batch of read records holds at most, and bytes of payload after which it ends.
BATCH_ROWS, BATCH_BYTES = 2_000, 8 << 20


@dataclass(frozen=True)
class ArcRecord:
    """One record of an ARC file: the fields of its line, and its bytes; ``whole`` unless the file ends too early."""

    fields: dict[str, str]
    block: bytes
    whole: bool
    described: datetime

    @property
    def is_description(self) -> bool:
        return self.fields["url"].startswith("filedesc:")

    @property
    def is_http(self) -> bool:
        return self.block.startswith(b"HTTP/")

    @property
    def date(self) -> datetime:
        """Capture time; the archive's own date if the record's can't be read."""
        return _date(self.fields["date"]) or self.described


def _date(digits: str) -> datetime | None:
    """Time from up to 14 digits, the missing ones being the first month, day, hour and so on."""
    try:
        return datetime.strptime(digits + "00000101000000"[len(digits) :], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def arc_records(stream: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """All records of an unpacked ARC file, its description first; blank lines between records are skipped."""
    names, described = None, datetime(1970, 1, 1, tzinfo=timezone.utc)
    while line := stream.readline():
        text = line.strip(b"\r\n").decode("utf-8", "replace")
        if not text:
            continue
        length = text.rsplit(" ", 1)[-1]
        if not length.isdecimal() or (names is None and not text.startswith("filedesc:")):
            raise ValueError(f"no ARC record starts with {text[:200]!r}")
        block = stream.read(int(length))
        if text.startswith("filedesc:"):
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if not version.isdecimal() or int(version) not in ARC_FIELDS:
                raise ValueError(f"ARC version {version[:20]!r} is unknown")
            names = ARC_FIELDS[int(version)]
        # Only the address, which comes first, may hold spaces itself.
        values = text.rsplit(" ", len(names) - 1)
        if len(values) < len(names):
            raise ValueError(f"too few fields for this ARC version: {text[:200]!r}")
        record = ArcRecord(dict(zip(names, values, strict=True)), block, len(block) == int(length), described)
        if record.is_description:
            described = record.date
        yield record


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """(head with its blank line, payload) of an HTTP response."""
    ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def head_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; of repeated ones the last."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def sha1_name(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@contextmanager
def _reading(path: str) -> Iterator[io.BufferedIOBase]:
    """The unpacked bytes of a file, packed with gzip or not."""
    files, root = _open(path)
    with files.open_input_file(root) as raw, io.BufferedReader(raw, 1 << 20) as stream:
        yield io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 18) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def _record_id(archive: str, number: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}"


def _spread(rows: DataFrame, by: str, known: DataFrame | None = None) -> DataFrame:
    """One task for about each value of ``by`` (counted in ``known``): what a task reads isn't in the rows, so Spark can't size tasks by them."""
    return rows.repartition(max(1, (rows if known is None else known).select(by).distinct().count()), by)


def index_archives(archives: DataFrame, path: str = "path") -> DataFrame:
    """Every record of the ARC files that ``path`` names, one row each.

    Columns: archive, number (from 0), record_id, type, url, date, http
    (header fields), payload_bytes and payload_digest (bare base32 SHA-1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with _reading(archive) as stream:
                    yield from _batches(_index(archive, stream), schema)

    kind = "archive string, number bigint, record_id string, type string, url string, date timestamp, http map<string,string>, payload_bytes bigint, payload_digest string"
    schema = pa.schema(
        [("archive", pa.string()), ("number", pa.int64()), ("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()),
         ("date", pa.timestamp("us", "UTC")), ("http", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    known = archives.select(F.col(path).alias("archive")).where("archive is not null").distinct()
    return _spread(known, "archive").mapInArrow(run, kind)


def _index(archive: str, stream: io.BufferedIOBase) -> Iterator[dict]:
    for number, record in enumerate(arc_records(stream)):
        head, payload = split_http(record.block) if record.is_http else (b"", record.block)
        kind = "warcinfo" if record.is_description else "response" if record.is_http else "resource"
        yield {
            "archive": archive, "number": number, "record_id": _record_id(archive, number), "type": kind, "url": record.fields["url"],
            "date": record.date, "http": list(head_fields(head).items()), "payload_bytes": len(payload), "payload_digest": sha1_name(payload),
        }


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"")
        if len(held) == BATCH_ROWS or size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def choose_originals(index: DataFrame, rank: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """(archive, number, refers_to, refers_to_url, refers_to_date): the record that holds a record's payload; NULL if its own.

    Among records with equal payloads of at least ``least_bytes``, the one with
    the greatest ``rank`` keeps it (by default the earliest capture; ties go to
    the greatest identifier).
    """
    rank = -F.unix_micros("date") if rank is None else rank
    shared = index.where((F.col("type") != "warcinfo") & (F.col("payload_bytes") >= least_bytes))
    best = F.max(F.struct(rank.alias("rank"), "record_id", "url", "date")).alias("best")
    # As a plain table, the originals are shuffled for the join, so that Spark can split the copies of a frequent payload.
    originals = shared.groupBy("payload_digest").agg(best, F.count(F.lit(1)).alias("n")).where("n > 1").select("payload_digest", "best").checkpoint()
    sought = F.when((F.col("type") != "warcinfo") & (F.col("payload_bytes") >= least_bytes), F.col("payload_digest"))
    own = index.select("archive", "number", "record_id", sought.alias("payload_digest"))
    other = F.col("best.record_id") != F.col("record_id")
    return own.join(originals, "payload_digest", "left").select(
        "archive", "number",
        F.when(other, F.col("best.record_id")).alias("refers_to"),
        F.when(other, F.col("best.url")).alias("refers_to_url"),
        F.when(other, F.col("best.date")).alias("refers_to_date"),
    )


def _stamp(date: datetime) -> str:
    return date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def warc_record(record: ArcRecord, record_id: str, original: dict | None = None) -> bytes:
    """The WARC record that says the same; with an ``original``, one that refers to it instead of repeating the payload."""
    head, payload = split_http(record.block) if record.is_http else (b"", record.block)
    block, mime = record.block, "application/http;msgtype=response" if record.is_http else record.fields["mime"]
    if record.is_description:
        kind, extra = "warcinfo", [("WARC-Filename", record.fields["url"].removeprefix("filedesc:").lstrip("/"))]
        block, mime = b"description: " + b" ".join(record.block.split()) + b"\r\n", "application/warc-fields"
    else:
        kind = "response" if record.is_http else "resource"
        extra = [("WARC-Target-URI", record.fields["url"]), ("WARC-IP-Address", record.fields["ip"])]
        extra += [("WARC-Payload-Digest", f"sha1:{sha1_name(payload)}"), ("WARC-Payload-Length", str(len(payload)))]
    if original is not None:
        kind, block = "revisit", head
        extra += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{original['refers_to']}>")]
        extra += [("WARC-Refers-To-Target-URI", original["refers_to_url"]), ("WARC-Refers-To-Date", _stamp(original["refers_to_date"]))]
    if not record.whole:
        extra.append(("WARC-Truncated", "unspecified"))
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", _stamp(record.date)), *extra]
    fields += [("WARC-Block-Digest", f"sha1:{sha1_name(block)}"), ("Content-Type", mime), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value not in ("", "-"))
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _packed(data: bytes, level: int) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(data) + packer.flush()


def convert_archives(
    archives: DataFrame, folder: str, path: str = "path", rank: Column | None = None, least_bytes: int = 0, level: int = 6
) -> DataFrame:
    """Convert the ARC files that ``path`` names into WARC files in ``folder``, a new one that all executors share.

    Returns the table of written files.  Every ARC record becomes one WARC
    record: ``warcinfo`` for an archive's description, ``response`` for HTTP,
    ``resource`` for anything else, or ``revisit`` where another record keeps
    the same payload; ``rank`` and ``least_bytes`` are those of
    ``choose_originals`` and may use the columns of ``index_archives``.

    Repeated and NULL paths are ignored, other columns too.  A record that the
    archive's end cuts off is kept and marked as truncated.  No archives give no
    files.  Bytes that are no ARC record are an error, which names them.
    """
    folder = _uri(folder)
    index = index_archives(archives, path).checkpoint()
    decisions = choose_originals(index, rank, least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, out, reading, records, at, n = f"{uuid.uuid4().hex}.warc.gz", None, None, None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                if row["archive"] != at:
                    if reading is not None:
                        reading.__exit__(None, None, None)
                    at, reading = row["archive"], _reading(row["archive"])
                    records = arc_records(reading.__enter__())
                record = warc_record(next(records), _record_id(at, row["number"]), row if row["refers_to"] else None)
                out.write(_packed(record, level))
                n += 1
        if out is not None:
            reading.__exit__(None, None, None)
            out.close()
            yield pa.RecordBatch.from_pylist([{"name": name, "n_records": n}])

    ordered = _spread(decisions, "archive", index).sortWithinPartitions("archive", "number")
    ordered.mapInArrow(write, "name string, n_records bigint").write.parquet(f"{folder}/parts")
    return archives.sparkSession.read.parquet(f"{folder}/parts")


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of an unpacked WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:200]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = head_fields(b"".join(head))
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the WARC files in ``folder``, as ``convert_archives`` leaves them.

    Columns: record_id, type, url, date, http (header fields), payload_bytes,
    payload_digest, refers_to and, if asked for, ``payload``.  Size and digest
    of a payload are measured where it lies in the record and stated by the
    record where it doesn't; a payload that doesn't match its digest is an error.
    """
    folder = _uri(folder)
    columns = [("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("date", pa.timestamp("us", "UTC")),
               ("http", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())]
    kind = "record_id string, type string, url string, date timestamp, http map<string,string>, payload_bytes bigint, payload_digest string, refers_to string"
    schema = pa.schema(columns + [("payload", pa.binary())] * payloads)

    def rows(stream: io.BufferedIOBase) -> Iterator[dict]:
        for fields, block in warc_records(stream):
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            head, payload = split_http(block) if "application/http" in fields["content-type"] else (b"", block)
            size, refers = len(payload), fields.get("warc-refers-to")
            if fields["warc-type"] == "revisit":
                payload, size = None, int(fields["warc-payload-length"])
            elif stated is not None and sha1_name(payload) != stated:
                raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
            yield {
                "record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"], "url": fields.get("warc-target-uri"),
                "date": datetime.fromisoformat(fields["warc-date"]), "http": list(head_fields(head).items()), "payload_bytes": size,
                "payload_digest": stated, "refers_to": refers.strip("<>") if refers else None, "payload": payload,
            }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with _reading(f"{folder}/{name}") as stream:
                    yield from _batches(rows(stream), schema)

    return _spread(spark.read.parquet(f"{folder}/parts"), "name").mapInArrow(read, kind + ", payload binary" * payloads)
