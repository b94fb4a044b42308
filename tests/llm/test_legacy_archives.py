"""Legacy archives converted to WARC and read back. All archives and pages are made up for these tests."""

from __future__ import annotations

import gzip
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from recordforge.llm.legacy_archives import arc_records, convert_archives, index_archives, read_archives, sha1_name, split_http

SCHEMA = "path string, archive string, name string"
LONG = b"x" * 3_000_000


def arc(version: int, records: list[tuple[str, bytes]], date: str = "19970102030405") -> bytes:
    more = " 200 - - 0 name" if version == 2 else ""
    block = f"{version} 0 Somebody\nURL and so on\n\n".encode()
    out = f"filedesc://old.arc 0.0.0.0 {date} text/plain{more} {len(block)}\n".encode() + block
    for url, body in records:
        out += f"\n{url} 10.0.0.1 {date} text/html{more} {len(body)}\n".encode() + body
    return out


def http(payload: bytes, number: int) -> bytes:
    return f"HTTP/1.0 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload


@pytest.fixture()
def archives(spark, scratch_dir):
    first = [("http://a.test/a b", http(b"one", 1)), ("http://b.test/", http(b"", 2)), ("dns:c.test", b"c.test A 1.1.1.1"), ("http://d.test/", http(LONG, 3))]
    second = [("http://e.test/", http(b"one", 4)), ("http://f.test/", http("é\n\n\r\n\r\n".encode(), 5)), ("http://g.test/", http(b"one", 6)), ("http://h.test/", http(b"", 7))]
    files = {"1.arc": arc(1, first), "2.arc.gz": gzip.compress(arc(2, second)), "3.arc": arc(1, []), "4.arc": arc(2, [("http://i.test/", http(b"cut off", 8))])[:-4]}
    for name, data in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(data)
    paths = [f"{scratch_dir}/{name}" for name in files]
    return spark.createDataFrame([(p, "x", "y") for p in [*paths, paths[0], None]], SCHEMA)


def test_round_trip(spark, scratch_dir, archives):
    parts = convert_archives(archives, f"{scratch_dir}/warc", rank=F.col("http")["x-number"].cast("int"), least_bytes=1)
    assert parts.agg(F.sum("n_records")).first()[0] == 4 + 9
    rows = read_archives(spark, f"{scratch_dir}/warc").where("type <> 'warcinfo'").collect()
    ids = {r["record_id"]: r for r in rows}
    assert len(ids) == 9
    by_url = {r["url"]: r for r in rows}
    expected = {"http://a.test/a b": b"one", "http://b.test/": b"", "dns:c.test": b"c.test A 1.1.1.1", "http://d.test/": LONG, "http://e.test/": b"one",
                "http://f.test/": "é\n\n\r\n\r\n".encode(), "http://g.test/": b"one", "http://h.test/": b"", "http://i.test/": b"cut"}
    for url, payload in expected.items():
        r = by_url[url]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), sha1_name(payload)), url
        if url in ("http://a.test/a b", "http://e.test/"):
            assert r["type"] == "revisit" and r["payload"] is None and ids[r["refers_to"]]["url"] == "http://g.test/"
        else:
            assert r["type"] == ("resource" if url.startswith("dns:") else "response") and r["payload"] == payload and r["refers_to"] is None
        assert r["date"].replace(tzinfo=timezone.utc) == datetime(1997, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    assert by_url["http://e.test/"]["http"] == {"x-number": "4"}


def test_by_default_the_earliest_capture_keeps_a_payload(spark, scratch_dir):
    for name, date in (("new", "20050101000000"), ("old", "1996")):
        with open(f"{scratch_dir}/{name}.arc", "wb") as f:
            f.write(arc(1, [(f"http://{name}.test/", http(b"same", 1))], date))
    convert_archives(spark.createDataFrame([(f"{scratch_dir}/{n}.arc",) for n in ("new", "old")], "path string"), f"{scratch_dir}/warc")
    kinds = {r["url"]: r["type"] for r in read_archives(spark, f"{scratch_dir}/warc", payloads=False).where("url is not null").collect()}
    assert kinds == {"http://old.test/": "response", "http://new.test/": "revisit"}


def test_no_archives(spark, scratch_dir, archives):
    assert convert_archives(archives.limit(0), f"{scratch_dir}/none").count() == 0
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
    assert index_archives(archives.where("path is null")).count() == 0


@pytest.mark.parametrize("data", [b"no archive", b"filedesc://x 0 1997 text/plain 4\n9 0 ", arc(2, []) + b"\nhttp://a.test/ 0 1997 text/html 0\n"])
def test_other_bytes_are_an_error(data):
    with pytest.raises(ValueError, match="ARC"):
        list(arc_records(io.BytesIO(data)))


def test_heads_end_at_the_first_blank_line():
    assert split_http(b"HTTP/1.1 200\nA: b\n\nx\r\n\r\ny") == (b"HTTP/1.1 200\nA: b\n\n", b"x\r\n\r\ny")
    assert split_http(b"HTTP/1.1 200") == (b"HTTP/1.1 200", b"")
