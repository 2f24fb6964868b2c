from __future__ import annotations

import glob
import hashlib

import zstandard

from revspan.llm import warc
from revspan.sources import sinks

DATE = "2026-01-01T00:00:00Z"


def archive(spark, pages):
    rows = [(i, u, bytearray(p)) for i, (u, p) in enumerate(pages)]
    path = sinks.fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "record_id long, url string, payload binary"), path, DATE)
    return path, {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}


def test_round_trip_with_revisits(spark):
    page = b"<html>" + b"some page " * 200
    pages = [(f"http://a.example/{i}", b"<p>%d</p>" % i * (i % 50)) for i in range(400)]
    pages += [("http://a.example/x", page), (None, page), ("http://a.example/\r\nz: 1", page), ("u", b"")]
    pages += [("small", b"s" * 999), ("small", b"s" * 999), ("sep", warc.SEPARATOR.encode() * 300), ("bytes", bytes(range(256)) * 4)]
    path, found = archive(spark, pages)
    assert len(found) == len(pages)
    for i, (_, payload) in enumerate(pages):
        r = found[i]
        assert (r["payload_bytes"], bytes(r["digest"])) == (len(payload), hashlib.sha1(payload).digest())
        assert r["refers_to"] == (402 if i in (400, 401) else None)
        assert r["record_type"] == ("revisit" if i in (400, 401) else "response")
        assert r["payload"] is None if i in (400, 401) else bytes(r["payload"]) == payload
    assert found[401]["url"] is None and "\n" not in found[402]["url"]


def test_any_reader_can_open_an_archive(spark):
    path, found = archive(spark, [("u", b"<html>%d</html>" % (i * i) * 40) for i in range(500)])
    for name in glob.glob(f"{path.removeprefix('file:')}/part-*"):
        data = open(name, "rb").read()
        size = int.from_bytes(data[4:8], "little")
        assert data[:4] == warc.DICTIONARY
        words = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        reader = zstandard.ZstdDecompressor(dict_data=words).stream_reader(data, read_across_frames=True)
        assert reader.read().startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_no_pages(spark):
    assert archive(spark, [])[1] == {}


def test_pages_without_an_id(spark):
    page = bytearray(b"page " * 300)
    path = sinks.fresh_dir(spark, "archives")
    rows = [(None, "u", page), (3, None, page), (None, None, bytearray(b"other " * 300))]
    warc.write_archives(spark.createDataFrame(rows, "record_id long, url string, payload binary"), path, DATE)
    found = {(r["record_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, path).collect()}
    assert found == {(None, "revisit", 3), (3, "response", None), (None, "response", None)}
