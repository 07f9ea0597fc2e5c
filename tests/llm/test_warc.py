"""Pages survive the round trip through web archives, whole or in chunks."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dosemart.llm import warc

# Made-up payloads: empty, blank, cut characters, record separators and version lines.
PAGES = [
    (1, "http://a/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b/x y\r\n", "<p>same</p>"),
    (4, "u", None), (5, "u", ""), (None, "u", "<p>same</p>"), (6, "u", "é" * 5000 + "\r\n\r\n" + "漢字🙂" * 999),
    (7, "u", "WARC/1.0\r\nWARC-Type: fake\r\n\r\nx\r\n\r\nWARC/1.0\r\n\r\n\r\nWARC/1.0"), (8, "u", "\r\n\r\n"),
    (9, "u", "WARC/1.0"), (9, "u", "WARC/1.0"), (10, "u", "x" * 3000), (None, None, None),
]


def _expected(revisit_from):
    payloads = [(p, (html or "").encode()) for p, _, html in PAGES]
    out = []
    for page, payload in payloads:
        latest = max((p for p, other in payloads if other == payload and p is not None), default=None)
        refers = latest if latest != page and len(payload) >= revisit_from else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, len(payload), digest, "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk,revisit_from", [(1 << 20, 0), (1000, 0), (3, 12), (1, 0)])
def test_round_trip(spark, tmp_path, chunk, revisit_from):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    path = str(tmp_path / "warc")
    warc.write_archives(pages.repartition(3), path, chunk, revisit_from)
    got = warc.read_archives(spark, path)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(revisit_from)


def test_lengths_lead_from_record_to_record(spark, tmp_path):
    """Any reader that follows Content-Length finds every record."""
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"), 1000)
    records = 0
    for file in (tmp_path / "w").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.0\r\n")
            size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4:], records + 1
    assert records > len(PAGES)


def test_damage_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc" * 500)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"), 1000)
    file, = (tmp_path / "w").glob("part*.gz")
    text = gzip.decompress(file.read_bytes()).replace(b"abcabc", b"abcabd", 1)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.gz").write_bytes(gzip.compress(text))
    with pytest.raises(PythonException, match="damaged"):
        warc.read_archives(spark, str(tmp_path / "bad")).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_the_writer_gets_payloads_in_pieces(spark, tmp_path):
    """Characters and version lines that lie across pieces stay whole, or are cut as elsewhere."""
    text = "".join(("é漢🙂x" * (k % 7) + "WARC/1.0\r\n") for k in range(300))
    pages = spark.createDataFrame([(k, "u", text[k:]) for k in range(12)], "page_id long, url string, html string")
    for most in (7, 64, 1001):
        path = str(tmp_path / str(most))
        warc.write_archives(pages, path, most)
        got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in warc.read_archives(spark, path).collect()}
        assert got == {k: (len(text[k:].encode()), base64.b32encode(hashlib.sha1(text[k:].encode()).digest()).decode())
                       for k in range(12)}
    longest = pages.select(F.explode(warc._pieces(F.col("html"), 64)).alias("p")).agg(F.max(F.length("p"))).first()
    assert longest[0] == 64
