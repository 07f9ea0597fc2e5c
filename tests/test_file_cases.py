"""Edge cases of landed files, each built as a small made-up feed file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosemart.plans import feeds
from dosemart.schemas import FEED_FILES_SCHEMA
from dosemart.sources import charset, records

T0 = dt.datetime(2022, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def landed(spark, *contents, feed="stock"):
    rows = [(i + 1, feed, f"landing/{feed}/{i + 1}.csv", T0 + dt.timedelta(days=i), c)
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, FEED_FILES_SCHEMA)


def seps(spark, *contents):
    df = landed(spark, *contents)
    whole = {r["file_id"]: r["sep"] for r in feeds.sniff_delimiter(df).collect()}
    head = {r["file_id"]: r["sep"] for r in feeds.sniff_delimiter_head(df).collect()}
    return [(whole[i + 1], head[i + 1]) for i in range(len(contents))]


def staged(spark, content):
    rows = records.stage_feed_rows(landed(spark, content)).orderBy("row_no").collect()
    return [list(r["fields"]) for r in rows]


def test_delimiter_rules(spark):
    got = seps(spark, b"a;b\n1;2,5\n", b"a,b;c\n1,2;3\n", b"a,b\n\n1,2\n", b"a,b\n1,2\n",
               b"", b"a,b\n1,2\n3,4\n5,6\n7,8\n", b"x\ny\n")
    assert got == [(";", None), (",", None), (None, None), (",", None), (",", None),
                   (",", ","), (None, None)]


def test_blank_line_falls_back_to_first_line(spark):
    assert staged(spark, b"a,b\n\n1,2\n") == [["1", "2"]]


def test_same_text_in_two_charsets(spark):
    text = "nom\nRhône\n"
    df = landed(spark, text.encode("utf-8"), text.encode("latin-1"),
                b"\xef\xbb\xbf" + text.encode("utf-8"), text.encode("utf-16"))
    enc = {r["file_id"]: r["encoding"] for r in charset.detect_encoding(df).collect()}
    assert enc == {1: "UTF-8", 2: "ISO-8859-1", 3: "UTF-8", 4: "UTF-16"}
    decoded = {r["file_id"]: r["text"] for r in charset.decode_to_utf8(df).collect()}
    assert set(decoded.values()) == {text}
    md5s = {r["md5"] for r in charset.fingerprint_files(df).collect()}
    assert len(md5s) == 1
    changed = [r["file_id"] for r in feeds.fetch_changed_feeds(df).collect()]
    assert changed == [1]


def test_undecodable_utf16(spark):
    odd_length = b"\xff\xfea\x00b"
    lone_high = b"\xff\xfea\x00\x00\xd8b\x00"
    lone_low_be = b"\xfe\xff\x00a\xdc\x00"
    good_pair = "a\U0001F600".encode("utf-16")
    df = landed(spark, odd_length, lone_high, lone_low_be, good_pair)
    ok = {r["file_id"]: r["decodable"] for r in charset.detect_encoding(df).collect()}
    assert ok == {1: False, 2: False, 3: False, 4: True}
    assert [r["text"] for r in charset.decode_to_utf8(df).collect()] == ["a\U0001F600"]


def test_zero_bytes(spark):
    df = landed(spark, b"")
    assert [r["md5"] for r in charset.fingerprint_files(df).collect()] == [
        "d41d8cd98f00b204e9800998ecf8427e"]
    assert [r["file_id"] for r in records.files_without_rows(df).collect()] == [1]


def test_ragged_rows(spark):
    content = b"a,b,c\n1,x,y\n2,x\n3,x,y,z\n"
    assert staged(spark, content) == [["1", "x", "y"], ["2", "x", None]]
    numbers = records.number_feed_rows(landed(spark, content)).orderBy("id").collect()
    assert [(r["record_no"], r["id"]) for r in numbers] == [(1, 1), (2, 2)]


def test_null_tokens_and_quoting(spark):
    content = (b'a,b,c,d,e,f\n,NA,N/A,null,NaN,""\n'
               b'"x, y","say ""hi""","two\nlines","  spaced  ",NAN,"NA"\n')
    assert staged(spark, content) == [
        [None, None, None, None, None, None],
        ["x, y", 'say "hi"', "two\nlines", "  spaced  ", "NAN", None],
    ]


def test_index_column_removed(spark):
    assert staged(spark, b",a\n0,x\n1,y\n") == [["x"], ["y"]]


def test_leading_zero_kept_as_text(spark):
    content = b"code\n01000\n"
    assert staged(spark, content) == [["01000"]]
    kinds = [r["inferred_type"] for r in records.inferred_types(landed(spark, content)).collect()]
    assert kinds == ["int"]


STOCK_HEADER = b"code_departement,departement,raison_sociale,libelle_pui,finess," \
               b"type_de_vaccin,nb_ucd,nb_doses,date\n"


def test_require_non_empty_names_the_file(spark):
    df = landed(spark, STOCK_HEADER)
    with pytest.raises(ValueError, match="landing/stock/1.csv"):
        records.require_non_empty(df, "stock")


def test_transform_replaces_execution_date(spark, tmp_path):
    df = landed(spark, b",a,execution_date\n0,x,old\n")
    rows = feeds.transform_feed_files(df, out_dir=str(tmp_path / "out")).collect()
    assert [(r["id"], list(r["fields"]), r["execution_date"]) for r in rows] == [
        (1, ["x"], "2022-01-01 12:00:00")]


def test_scan_landed_csv_folder(spark, tmp_path):
    from dosemart.sources.landing import scan_feeds
    (tmp_path / "stock").mkdir()
    (tmp_path / "geo").mkdir()
    (tmp_path / "stock" / "s1.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "geo" / "g1.csv").write_bytes("nom\nRhône\n".encode("latin-1"))
    (tmp_path / "geo" / "notes.txt").write_bytes(b"not a feed file")
    landed_files = scan_feeds(spark, str(tmp_path))
    got = sorted((r["feed"], r["path"].rsplit("/", 1)[1]) for r in landed_files.collect())
    assert got == [("geo", "g1.csv"), ("stock", "s1.csv")]
    rows = sorted((r["feed"], list(r["fields"]))
                  for r in records.stage_feed_rows(landed_files).collect())
    assert rows == [("geo", ["Rhône"]), ("stock", ["1", "2"])]


def test_changed_feeds_against_stored_fingerprints(spark):
    current = spark.createDataFrame([("geo", "a"), ("stock", "b"), ("coverage", "c")],
                                    "feed string, md5 string")
    stored = spark.createDataFrame([("geo", "a"), ("stock", "x"), ("centres", "True")],
                                   "feed string, md5 string")
    got = sorted(tuple(r) for r in feeds.changed_feeds(current, stored).collect())
    assert got == [("coverage", "c"), ("stock", "b")]


def test_transformed_csv_holds_every_row(spark, tmp_path):
    good = STOCK_HEADER + b"01,Ain,X,Y,010000001,ARNm,1,2,2022-01-03\n"
    other = b"a,b\n1,\n"
    out = str(tmp_path / "out")
    rows = feeds.transform_feed_files(landed(spark, good, other), out_dir=out).collect()
    assert len(rows) == 2
    stock = spark.read.option("header", True).csv(f"{out}/stock").collect()
    assert [(r["id"], r["nb_ucd"], r["date"]) for r in stock] == [("1", "1", "2022-01-03")]
    narrow = spark.read.option("header", True).csv(f"{out}/stock_width2").collect()
    assert [(r["field_1"], r["field_2"], r["execution_date"]) for r in narrow] == [
        ("1", None, "2022-01-02 12:00:00")]


def test_sniff_edge_lines(spark):
    got = seps(spark, b"a,b\n\n", b"a,b\n", b"\n", b"a,b\r\n1,2\r", b"a,b\r\r\n1,2",
               b"a;b\n1;2\n\n", b"a,b\n1,2")
    assert [g[0] for g in got] == [None, ",", None, ",", None, None, ","]


def test_require_decodable_names_the_file(spark):
    df = landed(spark, b"a\n1\n", b"\xff\xfea")
    with pytest.raises(ValueError, match="1 feed files cannot be decoded: landing/stock/2.csv"):
        charset.require_decodable(df, "stock")


def test_parsed_files_are_kept_few_to_a_parquet_file(spark):
    landed = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "stock", f"{i}.csv", landed, f"a,b\n{i},2\n".encode()) for i in range(200)]
    parsed = records.parsed_feed_files(spark.createDataFrame(rows, FEED_FILES_SCHEMA).coalesce(1))
    held = [r["count"] for r in parsed.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == 200 and max(held) <= records.FILES_AT_A_TIME
