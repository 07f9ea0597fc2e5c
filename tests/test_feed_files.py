"""Landed-file jobs against a plain-Python model of the same rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dosemart.plans import feeds
from dosemart.schemas import FEEDS
from dosemart.sources import charset, records
from tests import feed_model as fm
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


def _files(folder):
    return pq.read_table(f"{tables(folder)}/feed_files.parquet").to_pylist()


def _df(spark, folder):
    return spark.read.parquet(f"{tables(folder)}/feed_files.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoding_text_and_fingerprint(spark, folder):
    files = {f["file_id"]: f for f in _files(folder)}
    df = _df(spark, folder)
    for r in charset.detect_encoding(df).collect():
        assert (r["encoding"], r["has_bom"], r["decodable"]) == \
            fm.encoding_of(files[r["file_id"]]["content"])
    texts = {r["file_id"]: r["text"] for r in charset.decode_to_utf8(df).collect()}
    want = {i: fm.decode(f["content"]) for i, f in files.items()}
    assert texts == {i: t for i, t in want.items() if t is not None}
    md5s = {r["file_id"]: r["md5"] for r in charset.fingerprint_files(df).collect()}
    assert md5s == {i: fm.md5(t) for i, t in texts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimiters(spark, folder):
    texts = {f["file_id"]: fm.decode(f["content"]) for f in _files(folder)}
    df = _df(spark, folder)
    whole = {r["file_id"]: r["sep"] for r in feeds.sniff_delimiter(df).collect()}
    head = {r["file_id"]: r["sep"] for r in feeds.sniff_delimiter_head(df).collect()}
    for fid, text in texts.items():
        if text is None:
            assert fid not in whole
            continue
        assert whole[fid] == fm.sniff(fm.lines(text))
        assert head[fid] == fm.sniff_head(fm.lines(text))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_rows_numbers_and_empty_files(spark, folder):
    files = _files(folder)
    df = _df(spark, folder)
    got = sorted((r["file_id"], r["row_no"], tuple(r["fields"]))
                 for r in records.stage_feed_rows(df).collect())
    numbers = sorted(tuple(r) for r in records.number_feed_rows(df).collect())
    empty = sorted(r["file_id"] for r in records.files_without_rows(df).collect())
    want, want_numbers, want_empty = [], [], []
    for f in files:
        text = fm.decode(f["content"])
        if text is None:
            continue
        _, kept = fm.kept_rows(text)
        if not kept:
            want_empty.append(f["file_id"])
        for i, (no, fields) in enumerate(kept):
            want.append((f["file_id"], i + 1, tuple(fields)))
            want_numbers.append((f["file_id"], no, i + 1))
    assert got == sorted(want)
    assert numbers == sorted(want_numbers)
    assert empty == sorted(want_empty)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_files_and_audit(spark, folder):
    files = _files(folder)
    df = _df(spark, folder)
    changed = sorted(r["file_id"] for r in feeds.fetch_changed_feeds(df).collect())
    audit = {r["feed"]: r for r in feeds.feed_file_audit(df).collect()}
    want_changed = []
    for feed in {f["feed"] for f in files}:
        mine = [f for f in files if f["feed"] == feed]
        ordered = sorted(mine, key=lambda f: (f["landed_at"], f["file_id"]))
        previous, repeats, empty, undecodable = None, 0, 0, 0
        for f in ordered:
            text = fm.decode(f["content"])
            if text is None:
                undecodable += 1
                continue
            digest = fm.md5(text)
            if previous is None or digest != previous:
                want_changed.append(f["file_id"])
            else:
                repeats += 1
            previous = digest
            if not fm.kept_rows(text)[1]:
                empty += 1
        by_id = sorted(mine, key=lambda f: f["file_id"])
        late = sum(1 for i, f in enumerate(by_id)
                   if any(g["landed_at"] > f["landed_at"] for g in by_id[:i]))
        row = audit[feed]
        assert (row["files"], row["bytes"], row["undecodable"], row["empty"],
                row["repeats"], row["late_landings"]) == (
            len(mine), sum(len(f["content"]) for f in mine), undecodable, empty,
            repeats, late)
        assert row["first_landed"] == min(f["landed_at"] for f in mine).replace(tzinfo=None)
    assert changed == sorted(want_changed)


def test_inferred_types(spark):
    got = {(r["file_id"], r["position"]): (r["column_name"], r["inferred_type"])
           for r in records.inferred_types(_df(spark, "sf0.01")).collect()}
    want = {}
    num = fm._re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                         r"[ \t\n\x0b\f\r]*")
    whole = fm._re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")
    for f in _files("sf0.01"):
        text = fm.decode(f["content"])
        if text is None:
            continue
        header, kept = fm.kept_rows(text)
        if not kept:
            continue
        for p, name in enumerate(header):
            values = [fields[p] for _, fields in kept]
            filled = [v for v in values if v is not None]
            if len(filled) == len(values) and all(whole.fullmatch(v) for v in values):
                kind = "int"
            elif all(num.fullmatch(v) for v in filled):
                kind = "double"
            elif all(v in ("True", "False") for v in values):
                kind = "bool"
            else:
                kind = "string"
            want[(f["file_id"], p + 1)] = (name, kind)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_failures_and_freshness(spark, folder):
    files = _files(folder)
    df = _df(spark, folder)
    got = sorted((r["file_id"], r["reason"]) for r in feeds.feed_failures(df).collect())
    want = []
    for f in files:
        text = fm.decode(f["content"])
        columns = list(FEEDS[f["feed"]].columns)
        if text is None:
            want.append((f["file_id"], "undecodable"))
            continue
        header, kept = fm.kept_rows(text)
        if not kept:
            want.append((f["file_id"], "no_data_row"))
        elif len(header) != len(columns):
            want.append((f["file_id"], "bad_header"))
        elif not fm.file_loads(text, columns):
            want.append((f["file_id"], "bad_value"))
    assert got == sorted(want)
    fresh = {r["feed"]: (r["newest_file_id"], r["loaded_file_id"])
             for r in feeds.feed_freshness(df).collect()}
    for feed in {f["feed"] for f in files}:
        order = sorted((f for f in files if f["feed"] == feed),
                       key=lambda f: (f["landed_at"], f["file_id"]))
        loadable = [f for f in order if fm.decode(f["content"]) is not None
                    and fm.file_loads(fm.decode(f["content"]), list(FEEDS[feed].columns))]
        assert fresh[feed] == (order[-1]["file_id"],
                               loadable[-1]["file_id"] if loadable else None)
