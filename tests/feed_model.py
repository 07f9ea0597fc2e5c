"""A plain-Python model of the landed-file rules, used as a brute-force check.

It reads each file's bytes with Python's codecs and ``csv`` module and
applies the same rules as the Spark jobs, one file at a time.
"""

from __future__ import annotations

import csv
import datetime as _dt
import decimal as _dec
import hashlib
import io
import re as _re

NULL_TOKENS = {"", "NA", "N/A", "null", "NaN"}


def encoding_of(content: bytes):
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        try:
            content.decode("utf-16")
            return "UTF-16", True, True
        except UnicodeDecodeError:
            return "UTF-16", True, False
    if content[:3] == b"\xef\xbb\xbf":
        return "UTF-8", True, True
    try:
        content.decode("utf-8")
        return "UTF-8", False, True
    except UnicodeDecodeError:
        return "ISO-8859-1", False, True


def decode(content: bytes):
    enc, _, ok = encoding_of(content)
    if not ok:
        return None
    if enc == "UTF-16":
        return content.decode("utf-16")
    if enc == "UTF-8":
        text = content.decode("utf-8", errors="replace")
        return text[1:] if text.startswith("﻿") else text
    return content.decode("latin-1")


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def lines(text: str):
    if text == "":
        return []
    body = text
    for end in ("\r\n", "\n", "\r"):
        if body.endswith(end):
            body = body[: -len(end)]
            break
    return body.replace("\r\n", "\n").replace("\r", "\n").split("\n")


def sniff(ls):
    if all("," in x for x in ls):
        return ","
    if all(";" in x for x in ls):
        return ";"
    return None


def sniff_head(ls, n=5):
    return sniff(ls[:n]) if len(ls) >= n else None


def parse(text: str):
    """(header, records) with records as (record_no, fields) of every data record."""
    ls = lines(text)
    sep = sniff(ls)
    if sep is None and ls:
        sep = "," if "," in ls[0] else (";" if ";" in ls[0] else None)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep or "\x1f",
                        quotechar='"', doublequote=True, strict=False)
    rows = [r for r in reader if r != []]
    if not rows:
        return [], []
    header = rows[0]
    records = [(i + 1, [None if v in NULL_TOKENS else v for v in r])
               for i, r in enumerate(rows[1:])]
    return header, records


def kept_rows(text: str):
    """(header without index, [(record_no, fields)] of kept records)."""
    header, records = parse(text)
    width = len(header)
    has_index = bool(header) and header[0] == ""
    kept = []
    for no, fields in records:
        if len(fields) > width:
            continue
        fields = fields + [None] * (width - len(fields))
        kept.append((no, fields[1:] if has_index else fields))
    return (header[1:] if has_index else header), kept


# --- typed loads -----------------------------------------------------------

_WS = "[ \t\n\x0b\f\r]*"
_INT = _re.compile(f"{_WS}[+-]?[0-9]+{_WS}")
_DECIMAL = _re.compile(f"{_WS}[+-]?([0-9]+(\\.[0-9]{{0,18}})?|\\.[0-9]{{1,18}}){_WS}")
_DOUBLE = _re.compile(f"{_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}")
_DATE = _re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TS = _re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def read_value(v, kind):
    """(ok, value) for one non-NULL field."""
    if kind == "string":
        return True, v
    if kind == "text255":
        return len(v) <= 255, v
    if kind == "int":
        if _INT.fullmatch(v):
            n = int(v.strip(" \t\n\x0b\f\r"))
            if -(2 ** 31) <= n < 2 ** 31:
                return True, n
        return False, None
    if kind == "decimal":
        if _DECIMAL.fullmatch(v):
            d = _dec.Decimal(v.strip(" \t\n\x0b\f\r"))
            if abs(d) < _dec.Decimal(10) ** 20:
                return True, d.quantize(_dec.Decimal(1).scaleb(-18),
                                        context=_dec.Context(prec=60))
        return False, None
    if kind == "double":
        return (True, float(v.strip(" \t\n\x0b\f\r"))) if _DOUBLE.fullmatch(v) else (False, None)
    if kind == "date":
        if _DATE.fullmatch(v):
            try:
                return True, _dt.date.fromisoformat(v)
            except ValueError:
                pass
        return False, None
    if kind == "timestamp":
        if _TS.fullmatch(v):
            try:
                return True, _dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                pass
        return False, None
    if kind == "boolean":
        low = v.lower()
        if low in ("t", "true", "y", "yes", "1"):
            return True, True
        if low in ("f", "false", "n", "no", "0"):
            return True, False
        return False, None
    raise ValueError(kind)


def first_bad_column(fields, columns):
    for i, (name, kind) in enumerate(columns):
        if fields[i] is not None and not read_value(fields[i], kind)[0]:
            return name
    return None


def file_loads(text, columns):
    header, kept = kept_rows(text)
    if len(header) != len(columns) or not kept:
        return False
    return all(first_bad_column(f, columns) is None for _, f in kept)


def utc_date(ts):
    return ts.astimezone(_dt.timezone.utc).date()


def load_feed(files, feed_name, columns):
    """Typed rows of the last file of the feed (landing order) that loads."""
    rows = None
    for f in sorted((f for f in files if f["feed"] == feed_name),
                    key=lambda f: (f["landed_at"], f["file_id"])):
        text = decode(f["content"])
        if text is None or not file_loads(text, columns):
            continue
        _, kept = kept_rows(text)
        rows = [(i + 1, *[None if v is None else read_value(v, k)[1]
                          for v, (_, k) in zip(fields, columns)], utc_date(f["landed_at"]))
                for i, (_, fields) in enumerate(kept)]
    return rows or []
