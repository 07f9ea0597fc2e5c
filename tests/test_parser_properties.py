"""Random CSV texts parse the same in Spark as in the plain-Python model.

The texts are generated for the test: fields with quotes, doubled quotes,
delimiters, line breaks (LF, CRLF, CR), NULL tokens, ragged rows and blank
lines, written in several charsets.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dosemart.schemas import FEED_FILES_SCHEMA
from dosemart.sources import charset, records
from tests import feed_model as fm

PIECES = ["a", "b", "Rhône", "x y", " ", "", "NA", "null", "N/A", "NaN", "12.0", "0",
          '"', ",", ";", "\n", "\r\n", "\r", "œ€", "é"]


def _field(rng, sep):
    raw = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 3)))
    needs = any(ch in raw for ch in ('"', sep, "\n", "\r")) or rng.random() < 0.2
    if needs:
        return '"' + raw.replace('"', '""') + '"'
    return raw


def _text(rng):
    sep = rng.choice([",", ";"])
    width = rng.randint(1, 5)
    header = sep.join(f"c{i}" for i in range(width))
    if rng.random() < 0.3:
        header = sep + header
    lines = [header]
    for _ in range(rng.randint(0, 8)):
        if rng.random() < 0.1:
            lines.append("")
            continue
        n = max(1, width + rng.choice([-1, 0, 0, 0, 1]))
        lines.append(sep.join(_field(rng, sep) for _ in range(n)))
    end = rng.choice(["\n", "\r\n", "\r"])
    return end.join(lines) + (end if rng.random() < 0.7 else "")


@pytest.mark.parametrize("seed", [20240101, 7, 99])
def test_random_texts_match_model(spark, seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    texts, rows = {}, []
    for i in range(300):
        text = _text(rng)
        codec = rng.choice(["utf-8", "utf-8-sig", "utf-16", "latin-1"])
        try:
            content = text.encode(codec)
        except UnicodeEncodeError:
            content = text.encode("utf-8")
        texts[i + 1] = content
        rows.append((i + 1, "stock", f"p/{i + 1}.csv", t0, content))
    df = spark.createDataFrame(rows, FEED_FILES_SCHEMA)
    got_text = {r["file_id"]: r["text"] for r in charset.decode_to_utf8(df).collect()}
    got = {}
    for r in records.stage_feed_rows(df).collect():
        got.setdefault(r["file_id"], []).append((r["row_no"], list(r["fields"])))
    for fid, content in texts.items():
        text = fm.decode(content)
        assert got_text[fid] == text
        _, kept = fm.kept_rows(text)
        want = [(i + 1, f) for i, (_, f) in enumerate(kept)]
        assert sorted(got.get(fid, [])) == want, (fid, text)
