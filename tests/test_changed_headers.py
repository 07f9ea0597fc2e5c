"""Columns of landed files are recognised by their values, as in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
from fractions import Fraction

import pytest

from dosemart.plans import headers
from dosemart.schemas import FEED_FILES_SCHEMA, FEEDS
from tests import feed_model
from tests.conftest import tables


def _matches(files):
    """file_id, position, header, column_name for files given as rows of the landed-file table."""
    out, models = [], {}
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        text = feed_model.decode(f["content"])
        if text is None:
            continue
        header, kept = feed_model.kept_rows(text)
        held = [{r[i] for _, r in kept} - {None} for i in range(len(header))]
        model = models.get(f["feed"])
        if kept and model is not None:
            alike = [[Fraction(len(a & b), len(a | b) or 1) for b in model] for a in held]
            for i, row in enumerate(alike):
                name = None
                for j, x in enumerate(row):
                    others = [y for k, y in enumerate(row) if k != j] + [r[j] for k, r in enumerate(alike) if k != i]
                    if x >= Fraction(1, 5) and all(x > 2 * y for y in others):
                        name = FEEDS[f["feed"]].column_names[j]
                out.append((f["file_id"], i + 1, header[i], name))
        if feed_model.file_loads(text, FEEDS[f["feed"]].columns):
            models[f["feed"]] = held
    return sorted(out)


def _stock(names, rows):
    text = io.StringIO()
    csv.writer(text).writerows([names, *rows])
    return text.getvalue().encode()


def test_renamed_and_reordered_columns(spark):
    names = FEEDS["stock"].column_names
    # Made up for the test.
    rows = [[f"{i % 9:02}", f"Dep {i % 9}", f"Hospital {i}", "NA", f"F{i:08}", f"vaccine {i % 3}", 1000 + i, 6000 + i,
             f"2022-01-{i % 28 + 1:02}"] for i in range(40)]
    turned = [row[::-1] for row in rows]
    doubled = [[*row, row[4]] for row in rows]
    other = [["a,b", '"', None] for _ in range(3)]
    contents = [_stock(names, rows), _stock([f"x{i}" for i in range(9)], turned), _stock([*names, "copy"], doubled),
                _stock(["u", "v", "w"], other), _stock(names, []), b"\xff\xfea", _stock(names, rows[:5])]
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    files = [{"file_id": 20 - i, "feed": "stock", "path": f"{i}.csv", "landed_at": start + dt.timedelta(days=i),
              "content": content} for i, content in enumerate(contents)]
    got = sorted(map(tuple, headers.match_changed_headers(spark.createDataFrame(files, FEED_FILES_SCHEMA)).collect()))
    assert got == _matches(files)
    named = {(i, position): name for i, position, _, name in got}
    # Reversed columns keep their match; the empty column and one that is there twice have none.
    assert [named[19, i] for i in range(1, 10)] == [None if n == "libelle_pui" else n for n in names[::-1]]
    assert named[18, 5] is None and named[18, 10] is None and named[18, 1] == "code_departement"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_of_the_tables(spark, folder):
    files = [r.asDict() for r in spark.read.parquet(f"{tables(folder)}/feed_files.parquet").collect()]
    got = headers.run_match_changed_headers(spark, tables(folder)).collect()
    want = _matches(files)
    assert want and sorted(map(tuple, got)) == want
