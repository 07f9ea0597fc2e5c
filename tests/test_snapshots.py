"""The dated archive of feed snapshots, and what changed between them, agree with plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from dosemart.plans import feeds
from tests import feed_model
from tests.conftest import tables


def _snapshots(folder, spark):
    """(feed, run date) -> (file_id, records) of the last file of that date with a record."""
    found = {}
    files = spark.read.parquet(f"{tables(folder)}/feed_files.parquet").collect()
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        text = feed_model.decode(f["content"])
        kept = [] if text is None else feed_model.kept_rows(text)[1]
        if kept:
            # The session reads timestamps in UTC; Python gets them in the machine's zone.
            found[f["feed"], feed_model.utc_date(f["landed_at"].astimezone())] = f["file_id"], [r for _, r in kept]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archived_snapshots(spark, folder, tmp_path):
    want = [(feed, day, file_id, n, tuple(fields)) for (feed, day), (file_id, rows) in _snapshots(folder, spark).items()
                  for n, fields in enumerate(rows, 1)]
    key = lambda r: r[:4]
    landed = spark.read.parquet(f"{tables(folder)}/feed_files.parquet")
    for _ in range(2):  # archiving again changes nothing
        got = feeds.archive_feed_snapshots(landed, str(tmp_path / "archive")).collect()
        assert sorted(((*r[:4], tuple(r[4])) for r in got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changes_between_snapshots(spark, folder):
    by_feed = {}
    for (feed, day), (_, rows) in sorted(_snapshots(folder, spark).items()):
        by_feed.setdefault(feed, []).append((day, Counter(map(tuple, rows))))
    want = [(feed, day, before, (now - then).total(), (then - now).total(), (now & then).total())
            for feed, days in by_feed.items() for (before, then), (day, now) in zip(days, days[1:])]
    assert want and sorted(map(tuple, feeds.run_snapshot_diff_by_feed(spark, tables(folder)).collect())) == sorted(want)
