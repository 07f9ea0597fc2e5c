"""Command line: run the daily refresh or the arrival ingest.

    python -m dosemart refresh --feed-files PATH --warehouse DIR --archive DIR
    python -m dosemart ingest --landing DIR --work DIR [--glob '*.parquet'] [--csv]
"""

from __future__ import annotations

import argparse

from dosemart.plans.refresh import refresh_datamart
from dosemart.session import build_session
from dosemart.sinks import Warehouse
from dosemart.streaming.arrival import ingest_csv_on_arrival, ingest_on_arrival


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dosemart")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="landed files to base tables and marts")
    refresh.add_argument("--feed-files", required=True, help="Parquet table of landed files")
    refresh.add_argument("--warehouse", required=True, help="folder of versioned tables")
    refresh.add_argument("--archive", required=True, help="folder of dated snapshots")
    ingest = commands.add_parser("ingest", help="consume newly landed files once each")
    ingest.add_argument("--landing", required=True, help="folder where landed-file tables arrive")
    ingest.add_argument("--work", required=True, help="folder for tables and the checkpoint")
    ingest.add_argument("--glob", default=None,
                        help="file names to consume ('*.parquet', or '*.csv' with --csv)")
    ingest.add_argument("--csv", action="store_true",
                        help="the landing folder holds raw CSV files in one folder per feed")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        feed_files = spark.read.parquet(args.feed_files)
        refresh_datamart(feed_files, Warehouse(spark, args.warehouse), args.archive).show(
            100, truncate=False)
    else:
        if args.csv:
            statuses = ingest_csv_on_arrival(spark, args.landing, args.work,
                                             glob=args.glob or "*.csv")
        else:
            statuses = ingest_on_arrival(spark, args.landing, args.work,
                                         glob=args.glob or "*.parquet")
        statuses.groupBy("feed", "status").count().show(100, truncate=False)


if __name__ == "__main__":
    main()
