"""Published CSV files hold exactly the returned records. Landed files are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io

from dosemart.plans.exports import publish_transformed_csv, run_publish_transformed_csv
from dosemart.plans.feeds import run_transform_feed_files
from dosemart.schemas import FEED_FILES_SCHEMA
from tests.conftest import tables

T = dt.datetime(2022, 5, 1, 8, 0, 7, 500000, tzinfo=dt.timezone.utc)


def _written(out, file_id):
    (path,) = (out / "csv" / f"file_id={file_id}").glob("part-*")
    return path.read_bytes().decode()


def test_each_file_keeps_its_own_header_and_text(spark, tmp_path):
    texts = {
        1: ',a,"b, c"\n0,x,"say ""hi"""\n1,NA,"two\nlines"\n2, spaced ,é;\n',
        2: "n;execution_date;m\n1;old;2\n",
        3: "id,a\n1,2\n",
        4: "a,b\n",
        5: "a\n" + "".join(f"value {i}\n" for i in range(5000)),
    }
    files = [(i, "stock", f"s/{i}.csv", T, text.encode()) for i, text in texts.items()]
    files.append((6, "stock", "s/6.csv", T, b"\xff\xfea"))
    got = publish_transformed_csv(spark.createDataFrame(files, FEED_FILES_SCHEMA), str(tmp_path / "out")).collect()
    records = {}
    for r in sorted(got):
        assert r["record_no"] == len(records.setdefault(r["file_id"], []))
        records[r["file_id"]].append(r["record"])
    run = "2022-05-01 08:00:07"
    assert records[1] == ['id,a,"b, c",execution_date', f'1,x,"say ""hi""",{run}', f'2,,"two\nlines",{run}',
                          f"3, spaced ,é;,{run}"]
    assert records[2] == ["id,n,execution_date,m", f"1,1,{run},2"]
    assert records.keys() == {1, 2, 5} and len(records[5]) == 5001
    for i, lines in records.items():
        assert _written(tmp_path / "out", i) == "\n".join(lines) + "\n"
    failures = spark.read.parquet(str(tmp_path / "out" / "failures")).collect()
    assert {(r["path"], r["reason"]) for r in failures} == {
        ("s/3.csv", "own_id_column"), ("s/4.csv", "no_data_row"), ("s/6.csv", "undecodable")}


def test_records_read_back_as_the_transformed_rows(spark):
    path = tables("sf0.01")
    want = {(r["file_id"], r["id"]): [x or "" for x in r["fields"]]
            for r in run_transform_feed_files(spark, path).collect()}
    got = {}
    for r in run_publish_transformed_csv(spark, path).where("record_no > 0").collect():
        (fields,) = csv.reader(io.StringIO(r["record"], newline=""))
        assert fields[0] == str(r["record_no"])
        got[r["file_id"], r["record_no"]] = fields[1:-1]
    assert got == want
