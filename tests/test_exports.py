"""Export files: exact round trip of JSON and CSV, quoting, empty exports."""

from __future__ import annotations

import csv
import glob
import json
import os
from datetime import datetime, timezone

import pytest

from authlens.plans import exports, listings
from authlens.sources.exports import write_csv, write_json


def _file(folder, ext):
    files = [f for f in glob.glob(os.path.join(folder, f"part-*{ext}*"))]
    assert len(files) == 1, files
    return files[0]


def _iso(value):
    return None if value is None else value.astimezone(timezone.utc)


def test_json_export_round_trip(spark, sf_dir, scratch_dir):
    folder = exports.export(spark, sf_dir, scratch_dir, "events", "json")
    rows = listings.export_events_rows(spark, sf_dir).collect()
    with open(_file(folder, ".json")) as fh:
        records = [json.loads(line) for line in fh]
    assert len(records) == len(rows) == 1000
    assert [r["id"] for r in records] == [r.id for r in rows]
    assert set(records[0]) == set(rows[0].asDict())
    for rec, row in zip(records, rows):
        assert rec["metadata"] == row.metadata and rec["duration_ms"] == row.duration_ms
        assert datetime.fromisoformat(rec["timestamp"]) == row.timestamp.replace(
            tzinfo=timezone.utc)


@pytest.mark.parametrize("kind", ["alerts", "events", "sessions"])
def test_csv_export_round_trip(spark, sf_dir, scratch_dir, kind):
    folder = exports.export(spark, sf_dir, scratch_dir, kind, "csv")
    rows = getattr(listings, f"export_{kind}_rows")(spark, sf_dir).collect()
    with open(_file(folder, ".csv"), newline="") as fh:
        table = list(csv.reader(fh))
    assert table[0] == list(rows[0].asDict()) if rows else table == []
    for line, row in zip(table[1:], rows):
        for text, value in zip(line, row):
            if value is None:
                assert text == ""
            elif isinstance(value, datetime):
                assert datetime.fromisoformat(text).replace(tzinfo=None) == value.replace(
                    tzinfo=None)
            else:
                assert text == str(value)
    assert len(table) == len(rows) + 1


def test_csv_quoting_and_nulls(spark, scratch_dir):
    # Values made up for the test: commas, quotes and a line break.
    df = spark.createDataFrame([(1, 'a,b', 'say "hi"', None), (2, "two\nlines", "plain", "x")],
                               "id int, a string, b string, c string")
    folder = write_csv(df, os.path.join(scratch_dir, "q.csv"))
    with open(_file(folder, ".csv"), newline="") as fh:
        text = fh.read()
    assert text.splitlines()[0] == "id,a,b,c"
    assert '1,"a,b","say ""hi""",\n' in text
    assert '2,"two\nlines",plain,x' in text
    with open(_file(folder, ".csv"), newline="") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[1:] == [["1", "a,b", 'say "hi"', ""], ["2", "two\nlines", "plain", "x"]]


def test_empty_exports(spark, scratch_dir):
    df = spark.createDataFrame([], "id int, a string")
    folder = write_csv(df, os.path.join(scratch_dir, "empty.csv"))
    sizes = [os.path.getsize(f) for f in glob.glob(os.path.join(folder, "part-*"))]
    assert sum(sizes) == 0
    folder = write_json(df, os.path.join(scratch_dir, "empty.json"))
    assert sum(os.path.getsize(f) for f in glob.glob(os.path.join(folder, "part-*"))) == 0


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_range_export_writes_every_row(spark, sf_dir, scratch_dir, fmt):
    from datetime import timedelta
    from authlens.plans import TABLES_AS_OF
    folder = exports.export_range(spark, sf_dir, scratch_dir, "events", fmt,
                                  start=TABLES_AS_OF - timedelta(days=7))
    back = (spark.read.json(folder) if fmt == "json" else
            spark.read.option("header", "true").option("multiLine", "true")
            .option("escape", '"').csv(folder))
    from authlens.sources import read_table
    from pyspark.sql import functions as F
    want = read_table(spark, sf_dir, "auth_events").where(
        F.col("timestamp").between(F.lit(TABLES_AS_OF - timedelta(days=7)), F.lit(TABLES_AS_OF)))
    assert back.count() == want.count() > 1000
    assert sorted(int(r.id) for r in back.select("id").collect()) == sorted(
        r.id for r in want.select("id").collect())
    days = {os.path.basename(p) for p in glob.glob(os.path.join(folder, "timestamp_day=*"))}
    assert len(days) >= 7
