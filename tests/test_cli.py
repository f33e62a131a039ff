"""The command line: parameter parsing, running a plan to files, a write job."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

from authlens.__main__ import main, parse_params
from authlens.plans.catalog import PLANS


def test_parameter_parsing():
    params = parse_params(["period=week", "limit=20", "as_of=2025-03-31T00:00:00Z",
                           "start=2025-03-24"])
    assert params == {"period": "week", "limit": 20,
                      "as_of": datetime(2025, 3, 31, tzinfo=timezone.utc),
                      "start": datetime(2025, 3, 24, tzinfo=timezone.utc)}


def test_catalog_names_match_functions():
    assert all(callable(f) for f in PLANS.values())
    assert "auth_trends" in PLANS and "stream_auth_trends" in PLANS


def test_run_plan_to_csv_and_export(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trends")
    assert main(["run", "auth_trends", "--tables", sf_dir, "--param", "period=week",
                 "--out", out, "--format", "csv"]) == 0
    lines = sum(len(open(f).read().splitlines()) for f in glob.glob(out + "/part-*.csv"))
    assert lines >= 8
    assert main(["export", "alerts", "json", "--tables", sf_dir, "--out", scratch_dir,
                 "--param", "limit=5"]) == 0
    rows = sum(len(open(f).read().splitlines())
               for f in glob.glob(os.path.join(scratch_dir, "alerts.json", "part-*")))
    assert rows <= 5


def test_write_jobs_from_the_command_line(spark, sf_dir, scratch_dir, capsys):
    from authlens.sources import read_table
    from authlens.sources.store import TableStore
    store_dir = os.path.join(scratch_dir, "store")
    store = TableStore(spark, store_dir)
    for name in ("alerts", "auth_events", "auth_sessions", "api_access_logs", "metrics_hourly"):
        store.replace(name, read_table(spark, sf_dir, name))
    assert main(["requests", "alerts", "--requests", os.path.join(sf_dir, "alert_posts.parquet"),
                 "--store", store_dir]) == 0
    assert store.read("alerts").count() > read_table(spark, sf_dir, "alerts").count()
    assert main(["commands", "apply_alert_actions", "--commands",
                 os.path.join(sf_dir, "alert_actions.parquet"), "--store", store_dir]) == 0
    assert store.versions("alerts") == [1, 2]
    assert main(["rollup", "--store", store_dir, "--as-of", "2025-03-31T00:00:00Z"]) == 0
    assert store.versions("metrics_hourly") == [1, 2]
    assert main(["retention", "--store", store_dir, "--as-of", "2025-03-31T00:00:00Z"]) == 0
    assert "auth_events" in capsys.readouterr().out
