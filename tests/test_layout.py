"""Tables laid out by day give the same answers and prune day folders."""

from __future__ import annotations

import os

from authlens.plans import dashboard, listings, reports
from authlens.sources import read_table
from authlens.sources.layout import write_by_day
from tests.compare import sorted_rows


def test_day_layout_prunes_and_agrees(spark, sf_dir, scratch_dir):
    base = os.path.join(scratch_dir, "by_day")
    write_by_day(read_table(spark, sf_dir, "auth_events"),
                 os.path.join(base, "auth_events.parquet"), "timestamp")
    stored = read_table(spark, base, "auth_events")
    assert "timestamp_day" in stored.columns
    for plan in (dashboard.auth_trends_day, dashboard.top_users, reports.auth_report_hour,
                 reports.security_users, listings.export_events_rows):
        got = plan(spark, base)
        want = plan(spark, sf_dir)
        assert got.columns == want.columns
        assert sorted_rows(got) == sorted_rows(want)
    plan_text = dashboard.auth_trends_day(spark, base)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan_text and "timestamp_day" in plan_text
