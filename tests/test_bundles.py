"""Each section of a report bundle equals the standalone query it bundles
(those are checked against SQL elsewhere), in the same order."""

from __future__ import annotations

import json

import pytest

from authlens.operators import metrics, reports
from authlens.plans import TABLES_AS_OF, dashboard
from authlens.plans import reports as report_plans
from authlens.sources import read_table


def _sections(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.section, r.position)):
        out.setdefault(r.section, []).append(json.loads(r.row))
    return out


def _rows(df):
    return [json.loads(r[0]) for r in df.selectExpr("to_json(struct(*))").collect()]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_failure_analysis_sections(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    ev = read_table(spark, base, "auth_events")
    got = _sections(dashboard.failure_analysis(spark, base))
    assert got.get("error_codes", []) == _rows(metrics.failures_by_error_code(ev, TABLES_AS_OF))
    assert got.get("suspicious_ips", []) == _rows(metrics.suspicious_ips(ev, TABLES_AS_OF))
    assert got.get("failures_over_time", []) == _rows(
        metrics.failures_over_time(ev, TABLES_AS_OF))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_security_report_sections(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    ev, al = read_table(spark, base, "auth_events"), read_table(spark, base, "alerts")
    got = _sections(report_plans.security_report(spark, base))
    assert got["suspicious_ips"] == _rows(reports.security_ips(ev, TABLES_AS_OF, "week"))
    assert got["suspicious_users"] == _rows(reports.security_users(ev, TABLES_AS_OF, "week"))
    assert got["error_distribution"] == _rows(
        reports.error_distribution(ev, TABLES_AS_OF, "week"))
    assert got.get("critical_alerts", []) == _rows(
        reports.critical_open_alerts(al, TABLES_AS_OF, "week"))
    assert got["counts"] == _rows(reports.security_counts(ev, al, TABLES_AS_OF, "week"))


def test_summary_report_sections(spark, sf_dir):
    ev = read_table(spark, sf_dir, "auth_events")
    se = read_table(spark, sf_dir, "auth_sessions")
    al = read_table(spark, sf_dir, "alerts")
    got = _sections(report_plans.summary_report(spark, sf_dir))
    assert got["authentication"] == _rows(reports.summary_auth(ev, TABLES_AS_OF, "week"))
    assert got["sessions"] == _rows(reports.summary_sessions(se, TABLES_AS_OF, "week"))
    assert got["alerts"] == _rows(reports.summary_alerts(al, TABLES_AS_OF, "week"))
    assert got["top_event_types"] == _rows(reports.top_event_types(ev, TABLES_AS_OF, "week"))
    assert got["top_applications"] == _rows(reports.top_applications(ev, TABLES_AS_OF, "week"))


def test_shared_slice_feeds_every_section(spark, sf_dir):
    from authlens.functions.timewin import PERIODS, look_back
    from authlens.plans.bundles import shared_slice
    ev = read_table(spark, sf_dir, "auth_events")
    with shared_slice(look_back(ev, "timestamp", TABLES_AS_OF, PERIODS["day"])) as day:
        assert day.is_cached
        sections = metrics.failure_analysis(day, TABLES_AS_OF)
        got = {name: _rows(df) for name, df in sections.items()}
    assert not day.is_cached
    assert got["error_codes"] == _rows(metrics.failures_by_error_code(ev, TABLES_AS_OF))
    assert got["failures_over_time"] == _rows(metrics.failures_over_time(ev, TABLES_AS_OF))
