"""Report plans against their SQL statements; approximate summary within its bound."""

from __future__ import annotations

import pytest

from authlens.plans import reports
from tests.compare import assert_same, duck_rows, spark_rows

PLANS = {
    "summary_auth": (reports.summary_auth, False),
    "summary_sessions": (reports.summary_sessions, False),
    "summary_alerts": (reports.summary_alerts, False),
    "top_event_types": (reports.top_event_types, True),
    "top_applications": (reports.top_applications, True),
    "auth_report_hour": (reports.auth_report_hour, True),
    "auth_report_day": (reports.auth_report_day, True),
    "auth_report_application": (reports.auth_report_application, True),
    "auth_report_realm": (reports.auth_report_realm, True),
    "auth_report_user": (reports.auth_report_user, True),
    "security_ips": (reports.security_ips, True),
    "security_users": (reports.security_users, True),
    "error_distribution": (reports.error_distribution, True),
    "critical_open_alerts": (reports.critical_open_alerts, True),
    "security_counts": (reports.security_counts, False),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, sf_dir, duck, name):
    plan, ordered = PLANS[name]
    assert_same(plan(spark, sf_dir), duck, reports.oracle_statements()[name], ordered=ordered)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    plan, ordered = PLANS[name]
    assert_same(plan(spark, odd_dir), duck_odd, reports.oracle_statements()[name],
                ordered=ordered)


@pytest.mark.parametrize("period", ["day", "week", "month"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approximate_summary_within_bound(spark, sf_dir, odd_dir, duck, duck_odd, period, which):
    from authlens.functions.timewin import PERIODS
    from authlens.plans import TABLES_AS_OF
    from authlens.plans.sqltext import render
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    approx = spark_rows(reports.summary_auth_approx(spark, base, period))[0]
    exact = duck_rows(con, render(reports.SUMMARY_AUTH_SQL,
                                  start=TABLES_AS_OF - PERIODS[period]))[0]
    for i in (0, 1, 2, 5, 6):
        assert approx[i] == exact[i]
    for i in (3, 4):
        if exact[i] < 100:
            assert approx[i] == exact[i]
        else:
            assert abs(approx[i] - exact[i]) <= 0.05 * exact[i]


def test_period_rules(spark, sf_dir):
    with pytest.raises(ValueError):
        reports.summary_auth(spark, sf_dir, "hour")
    with pytest.raises(ValueError):
        reports.security_ips(spark, sf_dir, "month")


def test_bundles_have_every_section(spark, sf_dir):
    sections = {r[0] for r in reports.security_report(spark, sf_dir).select("section")
                .distinct().collect()}
    assert sections == {"suspicious_ips", "suspicious_users", "error_distribution",
                        "critical_alerts", "counts"}
    summary = {r[0] for r in reports.summary_report(spark, sf_dir).select("section")
               .distinct().collect()}
    assert summary == {"authentication", "sessions", "alerts", "top_event_types",
                       "top_applications"}
