"""Dashboard plans against their SQL statements, on the sample tables and on the
table copies with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from authlens.plans import dashboard
from tests.compare import assert_same

ORDERED = {"auth_trends_hour", "auth_trends_day", "auth_trends_week", "auth_trends_month",
           "top_users", "metrics_by_application", "metrics_by_realm",
           "failures_by_error_code", "suspicious_ips", "failures_over_time"}

PLANS = {
    "dashboard_overview": dashboard.dashboard_overview,
    "auth_trends_hour": dashboard.auth_trends_hour,
    "auth_trends_day": dashboard.auth_trends_day,
    "auth_trends_week": dashboard.auth_trends_week,
    "auth_trends_month": dashboard.auth_trends_month,
    "top_users": dashboard.top_users,
    "metrics_by_application": dashboard.metrics_by_application,
    "metrics_by_realm": dashboard.metrics_by_realm,
    "failures_by_error_code": dashboard.failures_by_error_code,
    "suspicious_ips": dashboard.suspicious_ips,
    "failures_over_time": dashboard.failures_over_time,
    "session_stats": dashboard.session_stats,
    "sessions_by_realm": dashboard.sessions_by_realm,
    "alert_severity_summary": dashboard.alert_severity_summary,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, sf_dir, duck, name):
    sql = dashboard.oracle_statements()[name]
    assert_same(PLANS[name](spark, sf_dir), duck, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    sql = dashboard.oracle_statements()[name]
    assert_same(PLANS[name](spark, odd_dir), duck_odd, sql, ordered=name in ORDERED)


def test_severity_map_equals_rows(spark, sf_dir):
    rows = {r.severity: r["count"] for r in dashboard.alert_severity_summary(spark, sf_dir).collect()}
    one = dashboard.alert_severity_map(spark, sf_dir).collect()
    assert len(one) == 1 and one[0].by_severity == rows


def test_bundle_positions_follow_section_order(spark, sf_dir):
    import json
    rows = dashboard.failure_analysis(spark, sf_dir).collect()
    hours = [json.loads(r.row)["hour"] for r in sorted(
        (r for r in rows if r.section == "failures_over_time"), key=lambda r: r.position)]
    assert hours == sorted(hours) and hours
    codes = [json.loads(r.row)["count"] for r in sorted(
        (r for r in rows if r.section == "error_codes"), key=lambda r: r.position)]
    assert codes == sorted(codes, reverse=True)


@pytest.mark.parametrize("period", ["hour", "day", "week", "month"])
def test_trend_totals_add_up_to_the_window(spark, sf_dir, period):
    from pyspark.sql import functions as F
    from authlens.functions.timewin import PERIODS
    from authlens.plans import TABLES_AS_OF
    from authlens.sources import read_table
    trend = dashboard.auth_trends(spark, sf_dir, period).agg(
        F.sum("total"), F.sum("success"), F.sum("failure")).collect()[0]
    window = read_table(spark, sf_dir, "auth_events").where(
        F.col("timestamp") >= F.lit(TABLES_AS_OF - PERIODS[period]))
    assert trend[0] == window.count()
    assert trend[1] == window.where(F.col("status") == "success").count()
    assert trend[2] == window.where(F.col("status") == "failure").count()


def test_overview_outcomes_and_pending_add_up(spark, sf_dir):
    from pyspark.sql import functions as F
    from authlens.plans import TABLES_AS_OF
    from authlens.sources import read_table
    row = dashboard.dashboard_overview(spark, sf_dir).collect()[0]
    pending = read_table(spark, sf_dir, "auth_events").where(
        (F.col("timestamp") >= F.lit(TABLES_AS_OF.replace(day=30)))
        & ~F.col("status").isin("success", "failure")).count()
    assert row.auth_success + row.auth_failure + pending == row.auth_total
