"""Scale properties of the physical plans, guarded against regressions:
no Python evaluation, no nested-loop or cartesian joins, time windows pushed
into the parquet scan, rankings and pages as top-k operators."""

from __future__ import annotations

import re

import pytest

from authlens.plans.catalog import PLANS

# Plans that need arguments beyond (spark, base_dir), with the ones used here.
ARGS = {"auth_report": {"group_by": "user"}, "export_rows": {"table": "auth_events"}}
STREAMS = {name for name in PLANS if name.startswith("stream_")}
WINDOWED = {"auth_trends", "top_users", "metrics_by_application", "metrics_by_realm",
            "failures_by_error_code", "suspicious_ips", "failures_over_time", "summary_auth",
            "summary_auth_approx", "top_event_types", "top_applications", "auth_report",
            "security_ips", "security_users", "error_distribution", "incremental_sync",
            "export_rows", "list_events_after"}
TOP_K = {"top_users", "failures_by_error_code", "suspicious_ips", "top_event_types",
         "top_applications", "security_ips", "security_users", "list_events_page",
         "list_events_after", "list_sessions_page", "list_alerts_page", "dashboard_top_alerts",
         "export_rows", "incremental_sync"}
# Plans whose aggregation buffers hold strings (max_by of a name, min of a
# command struct) and so aggregate by sorting; every other plan must hash.
SORT_AGGREGATES = {"top_users", "security_users", "security_report", "upsert_rollup",
                   "end_sessions", "acknowledge_alerts", "resolve_alerts",
                   "apply_alert_actions", "usage_history"}  # the last reads upsert_rollup
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(set(PLANS) - STREAMS))
def test_plan_shape(spark, sf_dir, name):
    plan = _formatted(spark, PLANS[name](spark, sf_dir, **ARGS.get(name, {})))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name}: {operator}"
    if name in WINDOWED:
        pushed = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
        assert re.search(r"(GreaterThanOrEqual|LessThanOrEqual)\((timestamp|created_at),", pushed), \
            f"{name}: time bound not pushed ({pushed})"
    if name not in SORT_AGGREGATES:
        assert "SortAggregate" not in plan, f"{name}: sort-based aggregate"
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan, name
