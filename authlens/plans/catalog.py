"""Every named plan, for running plans by name (see ``python -m authlens``)."""

from __future__ import annotations

from authlens.plans import (
    dashboard, exports, findings, ingest, lifecycle, listings, maintenance, refresh, reports, streams, upkeep,
)

PLANS = {
    # dashboard
    "dashboard_overview": dashboard.dashboard_overview,
    "auth_trends": dashboard.auth_trends,
    "top_users": dashboard.top_users,
    "metrics_by_application": dashboard.metrics_by_application,
    "metrics_by_realm": dashboard.metrics_by_realm,
    "failures_by_error_code": dashboard.failures_by_error_code,
    "suspicious_ips": dashboard.suspicious_ips,
    "failures_over_time": dashboard.failures_over_time,
    "failure_analysis": dashboard.failure_analysis,
    "session_stats": dashboard.session_stats,
    "sessions_by_realm": dashboard.sessions_by_realm,
    "alert_severity_summary": dashboard.alert_severity_summary,
    "alert_severity_map": dashboard.alert_severity_map,
    # reports
    "summary_auth": reports.summary_auth,
    "summary_auth_approx": reports.summary_auth_approx,
    "summary_sessions": reports.summary_sessions,
    "summary_alerts": reports.summary_alerts,
    "top_event_types": reports.top_event_types,
    "top_applications": reports.top_applications,
    "summary_report": reports.summary_report,
    "auth_report": reports.auth_report,
    "security_ips": reports.security_ips,
    "security_users": reports.security_users,
    "error_distribution": reports.error_distribution,
    "critical_open_alerts": reports.critical_open_alerts,
    "security_counts": reports.security_counts,
    "security_report": reports.security_report,
    # listings
    "list_events_page": listings.list_events_page,
    "page_info_events": listings.page_info_events,
    "list_events_after": listings.list_events_after,
    "list_sessions_page": listings.list_sessions_page,
    "page_info_sessions": listings.page_info_sessions,
    "list_sessions_after": listings.list_sessions_after,
    "list_alerts_after": listings.list_alerts_after,
    "list_alerts_page": listings.list_alerts_page,
    "page_info_alerts": listings.page_info_alerts,
    "active_sessions": listings.active_sessions,
    "active_alerts": listings.active_alerts,
    "dashboard_top_alerts": listings.dashboard_top_alerts,
    "session_durations": listings.session_durations,
    "event_display_users": listings.event_display_users,
    "export_rows": listings.export_rows,
    # ingest and lifecycle (results only; the run_* jobs write)
    "ingest_single_events": ingest.ingest_single_events,
    "ingest_bulk_events": ingest.ingest_bulk_events,
    "ingest_rule_counts": ingest.ingest_rule_counts,
    "open_sessions": ingest.open_sessions,
    "open_alerts": ingest.open_alerts,
    "end_sessions": lifecycle.end_sessions,
    "acknowledge_alerts": lifecycle.acknowledge_alerts,
    "resolve_alerts": lifecycle.resolve_alerts,
    "apply_alert_actions": lifecycle.apply_alert_actions,
    # maintenance
    "hourly_rollup": maintenance.hourly_rollup,
    "upsert_rollup": maintenance.upsert_rollup,
    "apply_retention": maintenance.apply_retention,
    "incremental_sync": maintenance.incremental_sync,
    # jobs on top of the tables, which stay as they are
    "refresh_dashboard": refresh.refresh_dashboard,
    "store_tables_by_day": upkeep.store_tables_by_day,
    "expire_idle_sessions": upkeep.expire_idle_sessions,
    "remove_repeated_events": upkeep.remove_repeated_events,
    "raise_security_alerts": upkeep.raise_security_alerts,
    "export_events_range": exports.export_events_range,
    # replays and reports
    "check_stored_tables": findings.check_stored_tables,
    "breached_accounts": findings.breached_accounts,
    "misused_sessions": findings.misused_sessions,
    "alert_response_times": findings.alert_response_times,
    "usage_history": findings.usage_history,
    "account_lockouts": upkeep.account_lockouts,
    "api_endpoint_report": upkeep.api_endpoint_report,
    # streams run to the end of the available input
    "stream_ingest_events": streams.stream_ingest_events,
    "stream_auth_trends": streams.stream_auth_trends,
    "stream_auth_trends_minute": streams.stream_auth_trends_minute,
    "stream_suspicious_ips": streams.stream_suspicious_ips,
    "stream_hourly_rollup": streams.stream_hourly_rollup,
    "stream_alert_actions": streams.stream_alert_actions,
}
