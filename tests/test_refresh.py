"""The refresh job against SQL over the posted and stored rows, and after stops."""

from __future__ import annotations

from datetime import timedelta

import pytest

from authlens.plans import TABLES_AS_OF, dashboard, ingest, lifecycle, refresh
from authlens.plans.sqltext import render
from authlens.sources.store import TableStore
from tests.compare import duck_rows, spark_rows

WRITES = ["auth_events", "auth_sessions", "alert_request_quarantine"]
TABLES = ["auth_events", "auth_sessions", "alerts", "end_sessions_applied", "end_sessions_refused",
          "apply_alert_actions_applied", "apply_alert_actions_refused", "event_post_quarantine", "bulk_call_quarantine",
          "session_request_quarantine", "alert_request_quarantine"]


def expected(con):
    """The overview over the rows that each table should hold after the run."""
    new, after = ingest.oracle_statements(), lifecycle.oracle_statements()
    for table, parts, columns in (
            ("events", ["SELECT * REPLACE (timezone('UTC', \"timestamp\") AS \"timestamp\") FROM auth_events",
                        new["ingest_single_events"], new["ingest_bulk_events"]], '"timestamp", status'),
            ("sessions", [after["end_sessions"], new["open_sessions"]], "status"),
            ("open_alerts", [after["apply_alert_actions"], new["open_alerts"]], "status, severity")):
        con.execute(f"CREATE OR REPLACE TEMP TABLE {table} AS " + " UNION ALL ".join(f"SELECT {columns} FROM ({p})" for p in parts))
    sql = render(dashboard.DASHBOARD_OVERVIEW_SQL, day_start=TABLES_AS_OF - timedelta(days=1), hour_start=TABLES_AS_OF - timedelta(hours=1))
    for old, now in (("FROM auth_events", "FROM events"), ("FROM auth_sessions", "FROM sessions"), ("FROM alerts", "FROM open_alerts")):
        sql = sql.replace(old, now)
    return duck_rows(con, sql)


class Stopping(TableStore):
    """Fails just before it writes one of the tables."""

    stop_before = ""

    def write(self, name, *more, **named):
        if name == self.stop_before:
            raise RuntimeError("stopped")
        super().write(name, *more, **named)


def test_stops_and_repeated_runs_change_nothing(spark, odd_dir, duck_odd, scratch_dir):
    store = Stopping(spark, f"{scratch_dir}/store", tables=odd_dir)
    posted = refresh.Incoming.read(spark, odd_dir)
    before = spark_rows(refresh.stored_overview(store, TABLES_AS_OF))
    for store.stop_before in WRITES:
        with pytest.raises(RuntimeError):
            refresh.run_refresh(store, posted)
        assert spark_rows(refresh.stored_overview(store, TABLES_AS_OF)) == before
    store.stop_before = ""
    sizes = []
    for _ in range(2):
        refresh.run_refresh(store, posted)
        assert spark_rows(refresh.stored_overview(store, TABLES_AS_OF)) == expected(duck_odd) != before
        sizes.append({t: store.read(t).count() for t in TABLES})
    assert sizes[0] == sizes[1] and all(sizes[0].values())
    for table in ("auth_events", "auth_sessions", "alerts"):
        assert store.read(table).select("id").distinct().count() == sizes[0][table]
