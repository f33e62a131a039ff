"""Lifecycle commands against SQL statements and against a command-by-command
replay in plain Python; refusal reasons; idempotent jobs."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from authlens.operators import lifecycle
from authlens.plans import lifecycle as plans
from authlens.schemas import ALERTS
from authlens.sources import read_table
from authlens.sources.store import TableStore
from tests.compare import assert_same, sorted_rows

PLANS = {"end_sessions": plans.end_sessions, "acknowledge_alerts": plans.acknowledge_alerts,
         "resolve_alerts": plans.resolve_alerts, "apply_alert_actions": plans.apply_alert_actions}


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, name, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    assert_same(PLANS[name](spark, base), con, plans.oracle_statements()[name])


def replay_alerts(alerts, actions, allowed):
    """Apply commands one at a time in (cmd_ts, cmd_id) order."""
    state = {a["id"]: dict(a) for a in alerts}
    refused = {}
    for c in sorted(actions, key=lambda c: (c["cmd_ts"], c["cmd_id"])):
        a = state.get(c["alert_row_id"])
        if c["action"] not in allowed:
            continue
        if not c["actor"]:
            refused[c["cmd_id"]] = "actor_required"
        elif a is None:
            refused[c["cmd_id"]] = "unknown_id"
        elif c["action"] == "acknowledge" and a["status"] == "active":
            a.update(status="acknowledged", acknowledged_at=c["cmd_ts"], acknowledged_by=c["actor"])
        elif c["action"] == "resolve" and a["status"] in ("active", "acknowledged"):
            a.update(status="resolved", resolved_at=c["cmd_ts"], resolved_by=c["actor"])
        else:
            refused[c["cmd_id"]] = "not_active" if c["action"] == "acknowledge" else "not_open"
    return state, refused


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("op,allowed", [("acknowledge_alerts", ("acknowledge",)),
                                        ("resolve_alerts", ("resolve",)),
                                        ("apply_alert_actions", ("acknowledge", "resolve"))])
def test_alert_commands_equal_sequential_replay(spark, sf_dir, odd_dir, which, op, allowed):
    base = sf_dir if which == "sf" else odd_dir
    alerts = read_table(spark, base, "alerts")
    actions = read_table(spark, base, "alert_actions")
    table, refused = getattr(lifecycle, op)(alerts, actions)
    want, want_refused = replay_alerts([r.asDict() for r in alerts.collect()],
                                       [r.asDict() for r in actions.collect()], allowed)
    got = {r.id: r.asDict() for r in table.collect()}
    assert got == want
    assert {r.cmd_id: r.reason for r in refused.collect()} == want_refused


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_end_sessions_equal_sequential_replay(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    sessions = read_table(spark, base, "auth_sessions")
    ends = read_table(spark, base, "session_ends")
    table, refused = lifecycle.end_sessions(sessions, ends)
    state = {r.id: r.asDict() for r in sessions.collect()}
    want_refused = {}
    for c in sorted((r.asDict() for r in ends.collect()), key=lambda c: (c["cmd_ts"], c["cmd_id"])):
        s = state.get(c["session_row_id"])
        if s is None:
            want_refused[c["cmd_id"]] = "unknown_id"
        elif s["status"] == "active":
            s.update(status="ended", ended_at=c["cmd_ts"])
        else:
            want_refused[c["cmd_id"]] = "not_active"
    assert {r.id: r.asDict() for r in table.collect()} == state
    assert {r.cmd_id: r.reason for r in refused.collect()} == want_refused


def test_mixed_log_on_one_alert(spark):
    # Alerts, actors and commands made up for the test.
    t = lambda m: datetime(2025, 3, 30, 10, m, tzinfo=timezone.utc)
    alerts = spark.createDataFrame(
        [(1, "a1", "X", "critical", "t", None, None, "active", t(0), None, None, None, None, None),
         (2, "a2", "X", "info", "t", None, None, "acknowledged", t(0), t(1), "ann", None, None,
          None)], ALERTS)
    actions = spark.createDataFrame([
        ("c1", t(5), 1, "resolve", "bob"), ("c0", t(5), 1, "acknowledge", "amy"),
        ("c2", t(3), 1, "acknowledge", ""), ("c3", t(9), 2, "acknowledge", "cy"),
        ("c4", t(8), 2, "resolve", "dee"), ("c5", t(1), 7, "resolve", "eve"),
        ("c6", t(2), 1, "escalate", "fay")],
        "cmd_id string, cmd_ts timestamp, alert_row_id bigint, action string, actor string")
    table, refused = lifecycle.apply_alert_actions(alerts, actions)
    rows = {r.id: r for r in table.collect()}
    assert (rows[1].status, rows[1].acknowledged_by, rows[1].resolved_by) == (
        "resolved", "amy", "bob")
    assert (rows[2].status, rows[2].acknowledged_by, rows[2].resolved_by) == (
        "resolved", "ann", "dee")
    assert {r.cmd_id: r.reason for r in refused.collect()} == {
        "c2": "actor_required", "c3": "not_active", "c5": "unknown_id", "c6": "unknown_action"}


def test_jobs_are_idempotent(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    store.replace("alerts", read_table(spark, sf_dir, "alerts"))
    store.replace("auth_sessions", read_table(spark, sf_dir, "auth_sessions"))
    actions = read_table(spark, sf_dir, "alert_actions")
    ends = read_table(spark, sf_dir, "session_ends")
    plans.run_commands(spark, store, "apply_alert_actions", actions)
    plans.run_commands(spark, store, "end_sessions", ends)
    once_a = sorted_rows(store.read("alerts"))
    once_s = sorted_rows(store.read("auth_sessions"))
    assert once_a == sorted_rows(plans.apply_alert_actions(spark, sf_dir))
    plans.run_commands(spark, store, "apply_alert_actions", actions)
    plans.run_commands(spark, store, "end_sessions", ends)
    assert sorted_rows(store.read("alerts")) == once_a
    assert sorted_rows(store.read("auth_sessions")) == once_s
    assert store.versions("alerts") == [1, 2, 3]
    refused = store.read("end_sessions_refused")
    applied = store.read("end_sessions_applied")
    assert refused.count() > 0 and applied.count() > 0
    assert refused.count() + applied.count() == ends.count()
    assert refused.select("cmd_id").distinct().count() == refused.count()


class Stopping(TableStore):
    """Fails just before it writes one of the tables."""

    stop_before = ""

    def write(self, name, *more, **named):
        if name == self.stop_before:
            raise RuntimeError("stopped")
        super().write(name, *more, **named)


@pytest.mark.parametrize("stop_before", ["acknowledge_alerts_refused", "acknowledge_alerts_applied", "alerts"])
def test_a_stopped_job_loses_nothing_when_another_one_comes_between(spark, sf_dir, scratch_dir, stop_before):
    actions = read_table(spark, sf_dir, "alert_actions")
    found = []
    for folder in ("clean", "stopped"):
        store = Stopping(spark, f"{scratch_dir}/{folder}")
        store.replace("alerts", read_table(spark, sf_dir, "alerts"))
        if folder == "stopped":
            store.stop_before = stop_before
            with pytest.raises(RuntimeError):
                plans.run_commands(spark, store, "acknowledge_alerts", actions)
            store.stop_before = ""
        plans.run_commands(spark, store, "resolve_alerts", actions.where("alert_row_id % 2 = 0"))
        plans.run_commands(spark, store, "acknowledge_alerts", actions)
        found.append([sorted_rows(store.read(t)) for t in ("alerts", "acknowledge_alerts_refused", "acknowledge_alerts_applied")])
    assert found[0] == found[1]
    assert all(found[0])
