"""Property test: for random small command logs, the reduced lifecycle update
equals applying the commands one by one (the log order is shuffled, so any
arrival order must give the same table)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from authlens.operators import lifecycle
from authlens.schemas import ALERT_ACTIONS, ALERTS
from tests.test_lifecycle import replay_alerts

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
STATUSES = ["active", "acknowledged", "resolved", "Active"]

command = st.tuples(st.integers(1, 4), st.integers(0, 5),
                    st.sampled_from(["acknowledge", "resolve", "escalate"]),
                    st.sampled_from(["amy", "bob", "", None]))


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(statuses=st.lists(st.sampled_from(STATUSES), min_size=3, max_size=3),
       log=st.lists(command, max_size=10), seed=st.integers(0, 1000))
def test_reduced_update_equals_replay(spark, statuses, log, seed):
    alerts = [dict(zip(ALERTS.fieldNames(), (i + 1, f"a{i}", "X", "critical", "t", None, None, s,
                                             T0, None, None, None, None, None)))
              for i, s in enumerate(statuses)]
    cmds = [dict(zip(ALERT_ACTIONS.fieldNames(),
                     (f"c{n:02d}", T0 + timedelta(minutes=m), target, action, actor)))
            for n, (target, m, action, actor) in enumerate(log)]
    random.Random(seed).shuffle(cmds)
    a_df = spark.createDataFrame([tuple(a.values()) for a in alerts], ALERTS)
    c_df = spark.createDataFrame([tuple(c.values()) for c in cmds], ALERT_ACTIONS)
    table, refused = lifecycle.apply_alert_actions(a_df, c_df)
    want, want_refused = replay_alerts(
        [{**a, "triggered_at": a["triggered_at"].replace(tzinfo=None)} for a in alerts],
        [{**c, "cmd_ts": c["cmd_ts"].replace(tzinfo=None)} for c in cmds],
        ("acknowledge", "resolve"))
    got = {r.id: r.asDict() for r in table.collect()}
    assert got == want
    other = {c["cmd_id"] for c in cmds if c["action"] not in ("acknowledge", "resolve")}
    got_refused = {r.cmd_id: r.reason for r in refused.collect()}
    assert set(other) <= set(got_refused)
    assert {k: v for k, v in got_refused.items() if k not in other} == want_refused
