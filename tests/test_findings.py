"""Misuse, table checks and histories against SQL."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from authlens.operators.findings import breached_accounts
from authlens.plans import findings
from tests.compare import assert_same, sorted_rows


@pytest.mark.parametrize("name", sorted(findings.oracle_statements()))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, name, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    assert_same(getattr(findings, name)(spark, base), con, findings.oracle_statements()[name])


def test_breaches_across_spans(spark):
    """Made-up sign-ins from two addresses, many at the same minute."""
    draw, start = random.Random(4), datetime(2025, 3, 9, tzinfo=timezone.utc)
    rows = [(draw.choice("xxy"), draw.choice(["ann", "bo", None]), start + timedelta(minutes=draw.randrange(600)),
             draw.choice(["failure", "failure", "success", "pending"])) for _ in range(400)]
    want = {}
    for ip, user, at, status in rows:
        n = sum(i == ip and s == "failure" and at - timedelta(hours=1) <= t < at for i, _, t, s in rows)
        if status == "success" and user and n >= 5:
            k, low, high, most = want.get((ip, user), (0, at, at, 0))
            want[ip, user] = k + 1, min(low, at), max(high, at), max(most, n)
    found = breached_accounts(spark.createDataFrame(rows, "client_ip string, user_id string, timestamp timestamp, status string"))
    flat = [(*key, k, low.replace(tzinfo=None), high.replace(tzinfo=None), most) for key, (k, low, high, most) in want.items()]
    assert sorted_rows(found) == sorted(flat) and want
