"""Signs of misuse in the event log, and checks and histories of the stored tables."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.outcomes import rate
from authlens.functions.timewin import utc_date
from authlens.operators.rollup import METRIC_KEY
from authlens.schemas import ALERT_SEVERITIES, ALERT_STATUSES, EVENT_STATUSES, SESSION_STATUSES

# Per stored table: the columns that must be unique together, and allowed values.
RULES = {
    "auth_events": (["event_id"], {"status": EVENT_STATUSES}),
    "auth_sessions": (["session_id"], {"status": SESSION_STATUSES}),
    "api_access_logs": (["request_id"], {}),
    "alerts": (["alert_id"], {"status": ALERT_STATUSES, "severity": ALERT_SEVERITIES}),
    "metrics_hourly": ([*METRIC_KEY], {}),
}


def broken_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and rule it breaks: ``table_name``, ``row_id``, ``rule``.
    Keys are counted first, so only rows of repeated keys are joined."""
    found = []
    for name, df in tables.items():
        keys, allowed = RULES[name]
        row = lambda rows, rule: rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"))
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        found.append(row(df.join(repeated, same, "left_semi"), "unique"))
        found += [row(df.where(~F.coalesce(F.col(c).isin(*values), F.lit(False))), c) for c, values in allowed.items()]
    return reduce(DataFrame.unionByName, found)


def breached_accounts(events: DataFrame, window: timedelta = timedelta(hours=1), min_failures: int = 5) -> DataFrame:
    """Successful sign-ins from an address with at least ``min_failures`` failures in the
    ``window`` before, per address and user.

    An address's events are cut into spans of the window's length.  Failures go to
    their own span and the next one, so a busy address is counted by many tasks.
    """
    length = window // timedelta(microseconds=1)
    at = F.unix_micros("timestamp")
    rows = events.where(F.col("client_ip").isNotNull() & F.col("timestamp").isNotNull()).select(
        "client_ip", "user_id", at.alias("at"), F.floor(at / length).alias("span"), "status")
    failed = rows.where("status = 'failure'").groupBy("client_ip", "span", "at").agg(F.count(F.lit(1)).alias("n")).select(
        "client_ip", F.explode(F.array("span", F.col("span") + 1)).alias("span"), "at", "n", F.lit(None).cast("string").alias("user_id"))
    good = rows.where("status = 'success' AND user_id IS NOT NULL").select("client_ip", "span", "at", F.lit(0).alias("n"), "user_id")
    before = Window.partitionBy("client_ip", "span").orderBy("at").rangeBetween(-length, -1)
    breaches = failed.unionByName(good).withColumn("failures", F.sum("n").over(before)).where(
        F.col("user_id").isNotNull() & (F.col("failures") >= min_failures))
    return breaches.groupBy("client_ip", "user_id").agg(
        F.count(F.lit(1)).alias("breaches"), F.timestamp_micros(F.min("at")).alias("first_breach"),
        F.timestamp_micros(F.max("at")).alias("last_breach"), F.max("failures").alias("max_failures"))


def misused_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions with events of another user than the one who opened them.  Events are
    reduced to one row per session, user and address before they are joined."""
    used = events.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()).groupBy(
        "session_id", F.col("user_id").alias("other"), "client_ip").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    foreign = sessions.select("id", "session_id", "user_id").join(used, "session_id").where("other != user_id")
    return foreign.groupBy("id", "session_id", "user_id").agg(
        F.count_distinct("other").alias("other_users"), F.count_distinct("client_ip").alias("other_ips"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def alert_response_times(alerts: DataFrame) -> DataFrame:
    """Per alert type and severity: alerts, open ones, and the exact median time in
    seconds until an alert was picked up and until it was resolved."""
    seconds = lambda end: (F.unix_micros(end) - F.unix_micros("triggered_at")) / 1e6
    picked_up = F.least("acknowledged_at", "resolved_at")  # skips nulls
    return alerts.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("status").isin("active", "acknowledged")).alias("open_alerts"),
        F.percentile(seconds(picked_up), 0.5).alias("median_response_s"),
        F.percentile(seconds(F.col("resolved_at")), 0.5).alias("median_resolution_s"))


def usage_history(metrics: DataFrame) -> DataFrame:
    """Daily sign-ins, overall and per application and realm, from hourly metrics with
    one row per key."""
    value = lambda name: F.sum(F.when(F.col("metric_name") == name, F.col("metric_value"))).alias(name)
    return (metrics.where("metric_type = 'auth'").groupBy(utc_date("hour_timestamp").alias("day"), "dimension", "dimension_value")
            .agg(value("total"), value("success"), value("failure"))
            .withColumn("success_rate", rate("success", F.nullif("total", F.lit(0.0)), 2, None))
            .withColumn("success_rate", F.when(F.col("total") == 0, F.lit(100.0)).otherwise(F.col("success_rate"))))
