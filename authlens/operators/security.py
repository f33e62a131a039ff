"""Alerts derived from failed sign-ins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.ids import name_uuid
from authlens.functions.timewin import SECURITY_PERIODS, instant, look_back, period_length, ts
from authlens.schemas import ALERTS

SOURCE = "failed-sign-in-watch"
# Least failures, alert type and title per kind of subject.
WATCHED = {
    "client_ip": (5, "FAILED_SIGN_INS_FROM_ADDRESS", "Many failed sign-ins from one address"),
    "user_id": (3, "FAILED_SIGN_INS_OF_USER", "Many failed sign-ins of one user"),
}
# An alert is critical from this many times the least number of failures on.
CRITICAL_FACTOR = 10


def failing_subjects(events: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """Every address and user with suspiciously many failures in the period, as alerts
    to raise.  Both are counted in one pass; a busy subject is combined map-side."""
    failed = look_back(events, "timestamp", as_of, period_length(period, SECURITY_PERIODS)).where(F.col("status") == "failure")
    subjects = failed.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("subject_type"), F.col(kind).alias("subject")) for kind in WATCHED])).alias("s")).select("s.*")
    counts = subjects.where("subject IS NOT NULL").groupBy("subject_type", "subject").agg(F.count(F.lit(1)).alias("failure_count"))
    pick = lambda place: F.create_map(*[F.lit(x) for kind, rule in WATCHED.items() for x in (kind, rule[place])])[F.col("subject_type")]
    least = pick(0)
    return counts.where(F.col("failure_count") >= least).select(
        "subject_type", "subject", "failure_count",
        name_uuid("failed-sign-ins", F.col("subject_type"), F.col("subject"), F.lit(instant(as_of).isoformat())).alias("alert_id"),
        pick(1).alias("alert_type"),
        F.when(F.col("failure_count") >= least * CRITICAL_FACTOR, "critical").otherwise("warning").alias("severity"),
        pick(2).alias("title"), F.lit("active").alias("status"), ts(as_of).alias("triggered_at"))


def without_open_alerts(raised: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts to raise for subjects that have no unresolved one from here."""
    subject = F.from_json("metadata", "subject_type string, subject string")
    still_open = alerts.where((F.col("source") == SOURCE) & (F.col("status") != "resolved")).select(subject.alias("s")).select("s.*")
    return raised.join(still_open, ["subject_type", "subject"], "left_anti").select(raised.columns)


def stored_alerts(raised: DataFrame) -> DataFrame:
    """The raised alerts as rows of the alerts table, but for the row id."""
    values = {"source": F.lit(SOURCE), "metadata": F.to_json(F.struct("subject_type", "subject", "failure_count")),
              "description": F.concat(F.col("failure_count").cast("string"), F.lit(" failed sign-ins: "), F.col("subject"))}
    return raised.select(*[
        values.get(f.name, F.col(f.name) if f.name in raised.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in ALERTS.fields if f.name != "id"])
