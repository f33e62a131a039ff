"""Bucket labels, dates and hours are UTC whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from authlens.functions.timewin import hour_start, label, utc_date


def test_labels_are_utc_in_any_session_zone(spark):
    moment = datetime(2025, 3, 30, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(moment,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(label("t", "yyyy-MM-dd HH:mm").alias("l"),
                            utc_date("t").cast("string").alias("d"),
                            F.unix_micros(hour_start("t")).alias("h")).collect()[0]
            assert row.l == "2025-03-30 23:30" and row.d == "2025-03-30"
            assert row.h == int(datetime(2025, 3, 30, 23, tzinfo=timezone.utc).timestamp()) * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
