"""Load, errors and response times of the service's endpoints, from the access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.timewin import utc_date


def endpoint_pattern(endpoint: str | Column) -> Column:
    """A path without its query, with ':id' for each segment of digits only."""
    return F.regexp_replace(F.substring_index(endpoint, "?", 1), r"(?<=/)[0-9]+(?=/|\z)", ":id")


def api_endpoint_report(logs: DataFrame, percent: int = 95) -> DataFrame:
    """Per UTC day, method and endpoint: requests, client and server errors, mean and
    exact ``percent``-th percentile of the known response times.

    Requests are first counted per response time.  What is ranked afterwards are
    distinct times, so a polled endpoint is no larger a group than any other.
    """
    group = ["day", "method", "endpoint"]
    errors = lambda low: F.count_if(F.col("status_code").between(low, low + 99))
    per_time = logs.select(
        utc_date("timestamp").alias("day"), "method", endpoint_pattern("endpoint").alias("endpoint"), "status_code",
        "response_time_ms").groupBy(*group, "response_time_ms").agg(
        F.count(F.lit(1)).alias("n"), errors(400).alias("client"), errors(500).alias("server"))
    known = F.when(F.col("response_time_ms").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("response_time_ms")
    ranked = per_time.select("*", F.sum(known).over(up_to).alias("up_to"), F.sum(known).over(whole).alias("known"))
    enough = (F.col("up_to") * 100 >= F.col("known") * percent) & F.col("response_time_ms").isNotNull()
    total = F.sum(F.col("response_time_ms").cast("long") * F.col("n"))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum("client").alias("client_errors"), F.sum("server").alias("server_errors"),
        (total.cast("double") / F.nullif(F.max("known"), F.lit(0))).alias("avg_response_ms"),
        F.min(F.when(enough, F.col("response_time_ms"))).alias(f"p{percent}_response_ms"))
