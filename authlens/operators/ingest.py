"""Validated ingest of posted events, session-open and alert-create requests.

Every operator returns ``(accepted, rejected)``: accepted rows shaped as the
stored table (without the row id, which the append assigns), rejected rows as
posted plus an ``errors`` array naming the failed rules.  Redelivered copies
count once.  A redelivered request repeats its rows exactly, so rows equal on
the post key are equal throughout and ``distinct()`` removes the copies: a
hash aggregate keyed by the whole row, combined map-side, so even a key
delivered many times ships one row per task (``dropDuplicates`` on the key
would carry every other column through ``first()`` buffers, which forces a
sort-based aggregate).

Bulk calls are atomic: a call (all distinct rows sharing ``batch_id``) is
accepted whole or rejected whole.  The verdict is an aggregate per call
(distinct items, any invalid item) joined back to the rows on ``batch_id``;
adaptive execution broadcasts the verdicts when they are small and splits a
skewed call's rows across tasks when one call is huge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.ids import name_uuid
from authlens.functions.outcomes import blank_to_null
from authlens.functions.validation import (
    PLAIN_DIGITS, SIGNED_DIGITS, failed_rules, is_ip, non_empty, optional,
    optional_json_object, parse_instant, stored_json,
)
from authlens.schemas import ALERT_SEVERITIES, EVENT_STATUSES, INGESTED_EVENT_COLUMNS

MAX_BULK_EVENTS = 1000
MAX_TITLE_LENGTH = 255

def _split(df: DataFrame, rules: dict) -> tuple[DataFrame, DataFrame]:
    checked = df.withColumn("errors", failed_rules(rules))
    return checked.where(F.size("errors") == 0).drop("errors"), checked.where(
        F.size("errors") > 0)


def _valid_status() -> Column:
    return F.col("status").isin(*EVENT_STATUSES)


def single_event_rules() -> dict:
    """Rules of an event posted on its own."""
    return {
        "event_type_required": non_empty("event_type"),
        "status_invalid": F.coalesce(_valid_status(), F.lit(False)),
        "client_ip_invalid": optional("client_ip", is_ip("client_ip")),
        "duration_ms_invalid": optional("duration_ms", F.col("duration_ms").rlike(PLAIN_DIGITS)),
        "metadata_not_object": optional_json_object("metadata"),
    }


def _stored_event(duration: Column, timestamp: Column, client_ip: Column,
                  user_agent: Column) -> list:
    """Columns of a stored event built from an accepted post."""
    return [
        "batch_id", "item_no",
        name_uuid("auth-event", F.col("batch_id"), F.col("item_no")).alias("event_id"),
        "event_type", timestamp.alias("timestamp"),
        blank_to_null("user_id").alias("user_id"), blank_to_null("username").alias("username"),
        client_ip.alias("client_ip"), user_agent.alias("user_agent"),
        blank_to_null("realm").alias("realm"), blank_to_null("application").alias("application"),
        "status", blank_to_null("error_code").alias("error_code"),
        blank_to_null("error_message").alias("error_message"),
        blank_to_null("session_id").alias("session_id"),
        duration.alias("duration_ms"), stored_json("metadata").alias("metadata"),
        F.col("received_at").alias("created_at"),
    ]


def ingest_single_events(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate single posts; accepted ones shaped as stored events.

    Stored values: empty strings become NULL; a NULL client_ip takes the
    caller's address, a NULL or empty user_agent the caller's agent;
    duration 0 becomes NULL; timestamp and created_at are the receive time.
    """
    singles = posts.where(F.col("route") == "single").distinct()
    accepted, rejected = _split(singles, single_event_rules())
    duration = F.nullif(F.col("duration_ms").try_cast("int"), F.lit(0))
    out = accepted.select(*_stored_event(
        duration, F.col("received_at"),
        F.coalesce(F.col("client_ip"), F.col("request_ip")),
        F.coalesce(F.nullif(F.col("user_agent"), F.lit("")), F.col("request_agent"))))
    return out.select(*INGESTED_EVENT_COLUMNS), rejected


def bulk_verdicts(posts: DataFrame, max_events: int = MAX_BULK_EVENTS) -> DataFrame:
    """One row per bulk call: distinct items, invalid items, accepted flag, reason."""
    bulk = posts.where(F.col("route") == "bulk")
    rules = bulk_item_rules()
    invalid = ~(rules["event_type_required"] & rules["status_invalid"])
    per_call = bulk.groupBy("batch_id").agg(
        F.count_distinct("item_no").alias("events"),
        F.max(invalid.cast("int")).alias("_bad"),
        F.min("received_at").alias("received_at"))
    reason = (F.when(F.col("events") > max_events, F.lit("too_many_events"))
              .when(F.col("_bad") == 1, F.lit("invalid_event")))
    return per_call.select("batch_id", "received_at", "events",
                           reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def bulk_item_rules() -> dict:
    """The rules each event of a bulk call must meet."""
    return {"event_type_required": non_empty("event_type"),
            "status_invalid": F.coalesce(_valid_status(), F.lit(False))}


def ingest_bulk_events(posts: DataFrame, max_events: int = MAX_BULK_EVENTS,
                       atomic: bool = True) -> tuple[DataFrame, DataFrame]:
    """Bulk ingest: events of accepted calls, and the rejected calls.

    With ``atomic`` (the default) a call is accepted or rejected whole.
    Without it, calls within the size limit keep their valid events and only
    the invalid ones are rejected (rows with an ``errors`` array), for loading
    historical dumps where one bad row should not hold back its neighbours.

    Stored values: empty strings become NULL (no fallback to the caller's
    address or agent); duration is the text as an integer, NULL when 0 or not
    a whole number; timestamp is the posted instant, the receive time when
    missing or empty, NULL when unreadable.
    """
    verdicts = bulk_verdicts(posts, max_events)
    rows = posts.where(F.col("route") == "bulk").distinct()
    if atomic:
        kept = rows.join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi")
        rejected = verdicts.where(~F.col("accepted")).drop("accepted")
    else:
        sized = rows.join(verdicts.where(F.col("events") <= max_events).select("batch_id"),
                          "batch_id", "left_semi")
        kept, bad_rows = _split(sized, bulk_item_rules())
        oversized = verdicts.where(F.col("events") > max_events).drop("accepted")
        rejected = bad_rows.unionByName(
            rows.join(oversized.select("batch_id"), "batch_id", "left_semi")
            .withColumn("errors", F.array(F.lit("too_many_events"))))
    duration = F.nullif(F.when(F.col("duration_ms").rlike(SIGNED_DIGITS),
                               F.col("duration_ms").try_cast("int")), F.lit(0))
    timestamp = F.when(F.coalesce(F.col("timestamp"), F.lit("")) == "",
                       F.col("received_at")).otherwise(parse_instant("timestamp"))
    out = kept.select(*_stored_event(duration, timestamp, blank_to_null("client_ip"),
                                     blank_to_null("user_agent")))
    return out.select(*INGESTED_EVENT_COLUMNS), rejected


def session_rules() -> dict:
    return {
        "user_id_required": non_empty("user_id"),
        "client_ip_invalid": optional("client_ip", is_ip("client_ip")),
        "metadata_not_object": optional_json_object("metadata"),
    }


def open_sessions(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New active sessions from valid session-open requests."""
    unique = requests.distinct()
    accepted, rejected = _split(unique, session_rules())
    out = accepted.select(
        "request_id",
        name_uuid("auth-session", F.col("request_id")).alias("session_id"),
        "user_id", blank_to_null("username").alias("username"),
        F.coalesce(F.col("client_ip"), F.col("request_ip")).alias("client_ip"),
        F.coalesce(F.nullif(F.col("user_agent"), F.lit("")), F.col("request_agent"))
        .alias("user_agent"),
        blank_to_null("realm").alias("realm"), blank_to_null("application").alias("application"),
        F.col("received_at").alias("started_at"), F.col("received_at").alias("last_activity"),
        F.lit(None).cast("timestamp").alias("ended_at"), F.lit("active").alias("status"),
        stored_json("metadata").alias("metadata"))
    return out, rejected


def alert_rules() -> dict:
    return {
        "alert_type_required": non_empty("alert_type"),
        "severity_invalid": F.coalesce(F.col("severity").isin(*ALERT_SEVERITIES), F.lit(False)),
        "title_required": non_empty("title"),
        "title_too_long": F.coalesce(F.length("title") <= MAX_TITLE_LENGTH, F.lit(True)),
        "metadata_not_object": optional_json_object("metadata"),
    }


def open_alerts(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New active alerts from valid alert-create requests."""
    unique = requests.distinct()
    accepted, rejected = _split(unique, alert_rules())
    no_time = F.lit(None).cast("timestamp")
    no_text = F.lit(None).cast("string")
    out = accepted.select(
        "request_id", name_uuid("alert", F.col("request_id")).alias("alert_id"),
        "alert_type", "severity", "title",
        blank_to_null("description").alias("description"),
        blank_to_null("source").alias("source"), F.lit("active").alias("status"),
        F.col("received_at").alias("triggered_at"), no_time.alias("acknowledged_at"),
        no_text.alias("acknowledged_by"), no_time.alias("resolved_at"),
        no_text.alias("resolved_by"), stored_json("metadata").alias("metadata"))
    return out, rejected


def rule_counts(posts: DataFrame) -> DataFrame:
    """Data-quality report of single posts: how many were accepted, and how
    many failed each rule (a post failing several rules counts under each).

    One row per outcome: ``outcome`` is 'accepted' or the rule name, ``posts``
    the number of distinct posts.  The rejected posts' rule arrays are
    exploded and counted with a two-phase aggregate.
    """
    accepted, rejected = ingest_single_events(posts)
    ok = accepted.agg(F.count(F.lit(1)).alias("posts")).select(
        F.lit("accepted").alias("outcome"), "posts")
    failed = (rejected.select(F.explode("errors").alias("outcome"))
              .groupBy("outcome").agg(F.count(F.lit(1)).alias("posts")))
    return ok.unionByName(failed)
