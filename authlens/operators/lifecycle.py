"""Session and alert lifecycle commands applied to whole tables.

Commands are applied in (cmd_ts, cmd_id) order, each to the state the earlier
ones left.  Because every transition leaves a state the same command can no
longer act on, the outcome per target has a closed form: only the earliest
eligible command of each kind can take effect.  So the commands are reduced per
target with ``min`` over (cmd_ts, cmd_id) — a two-phase aggregate, immune to a
target that receives a flood of commands — and the reduced set is joined 1:1 to
the table.  Adaptive execution broadcasts the reduced commands when they are
small; otherwise both sides shuffle on the row id.

Each operator returns ``(table, refused)``: the whole table after the
commands, and every command that did not take effect with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.validation import non_empty

SESSION_COLUMNS = ("id", "session_id", "user_id", "username", "client_ip", "user_agent",
                   "realm", "application", "started_at", "last_activity", "ended_at",
                   "status", "metadata")
ALERT_COLUMNS = ("id", "alert_id", "alert_type", "severity", "title", "description", "source",
                 "status", "triggered_at", "acknowledged_at", "acknowledged_by", "resolved_at",
                 "resolved_by", "metadata")


def _first(cmds: DataFrame, target: str, name: str, *payload: str) -> DataFrame:
    """Earliest command per target by (cmd_ts, cmd_id), as struct column ``name``."""
    return cmds.groupBy(target).agg(
        F.min(F.struct("cmd_ts", "cmd_id", *payload)).alias(name))


def _refused(cmds: DataFrame, target: str, table: DataFrame, effective: DataFrame,
             reason_other: Column) -> DataFrame:
    """Commands that did not take effect: unknown target, or the ``reason_other``
    of a known target; ``effective`` holds the cmd_ids that did take effect."""
    known = (table.select(F.col("id").alias(target), F.col("status").alias("_status"))
             .join(cmds.select(target).distinct(), target, "left_semi"))
    return (cmds.join(effective, "cmd_id", "left_anti")
            .join(known, target, "left")
            .withColumn("reason", F.when(F.col("_status").isNull(), F.lit("unknown_id"))
                        .otherwise(reason_other))
            .drop("_status"))


def end_sessions(sessions: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """End active sessions: status 'ended', ended_at = time of the first command.

    Only a session whose status is exactly 'active' can be ended; later
    commands for it, commands for other statuses and unknown ids are refused.
    """
    first = _first(commands, "session_row_id", "cmd")
    joined = sessions.join(first.withColumnRenamed("session_row_id", "id"), "id", "left")
    ends = (F.col("status") == "active") & F.col("cmd").isNotNull()
    replace = {
        "ended_at": F.when(ends, F.col("cmd.cmd_ts")).otherwise(F.col("ended_at")),
        "status": F.when(ends, F.lit("ended")).otherwise(F.col("status")),
    }
    table = joined.select(*[replace[c].alias(c) if c in replace else F.col(c)
                            for c in SESSION_COLUMNS])
    effective = joined.where(ends).select(F.col("cmd.cmd_id").alias("cmd_id"))
    refused = _refused(commands, "session_row_id", sessions, effective, F.lit("not_active"))
    return table, refused


def _valid_actor() -> Column:
    return non_empty("actor")


_COMMAND = "struct<cmd_ts:timestamp,cmd_id:string,actor:string>"


def first_commands(commands: DataFrame,
                   actions: tuple[str, ...] = ("acknowledge", "resolve")) -> DataFrame:
    """Per alert, the earliest valid acknowledge and the earliest valid resolve.

    This is all the state a command log leaves behind: merging two of these
    (keeping the earlier of each) equals reducing both logs together, in any
    arrival order.
    """
    valid = commands.where(_valid_actor() & F.col("action").isin(*actions))

    def earliest(action: str) -> Column:
        if action not in actions:
            return F.lit(None).cast(_COMMAND)
        return F.min(F.when(F.col("action") == action, F.struct("cmd_ts", "cmd_id", "actor")))
    return valid.groupBy("alert_row_id").agg(earliest("acknowledge").alias("ack"),
                                             earliest("resolve").alias("res"))


def _transition(alerts: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts after the reduced commands, and the cmd_ids that took effect.

    From 'active' an acknowledge counts when it precedes the first resolve (or
    there is none); a resolve counts from 'active' or 'acknowledged'.
    """
    state = state.withColumnRenamed("alert_row_id", "id")
    joined = alerts.join(state, "id", "left")
    ack_ok = ((F.col("status") == "active") & F.col("ack").isNotNull()
              & (F.col("res").isNull()
                 | (F.struct("ack.cmd_ts", "ack.cmd_id") < F.struct("res.cmd_ts", "res.cmd_id"))))
    res_ok = F.col("status").isin("active", "acknowledged") & F.col("res").isNotNull()
    replace = {
        "status": F.when(res_ok, F.lit("resolved")).when(ack_ok, F.lit("acknowledged"))
        .otherwise(F.col("status")),
        "acknowledged_at": F.when(ack_ok, F.col("ack.cmd_ts")).otherwise(F.col("acknowledged_at")),
        "acknowledged_by": F.when(ack_ok, F.col("ack.actor")).otherwise(F.col("acknowledged_by")),
        "resolved_at": F.when(res_ok, F.col("res.cmd_ts")).otherwise(F.col("resolved_at")),
        "resolved_by": F.when(res_ok, F.col("res.actor")).otherwise(F.col("resolved_by")),
    }
    table = joined.select(*[replace[c].alias(c) if c in replace else F.col(c)
                            for c in ALERT_COLUMNS])
    taken = F.array(F.when(ack_ok, F.col("ack.cmd_id")), F.when(res_ok, F.col("res.cmd_id")))
    effective = joined.select(F.explode(F.array_except(
        taken, F.array(F.lit(None).cast("string")))).alias("cmd_id"))
    return table, effective


def apply_first_commands(alerts: DataFrame, state: DataFrame) -> DataFrame:
    """Alerts after the reduced state of :func:`first_commands`."""
    return _transition(alerts, state)[0]


def _alert_commands(alerts: DataFrame, commands: DataFrame, actions: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Shared body of the acknowledge / resolve / mixed operators."""
    table, effective = _transition(alerts, first_commands(commands, actions))
    invalid_reason = (F.when(~F.coalesce(_valid_actor(), F.lit(False)), F.lit("actor_required"))
                      .when(~F.col("action").isin(*actions), F.lit("unknown_action")))
    reason_other = F.when(F.col("action") == "acknowledge", F.lit("not_active")).otherwise(
        F.lit("not_open"))
    refused = (_refused(commands, "alert_row_id", alerts, effective, reason_other)
               .withColumn("reason", F.coalesce(invalid_reason, F.col("reason"))))
    return table, refused


def acknowledge_alerts(alerts: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acknowledge active alerts (commands with action 'acknowledge' only)."""
    return _alert_commands(alerts, commands.where(F.col("action") == "acknowledge"),
                           ("acknowledge",))


def resolve_alerts(alerts: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve active or acknowledged alerts (commands with action 'resolve' only)."""
    return _alert_commands(alerts, commands.where(F.col("action") == "resolve"), ("resolve",))


def apply_alert_actions(alerts: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a mixed acknowledge / resolve log in command order."""
    return _alert_commands(alerts, commands, ("acknowledge", "resolve"))
