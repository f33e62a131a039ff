"""Command line: run a named plan, or one of the write jobs.

    python -m authlens list
    python -m authlens run security_ips --tables /data/identity --param period=week --show 20
    python -m authlens run auth_trends --tables /data/identity --param period=day \\
        --param as_of=2025-03-31T00:00:00Z --out /reports/trends --format csv
    python -m authlens ingest --posts /incoming/event_posts --store /warehouse
    python -m authlens requests sessions --requests /incoming/session_posts --store /warehouse
    python -m authlens commands apply_alert_actions --commands /incoming/alert_actions \\
        --store /warehouse
    python -m authlens refresh --posted /incoming --store /warehouse --as-of 2025-03-31T00:00:00Z
    python -m authlens rollup --store /warehouse --as-of 2025-03-31T00:00:00Z
    python -m authlens retention --store /warehouse --as-of 2025-03-31T00:00:00Z
    python -m authlens sync --store /warehouse --since 2025-03-30T00:00:00Z
    python -m authlens export events csv --tables /data/identity --out /exports

Parameters given as ``--param name=value`` are passed to the plan; values that
read as integers become integers, ISO date-times become instants.  Results are
written with Spark (``--out``) or shown (``--show``); nothing is collected
beyond the rows shown.
"""

from __future__ import annotations

import argparse
import re
import sys

from authlens.functions.timewin import instant
from authlens.schemas import (
    ALERT_ACTIONS, ALERT_POSTS, EVENT_POSTS, SESSION_ENDS, SESSION_POSTS,
)
from authlens.session import build_session

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def parse_value(text: str):
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    if ISO.match(text):
        return instant(text)
    return text


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items or []:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs name=value, got {item!r}")
        params[name] = parse_value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="authlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named plans")
    run = sub.add_parser("run", help="run a named plan")
    run.add_argument("plan")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[])
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0)
    ing = sub.add_parser("ingest", help="validate and store posted events")
    ing.add_argument("--posts", required=True)
    ing.add_argument("--store", required=True)
    req = sub.add_parser("requests", help="validate session-open or alert-create requests")
    req.add_argument("kind", choices=["sessions", "alerts"])
    req.add_argument("--requests", required=True)
    req.add_argument("--store", required=True)
    cmd = sub.add_parser("commands", help="apply lifecycle commands")
    cmd.add_argument("operation", choices=["end_sessions", "acknowledge_alerts",
                                           "resolve_alerts", "apply_alert_actions"])
    cmd.add_argument("--commands", required=True)
    cmd.add_argument("--store", required=True)
    fresh = sub.add_parser("refresh", help="take in all posts and commands at once and show the dashboard's headline")
    fresh.add_argument("--posted", required=True, help="folder of the posted requests and commands")
    fresh.add_argument("--store", required=True)
    fresh.add_argument("--as-of", required=True)
    for name in ("rollup", "retention", "expire-idle", "raise-alerts"):
        job = sub.add_parser(name)
        job.add_argument("--store", required=True)
        job.add_argument("--as-of", required=True)
    sync = sub.add_parser("sync", help="extract the next slice of new events")
    sync.add_argument("--store", required=True)
    sync.add_argument("--since", required=True)
    sync.add_argument("--max-events", type=int, default=10_000)
    exp = sub.add_parser("export", help="write an export file")
    exp.add_argument("kind", choices=["events", "sessions", "alerts"])
    exp.add_argument("fmt", choices=["json", "csv"])
    exp.add_argument("--tables", required=True)
    exp.add_argument("--out", required=True)
    exp.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    if args.command == "list":
        from authlens.plans.catalog import PLANS
        print("\n".join(sorted(PLANS)))
        return 0

    spark = build_session("authlens")
    if args.command == "run":
        from authlens.plans.catalog import PLANS
        if args.plan not in PLANS:
            raise SystemExit(f"unknown plan {args.plan!r}; see `python -m authlens list`")
        df = PLANS[args.plan](spark, args.tables, **parse_params(args.param))
        if args.out:
            (df.write.mode("overwrite").option("header", "true")
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .format(args.format).save(args.out))
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
        return 0

    from authlens.sources.store import TableStore
    store = TableStore(spark, getattr(args, "store", None) or args.out)
    if args.command == "ingest":
        from authlens.plans.ingest import run_event_ingest
        print(run_event_ingest(spark, spark.read.schema(EVENT_POSTS).parquet(args.posts), store))
    elif args.command == "requests":
        from authlens.plans.ingest import run_open_alerts, run_open_sessions
        if args.kind == "sessions":
            posts = spark.read.schema(SESSION_POSTS).parquet(args.requests)
            print(run_open_sessions(spark, posts, store))
        else:
            posts = spark.read.schema(ALERT_POSTS).parquet(args.requests)
            print(run_open_alerts(spark, posts, store))
    elif args.command == "commands":
        from authlens.plans.lifecycle import run_commands
        schema = SESSION_ENDS if args.operation == "end_sessions" else ALERT_ACTIONS
        print(run_commands(spark, store, args.operation,
                           spark.read.schema(schema).parquet(args.commands)))
    elif args.command == "refresh":
        from authlens.plans.refresh import Incoming, run_refresh, stored_overview
        run_refresh(store, Incoming.read(spark, args.posted))
        stored_overview(store, instant(args.as_of)).show(truncate=False)
    elif args.command == "expire-idle":
        from authlens.plans.upkeep import run_expire_idle_sessions
        print({"version": run_expire_idle_sessions(store, instant(args.as_of))})
    elif args.command == "raise-alerts":
        from authlens.plans.upkeep import run_raise_security_alerts
        run_raise_security_alerts(store, instant(args.as_of)).show(truncate=False)
    elif args.command == "rollup":
        from authlens.plans.maintenance import run_rollup
        print(run_rollup(spark, store.read("auth_events"), store, instant(args.as_of)))
    elif args.command == "retention":
        from authlens.plans.maintenance import run_retention
        run_retention(spark, store, instant(args.as_of)).show(truncate=False)
    elif args.command == "sync":
        from authlens.plans.maintenance import run_incremental_sync
        print(run_incremental_sync(spark, store.read("auth_events"), store,
                                   instant(args.since), args.max_events))
    elif args.command == "export":
        from authlens.plans.exports import export
        print(export(spark, args.tables, args.out, args.kind, args.fmt,
                     **parse_params(args.param)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
