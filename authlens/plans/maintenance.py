"""Table maintenance plans and jobs: hourly rollup and its upsert, retention,
incremental extraction of newly inserted events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.timewin import instant
from authlens.operators import rollup
from authlens.plans import TABLES_AS_OF
from authlens.plans.sqltext import render
from authlens.schemas import AUTH_EVENTS, METRICS_HOURLY
from authlens.sources import read_table
from authlens.sources.store import TableStore


def hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly metric rows of all stored events."""
    return rollup.hourly_rollup(read_table(spark, base_dir, "auth_events"))


HOURLY_ROLLUP_SQL = """
WITH e AS (SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS h, application, realm,
                  status, duration_ms FROM auth_events WHERE "timestamp" IS NOT NULL),
g AS (
  SELECT h, NULL AS dimension, NULL AS dimension_value, count(*) AS total,
         count(*) FILTER (WHERE status = 'success') AS success,
         count(*) FILTER (WHERE status = 'failure') AS failure, avg(duration_ms) AS avg_d
  FROM e GROUP BY h
  UNION ALL
  SELECT h, 'application', application, count(*), count(*) FILTER (WHERE status = 'success'),
         count(*) FILTER (WHERE status = 'failure'), avg(duration_ms)
  FROM e GROUP BY h, application
  UNION ALL
  SELECT h, 'realm', realm, count(*), count(*) FILTER (WHERE status = 'success'),
         count(*) FILTER (WHERE status = 'failure'), avg(duration_ms)
  FROM e GROUP BY h, realm),
m AS (
  SELECT 'total' AS metric_name, CAST(total AS DOUBLE) AS metric_value, * FROM g
  UNION ALL SELECT 'success', CAST(success AS DOUBLE), * FROM g
  UNION ALL SELECT 'failure', CAST(failure AS DOUBLE), * FROM g
  UNION ALL SELECT 'avg_duration_ms', avg_d, * FROM g WHERE avg_d IS NOT NULL)
SELECT 'auth' AS metric_type, metric_name, metric_value, CAST(dimension AS VARCHAR) AS dimension,
       CAST(dimension_value AS VARCHAR) AS dimension_value,
       h AS hour_timestamp
FROM m
"""


def upsert_rollup(spark: SparkSession, base_dir: str,
                  as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The metrics table after merging a fresh rollup stamped as_of."""
    new = rollup.hourly_rollup(read_table(spark, base_dir, "auth_events"))
    return rollup.upsert_rollup(read_table(spark, base_dir, "metrics_hourly"), new,
                                instant(as_of))


UPSERT_ROLLUP_SQL = """
WITH n AS ({rollup}),
u AS (SELECT metric_type, metric_name, metric_value, dimension, dimension_value,
             timezone('UTC', hour_timestamp) AS hour_timestamp,
             timezone('UTC', created_at) AS created_at, 0 AS is_new, id FROM metrics_hourly
      UNION ALL
      SELECT metric_type, metric_name, metric_value, dimension, dimension_value,
             hour_timestamp, timezone('UTC', {as_of}), 1, NULL FROM n),
r AS (SELECT *, row_number() OVER (
        PARTITION BY metric_type, metric_name, dimension, dimension_value, hour_timestamp
        ORDER BY created_at DESC, is_new DESC, id DESC NULLS LAST) AS rn FROM u)
SELECT metric_type, metric_name, metric_value, dimension, dimension_value, hour_timestamp,
       created_at
FROM r WHERE rn = 1
"""


def run_rollup(spark: SparkSession, events: DataFrame, store: TableStore,
               as_of: datetime) -> dict:
    """Merge the rollup of ``events`` into ``metrics_hourly`` of ``store``
    (an absent table counts as empty).

    The merged table is written as a new version (the version being read is
    never overwritten); running it twice gives the same table.
    """
    old = store.read("metrics_hourly", METRICS_HOURLY)
    merged = rollup.upsert_rollup(old, rollup.hourly_rollup(events), instant(as_of))
    numbered = merged.withColumn("id", F.xxhash64(*[F.col(c) for c in rollup.METRIC_KEY]))
    version = store.replace("metrics_hourly", numbered.select(
        "id", *rollup.ROLLUP_COLUMNS, "created_at"))
    return {"version": version}


def _retention_inputs(spark, base_dir):
    return {name: read_table(spark, base_dir, name) for name in rollup.RETENTION}


def apply_retention(spark: SparkSession, base_dir: str,
                    as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Kept and removed rows per table under the retention periods."""
    return rollup.apply_retention(_retention_inputs(spark, base_dir), instant(as_of))[0]


APPLY_RETENTION_SQL = """
SELECT 'auth_events' AS table_name,
       count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" >= {events}) AS kept_rows,
       count(*) FILTER (WHERE "timestamp" < {events}) AS removed_rows FROM auth_events
UNION ALL
SELECT 'auth_sessions', count(*) FILTER (WHERE started_at IS NULL OR started_at >= {sessions}),
       count(*) FILTER (WHERE started_at < {sessions}) FROM auth_sessions
UNION ALL
SELECT 'api_access_logs', count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" >= {logs}),
       count(*) FILTER (WHERE "timestamp" < {logs}) FROM api_access_logs
UNION ALL
SELECT 'alerts', count(*) FILTER (WHERE triggered_at IS NULL OR triggered_at >= {alerts}),
       count(*) FILTER (WHERE triggered_at < {alerts}) FROM alerts
UNION ALL
SELECT 'metrics_hourly',
       count(*) FILTER (WHERE hour_timestamp IS NULL OR hour_timestamp >= {metrics}),
       count(*) FILTER (WHERE hour_timestamp < {metrics}) FROM metrics_hourly
"""


def run_retention(spark: SparkSession, store: TableStore, as_of: datetime) -> DataFrame:
    """Rewrite each table of ``store`` with its kept rows (as a new version);
    returns the kept / removed report computed before the rewrite.  Tables
    the store does not hold are skipped."""
    tables = {name: store.read(name) for name in rollup.RETENTION if store.exists(name)}
    report, kept = rollup.apply_retention(tables, instant(as_of))
    for name, rows in kept.items():
        store.replace(name, rows)
    return report


# Mark of the extraction: events inserted after this instant.
SYNC_SINCE = datetime(2025, 3, 30, tzinfo=TABLES_AS_OF.tzinfo)
SYNC_MAX_EVENTS = 10_000


def incremental_sync(spark: SparkSession, base_dir: str, since: datetime = SYNC_SINCE,
                     max_events: int = SYNC_MAX_EVENTS) -> DataFrame:
    """The next slice of events inserted after ``since``, oldest first."""
    return rollup.incremental_slice(read_table(spark, base_dir, "auth_events"), instant(since),
                                    None, max_events).select(*AUTH_EVENTS.fieldNames())


INCREMENTAL_SYNC_SQL = """
SELECT * FROM auth_events WHERE created_at > {since} ORDER BY created_at, id LIMIT {max_events}
"""


def run_incremental_sync(spark: SparkSession, events: DataFrame, store: TableStore,
                         since: datetime, max_events: int = SYNC_MAX_EVENTS) -> dict:
    """Extract the next slice after the stored mark (``since`` on the first run).

    Events that were stored before the first run go by insertion time; those
    appended since follow by row id, so that late ones with an old ``created_at``
    are delivered too.  The slice is written under a folder named after the mark
    it starts from, then the new mark is stored.  A run stopped between the two
    writes is simply repeated: it starts from the same mark and rewrites the same
    slice, so no event is lost or delivered twice.
    """
    order = ("late", "created_us", "id")
    mark = store.read("sync_mark").orderBy(*map(F.desc, order)).first() if store.exists("sync_mark") else None
    if mark is not None:
        loaded, position = mark.loaded_id, [mark[c] for c in order]
    else:
        loaded = events.agg(F.max("id")).first()[0] or 0
        epoch = datetime(1970, 1, 1, tzinfo=TABLES_AS_OF.tzinfo)
        position = [False, (instant(since) - epoch) // timedelta(microseconds=1), 2**63 - 1]
    tag = "start" if mark is None else "_".join(str(int(x)) for x in position)
    folder = f"{store.root}/sync_slices/after={tag}"
    rollup.slice_after(events, loaded, *position, max_events).write.mode("overwrite").parquet(folder)
    written = spark.read.schema(events.schema).parquet(folder)
    last = written.agg(F.count("*").alias("n"), F.max(rollup.sync_position(loaded)).alias("at")).first()
    if last.n or mark is None:
        store.append("sync_mark", spark.createDataFrame(
            [(loaded, *(last["at"] or position))], "loaded_id bigint, late boolean, created_us bigint, id bigint"))
    return {"slice": folder, "events": last.n}


def oracle_statements(as_of: datetime = TABLES_AS_OF) -> dict[str, str]:
    as_of = instant(as_of)
    cut = {name: as_of - timedelta(days=days) for name, (days, _) in rollup.RETENTION.items()}
    from authlens.plans.sqltext import timestamp_columns, utc_naive
    return {
        "hourly_rollup": HOURLY_ROLLUP_SQL,
        "upsert_rollup": UPSERT_ROLLUP_SQL.format(rollup=HOURLY_ROLLUP_SQL,
                                                  as_of=render("{v}", v=as_of)),
        "apply_retention": render(APPLY_RETENTION_SQL, events=cut["auth_events"],
                                  sessions=cut["auth_sessions"], logs=cut["api_access_logs"],
                                  alerts=cut["alerts"], metrics=cut["metrics_hourly"]),
        "incremental_sync": utc_naive(render(INCREMENTAL_SYNC_SQL, since=SYNC_SINCE,
                                             max_events=SYNC_MAX_EVENTS),
                                      timestamp_columns(AUTH_EVENTS)),
    }
