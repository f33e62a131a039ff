"""Export jobs: select the rows of a time range and write them as a file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from authlens.functions.timewin import default_range, in_range
from authlens.plans import TABLES_AS_OF
from authlens.plans.listings import export_rows
from authlens.schemas import TABLES, TIME_COLUMN
from authlens.session import run_folder
from authlens.sources import read_table
from authlens.sources.exports import ISO_TIMESTAMP, write_csv, write_json
from authlens.sources.layout import with_day

# Start of the month that the range export covers by default.
RANGE_START = datetime(2025, 3, 1, tzinfo=TABLES_AS_OF.tzinfo)
EXPORT_TABLES = {"events": "auth_events", "sessions": "auth_sessions", "alerts": "alerts"}


def export(spark: SparkSession, base_dir: str, export_dir: str, kind: str, fmt: str,
           start=None, end=None, limit: int = 1000,
           as_of: datetime = TABLES_AS_OF) -> str:
    """Write the export of ``kind`` (events, sessions, alerts) as ``fmt`` (json,
    csv) into ``<export_dir>/<kind>.<fmt>``; returns that folder."""
    if kind not in EXPORT_TABLES or fmt not in ("json", "csv"):
        raise ValueError(f"unknown export {kind!r} / {fmt!r}")
    rows = export_rows(spark, base_dir, EXPORT_TABLES[kind], start, end, limit, as_of)
    target = f"{export_dir.rstrip('/')}/{kind}.{fmt}"
    return write_json(rows, target) if fmt == "json" else write_csv(rows, target)


def export_range(spark: SparkSession, base_dir: str, export_dir: str, kind: str, fmt: str,
                 start=None, end=None, as_of: datetime = TABLES_AS_OF) -> str:
    """Write every row of ``kind`` in [start, end] (no row limit) as ``fmt``
    files under ``<export_dir>/<kind>_range.<fmt>``, one folder per UTC date.

    For bulk extracts of any size: no sort and no single writer — each task
    writes its own rows into the date folders they belong to.
    """
    if kind not in EXPORT_TABLES or fmt not in ("json", "csv"):
        raise ValueError(f"unknown export {kind!r} / {fmt!r}")
    table = EXPORT_TABLES[kind]
    lo, hi = default_range(as_of, start, end)
    column = TIME_COLUMN[table]
    rows = with_day(in_range(read_table(spark, base_dir, table), column, lo, hi)
                    .select(*TABLES[table].fieldNames()), column)
    target = f"{export_dir.rstrip('/')}/{kind}_range.{fmt}"
    writer = (rows.write.mode("overwrite").partitionBy(f"{column}_day")
              .option("timestampFormat", ISO_TIMESTAMP))
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(target)
    else:
        (writer.option("header", "true").option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(target))
    return target


def read_range(spark: SparkSession, folder: str, kind: str, fmt: str) -> DataFrame:
    """The rows of a folder that :func:`export_range` wrote, with their UTC date as ``event_date``."""
    table = EXPORT_TABLES[kind]
    day = f"{TIME_COLUMN[table]}_day"
    reader = spark.read.schema(StructType([*TABLES[table].fields]).add(day, "date")).option("timestampFormat", ISO_TIMESTAMP)
    rows = reader.json(folder) if fmt == "json" else reader.options(header=True, quote='"', escape='"', multiLine=True).csv(folder)
    return rows.withColumnRenamed(day, "event_date")


def export_events_range(spark: SparkSession, base_dir: str, start=RANGE_START, end=TABLES_AS_OF,
                        fmt: str = "json") -> DataFrame:
    """Exports every event of a time range to files by date, in a new folder, and
    returns what the files hold."""
    folder = run_folder(spark, "export_events_range")
    return read_range(spark, export_range(spark, base_dir, folder, "events", fmt, start, end), "events", fmt)


EXPORT_EVENTS_RANGE_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM auth_events WHERE "timestamp" BETWEEN {start} AND {end}
"""
