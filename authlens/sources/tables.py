"""Typed scans of the analytics tables.

A table named ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of parquet files).  ``base_dir`` may also be the folder of a table store, or
of tables stored by day, so that reports see what the jobs stored.  Scans use the explicit schema from
:mod:`authlens.schemas`, so Catalyst prunes columns and pushes filters straight
into the parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from authlens.schemas import TABLES, TIME_COLUMN
from authlens.sources.days import DayTable
from authlens.sources.store import TableStore


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of table ``name`` under ``base_dir`` with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    try:
        return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        store = TableStore(spark, base_dir)
        if store.exists(name):
            return store.read(name, TABLES[name])
        days = DayTable(spark, f"{store.root}/{name}", TABLES[name], TIME_COLUMN[name]) if name in TIME_COLUMN else None
        if days is None or not days.exists():
            raise
        return days.read()


def stream_path(base_dir: str, name: str) -> str:
    """Source path of table ``name`` as a stream: a one-entry glob, so the
    file source accepts the table whether it is one file or a folder of files
    (new files arriving in the folder are picked up by later triggers)."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of table ``name`` under ``base_dir`` with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(base_dir, name))
