"""Laying tables out by day for partition pruning.

A large event table is best stored partitioned by the UTC date of its time
column (``<time column>_day``).  The window and range filters of
:mod:`authlens.functions.timewin` add the matching date bounds whenever that
column is present, so a 24-hour report lists and reads one or two day folders
instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from authlens.functions.timewin import day_column, utc_date


def with_day(df: DataFrame, time_column: str) -> DataFrame:
    """``df`` with its UTC-date partition column."""
    return df.withColumn(day_column(time_column), utc_date(time_column))


def write_by_day(df: DataFrame, path: str, time_column: str, mode: str = "errorifexists"
                 ) -> None:
    """Write ``df`` partitioned by the date of ``time_column``.

    No shuffle: each task sorts its own rows by day and writes one file per
    day it holds, so a busy day is still written by many tasks in parallel.
    """
    day = day_column(time_column)
    (with_day(df, time_column).sortWithinPartitions(day)
     .write.mode(mode).partitionBy(day).parquet(path))
