"""JSON and CSV export files.

An export is at most 10,000 rows already in their final order (a top-k), so it
is written as one file from one task: ``coalesce(1)`` keeps the order the
TakeOrderedAndProject produced, without another shuffle.

JSON: one object per line with every column, NULL written as ``null``.
CSV: a header line in column order, NULL as an empty field, RFC 4180 quoting
(fields with a comma, quote or line break are quoted, quotes doubled),
timestamps as ISO-8601 text with microseconds; an empty result is an empty file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as JSON lines into folder ``path``; returns the folder."""
    (rows.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", ISO_TIMESTAMP)
     .json(path))
    return path


def write_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as one CSV file into folder ``path``; returns the folder.

    The header is suppressed when there is no row, so an empty export is an
    empty file (checking for a first row reads at most one row of the top-k).
    """
    has_rows = not rows.isEmpty()
    (rows.coalesce(1).write.mode("overwrite")
     .option("header", "true" if has_rows else "false")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .option("timestampFormat", ISO_TIMESTAMP)
     .csv(path))
    return path
