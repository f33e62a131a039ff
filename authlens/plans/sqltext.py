"""Rendering of the SQL statements kept beside the plans.

Each plan module keeps, as a top-level constant, a plain SQL statement that
states the same result over the tables registered as views under their own
names; the tests run it in DuckDB and compare.  Placeholders are ``{name}``;
instants render as UTC ``TIMESTAMPTZ`` literals.
"""

from __future__ import annotations

from datetime import datetime

from authlens.functions.timewin import instant


def sql_value(value) -> str:
    if isinstance(value, datetime):
        return "TIMESTAMPTZ '" + instant(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if value is None:
        return "NULL"
    return str(value)


def render(template: str, **params) -> str:
    """Substitute rendered literals for the ``{name}`` placeholders."""
    return template.format(**{k: sql_value(v) for k, v in params.items()})


def utc_naive(sql: str, columns) -> str:
    """Wrap ``sql`` so its timestamp ``columns`` come out as zone-less UTC wall
    clock values, the form Spark hands back for its timestamps."""
    columns = list(columns)
    if not columns:
        return sql
    swaps = ", ".join(f"timezone('UTC', \"{c}\") AS \"{c}\"" for c in columns)
    return f"SELECT * REPLACE ({swaps}) FROM ({sql.strip()}) AS q"


def timestamp_columns(schema) -> list[str]:
    """Names of the timestamp fields of a StructType."""
    return [f.name for f in schema.fields if f.dataType.typeName() == "timestamp"]
