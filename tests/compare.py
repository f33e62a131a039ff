"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is not None, str(type(v)), v) for v in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False, columns=None):
    """Rows of ``df`` equal the rows of ``sql`` (as a multiset unless ordered)."""
    got, want = spark_rows(df), duck_rows(con, sql)
    if columns is not None:
        assert df.columns == list(columns), df.columns
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def sorted_rows(df):
    """Rows of ``df`` in a canonical order (NULLs sort apart from values)."""
    return sorted(spark_rows(df), key=_key)
