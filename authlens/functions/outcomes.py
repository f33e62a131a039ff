"""Outcome counts and rates over authentication events.

``status`` is compared exactly (case matters); ``pending`` counts only in the
total.  Conditional counts are sums of 0/1 so that a global aggregate over no
rows yields NULL, like SQL's SUM, while COUNT(*) yields 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``; NULL over an empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def status_is(value: str, column: str = "status") -> Column:
    return F.col(column) == F.lit(value)


def successes(column: str = "status") -> Column:
    return count_where(status_is("success", column))


def failures(column: str = "status") -> Column:
    return count_where(status_is("failure", column))


def rate(part: str | Column, total: str | Column, digits: int, when_empty: float | None) -> Column:
    """round(100 * part / total, digits); ``when_empty`` where total is 0."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    value = F.round(F.lit(100.0) * part / total, digits)
    if when_empty is None:
        return value
    return F.when(total == 0, F.lit(float(when_empty))).otherwise(value)


def labelled(column: str, null_label: str) -> Column:
    """Display label of a raw group key: the key itself, ``null_label`` for NULL."""
    return F.coalesce(F.col(column), F.lit(null_label))


def blank_to_null(column: str) -> Column:
    """Empty text becomes NULL (blank text stays as it is)."""
    return F.when(F.col(column) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(column))
