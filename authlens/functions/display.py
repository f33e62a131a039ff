"""Display helpers of the listing screens, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_user(username: str = "username", user_id: str = "user_id") -> Column:
    """Name shown for a row: username, else user id, else '-'.

    NULL and empty text fall through; blank text counts as present.
    """
    return F.coalesce(F.nullif(F.col(username), F.lit("")),
                      F.nullif(F.col(user_id), F.lit("")), F.lit("-"))


def severity_rank(column: str = "severity") -> Column:
    """Sort rank of an alert severity: critical 1, warning 2, anything else 3."""
    c = F.col(column)
    return F.when(c == "critical", 1).when(c == "warning", 2).otherwise(3)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """floor((end - start) in seconds), exact on microseconds (negative allowed)."""
    diff_us = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff_us / F.lit(1_000_000)).cast("bigint")


def duration_label(seconds: Column) -> Column:
    """'Ns' under a minute (negatives too), 'Mm' under an hour, 'Hh Mm' under a
    day, else 'Dd Hh'."""
    d = seconds

    def part(value: Column) -> Column:
        return F.floor(value).cast("bigint").cast("string")

    return (F.when(d < 60, F.concat(d.cast("string"), F.lit("s")))
            .when(d < 3600, F.concat(part(d / 60), F.lit("m")))
            .when(d < 86400, F.concat(part(d / 3600), F.lit("h "),
                                      part(F.pmod(d, F.lit(3600)) / 60), F.lit("m")))
            .otherwise(F.concat(part(d / 86400), F.lit("d "),
                                part(F.pmod(d, F.lit(86400)) / 3600), F.lit("h"))))
