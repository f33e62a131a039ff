"""Tables stored by day, in which a run touches only the days that changed.

Layout under the table's folder: ``part=<id>/<time column>_day=<date>/`` holds the
days that one run wrote, and ``log/`` one row per day and run: where the day's rows
are now, how many there are and a digest of them.  The log's rows are written last,
in one commit, and readers take each day from its latest entry, so a run becomes
visible at once and one that stopped changes nothing.  Files are never rewritten; those
that no entry names any more can be expired by the storage's own rules.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authlens.functions.timewin import day_column, instant, ts
from authlens.sources.layout import with_day

LOG = "day date, run long, part string, row_count long, digest string"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class DayTable:
    """A table of ``schema`` stored by the UTC date of ``time_column``.  Rows without
    a time form a day of their own, whose date is null."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, time_column: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.time, self.day = time_column, day_column(time_column)

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/log")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _log(self) -> DataFrame:
        """The latest entry of each day."""
        if not self.exists():
            return self.spark.createDataFrame([], LOG)
        entries = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        last = F.max_by(F.struct("run", "part", "row_count", "digest"), "run")
        return entries.groupBy("day").agg(last.alias("last")).select("day", "last.*")

    def _state(self) -> dict[date | None, tuple[int, str, int, str]]:
        """Run, part, rows and digest per day: as many entries as there are days."""
        return {r.day: (r.run, r.part, r.row_count, r.digest) for r in self._log().collect()}

    def _write(self, rows: DataFrame, fate: dict[date | None, tuple[int, str]], state: dict) -> None:
        """Stores the days of ``fate``, which names each one's row count and digest;
        days without rows are gone from now on."""
        if not fate:
            return
        part, run = uuid.uuid4().hex, max((s[0] for s in state.values()), default=0) + 1
        full = [d for d, (n, _) in fate.items() if n]
        if full:
            wanted = F.col(self.day).isin([d for d in full if d])
            wanted = wanted | F.col(self.day).isNull() if None in full else wanted
            (rows.where(wanted).sortWithinPartitions(self.day).write.partitionBy(self.day)
             .parquet(f"{self.folder}/part={part}"))
        entries = [(d, run, part, n, digest) for d, (n, digest) in fate.items()]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def _digests(self, rows: DataFrame) -> dict[date | None, tuple[int, str]]:
        """Row count and digest per day.  The digest is a sum of row hashes, so the
        order of rows doesn't matter; nulls are hashed apart from missing values."""
        cells = [c for name in self.schema.fieldNames() for c in (F.col(name), F.col(name).isNull())]
        total = F.sum(F.xxhash64(*cells).cast("decimal(20,0)")).cast("string")
        return {r[0]: (r[1], r[2]) for r in rows.groupBy(self.day).agg(F.count("*"), total).collect()}

    def save(self, df: DataFrame) -> list[date | None]:
        """Makes ``df`` the table's content; writes only new and changed days, and
        returns them together with those that are gone."""
        rows, state = with_day(df.select(*self.schema.fieldNames()), self.time), self._state()
        now = self._digests(rows)
        fate = {d: found for d, found in now.items() if d not in state or state[d][2:] != found}
        fate |= {d: (0, "") for d, s in state.items() if s[2] and d not in now}
        self._write(rows, fate, state)
        return sorted(fate, key=lambda d: d or date.min)

    def read(self, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
        """The table's rows with their day.  With bounds, only the folders of the days
        they touch are read, and only rows between them (both included) returned."""
        low, high = (instant(x) if x else None for x in (start, end))

        def touched(day: date | None) -> bool:
            if day is None:
                return not (low or high)
            return (not low or day >= low.date()) and (not high or day <= high.date())

        paths = [f"{self.folder}/part={part}/{self.day}={day or NO_DATE}"
                 for day, (_, part, n, _) in self._state().items() if n and touched(day)]
        schema = StructType([*self.schema.fields]).add("part", "string").add(self.day, "date")
        if not paths:
            return self.spark.createDataFrame([], schema).drop("part")
        rows = self.spark.read.schema(schema).option("basePath", self.folder).parquet(*paths).drop("part")
        if low:
            rows = rows.where(F.col(self.time) >= ts(low))
        return rows.where(F.col(self.time) <= ts(high)) if high else rows

    def drop_before(self, cutoff: datetime) -> list[date]:
        """Removes rows earlier than ``cutoff``: whole days without reading them, and the
        day it falls in by writing the rest of it anew.  Rows without a time stay."""
        cutoff, state = instant(cutoff), self._state()
        fate: dict = {d: (0, "") for d, s in state.items() if d and s[2] and d < cutoff.date()}
        rest = None
        if state.get(cutoff.date(), (0, "", 0))[2]:
            rest = self.read(cutoff, cutoff + timedelta(days=1)).where(F.col(self.day) == F.lit(cutoff.date()))
            left = self._digests(rest).get(cutoff.date(), (0, ""))
            if left != state[cutoff.date()][2:]:
                fate[cutoff.date()] = left
        self._write(rest, fate, state)
        return sorted(fate)
