"""A folder of tables that jobs append to and replace.

Layout: ``<root>/<name>/v=<n>/`` holds version ``n`` of table ``name`` as
parquet.  Appends add files to the current version in one write job (Spark's
commit protocol makes them appear all at once).  A replacement writes the next
version into a new folder and becomes current when that write has committed
(its ``_SUCCESS`` marker exists), so a table is never overwritten while it is
being read and a failed rewrite leaves the previous version in place.

A :class:`Job` writes several tables that become visible together: its folders
(``v=<n>.job-<id>`` for a new version, ``v=<n>.more-<id>`` for rows added to
version ``n``) count once the small file ``<root>/_jobs/<id>`` exists.  Readers
pass over what a stopped job left.

Paths go through Hadoop's FileSystem API, so the root may be on HDFS, S3 or
any other store the cluster mounts.  Completeness is read from the output
committer's ``_SUCCESS`` marker, which Spark writes by default
(``mapreduce.fileoutputcommitter.marksuccessfuljobs``); keep it on.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authlens.functions.ids import assign_row_ids
from authlens.session import ensure_checkpoint_dir

FOLDER = re.compile(r"v=(\d+)(?:\.(job|more)-(\w+))?")


class Folder(NamedTuple):
    """One folder of a table; ``kind`` is empty, ``job`` or ``more``."""

    version: int
    kind: str
    job: str
    path: str


class TableStore:
    """``tables`` may name a folder with ``<name>.parquet`` tables to build on: one
    of them is a table's content until the store has a version of its own, and rows
    can be added to it without copying it."""

    def __init__(self, spark: SparkSession, root: str, tables: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables.rstrip("/") if tables else None
        ensure_checkpoint_dir(spark)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _folders(self, name: str) -> list[Folder]:
        """Every folder of ``name`` (committed or not), oldest version first."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = [FOLDER.fullmatch(status.getPath().getName()) for status in fs.listStatus(p)]
        return sorted(Folder(int(m[1]), m[2] or "", m[3] or "", f"{self.root}/{name}/{m[0]}") for m in found if m)

    def _committed(self, folder: Folder) -> bool:
        return self._exists(f"{self.root}/_jobs/{folder.job}" if folder.kind else f"{folder.path}/_SUCCESS")

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        return [f.version for f in self._folders(name) if f.kind != "more" and self._committed(f)]

    def _current(self, name: str) -> tuple[int, str | None, list[str]]:
        """The newest committed version (checked newest first, so usually one
        listing and one marker lookup), its folder, and those added to it."""
        folders = self._folders(name)
        base = next((f for f in reversed(folders) if f.kind != "more" and self._committed(f)), None)
        version, path = (base.version, base.path) if base else (0, None)
        if base is None and self.tables and self._exists(f"{self.tables}/{name}.parquet"):
            path = f"{self.tables}/{name}.parquet"
        return version, path, [f.path for f in folders if f.kind == "more" and f.version == version and self._committed(f)]

    def exists(self, name: str) -> bool:
        _, path, added = self._current(name)
        return bool(path or added)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current version of ``name``; an empty frame of ``schema`` when absent."""
        _, path, added = self._current(name)
        if not path and not added:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} not found under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*([path] if path else []), *added)

    def next_version(self, name: str) -> int:
        """The number that the next :meth:`replace` gives: past every folder,
        committed or not, as a write that stopped half-way leaves a folder that
        must not be reused."""
        return max((f.version for f in self._folders(name)), default=0) + 1

    def write(self, name: str, df: DataFrame, folder: str, partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> None:
        """Every write of a table goes through here."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version of ``name``; returns the version number."""
        version = self.next_version(name)
        self.write(name, df, f"{self.root}/{name}/v={version}", partition_by)
        return version

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add the rows of ``df`` to the current version (creating version 1).
        ``partition_by`` must be the same on every write of a table."""
        version, path, added = self._current(name)
        if version:
            self.write(name, df, path, partition_by, "append")
        elif path or added:
            with self.job() as job:
                job.add(name, df)
        else:
            self.replace(name, df, partition_by)

    def job(self) -> Job:
        return Job(self)


class Job:
    """Writes to several tables of a store that become visible together, at the end
    of a ``with`` block.  If it is left by an error, none of them ever does.  Reads go
    through the store and don't see them.  One job at a time may replace a table."""

    def __init__(self, store: TableStore):
        self.store, self.id = store, uuid.uuid4().hex

    def replace(self, name: str, df: DataFrame) -> int:
        version = self.store.next_version(name)
        self.store.write(name, df, f"{self.store.root}/{name}/v={version}.job-{self.id}")
        return version

    def add(self, name: str, df: DataFrame) -> None:
        """Adds rows to the current version; at most once per table."""
        version = self.store._current(name)[0]
        self.store.write(name, df, f"{self.store.root}/{name}/v={version}.more-{self.id}")

    def commit(self) -> None:
        fs, path = self.store._fs_path(f"{self.store.root}/_jobs/{self.id}")
        fs.create(path, False).close()

    def __enter__(self) -> Job:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            self.commit()


def in_span(df: DataFrame, of: DataFrame, time_col: str) -> DataFrame:
    """Rows of ``df`` whose ``time_col`` is at or after the earliest
    ``time_col`` of ``of`` — the only stored rows that can repeat a key of
    ``of`` when keys derive from requests received at that time.

    The bound is one scalar subquery, which reaches the parquet reader as a
    pushed filter, so only row groups from that time on are read.  (A second,
    upper bound would be merged with it into one struct-valued subquery, which
    is no longer pushed; new rows are the latest anyway.)"""
    return df.where(F.col(time_col) >= of.select(F.min(time_col)).scalar())


def reserve_ids(store: TableStore, table: str, n: int) -> int:
    """Reserve ``n`` consecutive row ids of ``table``; returns the first.

    The last reserved id is kept in the small table ``<table>_last_id`` and
    written *before* the rows that use the ids, so a run that stops in between
    only leaves a gap and a rerun never hands out an id twice.  Without a mark
    yet, the table's largest id is read once.
    """
    mark_table = f"{table}_last_id"
    if store.exists(mark_table):
        last = store.read(mark_table).agg(F.max("last_id")).first()[0]
    else:
        last = store.read(table).agg(F.max("id")).first()[0] if store.exists(table) else None
    first = (last or 0) + 1
    store.replace(mark_table, store.spark.createDataFrame(
        [(first + n - 1,)], "last_id bigint"))
    return first


def new_rows(store: TableStore, table: str, schema, rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """The rows whose ``key`` is not yet in ``table``, with new row ids.

    Only stored rows from the earliest time of the new rows on can share a key
    (new keys are derived from requests received then), so the anti-join reads
    just that slice of the table.
    """
    target = store.read(table, schema)
    existing = in_span(target, rows, time_col).select(key)
    fresh = rows.join(existing, key, "left_anti").checkpoint()
    n = fresh.count()
    first = reserve_ids(store, table, n) if n else 1
    return assign_row_ids(fresh, first).select(*schema.fieldNames())


def append_new(store: TableStore, table: str, schema, rows: DataFrame, key: str,
               time_col: str) -> int:
    """Append :func:`new_rows`; returns how many there were."""
    numbered = new_rows(store, table, schema, rows, key, time_col).checkpoint()
    n = numbered.count()
    if n:
        store.append(table, numbered)
    return n


def not_yet_in(store: TableStore, name: str, rows: DataFrame, key: list[str], time_col: str) -> DataFrame:
    """Rows whose ``key`` is not in table ``name`` (looked up from the earliest
    time of the new rows on)."""
    if not store.exists(name):
        return rows
    return rows.join(in_span(store.read(name), rows, time_col).select(*key), key, "left_anti")


def quarantine(store: TableStore, name: str, rejected: DataFrame, key: list[str],
               time_col: str = "received_at") -> None:
    """Append rejected rows to ``name``, skipping keys already quarantined."""
    store.append(name, not_yet_in(store, name, rejected, key, time_col))
