"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def importable(spark: SparkSession) -> None:
    """Lets Python workers find this package where the driver found it, however the
    driver's own search path was set."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where the session names
    none (a local session), a new temporary folder, remembered for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="authlens-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once: reliably checkpointed, so that later reads survive
    lost executors and don't repeat the work.  Spark's cleaner removes the files
    once nothing refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


_recorded: list[list[str]] = []


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """Lists the tables that :func:`written` makes within a ``with`` block."""
    _recorded.append([])
    try:
        yield _recorded[-1]
    finally:
        _recorded.pop()


def drop_unread(tables: list[str], df: DataFrame) -> list[str]:
    """Deletes those of the ``tables`` that :func:`recorded_tables` listed which ``df``
    doesn't read; returns the others."""
    files = df.inputFiles()
    read = [t for t in tables if any(os.path.basename(t) in f for f in files)]
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for table in set(tables) - set(read):
        path = jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(conf).delete(path, True)
    return read


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, as Parquet in the shared folder.  Spark knows the
    size of such a table, so it can choose to broadcast a small one in a join."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    for tables in _recorded:
        tables.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
