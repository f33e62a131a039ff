"""Report bundles as one DataFrame.

A bundle is several result tables computed from one read of the inputs.  To
hand it over as a single DataFrame, each section's rows become
``(section, position, row)`` with ``row`` the JSON text of the record and
``position`` a key that sorts the section's rows in their order.  Positions
come from ``monotonically_increasing_id`` over the section's ordered output
(increasing with partition index and row), so no section is ever pulled into
one task to be numbered; they are increasing, not consecutive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_sections(sections: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in sections.items():
        parts.append(df.select(
            F.lit(name).alias("section"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
    return reduce(DataFrame.unionByName, parts)


@contextmanager
def shared_slice(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` (the filtered slice several bundle sections read) persisted
    while the sections are consumed one by one, then release it::

        with shared_slice(look_back(events, "timestamp", as_of, DAY)) as day:
            sections = failure_analysis(day, as_of)
            for name, frame in sections.items():
                frame.write.parquet(f"{out}/{name}")

    Memory-and-disk storage, so a lost executor only costs recomputing its
    part of the slice.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
