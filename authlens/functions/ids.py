"""Identifiers for new rows.

New business keys are name-based UUIDs (version 5 layout) derived from the
request's own key: a task that is re-run after an executor loss, or a job that
is re-run on the same input, produces the same identifiers, so retries never
mint a second identity for one post.

Row ids continue a table's sequence without a global sort: each partition's
row count is computed once (one small row per partition), their running sum
gives each partition its first id, and rows take ``first + position``.  The
input must be materialised first (checkpointed or written), so that the
partitioning used for counting is the one that gets numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_uuid(namespace: str, *parts: Column) -> Column:
    """RFC 4122 version-5-style UUID text from SHA-1 of namespace and key parts."""
    digest = F.sha1(F.concat_ws("\u0001", F.lit(namespace),
                                *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.concat(F.lit("5"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)),
                       F.substring(digest, 21, 12))


def assign_row_ids(df: DataFrame, first_id: Column | int, column: str = "id") -> DataFrame:
    """Number the rows of a materialised DataFrame ``first_id, first_id + 1, ...``.

    ``first_id`` may be a scalar subquery such as ``max(id) + 1`` of the target.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(column, (first + F.col("_start") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_start"))
