"""Puts rows into shards by a weighted hash tree of regions, racks and shards.

Each shard draws a number from the row's key and the shard's own name; the
heavier the shard, the smaller its draws.  A rack's draw is the smallest of its
shards' draws and a region's the smallest of its racks', so a subtree wins with
a chance equal to its share of the weight.  A row descends to the region, then
the rack, then the shard with the smallest draw.  A draw depends on nothing but
the key, the shard's name and its weight: when one weight changes, rows move
only into or out of the subtrees that hold that shard, and a new shard takes
rows from all others without moving any between them.

Column expressions only.  The work per row grows with the number of shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, per_region: int = 8) -> list[Shard]:
    """``shards`` shards of equal weight; racks and regions fill up in order."""
    return [Shard(i // per_region, i // per_rack, i) for i in range(shards)]


def _draw(key: Column, shard: Shard) -> Column:
    """An exponential draw with the shard's weight as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.shard)), 11)
    return -F.log((bits + 0.5) / F.lit(float(2**53))) / F.lit(float(shard.weight))


def _least(draws: Sequence[Column]) -> Column:
    return draws[0] if len(draws) == 1 else F.least(*draws)


def _descend(draws: dict[Shard, Column], level: int) -> Column:
    """The shard reached below a node that holds ``draws``."""
    if level == len(Shard._fields) - 1:
        return F.lit(next(iter(draws)).shard)
    groups: dict[int, dict[Shard, Column]] = {}
    for shard, draw in draws.items():
        groups.setdefault(shard[level], {})[shard] = draw
    (_, last), *others = list(groups.items())[::-1]
    out = _descend(last, level + 1)
    best = _least(list(draws.values()))
    for _, group in others:
        out = F.when(_least(list(group.values())) == best, _descend(group, level + 1)).otherwise(out)
    return out


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of a row with this key.  A null key counts as a key of its own.
    Shards without weight get no rows."""
    used = [s for s in tree if s.weight > 0]
    if not used or len({s.shard for s in tree}) < len(tree):
        raise ValueError("shards need distinct names, and one of them a weight")
    columns = F.transform(
        F.array(F.struct(*[_draw(key, s).alias(f"d{i}") for i, s in enumerate(used)])),
        lambda d: _descend({s: d[f"d{i}"] for i, s in enumerate(used)}, 0))
    return columns[0].cast("int")


def with_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot",
               parts: int = 512) -> DataFrame:
    """Adds each row's place in its shard, gapless from 0.

    A shard is numbered in ``parts`` parts at once, so no task holds a shard; a
    part starts where the rows of the parts before it end.  The table of these
    starts has at most shards x parts rows and is broadcast.  Equal rows get
    different slots.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")
    rows = df.withColumn("_part", part)
    counts = rows.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(shard, "_part").orderBy(*order)
    return (rows.withColumn("_place", F.row_number().over(own) - 1)
            .join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
            .withColumn(slot, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_part", "_place", "_shard", "_of", "_start"))


def assign_shards(df: DataFrame, key: str, tree: Sequence[Shard],
                  grown: Sequence[Shard] | None = None) -> DataFrame:
    """``df`` with the columns ``shard`` and, where a grown tree is given,
    ``grown_shard``; columns of these names in ``df`` are replaced."""
    out = df.withColumn("shard", shard_of(df[key], tree))
    return out.withColumn("grown_shard", shard_of(df[key], grown) if grown else F.lit(None).cast("int"))
