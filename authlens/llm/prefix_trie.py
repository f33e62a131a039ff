"""The trie of conversations: which of them begin with the same turns.

Comparing conversations turn by turn from the start would shuffle every turn.  Here
the turns of a conversation are first folded into blocks of fixed length, and
conversations are grouped by the digests of their successive blocks.  Where all
conversations that got as far go on with the same block, its turns are nodes with the
same members, known from one of them.  Only blocks in which siblings diverge are
grouped again turn by turn.

A digest is two 64-bit numbers: the XOR of the hashes of all turns so far, each taken
together with the turn's place, so that blocks can be digested apart and joined.

Each node belongs to the smallest id among its members.  An id's nodes are the last
ones on its path, so what lies below a node is the rest of its owner's path and the
nodes of other owners that pass through it; these send one sum to each node above
their own.  No step depends on how deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.shared import written

BLOCK_TURNS = 8
#: Tasks that share the children of one node where siblings are looked up.
SALTS = 16
#: Ids are joined to text in groups of at most ``2**ID_BITS`` before they are digested.
ID_BITS = 14
KEY, PARENT = ("h", "g"), ("parent_h", "parent_g")


def _blocks(turns: DataFrame, length: int) -> DataFrame:
    """Per conversation and block: its turns in order and the digests before and after it."""
    path = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "c", "d")
    place = (F.row_number().over(path) - 1).alias("place")
    placed = turns.select("conv", "c", "d", "bytes", place).select(
        "conv", "place", "bytes", F.xxhash64("place", "c", "d").alias("h"), F.xxhash64("d", "c", "place").alias("g"))
    blocks = placed.groupBy("conv", F.floor(F.col("place") / length).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "h", "g", "bytes"))).alias("turns"),
        *[F.bit_xor(k).alias(k) for k in KEY])
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    out = blocks.select("conv", "block", "turns", *KEY, *[
        F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in KEY])
    last = F.col("block") == F.max("block").over(Window.partitionBy("conv"))
    return out.select("conv", "block", "turns", last.alias("last"), *[f"before_{k}" for k in KEY], *[
        F.col(k).bitwiseXOR(F.col(f"before_{k}")).alias(f"after_{k}") for k in KEY])


def _digest(k: str, turns: Column) -> Column:
    """The digest after the first ``turns`` turns of a block."""
    return F.aggregate(F.slice("turns", F.lit(1), turns), F.col(f"before_{k}"), lambda all, t: all.bitwiseXOR(t[k]))


def _nodes(blocks: DataFrame, length: int) -> DataFrame:
    """Every node below the root: depth, digests of itself and its parent, smallest
    member, number of members, bytes of its last text."""
    before = [f"before_{k}" for k in KEY]
    groups = written(blocks.groupBy("block", *before, *[f"after_{k}" for k in KEY]).agg(
        F.count("*").alias("n"), F.min("conv").alias("conv"), F.first("turns").alias("turns")))
    diverge = groups.groupBy(*before).agg(F.count("*").alias("ways")).where("ways > 1").select(
        *before, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("diverge"))
    found = groups.withColumn("salt", F.pmod("after_h", F.lit(SALTS)).cast("int")).join(diverge, [*before, "salt"], "left")
    i = F.col("i")
    nodes = found.select("*", F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("i")).select(
        (F.col("block") * length + i).cast("long").alias("depth"), *[_digest(k, i).alias(k) for k in KEY],
        *[_digest(k, i - 1).alias(f"parent_{k}") for k in KEY], "conv", "n",
        F.element_at("turns", i)["bytes"].alias("bytes"), "diverge")
    alike = nodes.where("diverge IS NULL").drop("diverge")
    refined = nodes.where("diverge").groupBy("depth", *KEY, *PARENT, "bytes").agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n"))
    return alike.unionByName(refined)


def _ends(last: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in order, joined
    by commas.  The ids pass through a task as a stream of longer texts."""
    texts = last.groupBy(*KEY, F.shiftright("conv", ID_BITS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        result = lambda: pa.RecordBatch.from_pylist(
            done, pa.schema([("h", pa.int64()), ("g", pa.int64()), ("ends_sha256", pa.string())]))
        for batch in batches:
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*KEY, "ids")]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append({"h": node[0], "g": node[1], "ends_sha256": state.hexdigest()})
                node, state = key, hashlib.sha256(ids.encode())
            yield result()
            done = []
        if state:
            done.append({"h": node[0], "g": node[1], "ends_sha256": state.hexdigest()})
            yield result()

    return texts.repartition(*KEY).sortWithinPartitions(*KEY, "range").select(*KEY, "ids").mapInArrow(
        digest, "h long, g long, ends_sha256 string")


def build_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
               block: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``conv_id`` and ``depth`` name a node: the smallest id of its members, which are the
    conversations that begin so, and its number of turns.  ``parent_conv_id`` is null
    for the root.  ``n_convs`` counts members, ``n_children`` nodes one turn longer and
    ``n_leaves`` childless nodes from here on.  ``saved_bytes`` is what storing each
    last text once saves, here and in all nodes below.  ``ends_sha256`` digests the ids of
    members that end here.

    Turns are ordered by ``turn``, null first; turns with equal numbers by content.
    Null roles and texts count as empty, but a row that lacks both is no turn: it only
    names a conversation, which may have none.  Ids are whole numbers; rows without
    one are left out.  An empty table has no nodes.
    """
    content = [F.coalesce(turns[c], F.lit("")) for c in (role, text)]
    rows = written(turns.select(
        turns[key].cast("long").alias("conv"), turns[turn].alias("turn"), F.xxhash64(*content).alias("c"),
        F.xxhash64(*content[::-1], F.lit(1)).alias("d"), F.octet_length(content[1]).cast("long").alias("bytes"),
        (turns[role].isNotNull() | turns[text].isNotNull()).alias("real")).where("conv IS NOT NULL"))
    blocks = written(_blocks(rows.where("real"), block))
    convs = rows.groupBy("conv").agg(F.max("real").alias("any"))
    root = convs.agg(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(k) for k in KEY],
                     *[F.lit(None).cast("long").alias(k) for k in PARENT], F.min("conv").alias("conv"),
                     F.count("*").alias("n"), F.lit(0).cast("long").alias("bytes")).where("n > 0")
    nodes = written(_nodes(blocks, block).unionByName(root))

    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)]).agg(
        F.count("*").alias("n_children"))
    own = Window.partitionBy("conv")
    below = own.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    owned = written(nodes.join(children, [*KEY], "left").fillna(0, ["n_children"]).select(
        "*", F.sum((F.col("n") - 1) * F.col("bytes")).over(below).alias("saved"), F.min("depth").over(own).alias("top"),
        F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(own).alias("leaf")))

    # what each owner's nodes add to those above them on its path
    tops = owned.where("depth = top AND top > 0").select("conv", "top", "saved", "leaf")
    i = F.col("i")
    above = blocks.join(tops, "conv").where(F.col("block") * block < F.col("top")).select("*", F.explode(F.sequence(
        F.lit(0), F.least(F.size("turns"), (F.col("top") - F.col("block") * block).cast("int")) - 1)).alias("i"))
    others = above.select(*[_digest(k, i).alias(k) for k in KEY], "saved", "leaf").groupBy(*KEY).agg(
        F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves"))

    last = blocks.where("last").select("conv", *[F.col(f"after_{k}").alias(k) for k in KEY]).unionByName(
        convs.where("NOT any").select("conv", *[F.lit(0).cast("long").alias(k) for k in KEY]))
    parents = nodes.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv").alias("parent_conv_id"))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (owned.join(others, [*KEY], "left").join(_ends(last), [*KEY], "left").join(parents, [*PARENT], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
                    (F.col("leaf") + more("more_leaves")).alias("n_leaves"),
                    (F.col("saved") + more("more_saved")).alias("saved_bytes"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
