"""The operators applied to the ``documents`` table, with production settings.

Each function reads ``<base>/documents.parquet`` and whatever else the operator
needs from the same folder, and returns one row per document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import (
    block_anchors, bpe_automaton, bwt_dedup, decision_lists, decontamination, factorisation, jaccard_join, line_dedup,
    sharding, suffix_tree, token_alignment, token_files,
)
from authlens.llm.shared import importable, shared_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder ``base``."""
    importable(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """16 equal shards; ``grown_shard`` is the shard when there are 17."""
    docs = table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    out = sharding.assign_shards(docs, "doc_id", sharding.even_tree(16), sharding.even_tree(17))
    out = sharding.with_slots(out, "shard", ["doc_id", "text_crc32", "size"])
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics and the verdict of the learned quality rules."""
    out = decision_lists.judge(table(spark, base, "documents"), table(spark, base, "labels"))
    return out.select("doc_id", *decision_lists.STATS, "base_failed", "kept")


def vocabulary(folder: str | None = None) -> str:
    """Content of the byte-level vocabulary in ``folder``, by default the one that
    ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text decoded from them."""
    return bpe_automaton.encode_texts(table(spark, base, "documents"), vocabulary(), ids=False, digests=True)


def fold(n: int):
    """The fold of a document, from 0 to n - 1: its id decides."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """Scores all documents with a model of nine tenths of them."""
    out = suffix_tree.score_texts(table(spark, base, "documents"), fold(10) != 0)
    return out.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                      "base_score", "score")


def n_hit():
    """Words in the spans of ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: x - n)


def find_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold benchmark items, and how much of them."""
    out = decontamination.find_items(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return out.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores; learned from two thirds of the labelled documents."""
    out = factorisation.score_quality(table(spark, base, "documents"), table(spark, base, "labels"), fold(3) != 1)
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                      F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of the rest."""
    out = line_dedup.drop_repeated_lines(table(spark, base, "documents"))
    return out.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near copies: four-word shingles, a similarity of 85 % or more."""
    out = jaccard_join.group_near_copies(table(spark, base, "documents"), width=4, percent=85)
    return out.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def remove_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 13 words that earlier ones hold."""
    out = block_anchors.remove_repeated_passages(table(spark, base, "documents"))
    return out.select("doc_id", "n_words", "n_removed", "kept_sha256")


def remove_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice."""
    out = bwt_dedup.remove_repeats(table(spark, base, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def store_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of all documents, each followed by id 2, to a new folder
    of the shared folder, and returns where each document's ids lie in it."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(table(spark, base, "documents"), path, vocabulary(), end_id=2)
    return token_files.read_tokens(spark, path, ids=False, crc32=True)


def align_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_alignment.align_texts(table(spark, base, "documents"), vocabulary(), model)
