"""Prepares a corpus for training: quality rules, line and document
deduplication, benchmark decontamination, tokenization.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last returns their token ids.  A stage's result has to be
written before the next stage begins, which deletes the tables that the one before
it worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import bpe_automaton, decision_lists, decontamination, jaccard_join, line_dedup, queries
from authlens.llm.shared import drop_unread, recorded_tables, written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_tables: list[str] = []  # what the stages so far have made for themselves


def tidy(stage: Stage) -> Stage:
    """``stage``, deleting first what earlier stages left and ``docs`` doesn't need."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        _tables[:] = drop_unread(_tables, docs)
        with recorded_tables() as made:
            out = stage(spark, docs, base)
        _tables.extend(made)
        return out
    return run_stage


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


@tidy
def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the base rules or the learned rules reject."""
    judged = decision_lists.judge(docs, queries.table(spark, base, "labels"))
    return docs.join(judged.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


@tidy
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Removes lines that repeat earlier ones; all documents stay."""
    changed = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    columns = [F.col("text") if c == "text" else F.col(f"row.{c}").alias(c) for c in docs.columns]
    return _sized(changed.select(*columns))


@tidy
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = jaccard_join.group_near_copies(docs)
    others = groups.where("component != doc_id").select("doc_id").distinct()
    return docs.join(written(others), "doc_id", "left_anti").select(docs.columns)


@tidy
def remove_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts benchmark passages out; documents that are mostly such passages go."""
    return _sized(decontamination.remove_items(docs, queries.table(spark, base, "benchmark")))


@tidy
def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``."""
    return bpe_automaton.encode_texts(docs, queries.vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line deduplication", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``<base>/documents.parquet``; each stage's result is
    written as Parquet in the shared folder and read again by the next."""
    docs = queries.table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        with recorded_tables() as made:
            docs = written(stage(spark, docs, base))
        _tables.extend(made[-1:])  # the stage has listed the others
    return STAGES[-1][1](spark, docs, base)
