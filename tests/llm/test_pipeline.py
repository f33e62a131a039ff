"""The corpus pipeline, stage by stage, on a small corpus with made-up extra rows."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from authlens.llm import queries
from authlens.llm.shared import shared_folder


def test_stages_keep_columns_and_clean_up(spark, sf_dir, scratch_dir):
    base = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    docs = queries.table(spark, base, "documents").withColumn("n_lines", F.lit("mine"))
    odd = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    near = docs.where("n_chars > 2000").orderBy("doc_id").limit(1).withColumn("doc_id", F.lit(10**9)).withColumn(
        "text", F.concat("text", F.lit(" end"))).withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.unionByName(odd).unionByName(near)
    before, sizes, names = set(os.listdir(shared_folder(spark))), [docs.count()], docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch_dir}/stage{i}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
        if i < 4:
            assert docs.columns == names
            assert docs.where("n_lines != 'mine'").isEmpty() and docs.where("n_chars != length(text)").isEmpty()
        if i == 1:  # what is left of the copy is at most its changed last line
            assert docs.where(f"doc_id = {10**9} AND text LIKE '%\n% end'").isEmpty()
    assert sizes == sorted(sizes, reverse=True) and sizes[1] == sizes[2] >= sizes[3] > 50
    assert docs.columns == ["doc_id", "n_tokens", "ids"] and docs.where("n_tokens != size(ids)").isEmpty()
    left = {f for f in set(os.listdir(shared_folder(spark))) - before if f.endswith(".parquet")}
    assert not left  # tokenization makes no tables, and the stages before it have been tidied up
