"""The whole corpus pipeline on the smallest tables and on an empty one."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from vigilo.session import run_dir


def test_pipeline_packs_what_its_stages_keep(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    pieces = corpus_pipeline.run(spark, small_root)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
    assert pieces.join(docs, "doc_id", "left_anti").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).where("tokens > 2048").count() == 0


def test_pipeline_on_no_documents(spark, small_root):
    root = run_dir(spark, "no_documents")
    spark.read.parquet(f"{small_root}/documents.parquet").limit(0).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
