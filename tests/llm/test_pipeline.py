"""The corpus pipeline on small tables: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA


def test_stages(spark, documents, corpus):
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    leaked, text = next((i, t) for i, t, *_ in corpus if 7 < i < 20 and len(t.split()) > 40)
    passage = " ".join(text.split()[:12])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == documents.columns
        left[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert left["language"] == {i for i, *_ in corpus} - {200, 201, 202, 204, 211}
    assert not left["near_duplicates"] & set(range(80, 100)) and 5 in left["near_duplicates"]
    assert left["near_duplicates"] - left["decontamination"] == {leaked}
    assert left["mixture"] <= left["decontamination"]
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*documents.columns, "shard", "slot"]
    assert {r["doc_id"] for r in final.collect()} == left["mixture"]


def test_null_and_repeated_ids(spark, documents, corpus):
    folder = tempfile.mkdtemp(prefix="corpus-")
    texts = {i: t for i, t, *_ in corpus}
    unnamed = F.when(~F.col("doc_id").isin(8, 9, 10), F.col("doc_id")).alias("doc_id")
    many = documents.where("doc_id = 11").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
    documents.select(unnamed, "text", "lang", "source").union(many).write.parquet(os.path.join(folder, "documents.parquet"))
    leaked = " ".join(texts[9].split()[:12])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).persist()
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert {t for i, t in left if i is None} == {texts[8], texts[10]}
    assert left.count((11, texts[11])) == 1 and len(left) == len(set(left))
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.where("doc_id is null").count() > 0
    repeated = corpus_pipeline.shards(spark, docs.union(many), folder)
    assert repeated.count() == len(left) + 50 and repeated.where("doc_id is null").count() == 2


def test_no_documents(spark, nothing):
    folder = tempfile.mkdtemp(prefix="corpus-")
    nothing.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_columns_of_any_name_pass_through(spark, documents):
    folder = tempfile.mkdtemp(prefix="corpus-")
    names = ["key", "row", "row_key", "text_key", "a.b", "component_id", "rank"]
    documents.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names], F.lit(9).alias("shard")).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*documents.columns, *names, "shard", "slot"]
    rows = final.collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
    assert {r["shard"] for r in rows} <= set(range(8)) and len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
