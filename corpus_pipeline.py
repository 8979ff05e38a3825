"""From raw documents to balanced training shards.

Documents in no known language go, one document of each group of near-duplicates
stays, documents with benchmark passages go, sources are mixed to their target
weights, and the rest is dealt into shards. Each stage takes the session, the
documents that the stage before it left and the folder of input tables. Ids may
be null or repeat: no stage loses or multiplies documents for it. Columns beside
``doc_id``, ``text``, ``lang`` and ``source`` pass through under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.llm import decontaminate, jobs, language_id, mixture, sharding, simhash
from wavestat.llm.tables import keyed, materialise, without
from wavestat.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays in doubt."""
    rows = keyed(docs, "language")
    trees = language_id.train(docs.where(~jobs.held_out()))
    found = language_id.identify(rows.select("key", "row.text"), trees, id="key")
    return without(rows, found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < 0.5)), "language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; one without an id only if none has one."""
    rows = keyed(docs, "near_duplicates")
    # In this order the smallest member of a group is the one to keep.
    rank = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    groups = simhash.near_duplicates(rows.select(rank.alias("rank"), "row.text"), shingle_words=4, radius=4, id="rank")
    return without(rows, groups.where("rank != component_id").select("rank.key"), "near_duplicates", many=True)


def by_text(docs: DataFrame) -> DataFrame:
    """Rows as in ``keyed``, but equal texts have equal keys, so decisions on them do not depend on where they are stored."""
    return docs.select(F.xxhash64("text").alias("key"), F.struct("*").alias("row"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    rows = by_text(docs)
    found = decontaminate.find_passages(rows.select("key", "row.text"), read_table(spark, sf_dir, "benchmark"), length=10, id="key")
    return without(rows, found.where("contaminated"), "decontamination")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights within nine tenths of all tokens, without repeating a document."""
    rows = by_text(docs)
    mixed = mixture.mix_sources(rows.select("key", "row.text", "row.lang", "row.source"), jobs.source_tree(), jobs.LANGUAGE_WEIGHTS,
                                budget_share=0.9, max_epochs=1, id="key")
    return without(rows, mixed.groupBy("key").agg(F.max("epochs").alias("epochs")).where("epochs = 0"), "mixture", many=True)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its place there, ``slot``, in place of columns that had these names."""
    rows = keyed(docs, "shards")
    placed = sharding.balanced_shards(rows.select("key", "row.text"), shards=8, id="key").select("key", "shard", "slot")
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(placed, "key").select(*own, "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
