"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark`` of one folder.

Each job takes a session and the folder and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavestat.llm import (
    alignment, decontaminate, language_id, mixture, pieces, quality, ranked_search, repeats, sharding, simhash, token_counts, toxicity, warc,
)
from wavestat.sources.tables import read_table


def held_out() -> Column:
    """A fixed third of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    trees = language_id.train(documents.where(~held_out()))
    return language_id.identify(documents, trees, keep={"held_out": held_out()}).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight contiguous shards of near-equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as the WARC archives written from the table hold it."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, votes and verdict for every document."""
    judged = quality.filter_quality(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    found = decontaminate.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), length=10)
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated", F.size("near_items").alias("n_near_items"))


# English gets half as much again as each other language of a source family.
LANGUAGE_WEIGHTS = {"lang": {"en": 1.5}}


def source_tree() -> dict[str, Column]:
    """The levels of the mixture: four families of sources by the number in their name, languages, sources."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    return {"domain": F.concat(F.lit("family"), F.pmod(number, F.lit(4))), "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mixture as large as the corpus, with up to four epochs of scarce sources."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"), source_tree(), LANGUAGE_WEIGHTS, budget_share=1.0, max_epochs=4)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit=512)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document without passages of 13 words or more that an earlier document holds."""
    return repeats.cut_repeats(read_table(spark, tables_dir, "documents"), window=13).drop("kept_text", "repeats")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    detector = toxicity.train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity.score(documents, detector, threshold=0.7, keep={"held_out": held_out()})


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer in the folder that TOKENIZER_DIR names split every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), *files, summary=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document under the SentencePiece vocabulary in the folder that TOKENIZER_DIR names, and the text they decode to."""
    coded = pieces.encode_and_decode(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "confirmed")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), most=10)
