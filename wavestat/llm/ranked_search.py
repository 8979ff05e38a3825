"""Ranked lexical search of a set of queries over all documents.

Every document is a vector of term impacts and every query one of term weights;
a score is their inner product. Documents are taken in the order of their
vectors' lengths, so that each Arrow batch is a bucket of similar lengths. The
product of two lengths bounds a score (Cauchy and Schwarz): a query skips the
buckets whose longest vector cannot reach its tenth-best score so far. Within a
bucket it looks at its strongest terms first; only documents that hold one of
them, and whose coordinates there plus the bound for the rest still reach that
score, are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavestat.llm.bytescan import LOWER, PLAIN_WORDS, Texts, slices, word_hashes, words
from wavestat.llm.tables import materialise

# Distinct terms over all queries of one block; documents are read once for each block.
BLOCK_TERMS = 1_000_000
# Takes up rounding in the bounds, which are floating-point numbers.
_SLACK = 1 + 1e-9
_NO_ID = (1 << 63) - 1


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the text of every term, and the number of terms of every text."""
    texts.data = LOWER[texts.data]
    found = words(texts, PLAIN_WORDS)
    return word_hashes(texts, found), found.owner(), found.counts()


def _tallied(owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of owner and term in order, and how often each occurs."""
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])))) if len(owner) else np.zeros(0, np.int64)
    return owner[first], term[first], np.diff(np.append(first, len(owner)))


def _lists(owner: np.ndarray, values: np.ndarray, size: int, kind) -> pa.Array:
    offsets = np.searchsorted(owner, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.astype(kind))


def _query_terms(queries: DataFrame, id: str, text: str) -> DataFrame:
    """Distinct terms of every query as hashes, with their numbers."""
    def compute(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                hashes, owner, _ = _terms(texts)
                owner, hashes, times = _tallied(owner, hashes)
                size = last - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), _lists(owner, hashes.view(np.int64), size, np.int64), _lists(owner, times, size, np.int64)],
                    ["query", "hashes", "times"])

    rows = queries.select(F.col(id).alias("query"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"query {rows.dtypes[0][1]}, hashes array<long>, times array<long>")


def _blocks(queries: DataFrame) -> Iterator[list]:
    """Queries in blocks of a bounded number of terms; at least one block, if an empty one."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row["hashes"]) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["hashes"])
    yield block


def _document_vectors(documents: DataFrame, vocabulary, id: str, text: str) -> DataFrame:
    """Number of terms of every document, and which terms of the vocabulary it holds how often."""
    def compute(batches):
        known = vocabulary.value
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                hashes, owner, n = _terms(texts)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                asked = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                owner, term, times = _tallied(owner[asked], at[asked])
                size = last - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), pa.array(n, pa.int64()), _lists(owner, term, size, np.int32), _lists(owner, times, size, np.int64)],
                    ["doc", "n", "terms", "times"])

    rows = documents.select(F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "doc long, n long, terms array<int>, times array<long>")


class Bucket:
    """Document vectors of similar length, by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_documents: int, n_terms: int):
        self.ids = batch.column(0).to_numpy()
        self.lengths = batch.column(4).to_numpy()
        n = batch.column(1).to_numpy()
        sizes = batch.column(2).value_lengths().to_numpy()
        terms = batch.column(2).flatten().to_numpy()
        times = batch.column(3).flatten().to_numpy()
        owner = np.repeat(np.arange(len(n)), sizes)
        order = np.argsort(terms, kind="stable")
        self.owner, terms = owner[order], terms[order]
        self.impacts = impacts(times, n[owner], n_documents, n_terms)[order]
        self.first = np.searchsorted(terms, np.arange(len(weights) + 1))

    def holders(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, and its impact in them."""
        part = slice(self.first[term], self.first[term + 1])
        return self.owner[part], self.impacts[part]


def impacts(times: np.ndarray, n: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What an occurrence count adds for a term of weight 1 in a document of ``n`` terms, in integers."""
    return (1_000_000_000 * times) // (1000 * times + 8 * (25 + (75 * n * n_documents) // n_terms))


class Query:
    """Weights of a query's terms, strongest first, and its best documents so far."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, most: int):
        # A term's weight is shared between the two vectors, its root in each.
        strength = times * np.sqrt(weights[terms])
        order = np.argsort(-strength, kind="stable")
        self.terms, self.strength = terms[order], strength[order]
        self.factors = (times * weights[terms])[order]
        # Length of what is left of the query after its first terms.
        self.rest = np.sqrt(np.append(np.cumsum((self.strength ** 2)[::-1])[::-1], 0))
        self.most = most
        self.scores = self.ids = np.zeros(0, np.int64)

    def threshold(self) -> int:
        """A score below it is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def search(self, bucket: Bucket, weights: np.ndarray) -> None:
        least, longest = self.threshold(), bucket.lengths[0] * _SLACK
        if not len(self.terms) or self.rest[0] * longest < least:
            return
        # A document without any of the first terms has only the rest to score with.
        leading = int(np.argmax(self.rest * longest < least))
        reached, seen = np.zeros(len(bucket.ids)), np.zeros(len(bucket.ids))
        for term, strength in zip(self.terms[:leading], self.strength):
            owner, impact = bucket.holders(term)
            coordinate = impact * math.sqrt(weights[term])
            reached[owner] += strength * coordinate
            seen[owner] += coordinate ** 2
        unseen = np.sqrt(np.maximum(bucket.lengths ** 2 * _SLACK - seen, 0))
        survivors = np.flatnonzero((seen > 0) & ((reached + self.rest[leading] * unseen) * _SLACK >= least))
        if not len(survivors):
            return
        place = np.full(len(bucket.ids), -1)
        place[survivors] = np.arange(len(survivors))
        scores = np.zeros(len(survivors), np.int64)
        for term, factor in zip(self.terms, self.factors):
            owner, impact = bucket.holders(term)
            at = place[owner]
            scores[at[at >= 0]] += factor * impact[at >= 0]
        self._keep_best(np.append(self.scores, scores), np.append(self.ids, bucket.ids[survivors]))

    def _keep_best(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = scores[scores > 0], ids[scores > 0]
        best = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[best], ids[best]


def search(documents: DataFrame, queries: DataFrame, most: int = 10, id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for every query, as ``query_id``, ``rank``, ``id`` and ``score``.

    Terms are runs of digits, ASCII letters and characters beyond ASCII, with A-Z in lower
    case. A term's weight falls with the share of documents that hold it; its impact grows
    with its occurrences in a document and falls with the document's length against the mean.
    Equal scores rank by ascending id. Documents that share no weighty term with a query do
    not appear; a query without terms has no rows. Ids of documents are integers; a null one
    ranks after all others of equal score, and a repeated row ranks as often as it is there.
    Queries with equal or null ids are answered one by one. Other columns do not matter.

    Queries are sent to the executors in blocks of a million terms, and one query at least.
    """
    asked = materialise(_query_terms(queries, query_id, query_text), "search_queries")
    found = None
    for block in _blocks(asked):
        best = _search_block(documents, block, most, id, text)
        names = documents.sparkSession.createDataFrame([(k, row["query"]) for k, row in enumerate(block)], f"k int, query {asked.dtypes[0][1]}")
        best = best.join(names, "k").select(F.col("query").alias(query_id), "rank", F.nullif("doc", F.lit(_NO_ID)).alias(id), "score")
        found = best if found is None else found.union(best)
    return found


def _search_block(documents: DataFrame, block: list, most: int, id: str, text: str) -> DataFrame:
    context = documents.sparkSession.sparkContext
    hashes = [np.array(row["hashes"], np.int64).view(np.uint64) for row in block]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    vectors = materialise(_document_vectors(documents, context.broadcast(vocabulary), id, text), "search_vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n_documents, n_terms = total["documents"], max(total["terms"] or 0, 1)
    holders = np.zeros(len(vocabulary), np.int64)
    # At most one row for each term of the block.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    told = context.broadcast((weights, [(np.searchsorted(vocabulary, h), np.array(row["times"], np.int64)) for h, row in zip(hashes, block)]))

    def measure(batches):
        weights = told.value[0]
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = impacts(batch.column(3).flatten().to_numpy(), batch.column(1).to_numpy()[owner], n_documents, n_terms)
            squares = weights[batch.column(2).flatten().to_numpy()] * found.astype(float) ** 2
            lengths = np.sqrt(np.bincount(owner, squares, len(sizes)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)], [*batch.schema.names, "length"])

    def rank(batches):
        weights, asked = told.value
        queries = [Query(terms, times, weights, most) for terms, times in asked]
        for batch in batches:
            if batch.num_rows:
                bucket = Bucket(batch, weights, n_documents, n_terms)
                for query in queries:
                    query.search(bucket, weights)
        counts = [len(q.ids) for q in queries]
        if sum(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), counts)), pa.array(np.concatenate([q.ids for q in queries])),
                 pa.array(np.concatenate([q.scores for q in queries]))], ["k", "doc", "score"])

    measured = vectors.where(F.size("terms") > 0).mapInArrow(measure, "doc long, n long, terms array<int>, times array<long>, length double")
    best = measured.sortWithinPartitions(F.desc("length")).mapInArrow(rank, "k int, doc long, score long")
    order = [F.desc("score"), F.asc("doc")]
    # Each task has its own best; they meet in groups first, as there may be very many tasks.
    grouped = best.withColumn("group", F.spark_partition_id() % 64)
    few = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("k", "group").orderBy(*order))).where(F.col("rank") <= most)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order))).where(F.col("rank") <= most).drop("group")
