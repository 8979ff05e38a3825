"""Finding benchmark passages in training texts with a positional inverted index.

The index holds, for every block of texts and every term, the positions of the
term. A test phrase is looked up by its rarest terms: where the rarest one stands,
the next ones must stand nearby. Where they meet the phrase is compared word by
word, exactly and, with some slack, in any order.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavestat.llm.bytescan import LOWER, PLAIN_WORDS, Texts, covered, run_hashes, slices, word_hashes, words
from wavestat.llm.tables import materialise

BLOCK_WORDS = 3_000_000
RARE_TERMS = 3


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all words in order, and where each text's words begin; ASCII letters are lower-cased."""
    lowered = Texts(LOWER[texts.data], texts.offsets)
    found = words(lowered, PLAIN_WORDS)
    return word_hashes(lowered, found), found.first


def text_key(id: str, text: str) -> Column:
    """Names a text in joins: rows have equal keys only if both id and text are equal, and null ids have keys too."""
    return F.xxhash64(F.col(id).cast("long"), F.col(text))


def build_index(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of every token.

    Rows with a ``term`` hold its ``positions`` in a ``block``; rows without one place a text in
    its block: its ``id``, ``key``, first position and number of words. A null text has no words.
    """

    def index(batches):
        number = 0
        none = lambda n, kind: pa.nulls(n, kind)
        for batch in batches:
            waiting, first = [], 0
            for _, last, texts in slices(batch.column(1)):
                waiting.append(terms(texts))
                if last < batch.num_rows and sum(len(t) for t, _ in waiting) < BLOCK_WORDS:
                    continue
                block = f"{TaskContext.get().partitionId()}-{number}"
                number += 1
                spelt = np.concatenate([t for t, _ in waiting])
                counts = np.concatenate([np.diff(begins) for _, begins in waiting])
                waiting = []
                order = np.argsort(spelt, kind="stable").astype(np.int32)
                ranked = spelt[order]
                starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ranked)), pa.int32()), pa.array(order))
                n, m = last - first, len(starts)
                yield pa.RecordBatch.from_arrays([pa.array([block] * n), none(n, pa.int64()), none(n, pa.list_(pa.int32())), batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array(np.cumsum(counts) - counts, pa.int64()), pa.array(counts, pa.int64())], names)
                yield pa.RecordBatch.from_arrays([pa.array([block] * m, pa.string()), pa.array(ranked[starts].view(np.int64)), lists, *[none(m, pa.int64())] * 4], names)
                first = last

    names = ["block", "term", "positions", "id", "key", "first", "n_words"]
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), text_key(id, text).alias("key"))
    return materialise(rows.mapInArrow(index, "block string, term long, positions array<int>, id long, key long, first long, n_words long"), "postings")


def phrases(items: DataFrame, length: int, id: str = "item_id", text: str = "text") -> DataFrame:
    """Every run of ``length`` words of each item as ``item``, ``phrase`` (a hash) and ``terms``; a shorter item is one phrase."""

    def cut(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                spelt, begins = terms(texts)
                out = []
                for k, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    size = min(length, b - a)
                    for hashed, start in zip(run_hashes(spelt[a:b], size) if size else (), range(a, b)):
                        out.append((batch.column(0)[first + k].as_py(), int(hashed.view(np.int64)), spelt[start:start + size].view(np.int64).tolist()))
                if out:
                    item, phrase, own = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(item, pa.string()), pa.array(phrase, pa.int64()), pa.array(own, pa.list_(pa.int64()))], ["item", "phrase", "terms"])

    return items.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text")).mapInArrow(cut, "item string, phrase long, terms array<long>")


def intersect(batches, slack: int):
    """Keep the places ``at`` for which a further term stands where the phrase needs it; without a further term keep all."""
    for batch in batches:
        sizes, offsets, following = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 5))
        kept, rows = [np.zeros(0, np.int32)], []
        for k in range(batch.num_rows):
            at = batch.column(4)[k].values.to_numpy()
            if batch.column(6)[k].is_valid:
                there = batch.column(6)[k].values.to_numpy()
                reach = sizes[k] + 2 * slack - 1 if slack else 0
                due = at if slack else at + int(following[k] - offsets[k])
                first = np.searchsorted(there, due - reach)
                at = at[(first < len(there)) & (there[np.minimum(first, len(there) - 1)] <= due + reach)]
            if len(at):
                rows.append(k)
                kept.append(at)
        ends = np.cumsum([len(x) for x in kept]).astype(np.int32)
        whole = batch.select(range(4)).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*whole.columns, pa.ListArray.from_arrays(ends, np.concatenate(kept))], batch.schema.names[:5])


def candidates(index: DataFrame, wanted: DataFrame, slack: int) -> DataFrame:
    """Places where the rarest terms of a phrase stand within one span of its length and ``slack`` words on either side.

    Takes distinct phrases with their terms; returns ``key``, ``phrase``, ``terms``, ``at``, the rarest
    term's place in the text, and ``offset``, its place in the phrase, which may so begin before the text.
    """
    postings = index.where("term is not null").select("block", "term", "positions")
    places = wanted.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    # Small tables are written first, so that their known size lets the postings stay where they are.
    frequency = postings.join(materialise(places.select("term").distinct(), "postings"), "term").groupBy("term").agg(F.sum(F.size("positions")).alias("frequency"))
    phrase = Window.partitionBy("phrase")
    # A term that a phrase repeats counts once: its second place tells nothing that the first does not.
    single = places.groupBy("phrase", "size", "term").agg(F.min("offset").alias("offset"))
    ranked = single.join(frequency, "term", "left").withColumn("rank", F.row_number().over(phrase.orderBy("frequency", "offset")))
    # A phrase with a term that no text has cannot occur.
    known = ranked.withColumn("rarest", F.min(F.coalesce("frequency", F.lit(0))).over(phrase)).where((F.col("rarest") > 0) & (F.col("rank") <= RARE_TERMS))
    probes = materialise(known.select("phrase", "size", "offset", "term", "rank"), "postings")
    lists = materialise(postings.join(materialise(probes.select("term").distinct(), "postings"), "term"), "postings")

    # The rarest term proposes places; the next ones must stand in place or, with slack, anywhere in a span around it.
    met = lists.join(probes.where("rank = 1"), "term").select("block", "phrase", "size", "offset", F.col("positions").alias("at"))
    for rank in range(2, RARE_TERMS + 1):
        own = probes.where(F.col("rank") == rank).select("phrase", F.col("offset").alias("next"), "term")
        due = met.join(own, "phrase", "left").join(lists, ["block", "term"], "left").where("term is null or positions is not null")
        columns = ["block", "phrase", "size", "offset", "at", "next", "positions"]
        met = due.select(columns).mapInArrow(partial(intersect, slack=slack), ", ".join(f"{n} {t}" for n, t in met.dtypes))
    met = met.withColumn("at", F.explode("at"))

    # The text of a place is the last one of its block that begins at or before it.
    texts = index.where("term is null and n_words > 0").select("block", F.col("first").alias("at"), F.lit(None).cast("long").alias("phrase"), F.lit(None).cast("int").alias("offset"), "key", "first")
    both = texts.unionByName(met.select("block", F.col("at").cast("long"), "phrase", "offset"), allowMissingColumns=True)
    behind = Window.partitionBy("block").orderBy("at", F.col("phrase").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = both.select("phrase", "at", "offset", F.last("key", True).over(behind).alias("key"), F.last("first", True).over(behind).alias("first")).where("phrase is not null")
    return owned.select("key", "phrase", (F.col("at") - F.col("first")).cast("int").alias("at"), "offset").join(wanted, "phrase")


def holds_all(own: np.ndarray, at: int, wanted: np.ndarray, span: int) -> bool:
    """Whether some run of ``span`` words around word ``at`` has every wanted term."""
    missing, last = set(wanted.tolist()), {}
    for k, term in enumerate(own[max(0, at - span + 1):at + span].tolist()):
        if term in missing:
            last[term] = k
            if len(last) == len(missing) and k - min(last.values()) < span:
                return True
    return False


def find_passages(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 2, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark the words of each text that lie in a phrase of a test item.

    Returns ``id`` (a whole number), ``n_words``, ``n_hit`` (words in exact matches), ``items`` (sorted ids, as
    strings, of items with an exact match), ``near_items`` (the same for items with a
    phrase that has no exact match but all its words, in any order, within its length and ``slack`` words on either side) and ``contaminated``.
    Every row gives one row, also with a null id or repeated. Null texts and items have no words; equal phrases of several items count for each.
    """
    index = build_index(documents, id, text)
    cut = materialise(phrases(items, length, item_id, item_text), "postings")
    found = candidates(index, cut.select("phrase", "terms").dropDuplicates(["phrase"]), slack)
    by_phrase = found.groupBy("key", "phrase").agg(F.first("terms").alias("terms"), F.first("offset").alias("offset"), F.collect_list("at").alias("at"))
    places = materialise(by_phrase.groupBy("key").agg(F.collect_list(F.struct("phrase", "terms", "offset", "at")).alias("places")), "postings")

    def compare(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                spelt, begins = terms(texts)
                spelt, hits, exact, near = spelt.view(np.int64), [], [], []
                for k, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    own, hit, same, close = spelt[a:b], np.zeros(b - a, bool), set(), set()
                    for place in batch.column(2)[first + k].as_py():
                        wanted, at = np.array(place["terms"]), np.array(place["at"])
                        size, starts = len(wanted), at - place["offset"]
                        starts = starts[(starts >= 0) & (starts + size <= len(own))]
                        for j, term in enumerate(wanted):
                            starts = starts[own[starts + j] == term]
                        if len(starts):
                            hit |= covered(starts, size, len(own))
                            same.add(place["phrase"])
                        elif slack and any(holds_all(own, i, wanted, size + 2 * slack) for i in at):
                            close.add(place["phrase"])
                    hits.append(int(hit.sum()))
                    exact.append(list(same))
                    near.append(list(close))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(hits, pa.int64()), pa.array(exact, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.int64()))], ["key", "n_hit", "exact", "near"])

    rows = documents.select(text_key(id, text).alias("key"), F.col(text).alias("text")).join(places, "key")
    compared = materialise(rows.mapInArrow(compare, "key long, n_hit long, exact array<long>, near array<long>").dropDuplicates(["key"]), "postings")
    named = lambda column, name: compared.select("key", F.explode(column).alias("phrase")).join(cut.select("phrase", "item"), "phrase").groupBy("key").agg(F.sort_array(F.collect_set("item")).alias(name))
    texts = index.where("term is null").select("id", "key", "n_words")
    joined = texts.join(compared.select("key", "n_hit"), "key", "left").join(named("exact", "items"), "key", "left").join(named("near", "near_items"), "key", "left")
    none = F.array().cast("array<string>")
    return joined.select(F.col("id").alias(id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
                         F.coalesce("near_items", none).alias("near_items"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
