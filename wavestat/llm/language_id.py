"""Language identification by prediction by partial matching over bytes.

For every language a context tree holds how often each byte followed each
context of up to ``order`` preceding bytes. The frozen trees price a text: a
byte seen after the longest known context costs its share there; otherwise an
escape is paid and the next shorter context is asked, down to a uniform guess
over all byte values. The language with the shortest total code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavestat.llm.bytescan import Texts, slices

UNDETERMINED = "und"


@dataclass
class Level:
    """Statistics of all contexts of one length; the last row of each table is all zero, for what was never seen."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted code in a sorted table, or the row after the last if it is missing."""
    if not len(known):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, len(known))


def _sums(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows with equal codes; an all-zero row follows the sums."""
    found, inverse = np.unique(codes, return_inverse=True)
    total = np.zeros((len(found) + 1, values.shape[1]))
    np.add.at(total, inverse, values)
    return found, total


@dataclass
class ContextTrees:
    """The frozen context trees of all learned languages."""

    languages: list[str]
    levels: list[Level]

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray, order: int) -> ContextTrees:
        """From counts (one column for each language) of byte runs of ``order`` + 1 bytes, last byte lowest."""
        levels = []
        for length in range(order + 1):
            codes, by_language = _sums(grams & ((1 << (8 * (length + 1))) - 1), counts)
            contexts, totals = _sums(codes >> 8, by_language[:-1])
            _, kinds = _sums(codes >> 8, (by_language[:-1] > 0).astype(float))
            levels.append(Level(codes, by_language, contexts, totals, kinds))
        return cls(languages, levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each run costs in each language."""
        bits = np.zeros((len(grams), len(self.languages)))
        pending = np.ones(bits.shape, bool)
        for length in reversed(range(len(self.levels))):
            level = self.levels[length]
            own = grams & ((1 << (8 * (length + 1))) - 1)
            count = level.counts[_find(level.grams, own)]
            context = _find(level.contexts, own >> 8)
            total, kinds = level.totals[context], level.kinds[context]
            seen = pending & (total > 0)
            known = seen & (count > 0)
            price = np.log2(total + kinds, where=seen, out=np.zeros(bits.shape))
            price -= np.log2(np.where(known, count, np.maximum(kinds, 1)))
            bits += np.where(seen, price, 0)
            pending &= ~known
        return bits + 8.0 * pending


def byte_runs(texts: Texts, order: int) -> np.ndarray:
    """For every byte the code of the run that ends with it; zeros stand before a text's first byte."""
    data = texts.data.astype(np.int64)
    runs = data.copy()
    for back in range(1, order + 1):
        runs[back:] |= data[:-back] << (8 * back)
    for place in range(order):
        at = texts.offsets[:-1] + place
        at = at[at < texts.offsets[1:]]
        runs[at] &= (1 << (8 * (place + 1))) - 1
    return runs


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = 4,
          texts_per_language: int = 400) -> ContextTrees:
    """Learn context trees from whole texts with a known language.

    ``texts_per_language`` bounds the expected number of texts that each
    language contributes; they are drawn by a hash of the text. Rows without a
    text or a language teach nothing. ``order`` is at most 6.
    """
    known = labelled.select(F.lower(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column("text")):
                owner = np.repeat(batch.column("lang").slice(first, last - first).to_numpy(zero_copy_only=False), np.diff(texts.offsets))
                runs = byte_runs(texts, order)
                found = pd.DataFrame({"lang": owner, "run": runs}).value_counts(sort=False)
                yield pa.RecordBatch.from_arrays([pa.array(found.index.get_level_values(0), pa.string()), pa.array(found.index.get_level_values(1), pa.int64()), pa.array(found.to_numpy(), pa.int64())], ["lang", "run", "n"])

    counted = drawn.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    runs, rows = np.unique(counted["run"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(runs), len(languages)))
    counts[rows, np.searchsorted(languages, counted["lang"].to_numpy())] = counted["n"].to_numpy()
    return ContextTrees.build(languages, runs, counts, order)


def identify(documents: DataFrame, trees: ContextTrees, id: str = "doc_id", text: str = "text",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id``, the columns of ``keep``, ``lang_pred``, ``score`` (the
    winner's share of probability, 0 to 1) and ``bits_per_byte`` (its code
    length). A text that is null or holds no letter is ``und`` with score 0, as
    is every text when nothing was learned. Equal code lengths go to the
    language that sorts first.
    """
    keep = keep or {}
    model = documents.sparkSession.sparkContext.broadcast(trees)
    order = len(trees.levels) - 1
    rows = documents.select(F.col(id).alias("id"), *[c.alias(f"keep_{n}") for n, c in keep.items()],
                            F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("text"))

    def predict(batches):
        learned = model.value
        for batch in batches:
            best = np.full(batch.num_rows, -1)
            score, rate = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for first, last, texts in slices(batch.column("text")) if learned.languages else ():
                codes, found = pd.factorize(byte_runs(texts, order))
                filled = np.flatnonzero(np.diff(texts.offsets))
                if not len(filled):
                    continue
                prices = learned.code_lengths(found)
                bits = np.stack([np.add.reduceat(prices[:, k][codes], texts.offsets[filled]) for k in range(len(learned.languages))], axis=1)
                least = bits.min(axis=1)
                best[first + filled] = bits.argmin(axis=1)
                score[first + filled] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                rate[first + filled] = least / np.diff(texts.offsets)[filled]
            names = pa.array(np.array([*learned.languages, UNDETERMINED], object)[best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names, pa.array(score), pa.array(rate)], [*batch.schema.names[:-1], "lang_pred", "score", "bits_per_byte"])

    kinds = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes[:-1])
    out = rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double, bits_per_byte double")
    return out.select(F.col("id").alias(id), *[F.col(f"keep_{n}").alias(n) for n in keep], "lang_pred", "score", "bits_per_byte")
