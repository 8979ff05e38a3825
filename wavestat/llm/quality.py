"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains.
Nobody tells how reliable a rule is: expectation-maximisation estimates, from
how the rules agree over the whole corpus, how often each votes which way on
good and on bad texts. A text stays if its posterior probability of being good is
high enough, so one failed rule does not remove it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavestat.llm.bytescan import SPACED_WORDS, SpanHasher, Texts, byte_class, covered, mix, run_hashes, slices, whole_runs, words
from wavestat.llm.tables import materialise

SYMBOLS = byte_class(*[(b, b) for b in b"#*$%&|<>"])
CAPITALS = byte_class((0x41, 0x5A))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xF4))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_echo_words", "n_bare_words"]
REPEAT_WINDOW = 8


def _within(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measure_texts(texts: Texts) -> list[np.ndarray]:
    """The ``MEASURES`` of each text, in that order."""
    found = words(texts, SPACED_WORDS)
    hasher = SpanHasher(texts.data)
    first_bytes = (texts.data & 0xC0) != 0x80
    word_chars = texts.per_text(SPACED_WORDS[texts.data] & first_bytes)

    # Lines end at a line feed or where their text ends; only those with a word count.
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), np.append(breaks, len(texts.data))[np.searchsorted(breaks, starts)])
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    _, once = np.unique(_within(hasher(starts, ends), owner), return_index=True)
    n_lines = np.bincount(owner, minlength=len(texts))
    n_dup_lines = n_lines - np.bincount(owner[once], minlength=len(texts))

    runs = whole_runs(found, REPEAT_WINDOW)
    spelt = hasher(found.starts, found.ends)
    hashes = run_hashes(spelt, REPEAT_WINDOW)[runs]
    codes, distinct = pd.factorize(_within(hashes, found.owner()[runs]))
    again = runs[np.bincount(codes, minlength=len(distinct))[codes] > 1]
    repeated = np.concatenate(([0], np.cumsum(covered(again, REPEAT_WINDOW, len(found.starts)))))
    n_repeat_words = repeated[found.first[1:]] - repeated[found.first[:-1]]
    echoes = 1 + np.flatnonzero((spelt[1:] == spelt[:-1]) & (found.owner()[1:] == found.owner()[:-1]))
    n_echo_words = np.bincount(found.owner()[echoes], minlength=len(texts))
    letters = np.concatenate(([0], np.cumsum(LETTERS[texts.data])))
    bare = letters[found.ends] == letters[found.starts]
    n_bare_words = np.bincount(found.owner()[bare], minlength=len(texts))
    return [found.counts(), word_chars, texts.per_text(SYMBOLS[texts.data]), n_dup_lines, n_repeat_words, n_lines,
            texts.per_text(CAPITALS[texts.data]), texts.per_text(LETTERS[texts.data]), n_echo_words, n_bare_words]


def measure(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the ``MEASURES`` of every whole text; a null text has no words.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, 
    ``n_repeat_words`` words inside runs of 8 words that the text holds twice or more,
    ``n_echo_words`` words equal to the word before them, and ``n_bare_words`` words
    without a letter.
    """

    def compute(batches):
        for batch in batches:
            parts = [measure_texts(texts) for _, _, texts in slices(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]], ["id", *MEASURES])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.dtypes[0][1]}, {', '.join(f'{m} long' for m in MEASURES)}").withColumnRenamed("id", id)


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on, and abstains between; ``share`` divides two measures."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        share = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        good, bad = (share <= self.good, share >= self.bad) if self.good < self.bad else (share >= self.good, share <= self.bad)
        return F.when(F.col(self.whole) == 0, 0).when(bad, -1).when(good, 1).otherwise(0).alias(self.name)


RULES = (
    Rule("few_symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("few_bare_words", "n_bare_words", "n_words", 0.05, 0.2),
    Rule("few_capitals", "n_capitals", "n_letters", 0.2, 0.5),
    Rule("few_repeated_lines", "n_dup_lines", "n_lines", 0.15, 0.3),
    Rule("few_repeated_runs", "n_repeat_words", "n_words", 0.1, 0.25),
    Rule("few_echoes", "n_echo_words", "n_words", 0.05, 0.15),
    Rule("words_not_long", "word_chars", "n_words", 8, 12),
    Rule("words_not_short", "word_chars", "n_words", 4, 2.5),
    Rule("mostly_letters", "n_letters", "word_chars", 0.85, 0.65),
)


@dataclass
class LabelModel:
    """``good_share`` of all texts, and for each rule the shares of its votes -1, 0, 1 on bad (row 0) and good texts."""

    good_share: float
    votes: np.ndarray

    def posterior(self, rules: Sequence[Rule]) -> Column:
        """Probability that a text is good, from its votes."""
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, shares in zip(rules, self.votes):
            bad, none, good = (float(x) for x in np.log(shares[1] / shares[0]))
            odds = odds + F.when(F.col(rule.name) == 1, good).when(F.col(rule.name) == -1, bad).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and how many texts cast each.

    Bad texts tend to fail one rule and pass the rest, so a pattern starts as
    probably bad if any rule votes bad; the rounds then find which rules to trust.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        by_class = np.stack([counts * (1 - good), counts * good])
        totals = by_class.sum(axis=1)
        share = np.clip((totals[1] + 1) / (totals.sum() + 2), 1e-6, 1 - 1e-6)
        shares = (np.einsum("cp,prv->rcv", by_class, cast) + 0.5) / (totals[None, :, None] + 1.5)
        logs = np.log(shares)
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", cast, logs[:, 1] - logs[:, 0])
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return LabelModel(float(share), shares)


def filter_quality(documents: DataFrame, id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES,
                   least: float = 0.5, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Judge every whole text.

    Returns ``id``, the measures, each rule's vote, ``base_failed`` (under
    ``least_words`` words, or over ``most_repeated`` percent of them in repeated runs),
    ``quality`` (the posterior probability of being good) and ``kept``: not
    failed, and a quality of at least ``least``. Null and empty texts have no words and
    fail. The model learns from the votes of all texts; at most 3 to the power
    of the number of rules distinct patterns reach the driver.
    """
    voted = materialise(measure(documents, id, text).select("*", *[r.vote() for r in rules]), "quality")
    names = [r.name for r in rules]
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).collect()
    if not patterns:
        model = LabelModel(0.5, np.full((len(rules), 2, 3), 1 / 3))
    else:
        model = estimate(np.array([[p[n] for n in names] for p in patterns]), np.array([float(p["n"]) for p in patterns]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = voted.withColumn("base_failed", failed).withColumn("quality", model.posterior(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
