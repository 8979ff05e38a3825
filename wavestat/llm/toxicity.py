"""Toxicity scores by weak supervision.

Voters are words (a lexicon) and word beginnings (patterns) that labelled toxic
texts hold far more often than others. No voter and no label is taken at its
word: a generative model estimates how often each one fires on toxic and on
clean texts, and how voters move together, so that near-copies of one voter do
not count twice. A linear classifier learns from the resulting probabilities
and scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavestat.llm.bytescan import PLAIN_WORDS, SpanHasher, Texts, mix, run_hashes, slices, word_hashes, words
from wavestat.llm.tables import materialise

# Bytes of the word beginnings that can be patterns; 0 stands for the whole word.
SIZES = (4, 5, 6, 7, 0)


def signs(texts: Texts, sizes=SIZES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words and word beginnings: their hash, that of the next shorter beginning (or 0), their text, and words in each text."""
    found, hasher = words(texts, PLAIN_WORDS), SpanHasher(texts.data)
    owner, lengths = found.owner(), found.ends - found.starts
    hashes, shorter, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    previous = np.zeros(len(owner), np.uint64)
    for size in SIZES:
        long_enough = np.flatnonzero(lengths >= max(size, 1))
        if size not in sizes:
            continue
        starts = found.starts[long_enough]
        own = mix(hasher(starts, starts + size if size else found.ends[long_enough]) + np.uint64(size))
        hashes.append(own.view(np.int64))
        shorter.append(previous[long_enough].view(np.int64))
        owners.append(owner[long_enough])
        previous[long_enough] = own
    return np.concatenate(hashes), np.concatenate(shorter), np.concatenate(owners), found.counts()


@dataclass
class Detector:
    """A linear model over voters that fire, with one plus the logarithm of how often; ``voters`` is sorted, ``sizes`` lists the kinds among them."""

    voters: np.ndarray
    sizes: tuple[int, ...]
    weights: np.ndarray
    bias: float

    def matches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Text and voter of every match."""
        if not len(self.voters):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes, _, owner, _ = signs(texts, self.sizes)
        at = np.minimum(np.searchsorted(self.voters, hashes), len(self.voters) - 1)
        hit = self.voters[at] == hashes
        return owner[hit], at[hit]

    def scores(self, texts: Texts) -> np.ndarray:
        owner, voter = self.matches(texts)
        pairs, counts = np.unique(owner * max(len(self.voters), 1) + voter, return_counts=True)
        total = np.full(len(texts), self.bias)
        if len(pairs):
            np.add.at(total, pairs // len(self.voters), (1 + np.log(counts)) * self.weights[pairs % len(self.voters)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _sketch(batches):
    """Add the smallest of all word-run hashes under three orders: near-copies agree in most of them."""
    for batch in batches:
        lows = []
        for _, _, texts in slices(batch.column(1)):
            found = words(texts, PLAIN_WORDS)
            spelt = word_hashes(texts, found)
            for a, b in zip(found.first[:-1], found.first[1:]):
                runs = run_hashes(spelt[a:b], min(5, b - a)) if b > a else np.zeros(1, np.uint64)
                lows.append([mix(runs + np.uint64(k)).min() for k in range(3)])
        columns = np.array(lows, np.uint64).reshape(-1, 3).view(np.int64).T
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], ["toxic", "text", "low0", "low1", "low2"])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 50, label_recall: float = 0.8, label_false: float = 0.02) -> np.ndarray:
    """Probability that each text is toxic, from a 0/1 matrix of votes and the given labels.

    The labels are one more voter whose reliability is estimated, but they mark at
    least ``label_recall`` of the toxic and at most ``label_false`` of the clean texts. This ties the
    hidden classes to what the labels mean. Each voter's
    evidence is divided by one plus its correlations with the other voters among texts
    of the same class, as estimated.
    """
    cast = np.column_stack([votes, labels]).astype(float)
    toxic = 0.05 + 0.9 * labels.astype(float)
    for _ in range(rounds):
        odds = np.log(toxic.sum() + 1) - np.log((1 - toxic).sum() + 1)
        rates, moving = [], np.zeros((cast.shape[1],) * 2)
        for weight in (1 - toxic, toxic):
            rate = (weight @ cast + 0.1) / (weight.sum() + 1)
            centred = cast - rate
            covariance = (centred * weight[:, None]).T @ centred / max(weight.sum(), 1)
            scale = np.sqrt(np.clip(np.diag(covariance), 1e-6, None))
            moving += np.clip(covariance / scale[:, None] / scale, 0, 1) * weight.sum() / len(cast)
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
        rates[0][-1], rates[1][-1] = min(rates[0][-1], label_false), max(rates[1][-1], label_recall)
        np.fill_diagonal(moving, 0)
        moving[-1] = moving[:, -1] = 0
        trust = 1 / (1 + moving.sum(axis=1))
        fired, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        evidence = odds + cast @ (trust * (fired - silent)) + (trust * silent).sum()
        before, toxic = toxic, 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
        if np.abs(toxic - before).max(initial=0) < 1e-6:
            break
    return toxic


def fit_linear(features: np.ndarray, targets: np.ndarray, ridge: float = 0.1, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by Newton's method; returns weights and bias."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - targets) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic",
          labelled_rows: int = 20_000, most_voters: int = 256, least_texts: int = 5, least_precision: float = 0.9) -> Detector:
    """Learn a detector from labelled texts.

    ``labelled_rows`` bounds the expected number of labelled texts, drawn by a hash of their
    id. Up to ``most_voters`` voters are taken, those that fire most first; each fires in
    ``least_texts`` toxic texts or more, and ``least_precision`` of the texts in which it fires are toxic.
    Rows without a label or text teach nothing; without toxic texts every score is 0. Of several
    labels of one id the largest counts. The same tables always give the same detector.
    """
    given = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
    share = labelled_rows / max(given.count(), 1)
    drawn = given.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about ``labelled_rows`` short rows.
    texts = documents.select(F.col(id).alias("id"), F.lower(text).alias("text")).where("text is not null").join(F.broadcast(drawn), "id")
    sample = texts.select("toxic", "text").mapInArrow(_sketch, "toxic int, text string, low0 long, low1 long, low2 long")
    # Near-copies would make any of their words look telling, so each group of them counts once, by its first text in the alphabet.
    for low in ("low0", "low1", "low2"):
        sample = sample.groupBy(low).agg(F.min(F.struct("text", "toxic", *sorted({"low0", "low1", "low2"} - {low}))).alias("first")).select(low, "first.*")
    sample = materialise(sample.select("toxic", "text"), "toxicity")

    def count(known: np.ndarray | None):
        def run(batches):
            for batch in batches:
                for _, _, texts in slices(batch.column(1)):
                    hashes, shorter, owner, _ = signs(texts)
                    if known is not None:
                        hit = np.isin(hashes, known)
                        hashes, shorter, owner = hashes[hit], shorter[hit], owner[hit]
                    _, once = np.unique(mix(hashes.view(np.uint64) + mix(owner.astype(np.uint64))), return_index=True)
                    distinct, first, n = np.unique(hashes[once], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(shorter[once][first]), pa.array(n.astype(np.int64))], ["sign", "shorter", "n"])
        return run

    def counted(value: int, known: np.ndarray | None = None) -> DataFrame:
        return sample.where(F.col("toxic") == value).mapInArrow(count(known), "sign long, shorter long, n long").groupBy("sign").agg(F.first("shorter").alias("shorter"), F.sum("n").alias("n"))

    often = counted(1).where(F.col("n") >= least_texts).toArrow()
    signs_found, shorter, fired = (often[c].to_numpy() for c in ("sign", "shorter", "n"))
    clean = counted(0, signs_found).toArrow()
    order = np.argsort(signs_found)
    signs_found, shorter, fired = signs_found[order], shorter[order], fired[order]
    false = np.zeros(len(signs_found))
    false[np.searchsorted(signs_found, clean["sign"].to_numpy())] = clean["n"].to_numpy()
    precise = fired >= least_precision * (fired + false)
    # A longer beginning adds nothing to a precise shorter one.
    chosen = np.flatnonzero(precise & ~np.isin(shorter, signs_found[precise]))
    chosen = chosen[np.argsort(-fired[chosen], kind="stable")][:most_voters]
    untrained = Detector(np.sort(signs_found[chosen]), SIZES, np.zeros(len(chosen)), -500.0)
    if not len(chosen):
        return untrained

    def vote(batches):
        for batch in batches:
            for first, last, texts in slices(batch.column(1)):
                owner, voter = untrained.matches(texts)
                order = np.argsort(owner, kind="stable")
                at = np.searchsorted(owner[order], np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(at), pa.array(voter[order].astype(np.int32)))], ["toxic", "voters"])

    votes = sample.mapInArrow(vote, "toxic int, voters array<int>").toArrow()
    # In an order of their own, so that sums over them do not depend on how Spark read them.
    votes = sorted(zip(votes["toxic"].to_pylist(), map(sorted, votes["voters"].to_pylist())))
    counts = np.zeros((len(votes), len(chosen)))
    for row, (_, voters) in enumerate(votes):
        np.add.at(counts[row], voters, 1)
    probabilities = label_model(counts > 0, np.array([toxic for toxic, _ in votes]))
    weights, bias = fit_linear(np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0), probabilities)
    return Detector(untrained.voters, SIZES, weights, bias)


def score(documents: DataFrame, detector: Detector, threshold: float = 0.7, id: str = "doc_id", text: str = "text",
          keep: dict[str, Column] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1; returns ``id``, the columns of ``keep``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without any voter.
    """
    keep = keep or {}
    model = documents.sparkSession.sparkContext.broadcast(detector)

    def compute(batches):
        for batch in batches:
            found = [model.value.scores(texts) for _, _, texts in slices(batch.columns[-1])]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(found))], [*batch.schema.names[:-1], "score"])

    rows = documents.select(F.col(id).alias("id"), *[c.alias(f"keep_{n}") for n, c in keep.items()], F.lower(text).alias("text"))
    scored = rows.mapInArrow(compute, f"{', '.join(f'`{n}` {t}' for n, t in rows.dtypes[:-1])}, score double")
    return scored.select(F.col("id").alias(id), *[F.col(f"keep_{n}").alias(n) for n in keep], "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
