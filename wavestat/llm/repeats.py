"""Removal of passages that an earlier document already holds.

Seeds are winnowed anchors: of the short word runs inside every window of
``window`` words the one with the smallest hash is the window's anchor, so equal
windows always have equal anchors while only about one word in five starts
one. Documents meet on anchors. The windows around a shared anchor meet again and
name an earlier document that holds them. From each such window the match is
extended to both sides for as long as that document holds the next window too,
which gives the maximal repeats of at least one window.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.llm.bytescan import SPACED_WORDS, Texts, run_hashes, slices, whole_runs, word_hashes, words
from wavestat.llm.tables import materialise, numbered

ANCHOR_WORDS = 6


def windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, content hash and anchor of every window of some texts."""
    found = words(texts, SPACED_WORDS)
    spelt = word_hashes(texts, found)
    at = whole_runs(found, window)
    size = min(ANCHOR_WORDS, window)
    seeds = run_hashes(spelt, size)
    anchors = seeds[at]
    for k in range(1, window - size + 1):
        anchors = np.minimum(anchors, seeds[at + k])
    return at, found.owner()[at], run_hashes(spelt, window)[at].view(np.int64), anchors.view(np.int64)


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _shared_anchors(batches):
    """From rows sorted by anchor and text: those whose anchor occurs in two or more texts.

    Between batches it remembers one row only, however many rows an anchor has.
    """
    held, told = None, True
    for batch in batches:
        anchor, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if held is not None:
            anchor, key = np.append(held[0], anchor), np.append(held[1], key)
        if not len(anchor):
            continue
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]))
        told_first = held is not None and told
        anchor, key = anchor[new], key[new]
        same = anchor[1:] == anchor[:-1]
        shared = np.append(False, same) | np.append(same, False)
        if told_first:
            shared[0] = False
        last_told = bool(shared[-1]) or (told_first and len(anchor) == 1)
        held, told = (anchor[-1:], key[-1:]), last_told
        yield _batch(["key", "anchor"], key[shared], anchor[shared])


def _later_windows(batches):
    """From rows sorted by window and id: the windows that also start in a row with a smaller id, its ``source``.

    Rows that name their source already pass through; for others it is -1.
    """
    window_before = first_before = None
    for batch in batches:
        window, ids, places, sources = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        known = sources >= 0
        if known.any():
            yield _batch(["id", "place", "source"], ids[known], places[known], sources[known])
            window, ids, places = window[~known], ids[~known], places[~known]
        if not len(window):
            continue
        new = np.append(True, window[1:] != window[:-1])
        firsts = ids[np.maximum.accumulate(np.where(new, np.arange(len(window)), 0))]
        if window_before == window[0]:
            firsts[window == window[0]] = first_before
        later = ids > firsts
        window_before, first_before = window[-1], firsts[-1]
        yield _batch(["id", "place", "source"], ids[later], places[later], firsts[later])


def _longest_runs(batches):
    """From rows sorted by id and place: runs of neighbouring places with one source, from ``start`` to ``last``.

    Between batches it remembers the run that may go on.
    """
    names, held = ["id", "source", "start", "last"], None
    for batch in batches:
        ids, places, sources = (c.to_numpy() for c in batch.columns)
        if not len(ids):
            continue
        new = np.append(True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1) | (sources[1:] != sources[:-1]))
        first = np.flatnonzero(new)
        runs = [ids[first], sources[first], places[first], places[np.append(first[1:], len(ids)) - 1]]
        if held is not None:
            if (ids[0], sources[0], places[0]) == (held[0], held[1], held[3] + 1):
                runs[2] = np.append(held[2], runs[2][1:])
            else:
                runs = [np.append(h, r) for h, r in zip(held, runs)]
        held = [r[-1] for r in runs]
        yield _batch(names, *(r[:-1] for r in runs))
    if held is not None:
        yield _batch(names, *([h] for h in held))


def _inside(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in one of the spans."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def cut_repeats(documents: DataFrame, window: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also starts in an earlier row.

    Rows stand in the order of their ids, null ids last; rows with equal ids, or with none,
    stand in a fixed order of their texts. So of a repeated row only one keeps its windows.
    Words lie between white space and are compared unchanged. Returns for every row ``id`` (a
    whole number), ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one
    space), ``kept_sha256`` of it and ``repeats``, the passages whose words were removed: ``start``
    (from 0) and ``length`` in words and ``earlier``, the id of an earlier row in which every window of the
    passage stands. A passage is as long as that row allows; passages from different rows may
    overlap. Where several earlier rows hold a passage, which one is named may depend on how the
    table is stored. A null text has no words. Repeats within one row stay. Rows with equal whole
    texts share the work of the first of them and repeat it from end to end.
    """
    texts = numbered(documents.select(F.col(id).cast("long").alias("given"), F.col(text).alias("text")), "repeats")
    # From here on ``id`` is a row's place in the order. The row's own number comes last, so no range of places holds many equal rows.
    order = [F.col("given").asc_nulls_last(), F.col("key"), F.col("row_key")]
    ordered = texts.select("row_key", "given", F.xxhash64("text").alias("key")).repartitionByRange(*order).sortWithinPartitions(*order)
    keys = materialise(ordered.withColumn("id", F.monotonically_increasing_id()), "repeats")
    texts = texts.select("row_key", "text")

    def seeds(batches):
        for batch in batches:
            _, once = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(once)))
            for first, last, part in slices(batch.column(1)):
                _, owner, _, anchors = windows(part, window)
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[:len(anchors)]
                yield _batch(["anchor", "key"], anchors[new], batch.column(0).slice(first, last - first).to_numpy()[owner[new]])

    seeded = texts.select(F.xxhash64("text").alias("key"), "text").mapInArrow(seeds, "anchor long, key long")
    shared = seeded.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(_shared_anchors, "key long, anchor long")
    anchors = shared.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    # Rows stand in the order of their given ids, so the first of some rows has the smallest of both.
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.min("given").alias("original")).join(anchors, "key", "left")
    is_copy = F.col("id") != F.col("first")
    marks = materialise(keys.join(firsts, "key").select(
        "row_key", "given", "id", is_copy.alias("copy"), "original", F.when(~is_copy, F.col("anchors")).alias("anchors")), "repeats")

    def extend(batches):
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, last, part in slices(batch.column(1)):
                at, owner, hashes, own = windows(part, window)
                ranges = np.searchsorted(owner, np.arange(last - first + 1))
                chosen = [a + np.flatnonzero(np.isin(own[a:b], wanted[first + i].values.to_numpy())) for i, (a, b) in enumerate(zip(ranges[:-1], ranges[1:]))]
                chosen = np.concatenate(chosen)
                # The first window of a text starts with its first word.
                window_, id_, place = hashes[chosen], ids[first + owner[chosen]], at[chosen] - at[ranges[owner[chosen]]]
                order = np.lexsort((place, id_, window_))
                window_, id_, place = window_[order], id_[order], place[order]
                new = np.append(True, window_[1:] != window_[:-1])[:len(order)]
                firsts = id_[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                yield _batch(["window", "id", "place", "source"], window_, id_, place, np.where(id_ > firsts, firsts, -1))

    # The texts are dealt out by their numbers once; both joins below read that same exchange.
    candidates = texts.join(marks, "row_key").where("anchors is not null").select("id", "text", "anchors").mapInArrow(extend, "window long, id long, place long, source long")
    # Only the first row of a window in each slice has to meet the others, so a passage that very many texts hold is spread out.
    meeting = F.when(F.col("source") >= 0, F.xxhash64("window", "id")).otherwise(F.col("window"))
    later = candidates.repartition(meeting).sortWithinPartitions("window", "id").mapInArrow(_later_windows, "id long, place long, source long")
    runs = later.repartition("id").sortWithinPartitions("id", "place").mapInArrow(_longest_runs, "id long, source long, start long, last long")
    named = runs.join(keys.select(F.col("id").alias("source"), F.col("given").alias("earlier")), "source")
    passage = F.struct("start", (F.col("last") - F.col("start") + window).alias("length"), "earlier")
    repeated = named.groupBy("id").agg(F.sort_array(F.collect_list(passage)).alias("repeats"))

    def cut(batches):
        for batch in batches:
            copies, repeats = batch.column(2).to_pylist(), batch.column(4)
            out = []
            for i, text in enumerate(batch.column(1)):
                split = (text.as_py() or "").encode().split()
                kept = split
                if copies[i] and len(split) >= window:
                    kept = []
                elif repeats[i].is_valid:
                    spans = repeats[i].values
                    kept = list(compress(split, ~_inside(spans.field("start").to_numpy(), spans.field("length").to_numpy(), len(split))))
                line = b" ".join(kept)
                out.append((len(split), len(split) - len(kept), line.decode(), hashlib.sha256(line).hexdigest()))
            if out:
                yield _batch(["id", "copy", "original", "repeats", "n_words", "n_removed", "kept_text", "kept_sha256"],
                             batch.column(0), *batch.columns[2:], *zip(*out))

    verdicts = marks.select("row_key", "given", "id", "copy", "original").join(repeated, "id", "left")
    joined = texts.join(verdicts, "row_key").select("given", "text", "copy", "original", "repeats")
    spans = "array<struct<start: long, length: long, earlier: long>>"
    judged = joined.mapInArrow(cut, f"id long, copy boolean, original long, repeats {spans}, n_words long, n_removed long, kept_text string, kept_sha256 string")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("length"), F.col("original").alias("earlier")))
    passages = F.when(F.col("copy") & (F.col("n_words") >= window), whole).otherwise(F.coalesce("repeats", F.array().cast(spans)))
    return judged.select(F.col("id").alias(id), "n_words", "n_removed", "kept_text", "kept_sha256", passages.alias("repeats"))
