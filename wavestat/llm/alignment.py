"""Alignment of two tokenizers over a corpus, and how often each pair of their tokens ends together.

The tokens of one text under both tokenizers are intervals of bytes. Every token
points to its farthest-right overlapping token, the one that holds its last
byte; a token of the second tokenizer that ends with one of the first points to
itself. Following pointers of pointers doubles the distance with each step, so
all tokens of a slice soon point to the last token of their connected group.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wavestat.llm.bytescan import slices
from wavestat.llm.pieces import ranges
from wavestat.llm.tables import materialise

# How byte-level tokenizers split text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern matching runs out of stack within far longer runs of white space.
_LONG_GAP = re.compile(r"\s{10000}")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else the next from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Strings:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        return self.data[ranges(self.starts[numbers], self.lengths[numbers] if lengths is None else lengths)]


class ByteLevelTokens:
    """The byte-level BPE tokenizer of a JSON file, without special tokens."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, special = told["model"], {t["id"] for t in told["added_tokens"] if t["special"]}
        letters = byte_letters()
        merged = [m if isinstance(m, str) else "".join(m) for m in model["merges"]]
        places = [model["vocab"][m.replace(" ", "")] for m in merged]
        split = told["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or told["normalizer"] or places != sorted(places):
            raise ValueError("not a plain byte-level tokenizer whose ids follow its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i not in special}
        strings = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            strings[i] = token
        self.strings = strings
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.patient = Tokenizer.from_str(definition)
        self.patient.encode_special_tokens = True
        self.patient.no_truncation()
        self.patient.no_padding()

    def encode(self, text: str) -> list[int]:
        if _LONG_GAP.search(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def piece_strings(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for, the space before a word included."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def common_endings(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """All pairs of tokens that can end together, as ``first id * number of second tokens + second id``, ascending.

    Of two such tokens one ends with the other, so there are at most as many pairs as the
    tokens of both vocabularies have bytes, but for tokens with equal bytes.
    """
    pairs = set()
    for tokens, others, code in ((first, second, lambda i, j: i * len(second) + j), (second, first, lambda i, j: j * len(second) + i)):
        by_string = {}
        for j, token in enumerate(others):
            by_string.setdefault(token, []).append(j)
        for i, token in enumerate(tokens):
            pairs.update(code(i, j) for k in range(len(token)) for j in by_string.get(token[k:], ()))
    return np.array(sorted(pairs), np.int64)


def last_tokens(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either tokenizer the last second token of its group; both must cover the same bytes."""
    n = len(first_ends)
    over_first = np.searchsorted(second_ends, first_ends) + n
    over_second = np.searchsorted(first_ends, second_ends)
    together = first_ends[over_second] == second_ends if n else np.zeros(0, bool)
    follows = np.concatenate((over_first, np.where(together, np.arange(n, n + len(second_ends)), over_second)))
    while not np.array_equal(further := follows[follows], follows):
        follows = further
    return follows[:n] - n, follows[n:] - n


class Aligner:
    """Groups the tokens of two tokenizers for slices of texts."""

    def __init__(self, definition: str, model: bytes):
        self.first = ByteLevelTokens(definition)
        self.second = SentencePieceProcessor(model_proto=model)
        second_strings = piece_strings(self.second)
        self.first_strings, self.second_strings = Strings(self.first.strings), Strings(second_strings)
        self.endings = common_endings(self.first.strings, second_strings)
        self.digits = Strings([b"%d," % i for i in range(max(len(self.first.strings), len(second_strings)))])

    def _encoded(self, texts: list[str]) -> tuple:
        """Ids and their numbers by text under both tokenizers; none for a text that one of them alters."""
        spaced = [" " + t if t else "" for t in texts]
        whole = "".join(spaced).encode()
        data = np.frombuffer(whole, np.uint8)
        wide = np.array([len(t) if t.isascii() else len(t.encode()) for t in spaced], np.int64)
        found = []
        for lists, strings in (([self.first.encode(t) if t else [] for t in spaced], self.first_strings),
                               (self.second.encode(texts, num_threads=1), self.second_strings)):
            counts = np.array([len(i) for i in lists], np.int64)
            found.append((np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts, strings))
        faithful = np.ones(len(texts), bool)
        for ids, counts, strings in found:
            owner = np.repeat(np.arange(len(texts)), counts)
            faithful &= np.bincount(owner, strings.lengths[ids], len(texts)).astype(np.int64) == wide
        for ids, counts, strings in found:
            asked = np.repeat(faithful, wide)
            wrong = strings.join(ids[np.repeat(faithful, counts)]) != data[asked]
            if wrong.any():
                faithful[np.repeat(np.arange(len(texts)), wide)[asked][wrong]] = False
        return tuple(x for ids, counts, _ in found for x in (ids[np.repeat(faithful, counts)], counts * faithful))

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        a, n_a, b, n_b = self._encoded(texts)
        a_ends, b_ends = np.cumsum(self.first_strings.lengths[a]), np.cumsum(self.second_strings.lengths[b])
        a_last, b_last = last_tokens(a_ends, b_ends)
        ends_group = b_last == np.arange(len(b))
        last_b = np.flatnonzero(ends_group)
        last_a = np.searchsorted(a_ends, b_ends[last_b])
        group = np.cumsum(ends_group) - 1
        n_groups = np.diff(np.concatenate(([0], np.cumsum(ends_group)))[np.concatenate(([0], np.cumsum(n_b)))])
        links = np.searchsorted(self.endings, a[last_a] * len(self.second_strings.lengths) + b[last_b])
        # In a group's text its first tokens stand before its second ones.
        a_at = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group[a_last]]
        b_at = np.arange(len(b)) + (last_a + 1)[group[b_last]]
        tokens = np.zeros(len(a) + len(b), np.int64)
        tokens[a_at], tokens[b_at] = a, b
        lengths = self.digits.lengths[tokens]
        ends = np.cumsum(lengths)
        written = self.digits.join(tokens)
        written[ends[a_at[last_a]] - 1] = ord("|")
        written[ends[b_at[last_b]] - 1] = ord(";")
        text_ends = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(n_a + n_b)))]
        shown = np.ones(len(written), bool)
        shown[text_ends[1:][n_a > 0] - 1] = False
        offsets = text_ends - np.concatenate(([0], np.cumsum(n_a > 0)))
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
            "groups": pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(written[shown])),
            "links": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n_groups))).astype(np.int32), links.astype(np.int32)),
        }


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for each worker process, which serves many tasks."""
    return Aligner(definition, model)


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str, summary=lambda groups: groups,
                     id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of tokens of a byte-level tokenizer (a) and a SentencePiece one (b) that cover the same bytes.

    The byte-level tokenizer reads a space before the text, as the other adds it. Returns one
    row for each row given, with ``id`` and

    - ``n_a``, ``n_b``: the tokens, and ``n_groups``: the smallest groups that begin and end together;
    - ``groups``: the groups' ids as ``a1,a2|b1;a3|b2,b3``, passed through ``summary`` before it is
      stored, such as a hash where the text itself is not needed;
    - ``n_links``: pairs of tokens that end together; the count of a pair is how often the whole corpus has it;
    - ``n_best``: links whose pair has the highest count of all pairs with its b token, ties included;
    - ``count_sum``: the counts of all links added up.

    A null or empty text, or one that a tokenizer alters, has no tokens: zeros and an empty text.
    Ids may be null or repeat, and other columns do not matter. What reaches the driver and the
    executors whole is one count for each pair of tokens that can end together, a number that
    the vocabularies bound. A task holds one text at a time beyond slices of two megabytes,
    with arrays some hundred times its size.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        told = documents.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def compute(batches):
        aligner = _aligner(*told.value)
        for batch in batches:
            for first, last, _ in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                found = aligner.align([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], ["id", *found])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.dtypes[0][1]}, n_a long, n_b long, n_groups long, groups string, links array<int>"
    aligned = materialise(rows.mapInArrow(compute, schema).withColumn("groups", summary(F.col("groups"))), "alignment")
    return _weigh_links(aligned, told).withColumnRenamed("id", id)


def _weigh_links(aligned: DataFrame, told) -> DataFrame:
    """Replace the links of every text by their number, that of the best ones and the sum of their counts."""
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    aligner = _aligner(*told.value)
    counts = np.zeros(len(aligner.endings), np.int64)
    counts[counted.column("pair").to_numpy()] = counted.column("count").to_numpy()
    b = aligner.endings % len(aligner.second_strings.lengths)
    highest = np.zeros(len(aligner.second_strings.lengths), np.int64)
    np.maximum.at(highest, b, counts)
    known = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[b]))

    def weigh(batches):
        counts, best = known.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            pairs, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy().astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[pairs], dtype=np.int64)))[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(v) for v in (sizes, *sums))],
                                             [*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"{c} {t}" for c, t in aligned.dtypes[:-1])
    return aligned.mapInArrow(weigh, f"{kept}, n_links long, n_best long, count_sum long")
