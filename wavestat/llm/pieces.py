"""SentencePiece encoding and decoding of whole texts, for vocabularies made of merges.

A text begins as single characters. An agenda holds every pair of neighbours
that together are a piece. The pair with the highest score, the leftmost of
equals, is joined first, and the pairs it forms with its new neighbours enter
the agenda, until no pair is left. Characters in no piece become bytes.

No merge reaches across two characters that stand side by side in no piece, so
texts are cut there. Of equal segments one is encoded. The new segments of a slice
share an agenda that gives each of them its next pair at once. A long segment,
such as one letter repeated, has a heap of its own.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wavestat.llm.bytescan import SpanHasher, slices

# Each shared round looks at all symbols of a segment, so longer ones have a heap.
SHARED_AGENDA_SYMBOLS = 64
# Segments whose ids are kept for later slices.
MOST_REMEMBERED = 1_000_000
# A character that is no piece is this number plus its code point.
_STRANGE = 1 << 28
_NO_PAIR = np.int64(1 << 30)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class MergeEncoder:
    """Encodes texts with the pieces and scores of a SentencePiece vocabulary of the merge type with byte pieces."""

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor
        numbers = range(processor.get_piece_size())
        if any(processor.is_unused(i) for i in numbers) or not any(processor.is_byte(i) for i in numbers):
            raise ValueError("the vocabulary must have byte pieces and no unused ones")
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        pieces = {processor.id_to_piece(i): i for i in numbers
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        self.symbol = np.arange(_STRANGE, _STRANGE + 0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self._find_pairs(pieces)
        letters = sorted({c for piece in pieces if len(piece) > 1 for c in piece})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.neighbours = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for piece in pieces:
            found = self.letter[[ord(c) for c in piece]]
            self.neighbours[found[:-1], found[1:]] = True
        self._forget()

    def _find_pairs(self, pieces: dict[str, int]) -> None:
        """Every way to put a piece together from two symbols, with the place of its score among all scores."""
        scores = {i: -self.processor.get_score(i) for i in pieces.values()}
        place = {s: k for k, s in enumerate(sorted(set(scores.values())))}
        pairs = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                halves = [int(self.symbol[ord(h)]) if len(h) == 1 else pieces.get(h) for h in (piece[:k], piece[k:])]
                if None not in halves:
                    pairs[halves[0] << 32 | halves[1]] = (place[scores[i]], i)
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_places, self.pair_results = np.array([pairs[k] for k in sorted(pairs)], np.int64).reshape(-1, 2).T

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each text."""
        normal = self.processor.normalize(texts)
        sizes = np.array([len(t) for t in normal], np.int64)
        whole = "".join(normal)
        if not whole:
            return np.zeros(0, np.int64), sizes
        chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        begins = np.ones(len(chars), bool)
        letter = self.letter[chars]
        begins[1:] = ~self.neighbours[letter[:-1], letter[1:]]
        text_starts = np.cumsum(sizes) - sizes
        begins[text_starts[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(chars)))
        at = np.concatenate(([0], np.cumsum(1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF))))
        hashes = SpanHasher(np.frombuffer(whole.encode(), np.uint8))(at[starts], at[starts + lengths])
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + new.sum() > MOST_REMEMBERED:
            self._forget()
            new[:] = True
        sample = sample[new]
        self._remember(distinct[new], *self._segments(self.symbol[chars[ranges(starts[sample], lengths[sample])]], lengths[sample]))
        which = np.searchsorted(self.known, distinct)[which]
        own = self.known_counts[which]
        ids_before = np.concatenate(([0], np.cumsum(own)))[np.searchsorted(starts, np.append(text_starts, len(chars)))]
        return self.known_ids[ranges(self.known_first[which], own)], np.diff(ids_before)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_first = self.known_counts = self.known_ids = np.zeros(0, np.int64)

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add segments with their ids, in the order of their hashes."""
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.known_first = np.insert(self.known_first, at, np.cumsum(counts) - counts + len(self.known_ids))
        self.known_counts = np.insert(self.known_counts, at, counts)
        self.known_ids = np.concatenate((self.known_ids, ids))

    def _segments(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every segment and their number."""
        segment = np.repeat(np.arange(len(lengths)), lengths)
        long = lengths > SHARED_AGENDA_SYMBOLS
        first = np.cumsum(lengths) - lengths
        parts = [self._shared_agenda(symbols[~long[segment]], segment[~long[segment]])]
        for k in np.flatnonzero(long):
            merged = self._own_agenda(symbols[first[k]:first[k] + lengths[k]].tolist())
            parts.append((merged, np.full(len(merged), k)))
        symbols, segment = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(segment, kind="stable")
        symbols, segment = symbols[order], segment[order]
        strange = np.flatnonzero(symbols >= _STRANGE)
        if len(strange):
            coded = [chr(c).encode() for c in symbols[strange] - _STRANGE]
            widths = np.ones(len(symbols), np.int64)
            widths[strange] = [len(b) for b in coded]
            symbols, segment = np.repeat(symbols, widths), np.repeat(segment, widths)
            symbols[symbols >= _STRANGE] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols, np.bincount(segment, minlength=len(lengths))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_places[at], _NO_PAIR), self.pair_results[at]

    def _shared_agenda(self, symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the best pair of every segment, round by round; a segment without pairs leaves."""
        finished = []
        place = np.full(len(symbols), _NO_PAIR)
        result = np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(segment[1:] == segment[:-1])
        place[inner], result[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            best = np.minimum.reduceat(place << 32 | np.arange(len(symbols)), starts)
            going = best < _NO_PAIR << 32
            stays = np.repeat(going, np.diff(np.append(starts, len(symbols))))
            finished.append((symbols[~stays], segment[~stays]))
            at = best[going] & 0xFFFFFFFF
            symbols[at] = result[at]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            symbols, segment, place, result = symbols[stays], segment[stays], place[stays], result[stays]
            place[at] = _NO_PAIR
            changed = np.concatenate((at, at[at > 0] - 1))
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[segment[changed] == segment[changed + 1]]
            place[changed], result[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        return tuple(np.concatenate(p) for p in zip(*finished)) if finished else (symbols, segment)

    def _own_agenda(self, symbols: list[int]) -> np.ndarray:
        """Join the pairs of one segment in the order of a heap."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = []

        def propose(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (found := self.pairs.get(symbols[i] << 32 | symbols[j])):
                agenda.append((found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        heapq.heapify(agenda)
        waiting, agenda = agenda, []
        while waiting:
            _, i, left, right, joined = heapq.heappop(waiting)
            j = after[i]
            # An entry is out of date once one of its symbols was joined to another.
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
            while agenda:
                heapq.heappush(waiting, agenda.pop())
        merged = np.array(symbols, np.int64)
        return merged[merged >= 0]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    """One for each worker process, which serves many tasks."""
    return MergeEncoder(SentencePieceProcessor(model_proto=model))


def encode_and_decode(documents: DataFrame, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text under a SentencePiece vocabulary of the merge type, and the text they decode to.

    Returns ``id``, ``ids``, ``decoded`` and ``confirmed``, one row for each row given. Every
    Arrow batch is also encoded by the sentencepiece library; should a text's ids differ, the
    row has the library's ids and ``confirmed`` is false. No begin or end id is added. A null
    or empty text has no ids and decodes to the empty text. Ids may be null or repeat, and other
    columns do not matter. A task holds one text at a time beyond slices of two megabytes, with
    arrays some fifty times its size.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def compute(batches):
        encoder = _encoder(model.value)
        processor = encoder.processor
        for batch in batches:
            for first, last, _ in slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(first, last - first).to_pylist()]
                ids, counts = encoder.encode(texts)
                expected = processor.encode(texts, num_threads=1)
                expected_counts = np.array([len(e) for e in expected], np.int64)
                flat = np.fromiter(chain.from_iterable(expected), np.int32, expected_counts.sum())
                if np.array_equal(counts, expected_counts) and np.array_equal(ids, flat):
                    confirmed = np.ones(len(texts), bool)
                else:
                    own = np.split(ids, np.cumsum(counts)[:-1])
                    confirmed = np.array([np.array_equal(a, b) for a, b in zip(own, expected)])
                offsets = np.concatenate(([0], np.cumsum(expected_counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(offsets, flat),
                     pa.array(processor.decode(expected, num_threads=1), pa.string()), pa.array(confirmed)],
                    ["id", "ids", "decoded", "confirmed"])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.dtypes[0][1]}, ids array<int>, decoded string, confirmed boolean").withColumnRenamed("id", id)
