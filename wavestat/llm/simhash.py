"""Near-duplicate detection with SimHash fingerprints compared in bit slices.

Every text gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints that agree in enough of their pieces meet in a block. There bit j
of all fingerprints lies in one plane of machine words, so one operation works
on 64 comparisons; carry-save adders count the differing planes, and rows of
comparisons that have all passed the radius are given up early.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.llm.bytescan import slices
from wavestat.llm.components import components
from wavestat.llm.tables import materialise

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: bit k is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased; words lie between ASCII white space; shingles
    are joined by one space. A shorter text is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k:k + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16 if len(part) < 1 << 16 else np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every row; a null text counts as empty."""

    def compute(batches):
        for batch in batches:
            values = [fingerprint(texts.text(i), shingle_words) for _, _, texts in slices(batch.column(1)) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.dtypes[0][1]}, fingerprint long").withColumnRenamed("id", id)


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: for every bit position the sum's low and high bit of three bits."""
    odd = a ^ b
    return odd ^ c, (a & b) | (odd & c)


def _beyond(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Which vertical counters exceed the radius."""
    above, equal = over, ~over
    for k, digit in ((2, fours), (1, twos), (0, ones)):
        if radius >> k & 1:
            equal = equal & digit
        else:
            above, equal = above | (equal & digit), equal & ~digit
    return above


def neighbours(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that have neighbours, and for each of them packed bits naming these.

    ``values`` are distinct fingerprints as unsigned 64-bit integers; ``radius`` is
    at most 7. Bit i of a packed row (little bit order) stands for ``values[i]``.
    """
    n, width = len(values), -(-len(values) // BITS)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, width * BITS), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flips = np.uint64(0) - bits.astype(np.uint64)
    unused = np.packbits(np.arange(width * BITS) >= n, bitorder="little").view("<u8")
    found_rows, found_bits = [], []
    at_once = max(1, (1 << 16) // width)
    for begin in range(0, n, at_once):
        rows = np.arange(begin, min(n, begin + at_once))
        over = np.repeat(unused[None, :], len(rows), axis=0)
        over[np.arange(len(rows)), rows // BITS] |= np.uint64(1) << (rows % BITS).astype(np.uint64)
        ones, twos, fours = (np.zeros(over.shape, np.uint64) for _ in range(3))
        for j in range(0, BITS, 8):
            x = [planes[k] ^ flips[rows, k, None] for k in range(j, j + 8)]
            ones, a = _add(ones, x[0], x[1])
            ones, b = _add(ones, x[2], x[3])
            twos, c = _add(twos, a, b)
            ones, a = _add(ones, x[4], x[5])
            ones, b = _add(ones, x[6], x[7])
            twos, d = _add(twos, a, b)
            fours, eights = _add(fours, c, d)
            over = over | eights
            beyond = _beyond(ones, twos, fours, over, radius)
            live = (beyond != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
            if not live.all():
                rows, ones, twos, fours, over, beyond = (v[live] for v in (rows, ones, twos, fours, over, beyond))
                if not len(rows):
                    break
        if len(rows):
            found_rows.append(rows)
            found_bits.append(~beyond)
    if not found_rows:
        return np.zeros(0, np.int64), np.zeros((0, width), np.uint64)
    return np.concatenate(found_rows), np.concatenate(found_bits)


def block_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows of a block as all its close pairs would: each row with its group's first row."""
    rows, packed = neighbours(values, radius)
    at = np.full(len(values), -1)
    at[rows] = np.arange(len(rows))
    left, right = [], []
    free = np.ones(len(values), bool)
    for first in rows:
        if not free[first]:
            continue
        free[first] = False
        edge = np.array([first])
        while len(edge):
            reached = np.bitwise_or.reduce(packed[at[edge]], axis=0)
            near = np.unpackbits(reached.view(np.uint8), bitorder="little")[:len(values)].astype(bool) & free
            edge = np.flatnonzero(near)
            free[edge] = False
            left.append(edge)
            right.append(np.full(len(edge), first))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def shared_masks(pieces: int, radius: int) -> list[int]:
    """Masks of all choices of ``pieces - radius`` out of ``pieces`` runs of bits: two values within the radius agree under one of them."""
    edges = [BITS * k // pieces for k in range(pieces + 1)]
    return [sum((1 << edges[p + 1]) - (1 << edges[p]) for p in chosen) for chosen in combinations(range(pieces), pieces - radius)]


def enough_pieces(values: int, radius: int, block_rows: int) -> int:
    """The fewest pieces whose blocks hold ``block_rows`` of so many evenly spread fingerprints or fewer."""
    pieces = radius + 1
    while values >> min(m.bit_count() for m in shared_masks(pieces, radius)) > block_rows:
        pieces += 1
    return pieces


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4, id: str = "doc_id", text: str = "text",
                    pieces: int | None = None, block_rows: int = 2048) -> DataFrame:
    """Group rows whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns ``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that can be reached. No link is missed: fingerprints are cut
    into ``pieces`` and any two within the radius agree in ``pieces - radius`` of
    them, so they share a block. More pieces give smaller blocks and more copies
    of each fingerprint; left out, their number follows from that of the distinct fingerprints,
    so that blocks do not grow with the table. Blocks over ``block_rows`` are split, and each two parts
    are compared in a task of their own. Null and empty texts have fingerprint
    zero and are linked like any other. Only fingerprints link rows, not equal ids; a group in which
    no row has an id has a null ``component_id``.
    """
    marked = materialise(fingerprints(documents, shingle_words, id, text), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min(id).alias("first"))
    if pieces is None:
        pieces = enough_pieces(marked.select("fingerprint").distinct().count(), radius, block_rows)

    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shared_masks(pieces, radius)]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("shared")) for k, m in enumerate(signed)]))
    keyed = materialise(marked.select("fingerprint").distinct().select("fingerprint", keys.alias("block")).select("fingerprint", "block.*"), "simhash")
    sizes = keyed.groupBy("mask", "shared").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("own")))
    dealt = (
        keyed.join(sizes, ["mask", "shared"]).withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(others))
        .groupBy("mask", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def compare(batches):
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy(zero_copy_only=False)
            lengths = np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(lengths[:-1], lengths[1:]):
                x, y = block_links(values[a:b].view(np.uint64), radius)
                left.append(x + a)
                right.append(y + a)
            yield pa.RecordBatch.from_arrays([pa.array(values[np.concatenate(x)]) for x in (left, right)], ["a", "b"])

    groups = components(dealt.mapInArrow(compare, "a long, b long"), "a", "b")
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    named = member.join(member.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
