"""Word-level operators against plain Python versions that look at every word or pair."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import by_id
from wavestat.llm import decontaminate, quality, repeats, sharding, simhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_measures(documents, corpus):
    found = by_id(quality.measure(documents), *quality.MEASURES)
    for id, text, *_ in corpus:
        text = text or ""
        words, lines, seen, repeated = SPACED.findall(text), text.split("\n"), set(), 0
        for line in lines:
            if SPACED.search(line):
                repeated += line in seen
                seen.add(line)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert found[id][:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again)), id


def test_quality_filter_drops_what_one_rule_betrays(spark, documents, nothing):
    judged = quality.filter_quality(documents)
    kept = by_id(judged, "kept")
    assert not any(kept[k] for k in (200, 201, 202, 203, 205, 206, 211))
    assert sum(kept[k] for k in range(160)) > 100
    assert quality.filter_quality(nothing).count() == 0


def test_repeated_passages(documents, corpus, nothing):
    first = {}
    words = {id: SPACED.findall(text or "") for id, text, *_ in corpus}
    for id, own in words.items():
        for i in range(len(own) - 12):
            run = tuple(own[i:i + 13])
            first[run] = min(first.get(run, id), id)
    cut = repeats.cut_repeats(documents).cache()
    found = by_id(cut, "n_words", "n_removed", "kept_sha256", "kept_text")
    assert len(found) == len(corpus)
    held = {id: {tuple(own[i:i + 13]) for i in range(len(own) - 12)} for id, own in words.items()}
    for id, passages in by_id(cut, "repeats").items():
        own = words[id]
        assert {j for start, length, _ in passages for j in range(start, start + length)} == {
            j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < id for j in range(i, i + 13)}, id
        assert all(earlier < id and length >= 13 for _, length, earlier in passages), id
        assert all(tuple(own[i:i + 13]) in held[earlier] for start, length, earlier in passages for i in range(start, start + length - 12)), id
    for id, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < id for j in range(i, i + 13)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        assert found[id] == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept), id
    assert repeats.cut_repeats(nothing).count() == 0


def test_repeated_passages_with_null_and_repeated_ids(spark):
    first, second = (" ".join(f"{c}{k}" for k in range(20)) for c in "ab")
    rows = [(None, "new " + first), (None, second), (None, second), (3, first), (1, None), *[(2, first)] * 50]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = Counter(tuple(r) for r in repeats.cut_repeats(docs).select("doc_id", "n_words", "kept_text").collect())
    assert found == {(None, 21, "new"): 1, (None, 20, second): 1, (None, 20, ""): 1, (3, 20, ""): 1, (1, 0, ""): 1, (2, 20, first): 1, (2, 20, ""): 49}


def test_passages_name_their_length_and_an_earlier_row(spark):
    """A text that joins parts of two others, one that repeats a single word, and a copy."""
    a, b = ([f"{c}{k}" for k in range(40)] for c in "ab")
    texts = [(1, a), (2, b), (3, ["x"] + a[5:25] + ["y"] + b[:14] + a[:12]), (4, ["w"] * 30), (5, ["v"] + ["w"] * 20), (6, b)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = by_id(repeats.cut_repeats(docs), "repeats")
    assert {id: [tuple(r) for r in rows] for id, rows in found.items()} == {1: [], 2: [], 3: [(1, 20, 1), (22, 14, 2)], 4: [], 5: [(1, 20, 4)], 6: [(0, 40, 2)]}


def test_streamed_groups_do_not_depend_on_batches():
    import pyarrow as pa

    def dealt(rows, size, names):
        return (pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k:k + size])], names) for k in range(0, len(rows), size))

    def told(batches):
        return sorted(r for b in batches for r in zip(*b.to_pydict().values()))

    rows = [(1, 5), (1, 5), (2, 7), (2, 7), (2, 8), (2, 9), (3, 1), (4, 1), (4, 1), (4, 2), (5, 5)]
    placed = [(window, id, k, -1) for k, (window, id) in enumerate(rows)] + [(6, 9, 20, 3), (6, 9, 21, -1)]
    runs = [(1, 4, 0), (1, 5, 0), (1, 6, 0), (1, 7, 2), (1, 9, 2), (2, 10, 2), (2, 11, 2), (3, 12, 2)]
    for size in range(1, 14):
        assert set(told(repeats._shared_anchors(dealt(rows, size, ["a", "b"])))) == {(7, 2), (8, 2), (9, 2), (1, 4), (2, 4)}
        assert told(repeats._later_windows(dealt(placed, size, list("abcd")))) == [(2, 9, 1), (8, 4, 7), (9, 5, 7), (9, 20, 3)]
        assert told(repeats._longest_runs(dealt(runs, size, list("abc")))) == [(1, 0, 4, 6), (1, 2, 7, 7), (1, 2, 9, 9), (2, 2, 10, 11), (3, 2, 12, 12)]


def test_benchmark_passages(spark, documents, corpus, nothing):
    texts = {id: PLAIN.findall(lower(text or "")) for id, text, *_ in corpus}
    whole = next(t for i, t, *_ in corpus if i == 30)
    items = [(2, " ".join(texts[30][5:25])), (10, whole.upper()), (3, "changed"), (4, None), (5, ""), (6, "never seen anywhere before"),
             (7, "the the the the the the the the the the"), (8, " ".join(texts[30][5:25])), (9, "ÜNÏCÖDÉ 漢字")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontaminate.find_passages(documents, table), "n_words", "n_hit", "items", "contaminated")
    assert len(found) == len(corpus)
    phrases = [(str(i), tuple(w[k:k + min(10, len(w))])) for i, t in items for w in [PLAIN.findall(lower(t or ""))] for k in range(max(1, len(w) - 9)) if w]
    for id, own in texts.items():
        hit, named = set(), set()
        for item, phrase in phrases:
            for at in range(len(own) - len(phrase) + 1):
                if tuple(own[at:at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    named.add(item)
        assert found[id] == (len(own), len(hit), sorted(named), bool(hit)), id
    assert decontaminate.find_passages(nothing, table).count() == 0
    assert decontaminate.find_passages(documents, table.limit(0)).where("contaminated").count() == 0


def test_benchmark_passages_with_null_and_repeated_ids(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, "x " + passage), (None, "clean"), (4, "clean"), (4, passage + " y z"), *[(2, passage)] * 50]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = decontaminate.find_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    counts = Counter(tuple(r) for r in found.select("doc_id", "n_words", "n_hit", F.size("items")).collect())
    assert counts == {(None, 11, 10, 1): 1, (None, 1, 0, 0): 1, (4, 1, 0, 0): 1, (4, 12, 10, 1): 1, (2, 10, 10, 1): 50}


def test_near_matches_allow_other_word_order(spark):
    docs = spark.createDataFrame([(1, "x one two three five four six seven eight nine ten y"), (2, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    found = by_id(decontaminate.find_passages(docs, items), "near_items", "contaminated")
    assert found == {1: (["1"], False), 2: ([], False)}


def test_near_matches_at_the_start_of_a_text_and_with_swapped_halves(spark):
    item = "one two three four five six seven eight nine ten"
    texts = ["a text before", "three four five six seven eight nine ten two one", "six seven eight nine ten one two three four five",
             "ten one two three four five six seven eight nine", "one two three four five", "six seven eight nine ten", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = by_id(decontaminate.find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")), "near_items")
    assert found == {0: [], 1: ["1"], 2: ["1"], 3: ["1"], 4: [], 5: [], 6: []}


def naive_fingerprint(text: str | None) -> int:
    words = SPACED.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(documents, corpus, nothing):
    prints = {id: naive_fingerprint(text) for id, text, *_ in corpus}
    group = {id: id for id in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if low < group[a]:
                group[a], changed = low, True
    for options in ({}, {"pieces": 7}, {"block_rows": 8}):
        found = by_id(simhash.near_duplicates(documents, **options), "fingerprint", "component_id")
        assert found == {id: (f"{prints[id]:016x}", group[id]) for id in prints}
    assert simhash.near_duplicates(nothing).count() == 0


def test_equal_and_missing_ids_link_no_texts(spark):
    texts = [(5, "one two three four five"), (5, "six seven eight nine ten"), (None, "six seven eight nine ten"), (3, "SIX seven  eight nine ten"),
             (None, "a b c d e"), (None, "a b c d e"), (5, "one two three four five")]
    rows = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    prints = {t: f"{naive_fingerprint(t):016x}" for _, t in texts}
    lowest = {"o": 5, "s": 3, "S": 3, "a": None}
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, rows), key=order) == sorted(((i, prints[t], lowest[t[0]]) for i, t in texts), key=order)


def test_blocks_do_not_grow_with_the_table():
    for values in (0, 10**4, 10**7, 10**10, 10**12):
        pieces = simhash.enough_pieces(values, radius=4, block_rows=2048)
        assert all(values / 2**m.bit_count() < 2049 for m in simhash.shared_masks(pieces, 4))
    assert simhash.enough_pieces(10**4, 4, 2048) == 5 and pieces == 8


def test_bit_sliced_neighbours():
    import numpy as np

    r = np.random.default_rng(3)
    values = np.unique(np.concatenate([r.integers(0, 1 << 64, 300, dtype=np.uint64), np.bitwise_xor(np.uint64(12345), np.uint64(1) << r.integers(0, 64, 60).astype(np.uint64))]))
    for radius in (0, 1, 3, 4, 7):
        rows, packed = simhash.neighbours(values, radius)
        near = {(int(a), int(b)) for a, bits in zip(rows, np.unpackbits(packed.view(np.uint8), axis=1, bitorder="little")) for b in np.flatnonzero(bits)}
        assert near == {(i, j) for i in range(len(values)) for j in range(len(values)) if i != j and int(values[i] ^ values[j]).bit_count() <= radius}


def test_shards_are_contiguous_and_balanced(documents, corpus, nothing):
    small = documents.where("doc_id != 210")
    rows = sharding.balanced_shards(small, shards=4).collect()
    texts = {id: (text or "").encode() for id, text, *_ in corpus if id != 210}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {id: (len(t) + 1, zlib.crc32(t)) for id, t in texts.items()}
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 3 * max(map(len, texts.values()))
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(nothing).count() == 0
    assert {r["shard"] for r in sharding.balanced_shards(documents.limit(1), shards=3).collect()} <= {0, 1, 2}


def test_passages_of_a_few_words_in_very_long_texts(spark):
    """Places of a repeated word grow with the text, and so must the work, not with the square."""
    texts = [(1, "a " * 300_000), (2, "a b " * 150_000), (3, "b a c " * 9), (4, "a " * 9)]
    items = [(1, "a " * 10), (2, "b a " * 5), (3, "a b c " * 3), (4, "c a")]
    found = decontaminate.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), length=10)
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["near_items"]) for r in found.collect()}
    # Near matches have all the different words of a phrase; passages of "b a" begin at the second word and end before the last.
    assert rows == {1: (300_000, 300_000, ["1"], []), 2: (300_000, 299_998, ["2"], ["1"]), 3: (27, 0, [], ["1", "2", "3", "4"]), 4: (9, 0, [], ["1"])}
