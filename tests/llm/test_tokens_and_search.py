"""Two tokenizers side by side, SentencePiece round trips and ranked search, each against a plain version."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, by_id
from wavestat.llm import alignment, pieces, ranked_search

# Texts made up for the tests; runs of spaces and the names of special tokens are easily split wrongly.
HARD = ["<|endoftext|> a<s>b</s> <0x0A>", " " * 12_000 + "x", "a▁b", "  two  spaces ", "aaaa" * 900, "né漢字かな🙂\x00", "\n \n\n\t"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, corpus):
    """The corpus with more hard texts, a repeated and an unnamed row, and columns named like those the operators use."""
    rows = [*corpus, *((900 + k, t, None, None) for k, t in enumerate(HARD)), (900, HARD[0], None, None), (None, "unnamed row", None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return table.select("*", *[F.lit(1).alias(c) for c in ("id", "ids", "groups", "links", "doc", "n", "k", "score", "rank")])


def test_alignment_equals_common_ends_of_both_token_lists(texts):
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    second = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    strings = alignment.piece_strings(second)
    rows, counts = [], Counter()
    for doc_id, text in texts.select("doc_id", "text").collect():
        groups, links = [], []
        whole = " " + text if text else ""
        a = first.encode(whole, add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        if b"".join(a_bytes) != whole.encode() or b"".join(strings[i] for i in b) != whole.encode():
            a, b = [], []
        a_ends, b_ends = list(accumulate(map(len, a_bytes[:len(a)]))), list(accumulate(len(strings[i]) for i in b))
        i = j = 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        counts.update(links)
        rows.append((doc_id, len(a), len(b), len(groups), ";".join(groups), links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [(*row[:5], len(row[5]), sum(counts[x] == highest[x[1]] for x in row[5]), sum(counts[x] for x in row[5])) for row in rows]
    found = alignment.align_tokenizers(texts, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert {r[1] for r in expected} > {0} and by_id(found, "n_a")[902] == 0


def test_pieces_equal_those_of_the_library(texts):
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = pieces.encode_and_decode(texts, tokenizer_file("piece_bpe_32k.model")).collect()
    expected = [(d, t or "") for d, t in texts.select("doc_id", "text").collect()]
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in rows) == \
        Counter((d, tuple(processor.encode(t)), processor.decode(processor.encode(t))) for d, t in expected)
    assert all(r["confirmed"] for r in rows)


def test_both_agendas_join_the_same_pairs():
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoder = pieces.MergeEncoder(processor)
    r = random.Random(3)
    for _ in range(60):
        texts = ["".join(r.choice("aabeinrst \n.é漢🙂") for _ in range(r.choice([3, 40, 400]))) for _ in range(20)]
        ids, counts = encoder.encode(texts)
        expected = processor.encode(texts)
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def plain_search(documents: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    """Every document scored for every query."""
    def terms(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(d, Counter(terms(t))) for d, t in documents]
    counted = [(d, c, sum(c.values())) for d, c in counted if c]
    n_documents, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(w for _, c, _ in counted for w in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc, c, n in counted:
            m = 25 + (75 * n * n_documents) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m))
                        for w in terms(text) if c[w])
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        rows += [(item, k + 1, None if unnamed else doc, -score) for k, (score, unnamed, doc) in enumerate(sorted(scored)[:most])]
    return rows


def test_search_equals_scoring_every_document(spark, texts, corpus):
    asked = [(k, t[:300]) for k, (_, t, _, _) in enumerate(corpus[:40]) if t] + [(100, None), (101, ""), (102, "zzz unheard"), (None, "UNNAMED Row"), (5, "river river über")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    documents = [tuple(r) for r in texts.select("doc_id", "text").collect()]
    for most in (10, 3):
        found = Counter(map(tuple, ranked_search.search(texts, queries, most).collect()))
        assert found == Counter(plain_search(documents, asked, most))


def test_search_in_several_blocks(spark, documents, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 20)
    asked = [(k, t) for k, (_, t, _, _) in enumerate(corpus[:4])]
    found = ranked_search.search(documents, spark.createDataFrame(asked, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_search([r[:2] for r in corpus], asked, 10))


def test_empty_tables(spark, nothing, documents):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_tokenizers(nothing, *files).count() == 0
    assert pieces.encode_and_decode(nothing, files[1]).count() == 0
    queries = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_search.search(nothing, queries).count() == 0
    assert ranked_search.search(documents, queries.limit(0)).count() == 0
