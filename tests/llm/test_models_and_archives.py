"""Models by held-out accuracy, token counts by the tokenizer itself, archives by a round trip, mixtures by their budgets."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, by_id, sentence
from wavestat.llm import language_id, mixture, token_counts, toxicity, warc
from wavestat.session import new_run_folder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_language_of_unseen_texts(documents, corpus, nothing):
    trees = language_id.train(documents.where("doc_id % 2 = 0 and doc_id < 80"))
    assert trees.languages == ["de", "en", "fr"]
    found = by_id(language_id.identify(documents, trees), "lang_pred", "score")
    truth = {id: lang for id, text, lang, _ in corpus if id < 80 and id % 2 and id not in range(20, 60, 3) and len(text.split()) > 5}
    assert np.mean([found[id][0] == lang for id, lang in truth.items()]) > 0.95
    assert all(0 <= s <= 1 for _, s in found.values())
    assert all(found[id] == ("und", 0.0) for id in (200, 201, 202, 204, 211))
    assert language_id.identify(nothing, trees).count() == 0
    untaught = language_id.identify(documents, language_id.train(nothing))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_code_lengths_follow_the_escape_rule():
    data = np.frombuffer(b"abab", np.uint8)
    from wavestat.llm.bytescan import Texts

    runs = language_id.byte_runs(Texts(data, np.array([0, 4])), 1)
    trees = language_id.ContextTrees.build(["x"], runs, np.ones((4, 1)), 1)
    code = lambda a, b: trees.code_lengths(np.array([ord(a) << 8 | ord(b)]))[0, 0]
    assert code("a", "b") == pytest.approx(-np.log2(2 / 3))
    assert code("a", "a") == pytest.approx(-np.log2(1 / 3) - np.log2(2 / 6))
    assert code("a", "z") == pytest.approx(-np.log2(1 / 3) - np.log2(2 / 6) + 8)
    assert code("q", "b") == pytest.approx(-np.log2(2 / 6))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_token_counts(spark, documents, corpus, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    found = by_id(token_counts.count_tokens(documents, TOKENIZER), "n_bytes", "n_tokens", "over_limit")
    for id, text, *_ in corpus:
        n = count(text or "")
        assert found[id] == (len((text or "").encode()), n, n > 512), id
    assert token_counts.count_tokens(nothing, TOKENIZER).count() == 0
    r = random.Random(1)
    alphabet = [" ", "  ", "\n", "\t", "'s", "word", "x", "12", "é", "漢", "🙂", "<|endoftext|>", "...", " ", "\x1c", "\x85", "'"]
    odd = ["".join(r.choices(alphabet, k=r.randint(0, 300))) for _ in range(300)]
    assert list(token_counts.TokenCounter(tokenizer).count(odd)) == [count(t) for t in odd]
    for text in [*odd[:40], "a" * 3000, " " * 2000, "ab " * 900 + "z" * 900 + " cd" * 300]:
        assert token_counts.count_spliced(tokenizer, text, chunk=400, overlap=150) == count(text)


def test_archives_hold_every_page(spark):
    pages = [(1, "http://a/x y\n", "<p>one</p>"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>one</p>"), (5, "", "é\r\n\r\nWARC/1.1\r\n" * 50_000),
             (6, "u", "<p>one</p>"), (7, "u", "é 漢字 🙂")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = by_id(warc.archive_round_trip(table), "payload_bytes", "payload_digest", "record_type", "refers_to")
    data = {i: (h or "").encode() for i, _, h in pages}
    for i, payload in data.items():
        last = max(k for k, p in data.items() if p == payload)
        assert found[i] == (len(payload), warc.digest(payload), "response" if i == last else "revisit", None if i == last else last)
    folder = new_run_folder(spark, "warc-test")
    index = {r["id"]: r for r in warc.write_archives(table, folder).collect()}
    for i in (5, 6, 7):
        assert warc.read_record(folder, index[i])[2] == data[i]
    assert warc.archive_round_trip(table.limit(0)).count() == 0


def test_archives_hold_repeated_pages_and_pages_without_id(spark):
    pages = [(1, "u", "<p>one</p>")] * 10 + [(2, "u", "<p>one</p>"), (None, "u", "<p>one</p>"), (None, "u", "x"), (None, None, "x"), (3, "u", "y"), (3, "u", "y"), (3, "u", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as key", "2 as id", "3 as `a.b`")
    found = sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in warc.archive_round_trip(table).collect())
    one = len("<p>one</p>")
    assert found == [(0, 1, "response", 0), (0, 1, "revisit", 0), (0, one, "revisit", 2), *[(1, one, "revisit", 2)] * 10, (2, one, "response", 0),
                     (3, 1, "response", 0), (3, 1, "response", 0), (3, 1, "revisit", 3)]


def test_archive_folders_on_object_stores():
    # Spark's name for S3 differs from PyArrow's.
    store, path = warc.open_store("s3a://bucket/a/b?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/a/b"


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def test_mixture_redistributes_to_siblings_first(spark):
    sizes = {("a", "big"): 300, ("a", "tiny"): 10, ("b", "x"): 200, ("b", "y"): 200}
    rows = [(i, "w " * 5, lang, source) for i, (lang, source) in enumerate((k for k, n in sizes.items() for _ in range(n // 5)))]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA), levels(), budget_share=400 / 710)
    used = defaultdict(int)
    for r in mixed.collect():
        used[r["lang"], r["source"]] += r["n_tokens"] * r["epochs"]
    # Each language gets 200; what the tiny source lacks goes to its sibling.
    assert used == {("a", "big"): 190, ("a", "tiny"): 10, ("b", "x"): 100, ("b", "y"): 100}


def test_mixture_spends_nothing_on_left_out_branches(spark):
    sizes = {("a", "hot"): 300, ("a", "x"): 50, ("b", "y"): 200, ("b", "z"): 200, ("c", "v"): 150}
    rows = [(i, "w " * 5, lang, source) for i, (lang, source) in enumerate((k for k, n in sizes.items() for _ in range(n // 5)))]
    rows.append((1000, "", "a", "hot"))

    def used(share: float, weights: dict) -> dict:
        total = defaultdict(int)
        mixed = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA), levels(), weights, budget_share=share).collect()
        assert len(mixed) == len(rows)
        assert not next(r["epochs"] for r in mixed if r["doc_id"] == 1000)
        for r in mixed:
            total[r["lang"], r["source"]] += r["n_tokens"] * r["epochs"]
        return total

    # The left-out source holds a third of the tokens, so the budget fills all others.
    assert used(0.8, {"source": {"hot": 0}}) == sizes | {("a", "hot"): 0}
    assert used(0.8, {"lang": {"a": 0}}) == sizes | {("a", "hot"): 0, ("a", "x"): 0}
    # Of 450 tokens language a can take only 50; what it leaves goes to the others.
    assert used(0.5, {"source": {"hot": 0}}) == {("a", "hot"): 0, ("a", "x"): 50, ("b", "y"): 125, ("b", "z"): 125, ("c", "v"): 150}


def test_mixture_weights_epochs_and_odd_rows(documents, corpus, nothing):
    mixed = mixture.mix_sources(documents, levels(), {"lang": {"de": 0}}, budget_share=1.0, max_epochs=3)
    rows = mixed.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(id for id, *_ in corpus)
    assert all(0 <= r["epochs"] <= 3 for r in rows)
    assert not any(r["epochs"] for r in rows if r["lang"] == "de" and r["n_tokens"])
    assert {r["lang"] for r in rows} == {"de", "en", "fr", "unknown"}
    assert mixture.mix_sources(nothing, levels()).count() == 0
    everything = mixture.mix_sources(documents, levels(), budget_share=1.0).collect()
    assert {r["epochs"] for r in everything} == {1}


def test_toxicity_on_unseen_texts(spark, nothing):
    # The insults and their labels are made up for this test.
    r = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words, toxic = sentence(r, r.choice(["en", "de"]), r.randint(5, 80)).split(" "), i % 5 == 0
        if toxic:
            for _ in range(r.randint(1, 3)):
                words.insert(r.randint(0, len(words)), r.choice(["grumblewit", "Snotface", "blorg" + r.choice("aeiou") + "x"]))
        rows.append((i, " ".join(words), "en", "s"))
        labels.append((i, int(toxic) if r.random() > 0.02 else int(not toxic)))
    documents = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], SCHEMA)
    given = spark.createDataFrame(labels, "doc_id long, toxic int")
    detector = toxicity.train(documents, given.where("doc_id % 3 != 1"), least_precision=0.8)
    found = by_id(toxicity.score(documents, detector), "score", "predicted")
    unseen = [i for i in range(600) if i % 3 == 1]
    assert np.mean([found[i][1] == (i % 5 == 0) for i in unseen]) > 0.98
    assert found[900] == found[901] and found[900][1] == 0
    again = toxicity.train(documents.repartition(3).union(documents.limit(50)), given.union(given).repartition(4).where("doc_id % 3 != 1"), least_precision=0.8)
    assert (again.weights == detector.weights).all() and (again.voters == detector.voters).all() and again.bias == detector.bias
    untaught = toxicity.train(documents, given.limit(0))
    assert {r["predicted"] for r in toxicity.score(documents, untaught).collect()} == {0}
    assert toxicity.score(nothing, detector).count() == 0
