"""Small made-up corpora with odd rows: nulls, empty and long texts, repeats, unusual characters."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the of and to harbour winter engine letter quiet morning copper river market stone window".split(),
    "de": "der die und zu hafen winter motor brief ruhig morgen kupfer fluss markt stein fenster über".split(),
    "fr": "le la et de port hiver moteur lettre calme matin cuivre rivière marché pierre fenêtre été".split(),
}


def sentence(random_: random.Random, lang: str, words: int) -> str:
    return " ".join(random_.choice(WORDS[lang]) + random_.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Rows (doc_id, text, lang, source); texts are random words, made up for the tests."""
    r = random.Random(5)
    rows = []
    for i in range(160):
        lang = r.choice(list(WORDS))
        rows.append([i, sentence(r, lang, r.randint(1, 120)), lang, f"src{i % 5}"])
    passage = sentence(r, "en", 60)
    for i in range(20, 60, 3):
        rows[i][1] = rows[i][1] + " " + passage + "\t" + sentence(r, "en", 15)
    for i in range(80, 100):
        rows[i][1] = rows[5][1]
    for i in range(100, 106):
        words = rows[7][1].split(" ")
        words[i % len(words)] = "changed"
        rows[i][1] = " ".join(words)
    odd = [None, "", "   \n\t ", "a", "12 34 %% ..", "the  the   the the the the the the the the the the the the the the",
           "\n".join(["same line here"] * 30), "ÉCOLE ünïcödé 漢字 かな 🙂 x\x0by\x0cz\x1cw", passage, passage + " " + passage,
           sentence(r, "de", 30_000), "| # * $ % & < >" * 9]
    rows += [[200 + k, t, None if k % 2 else "en", None] for k, t in enumerate(odd)]
    r.shuffle(rows)
    return [tuple(x) for x in rows]


SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in df.select(df.columns[0], *columns).collect()}
