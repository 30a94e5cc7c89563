"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from recsmith.llm import collocations

SCHEMA = "text string, lang string, phrase long, n string"


def brute_force(rows: list[tuple], top: int, least: int) -> list[tuple]:
    found, words = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            found[lang or "und"].update(tuple(run[i : i + n]) for n in range(1, 5) for i in range(len(run) - n + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in phrases.items():
            for part in {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                inside[part] = max(inside[part], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "B", "ß", "日本", "c-d", "E'"] + [f"w{i}" for i in range(30)]
    passage = " ".join(rng.choices(words, k=120))
    texts = ["".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for w in rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(400))) for _ in range(60)]
    rows = [(t, rng.choice(["x", "y", None])) for t in texts] + [(passage, "x")] * 40 + [("so " * 500, "y"), ("", "x"), (None, "x"), (" \n. ", None), ("w1 " * 5, "rare")]
    return [(text, lang, 1, "own") for text, lang in rows]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_WORDS": 500, "GROUP_PHRASES": 1000, "TEXT_BYTES": 300}])
@pytest.mark.parametrize("least", [2, 30])
def test_same_phrases_as_counting_them_all(spark, monkeypatch, sizes, least):
    for name, value in sizes.items():
        monkeypatch.setattr(collocations, name, value)
    rows = made_up(least)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), top=50, least=least)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 50, least)


def test_score_beyond_64_bits(spark, monkeypatch):
    big = 10**13
    counts = spark.createDataFrame([("x", "a b", big), ("x", "a", big), ("x", "b", 2 * big)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("x", 5 * big)], "lang string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: (counts, totals))
    assert [tuple(r) for r in collocations.collocations(None).collect()] == [("x", 1, "a b", big, big, 2 * big, 5 * big, 666_666)]


def test_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
