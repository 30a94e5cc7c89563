"""Periodic runs against a search of every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from recsmith.llm import periodic_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((*run, period) for run, period in found.items())


def looping(rng: random.Random, longest: int) -> list[bytes]:
    kinds, n = rng.choice([1, 2, 3, 5, 100]), rng.randrange(longest)
    words = [b"%d" % rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.7:
        a = rng.randrange(n)
        period = 1 + rng.randrange(max(1, (n - a) // 3))
        words = [words[i if i < a else a + (i - a) % period] for i in range(n)]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_same_runs_as_trying_every_period(seed):
    rng = random.Random(seed)
    for _ in range(150):
        texts = [looping(rng, rng.choice([12, 60, 300])) for _ in range(rng.randrange(1, 6))]
        assert [list(map(tuple, runs.tolist())) for runs in periodic_runs.runs_of_texts(texts)] == list(map(brute_force, texts))


def test_wavelet_tree_orders_any_range():
    rng = np.random.default_rng(1)
    values = rng.permutation(500)
    tree = periodic_runs.WaveletTree(values, 500)
    low = rng.integers(0, 499, 300)
    high = low + 1 + rng.integers(0, 500 - low)
    limit, rank = rng.integers(0, 500, 300), rng.integers(0, high - low)
    assert tree.count_below(low, high, limit).tolist() == [int((values[a:b] < v).sum()) for a, b, v in zip(low, high, limit)]
    assert tree.smallest(low, high, rank).tolist() == [int(np.sort(values[a:b])[r]) for a, b, r in zip(low, high, rank)]


def test_report_of_odd_rows(spark):
    loop = "go on and " + "on and " * 30_000 + "stop"
    rows = [(1, loop), (1, "ha " * 6), (2, "ha " * 5), (3, ""), (4, None), (None, " \t\n "), (5, "x" * 100_000), (6, "é 日本 " * 4 + "é")]
    docs = spark.createDataFrame([(i, t, "runs", "found", "best") for i, t in rows], "doc_id long, text string, kept string, found string, best string")
    got = sorted(map(tuple, periodic_runs.report_runs(docs).collect()), key=repr)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = lambda i, text: (i, 0, None, None, None, None, sha(""), sha(text))
    want = [
        (1, 1, 1, 60_002, 2, 30_001_000, sha("1,60002,2\n"), sha("go on and stop")), (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("ha")), none(2, "ha ha ha ha ha"),
        none(3, ""), none(4, ""), none(None, ""), none(5, "x" * 100_000), (6, 1, 0, 9, 2, 4500, sha("0,9,2\n"), sha("é 日本")),
    ]
    assert got == sorted(want, key=repr)


def test_an_empty_table(spark):
    assert periodic_runs.report_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
