"""Items with the most similar traits, against a comparison of all pairs and against SQL."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from recsmith.operators.traits import most_alike
from recsmith.plans import hotels, movies, reference_sql
from tests.oracle import assert_same


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    traits: dict[int, set] = {}
    for item, trait in rows:
        if item is not None and trait is not None:
            traits.setdefault(item, set()).add(trait)
    frequency = Counter(t for own in traits.values() for t in own)
    square = {t: math.log(1 + len(traits) / n) ** 2 for t, n in frequency.items()}
    total = lambda some: math.fsum(square[t] for t in some)
    out = []
    for item, own in traits.items():
        scores = {other: total(own & theirs) / math.sqrt(total(own) * total(theirs)) for other, theirs in traits.items() if other != item and own & theirs}
        best = sorted((-round(score, 6), other) for other, score in scores.items())[:k]
        out += [(item, rank, other, -score) for rank, (score, other) in enumerate(best, start=1)]
    return sorted(out)


@pytest.mark.parametrize("common_above", [0, 5, 30, 1000])
def test_same_neighbours_as_comparing_all_pairs(spark, common_above):
    rnd = random.Random(common_above)
    rows = [(i, rnd.choice("abcde")) for i in range(250) for _ in range(i % 4)]
    rows += [(i, f"person {rnd.randrange(90)}") for i in range(0, 250, 3) for _ in range(rnd.randrange(4))]
    rows += rows[:40] + [(None, "a"), (7, None), (900, "alone")]
    got = most_alike(spark.createDataFrame(rows, "movie long, trait string"), "movie", "trait", 4, common_above)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4)


def test_no_items(spark):
    assert most_alike(spark.createDataFrame([], "movie long, trait string"), "movie", "trait", 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(movies, "movie_similar_titles"), (hotels, "hotel_distinctive_words")])
def test_job_agrees_with_sql(spark, data_root, folder, module, name):
    assert_same(getattr(module, name)(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", reference_sql(name))
