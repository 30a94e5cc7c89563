"""Groups that share the most members, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from recsmith.operators import overlap
from recsmith.plans import music
from recsmith.plans.common import valid_plays


def brute_force(rows: list[tuple], k: int, prior: float) -> list[tuple]:
    members: dict[int, set] = {}
    for group, member in rows:
        if group is not None and member is not None:
            members.setdefault(group, set()).add(member)
    out = []
    for group, own in members.items():
        shared = {other: len(own & theirs) for other, theirs in members.items() if other != group}
        scored = sorted((-n / (len(own) + len(members[other]) - n + prior), other, n) for other, n in shared.items() if n)
        out += [(group, rank, other, n, -score) for rank, (score, other, n) in enumerate(scored[:k], start=1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"TASK_PAIRS": 50, "BATCH_PAIRS": 20}])
def test_same_neighbours_as_comparing_all_pairs(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(overlap, name, value)
    rnd = random.Random(4)
    # Group 0 holds nearly every member, and member 0 is in every group.
    rows = [(0, m) for m in range(190)] + [(g, 0) for g in range(60)]
    rows += [(g, rnd.randrange(g % 7 * 20, 200)) for g in range(60) for _ in range(1 + g * g // 40)]
    rows += rows[:50] + [(None, 1), (3, None), (500, 999)]
    got = overlap.most_overlapping(spark.createDataFrame(rows, "artist long, user long"), "artist", "user", 4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 10.0)


def test_few_pairs_outside_the_own_size_are_counted(spark):
    """Groups of 300 members can't be among the best of groups of four that are all alike."""
    small = [(g, m) for g in range(20) for m in range(4)]
    large = [(100 + g, m) for g in range(20) for m in range(300)]
    sizes = spark.createDataFrame([(g, 4, 0.2) for g in range(20)] + [(100 + g, 300, 0.9) for g in range(20)], "g long, size long, least double")
    pairs = spark.createDataFrame(small + large, "g long, m long")
    assert overlap._shared(pairs, sizes, 10.0, alike=False).count() == 0
    assert overlap._shared(pairs, sizes, 10.0, alike=True).count() == 2 * 190


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_artists(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    got = music.artist_similar_artists(spark, sf).collect()
    heard = [(r["artist"], r["user"]) for r in valid_plays(spark, sf).where("count > 0").collect()]
    assert sorted((r["artist"], r["rank"], r["similar"], r["shared"], r["score"]) for r in got) == brute_force(heard, 10, 10.0)
    names = {r["artist"]: r["name"] for r in music.artist_popularity(spark, sf).collect()}
    assert all(r["similar_name"] == names[r["similar"]] for r in got)


def test_counted_pairs_are_scored_without_another_shuffle(spark):
    """A pair's row holds all that its score needs, so the pairs of all groups are dealt out once only."""
    scored = overlap._scored(spark.createDataFrame([(1, 2, 3, 9)], "a long, b long, shared long, sizes long"), 10.0)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, scored.collect())) == [(1, 2, 3, 3 / 16), (2, 1, 3, 3 / 16)]
