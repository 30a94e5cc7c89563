"""The ratings that explain an offer, against a direct solution for every user."""

from __future__ import annotations

import numpy as np
import pytest

from recsmith.operators import equations
from recsmith.operators.reasons import strongest_reasons
from recsmith.plans import models
from recsmith.plans.common import strict_ratings
from recsmith.plans.movies import movie_catalog_load


def contributions(ratings: list[tuple], factors: dict[int, np.ndarray], offered: int, reg: float) -> dict[int, float]:
    """What each rated item adds to the score of an offered one; ``ratings`` are one user's."""
    w = np.array([factors[item] for item, _ in ratings])
    weights = np.linalg.solve(w.T @ w + reg * len(w) * np.eye(w.shape[1]), factors[offered])
    parts: dict[int, float] = {}
    for (item, rating), v in zip(ratings, w):
        parts[item] = parts.get(item, 0.0) + rating * float(v @ weights)
    return parts


@pytest.mark.parametrize("held", [1 << 22, 20])
def test_reasons_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(equations, "HELD_NUMBERS", held)
    rng = np.random.default_rng(3)
    factors = {i: rng.normal(size=3).round(2) for i in range(40)}
    factors[11] = factors[10]  # equal terms: the smaller id explains
    ratings = [(u, int(i), float(r)) for u in range(12) for i, r in zip(rng.integers(0, 30, 5 + 20 * (u == 0)), rng.integers(1, 6, 25))]
    ratings += ratings[:9] + [(50, 10, 3.0), (50, 11, 3.0)]
    offers = [(u, rank, 29 + rank + u % 3) for u in [*range(12), 50] for rank in range(1, 2 + u % 4)]
    got = strongest_reasons(
        spark.createDataFrame(offers, "user long, rank int, item long"), spark.createDataFrame(ratings, "user long, item long, rating float"),
        spark.createDataFrame([(i, v.tolist()) for i, v in factors.items()], "id long, features array<double>"), 0.05,
    )
    found = {(r["user"], r["rank"]): r for r in got.collect()}
    assert len(found) == len(offers)
    for user, rank, item in offers:
        parts = contributions([(i, r) for u, i, r in ratings if u == user], factors, item, 0.05)
        assert found[user, rank]["contribution"] == pytest.approx(max(parts.values()))
        assert found[user, rank]["because"] == min(i for i, p in parts.items() if p == pytest.approx(max(parts.values()), abs=1e-12))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_offer_has_a_rated_reason(spark, data_root, folder, monkeypatch):
    sf, fitted = f"{data_root}/{folder}", []
    fit = models._fit
    monkeypatch.setattr(models, "_fit", lambda *args, **kwargs: fitted.append(fit(*args, **kwargs)) or fitted[-1])
    offers = models.movie_offer_reasons(spark, sf).collect()
    factors = {r["id"]: np.array(r["features"], float) for r in fitted[0].items.collect()}
    titles = {r["movie"]: r["title"] for r in movie_catalog_load(spark, sf).collect()}
    rated: dict[int, list] = {}
    for r in strict_ratings(spark, sf).collect():
        rated.setdefault(r["user"], []).append((r["movie"], r["rating"]))
    assert len({(r["user"], r["rank"]) for r in offers}) == len(offers) > 0
    assert {r["user"] for r in offers} == {u for u, own in rated.items() if len({m for m, _ in own}) < len(factors)}
    for r in offers:
        parts = contributions(rated[r["user"]], factors, r["movie"], 0.01)
        assert sum(parts.values()) == pytest.approx(r["score"], abs=0.01)
        assert r["contribution"] == pytest.approx(max(parts.values()), abs=1e-3) and parts[r["because"]] == pytest.approx(r["contribution"], abs=1e-3)
        assert r["because_title"] == titles.get(r["because"]) and r["title"] == titles.get(r["movie"])
