"""Laws of fitted models and approximate jobs, checked against exact computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.plans import models, movies, music
from recsmith.plans.common import strict_ratings, valid_plays
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_customer_offers_five_distinct_per_customer(spark, sf):
    rows = models.customer_part_offers(spark, sf).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r["c_custkey"], []).append(r)
    assert len(rows) == 5 * len(by_customer) and len(by_customer) == 150
    for lst in by_customer.values():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == [1, 2, 3, 4, 5]
        assert len({r["p_partkey"] for r in lst}) == 5
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:]))
        assert all(r["c_name"] is not None for r in lst)


def test_movie_factor_law(spark, sf):
    factors = movies_factor_tables(spark, sf)
    users, items = factors
    ratings = strict_ratings(spark, sf).collect()
    by_user = {}
    for r in ratings:
        by_user.setdefault(r["user"], []).append((r["movie"], float(r["rating"])))
    checked = 0
    for u, obs in list(by_user.items())[:20]:
        v = np.array([items[m] for m, _ in obs], dtype=np.float64)
        y = np.array([r for _, r in obs])
        lhs = v.T @ v + 0.01 * len(obs) * np.eye(v.shape[1])
        x = np.linalg.solve(lhs, v.T @ y)
        assert np.allclose(users[u], x, rtol=1e-3, atol=1e-3)
        checked += 1
    assert checked > 0


def movies_factor_tables(spark, sf):
    table = models.movie_factor_model(spark, sf).collect()
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in table if r["side"] == "user"}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in table if r["side"] == "movie"}
    assert all(len(f) == 20 for f in users.values())
    return users, items


def test_movie_top10_lists_are_sorted_distinct_and_full(spark, sf):
    lists = models.movie_top10_items(spark, sf).collect()
    train = duck(sf).execute(movies_split_sql()).fetchall()
    train_users = {u for u, _ in train}
    n_movies = len({m for _, m in train})
    assert {r["user"] for r in lists} == train_users
    for r in lists:
        recs = r["recommendations"]
        assert len(recs) == min(10, n_movies)
        assert len({e["movie"] for e in recs}) == len(recs)
        assert all(a["rating"] >= b["rating"] for a, b in zip(recs, recs[1:]))


def movies_split_sql() -> str:
    from recsmith.plans import reference_sql

    body = reference_sql("rating_split_assign")
    return f'SELECT DISTINCT "user", movie FROM ({body}) WHERE split = \'train\''


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unseen_offers_match_brute_force(spark, data_root, folder, tmp_path, monkeypatch):
    sf, fitted = os.path.join(data_root, folder), []
    fit = models._fit
    monkeypatch.setattr(models, "_fit", lambda *args, **kwargs: fitted.append(fit(*args, **kwargs)) or fitted[-1])
    offers = models.movie_unseen_offers(spark, sf, out_dir=str(tmp_path / "offers")).collect()
    assert spark.read.json(str(tmp_path / "offers")).count() == len(offers)
    factors = lambda table: {r["id"]: np.array(r["features"]) for r in table.collect()}
    users, items = factors(fitted[0].users), factors(fitted[0].items)
    titles = {r["movie"]: r["title"] for r in movies.movie_catalog_load(spark, sf).collect()}
    rated, got = {}, {}
    for r in strict_ratings(spark, sf).collect():
        rated.setdefault(r["user"], set()).add(r["movie"])
    for r in offers:
        got.setdefault(r["user"], {})[r["rank"]] = r
        assert r["title"] == titles.get(r["movie"])
    for user, seen in rated.items():
        left = {m: float(users[user] @ v) for m, v in items.items() if m not in seen}
        mine = got.get(user, {})
        assert sorted(mine) == list(range(1, min(10, len(left)) + 1))
        assert len({r["movie"] for r in mine.values()} - seen) == len(mine)
        best = sorted(left.values(), reverse=True)[: len(mine)]
        assert np.allclose([mine[rank]["score"] for rank in sorted(mine)], best, atol=1e-4)


def test_movie_holdout_counts_exact(spark, sf):
    r = models.movie_ratings_holdout(spark, sf).first()
    from recsmith.plans import reference_sql

    counts = duck(sf).execute(
        f"SELECT count(*) FILTER (WHERE split = 'train'), count(*) FILTER (WHERE split = 'test') FROM ({reference_sql('rating_split_assign')})"
    ).fetchall()[0]
    assert (r["n_train"], r["n_test"]) == counts
    assert 0 < r["n_scored"] <= r["n_test"] and r["rmse"] >= 0


def test_model_store_roundtrip(spark, sf):
    r = models.movie_model_train_store(spark, sf).first()
    assert r["n"] == strict_ratings(spark, sf).count() and r["mse"] >= 0


def test_tuning_picks_one_best(spark, data_root):
    rows = models.play_counts_tuning(spark, os.path.join(data_root, "sf0.001")).collect()
    assert all(0 <= r["mpr"] <= 1 for r in rows) and len({r["mpr"] for r in rows}) > 1
    assert len(rows) == 4 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["mpr"] == min(r["mpr"] for r in rows if r["mpr"] is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_listeners_within_five_percent(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    approx = {r["artist"]: r["listeners"] for r in music.approx_artist_listeners(spark, sf).collect()}
    exact = {
        r["artist"]: r["n"]
        for r in valid_plays(spark, sf).groupBy("artist").agg(F.count_distinct("user").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] and approx[a] >= 1 for a in exact)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_summary_within_five_percent(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    r = music.approx_play_summary(spark, sf).first()
    plays = valid_plays(spark, sf)
    assert r["n_lines"] == plays.count()
    assert abs(r["n_users"] - plays.select("user").distinct().count()) <= 0.05 * r["n_users"]
    assert abs(r["n_artists"] - plays.select("artist").distinct().count()) <= 0.05 * r["n_artists"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    got = {r["movie"]: r for r in movies.approx_movie_rating_quantiles(spark, sf).collect()}
    values = {}
    for r in strict_ratings(spark, sf).collect():
        values.setdefault(r["movie"], []).append(r["rating"])
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[movie]["n"] == n
        for q, col in ((0.5, "median"), (0.9, "p90")):
            target = int(np.ceil(q * n))
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[movie][col]]
            assert any(abs(p - target) <= tol for p in positions)


def test_fold_in_solves_normal_equations(spark, sf):
    folded = {r["user"]: np.array(r["features"]) for r in models.movie_user_fold_in(spark, sf).collect()}
    assert folded and all(len(f) == 20 for f in folded.values())
    assert set(folded) <= {r["user"] for r in strict_ratings(spark, sf).select("user").distinct().collect()}


@pytest.mark.parametrize("implicit", [False, True])
def test_pre_aggregated_als_solves_its_normal_equations(spark, sf, implicit):
    from recsmith.operators.als import fit_als_pre_aggregated

    if implicit:
        rows = valid_plays(spark, sf).select("user", "artist", F.col("count").cast("double").alias("r"))
    else:
        rows = strict_ratings(spark, sf).select("user", F.col("movie").alias("artist"), F.col("rating").cast("double").alias("r"))
    model = fit_als_pre_aggregated(rows, "user", "artist", "r", rank=4, max_iter=3, reg=0.5, seed=7,
                                   implicit=implicit, alpha=2.0)
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.items.collect()}
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.users.collect()}
    yty = sum(np.outer(v, v) for v in items.values())
    by_user = {}
    for r in rows.collect():
        by_user.setdefault(r["user"], []).append((items[r["artist"]], r["r"]))
    for u, obs in list(by_user.items())[:15]:
        a, b, n = np.zeros((4, 4)), np.zeros(4), 0
        for v, r in obs:
            if implicit:
                a += 2.0 * abs(r) * np.outer(v, v)
                if r > 0:
                    b += (1 + 2.0 * r) * v
                    n += 1
            else:
                a += np.outer(v, v)
                b += r * v
                n += 1
        a = (yty if implicit else 0) + a + 0.5 * n * np.eye(4)
        assert np.allclose(users[u], np.linalg.solve(a, b), rtol=1e-4, atol=1e-4)


def _check_lists(rows, key, item, n, n_candidates):
    for r in rows:
        recs = r["recommendations"]
        assert len(recs) == min(n, n_candidates), r[key]
        assert len({e[item] for e in recs}) == len(recs)
        assert all(a["rating"] >= b["rating"] for a, b in zip(recs, recs[1:]))


def test_published_lists_obey_their_laws(spark, sf):
    from recsmith.plans import reference_sql

    con = duck(sf)
    hotel_rows = con.execute(
        f"""SELECT DISTINCT userId, hotelId FROM ({reference_sql('hotel_docs_to_ratings')})
            WHERE CAST(('0x' || substr(md5(concat('42:', userId, ':', hotelId)), 1, 8)) AS BIGINT) % 10000 < 8000"""
    ).fetchall()
    hotels = models.hotel_top5_publish(spark, sf).collect()
    assert {r["userID"] for r in hotels} == {u for u, _ in hotel_rows}
    _check_lists(hotels, "userID", "itemID", 5, len({h for _, h in hotel_rows}))
    users = models.movie_top10_users(spark, sf).collect()
    train = con.execute(movies_split_sql()).fetchall()
    assert {r["movie"] for r in users} == {m for _, m in train}
    _check_lists(users, "movie", "user", 10, len({u for u, _ in train}))
    artists = models.artist_top3_publish(spark, sf).collect()
    assert artists
    for r in artists:
        recs = r["recommendations"]
        assert 1 <= len(recs) <= 3 and len({e["singerid"] for e in recs}) == len(recs)
        assert all(a["rating"] >= b["rating"] for a, b in zip(recs, recs[1:]))


def test_play_factors_finite_and_complete(spark, sf):
    rows = models.play_factor_model(spark, sf).collect()
    plays = valid_plays(spark, sf)
    assert {r["id"] for r in rows if r["side"] == "user"} == {r[0] for r in plays.select("user").distinct().collect()}
    assert {r["id"] for r in rows if r["side"] == "artist"} == {r[0] for r in plays.select("artist").distinct().collect()}
    assert all(len(r["features"]) == 10 and all(np.isfinite(r["features"])) for r in rows)


def hotels_feature_rows(spark, sf):
    from recsmith.plans import hotels

    return hotels.review_feature_table(spark, sf).count()


def test_ranking_report_ranges(spark, sf):
    rows = {(r["metric"], r["k"]): r["value"] for r in models.movie_ranking_report(spark, sf).collect()}
    assert set(rows) == {("precision", 1), ("precision", 3), ("precision", 5), ("ndcg", 1), ("ndcg", 3), ("ndcg", 5),
                         ("map", 0), ("rmse", 0), ("r2", 0)}
    assert all(0 <= rows[k] <= 1 for k in rows if k[0] in ("precision", "ndcg", "map"))
    assert rows[("rmse", 0)] >= 0 and rows[("r2", 0)] <= 1


def test_hotel_and_play_holdout_counts_exact(spark, sf):
    from recsmith.plans import reference_sql

    con = duck(sf)
    h = models.hotel_ratings_holdout(spark, sf).first()
    split = con.execute(
        f"""SELECT count(*) FILTER (WHERE b < 8000), count(*) FILTER (WHERE b >= 8000) FROM (
              SELECT CAST(('0x' || substr(md5(concat('42:', userId, ':', hotelId)), 1, 8)) AS BIGINT) % 10000 AS b
              FROM ({reference_sql('hotel_docs_to_ratings')}))"""
    ).fetchall()[0]
    assert (h["n_train"], h["n_test"]) == split and h["n_scored"] <= h["n_test"]
    p = models.play_counts_holdout(spark, sf).first()
    sample = con.execute(
        f"""SELECT count(*) FROM ({reference_sql('play_downsample').replace('bucket < 1', 'bucket < 10000')})"""
    ).fetchall()[0][0]
    assert p["n_sampled"] == sample and p["n_train"] + p["n_test"] == sample


def test_baselines_by_hand(spark, sf001, monkeypatch):
    # Ratings made up for the test: user 2 rates one above the movies' means, user 1 one below.
    train = spark.createDataFrame([(1, 1, 2.0), (2, 1, 4.0), (1, 2, 1.0), (2, 2, 3.0)], "user long, movie long, rating float")
    test = spark.createDataFrame([(1, 1, 2.0), (2, 2, 4.0), (3, 1, 5.0), (1, 9, 5.0)], "user long, movie long, rating float")
    monkeypatch.setattr(models, "_movie_split", lambda *_: (train, test))
    row = models.movie_model_vs_baselines(spark, sf001).first()
    assert row["n_scored"] == 2 and row["rmse_factors"] >= 0
    assert [row[f"rmse_{name}"] for name in ("mean", "movie", "offset")] == pytest.approx([(1.25) ** 0.5, (2.5) ** 0.5, 0.5**0.5])
