"""Movie-log jobs against their reference SQL at sf0.001 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from recsmith.plans import movies
from tests.oracle import assert_same

EXACT = [
    "rating_lines_strict", "rating_lines_loose", "latest_ratings_upsert", "rating_split_assign",
    "centred_binary_ratings", "movie_rating_summary", "user_relevant_items", "rating_year_distribution",
    "fixed_factor_predictions", "regression_metrics_fixed", "item_factor_solve", "user_fold_in",
    "reconstruction_rmse", "fixed_factor_top_items", "fixed_factor_top_users", "cold_start_policies",
    "rating_curve_pairs", "rating_curve_area", "movie_popularity", "movie_rating_trend", "movie_catalog_load",
]


def test_catalog_takes_only_whole_objects(spark):
    # Movie documents made up for the test, some of them deliberately broken.
    good = ['{"movieId": 5, "title": " A ", "year": null}', ' {"title": "B", "movieId": "-6"}\r\n', '{"movieId": 7}']
    bad = [
        None, "", "null", "[]", "{}", "// note", '{"movieId": 1, "title": "cut', '{"movieId": 2} {"movieId": 3}', '{"movieId": 4} x',
        '{"movieId": "m12"}', '{"movieId": " 12"}', '{"movieId": 1.5}', '{"movieId": null}', '{"movieId": 99999999999999999999}', "{'movieId': 8}",
    ]
    parsed = movies.parse_movie_documents(spark.createDataFrame([(t,) for t in good + bad], "line string")).collect()
    assert {r["movie"]: r["doc"]["title"] for r in parsed if r["error"] is None} == {5: " A ", -6: "B", 7: None}
    assert sorted(r["line"] or "" for r in parsed if r["error"]) == sorted(t or "" for t in bad)
