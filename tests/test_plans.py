"""Physical-plan properties: pruned scans, no row-at-a-time Python, no nested-loop joins."""

from __future__ import annotations

import pytest

from recsmith.plans import hotels, movies, music


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (movies, "regression_metrics_fixed"), (movies, "user_fold_in"), (movies, "rating_year_distribution"),
    (music, "user_listening_profile"), (music, "stored_recs_precision_ndcg"), (music, "stored_recs_mpr"),
    (music, "play_rank_evaluator"), (hotels, "hotel_name_lookup"), (hotels, "hotel_review_stats"),
    (hotels, "monthly_review_volume"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_rows_or_nested_loops(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name}: {node}"


def test_lookup_scans_only_needed_columns(spark, sf001):
    plan = _plan(hotels.hotel_name_lookup(spark, sf001))
    review_scan = [line for line in plan.split("\n") if "hotel_reviews" in line][0]
    assert "[id#" in review_scan and "text" not in review_scan and "author" not in review_scan


def test_topk_filter_runs_before_the_shuffle(spark, sf001):
    plan = _plan(music.play_rank_evaluator(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["hotel_review_stats", "author_activity", "hotel_aspect_scores"])
def test_hotel_figures_do_not_read_review_texts(spark, sf001, name):
    scans = [line for line in _plan(getattr(hotels, name)(spark, sf001)).split("\n") if "FileScan" in line]
    assert scans and not any("Content" in line or "Title" in line or "text" in line.split("ReadSchema")[1] for line in scans)


def test_log_lines_are_matched_once(spark):
    from recsmith.plans.music import downsample_plays
    from recsmith.sources import logs

    lines = spark.createDataFrame([("1 2 3",)], "line string")
    plays = downsample_plays(logs.valid(logs.parse_play_lines(lines)), 1.0)
    assert _plan(plays).count("(?s)^") == 1


def test_ranking_metrics_gather_no_users_in_the_driver(spark):
    from recsmith.plans.models import ranking_on_holdout

    lists = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 5)], "user bigint, rank int, movie bigint")
    ratings = "user bigint, movie bigint, rating double"
    train = spark.createDataFrame([(1, 5, 4.0), (3, 5, 4.0)], ratings)
    report = ranking_on_holdout(lists, train, spark.createDataFrame([(1, 6, 4.0), (2, 5, 4.0)], ratings))
    got = {(r["metric"], r["k"]): (r["value"], r["n_users"]) for r in report.collect()}
    assert got["map", 0] == (0.5, 1) and got["precision", 1] == (0.0, 1) and len(got) == 7
    assert "Broadcast" not in _plan(report)
