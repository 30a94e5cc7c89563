"""Cross-validation on planted data, whose best parameters are known."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from recsmith.plans import models

@pytest.fixture
def search(spark):
    """An estimator, a grid whose second point is right for :func:`points`, and an evaluator."""
    line = LinearRegression(solver="normal", labelCol="y")
    return line, ParamGridBuilder().addGrid(line.regParam, [100.0, 0.0, 10.0]).build(), RegressionEvaluator(labelCol="y")


def points(spark, folds: list):
    rnd = random.Random(1)
    rows = [(float(i), 3.0 * i + rnd.random() / 100, fold) for i, fold in enumerate(folds)]
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x double, y double, part int"))


def test_movie_model_tuning_keeps_the_test_side_out_of_the_choice(spark, sf001, tmp_path):
    rows = models.movie_model_tuning(spark, sf001, out_dir=str(tmp_path / "model")).collect()
    assert [(r["rank"], r["reg"]) for r in rows] == [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    best = min(rows, key=lambda r: r["cv_rmse"])
    assert [r for r in rows if r["best"]] == [best] and len({r["n_scored"] for r in rows}) == 1
    assert {(r["rank"], r["reg"]) for r in rows if r["test_rmse"] is not None} == {(best["rank"], best["reg"]), (20, 0.01)}
    preset = next(r for r in rows if (r["rank"], r["reg"]) == (20, 0.01))
    assert preset["test_rmse"] == pytest.approx(models.movie_ratings_holdout(spark, sf001).first()["rmse"])
    assert spark.read.parquet(str(tmp_path / "model/item_factors")).select("features").first()["features"].__len__() == best["rank"]
