"""Normal equations of many small least-squares problems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from recsmith.operators import equations


def test_sums_match_numpy_for_rare_and_frequent_entities(spark):
    rng = np.random.default_rng(3)
    entity = np.concatenate([np.zeros(3000, int), rng.integers(1, 900, 3000)])
    v, target = rng.integers(-3, 4, (6000, 4)).astype(float), rng.integers(1, 6, 6000).astype(float)
    rows = spark.createDataFrame([(int(e), x.tolist(), float(t)) for e, x, t in zip(entity, v, target)], "e long, v array<double>, t double").repartition(5)
    got = equations.normal_equations(rows, "e", "v", F.col("t")).collect()
    assert sorted(r["e"] for r in got) == sorted(set(entity.tolist()))
    for r in got:
        own = entity == r["e"]
        assert r["n"] == own.sum() and r["rhs"] == (target[own] @ v[own]).tolist() and r["gram"] == (v[own].T @ v[own]).ravel().tolist()


def test_no_batch_grows_before_the_shuffle():
    """Rows of scattered entities are sent as they are, not as one matrix each; many rows of one entity as one matrix."""
    def sent(entity):
        ones = pa.array(np.ones(100))
        batch = pa.record_batch([pa.array(entity), pa.array([[1.0] * 20] * 100), ones, ones, ones], names=["entity", "v", "weight", "target", "counted"])
        return sum(len(b[name].flatten()) for b in equations._sum_frequent([batch]) for name in ("v", "gram", "rhs"))

    assert sent(np.arange(100)) == 2000 and sent(np.zeros(100, np.int64)) == 420


def test_single_precision_features_are_not_widened_for_the_shuffle(spark, monkeypatch):
    rows = spark.createDataFrame([(e, [float(e), 2.0], 3.0) for e in (1, 1, 1, 2)], "e long, v array<float>, t double")
    sent, given = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda frame, f, schema: sent.append(schema) or given(frame, f, schema))
    got = equations.normal_equations(rows, "e", "v", F.col("t")).collect()
    assert "v array<float>" in sent[0]
    assert sorted(map(tuple, got)) == [(1, 3, [3.0, 6.0, 6.0, 12.0], [9.0, 18.0]), (2, 1, [4.0, 4.0, 4.0, 4.0], [6.0, 6.0])]
