"""Segments of sparse vectors: laws of the result, and agreement with dense clustering."""

from __future__ import annotations

import numpy as np
import pytest

from recsmith.operators.segments import settled_segments
from recsmith.sources.logs import valid
from recsmith.sources.vectors import read_libsvm, write_libsvm


def vectors(spark, path: str) -> dict[int, np.ndarray]:
    return {int(r["label"]): r["features"].toArray() for r in read_libsvm(spark, path).collect()}


def check(found: dict[int, tuple[int, float]], rows: dict[int, np.ndarray], k: int) -> None:
    assert found.keys() == rows.keys()
    different = len({v.tobytes() for v in rows.values()})
    segments = {s for s, _ in found.values()}
    assert len(segments) == min(k, different)
    means = {s: np.mean([rows[i] for i, (own, _) in found.items() if own == s], axis=0) for s in segments}
    nearer = 0
    for i, (own, distance) in found.items():
        apart = {s: np.linalg.norm(rows[i] - m) for s, m in means.items()}
        assert distance == pytest.approx(apart[own], rel=1e-4, abs=1e-9)
        nearer += min(apart.values()) < apart[own] - 1e-12
    assert nearer <= 0.01 * len(found)


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_as_many_segments_as_different_vectors(spark, tmp_path, different):
    # Vector i has its only value at dimension i, but the first one is all zero; most rows are copies of it.
    entries = [(i, max(1, i % 40), float(i % 40 < different and i % 40)) for i in range(200)]
    write_libsvm(spark.createDataFrame(entries, "label long, index long, value double"), str(tmp_path / "v"))
    found = settled_segments(read_libsvm(spark, str(tmp_path / "v")), 5, seed=1).collect()
    check({int(r["label"]): (r["segment"], r["distance"]) for r in found}, vectors(spark, str(tmp_path / "v")), 5)
