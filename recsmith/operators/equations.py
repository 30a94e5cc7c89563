"""Normal equations of many small least-squares problems, summed before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_NUMBERS = 1 << 22  # numbers of outer products that a task holds at a time


def normal_equations(rows: DataFrame, entity: str, features: str, target: Column, weight: Column | None = None, counted: Column | None = None) -> DataFrame:
    """``(entity, n, gram, rhs)``: per entity the sums of ``weight * v v'`` and ``target * v`` over its rows, v being their features.

    ``n`` adds up ``counted``. Weight and counted are 1 unless given. Entities with many rows in a batch are summed inside
    its task, so they cost little in the shuffle; rows of others travel as they are, since their sums would be longer.
    Entities are 64-bit ids. Features in single precision travel so; all sums are in double precision.
    """
    kind = "array<float>" if rows.schema[features].dataType.simpleString() == "array<float>" else "array<double>"
    number = lambda value: (F.lit(1.0) if value is None else value).cast("double")
    given = rows.select(
        F.col(entity).cast("bigint").alias("entity"), F.col(features).cast(kind).alias("v"),
        number(weight).alias("weight"), number(target).alias("target"), number(counted).alias("counted"),
    )
    sent = given.mapInArrow(_sum_frequent, f"{SUMS}, v {kind}, weight double, target double")
    sums = sent.repartition("entity").sortWithinPartitions("entity").mapInArrow(_add_up, SUMS)
    return sums.select(F.col("entity").alias(entity), F.col("n").cast("bigint").alias("n"), "gram", "rhs")


SUMS = "entity bigint, n double, gram array<double>, rhs array<double>"


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _sum_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for entities with at least as many rows in a batch as a row has features; all other rows unchanged."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, own, count = np.unique(batch["entity"].to_numpy(), return_inverse=True, return_counts=True)
        often = count[own] >= len(batch["v"][0])
        rare, frequent = batch.filter(pa.array(~often)), batch.filter(pa.array(often))
        for sums in _sums(frequent):
            ids, n, gram, rhs = sums
            empty = [pa.nulls(len(ids), kind) for kind in (batch["v"].type, pa.float64(), pa.float64())]
            yield pa.record_batch([pa.array(ids), pa.array(n), _lists(gram), _lists(rhs), *empty], names=["entity", "n", "gram", "rhs", "v", "weight", "target"])
        empty = pa.nulls(rare.num_rows, pa.list_(pa.float64()))
        yield pa.record_batch([rare["entity"], rare["counted"], empty, empty, rare["v"], rare["weight"], rare["target"]], names=["entity", "n", "gram", "rhs", "v", "weight", "target"])


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each entity. Batches are sorted by entity, so only the last of each may go on in the next."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        summed = batch.filter(batch["gram"].is_valid())
        parts = list(_sums(batch.filter(batch["v"].is_valid()).rename_columns(["entity", "counted", "gram", "rhs", "v", "weight", "target"])))
        if summed.num_rows:
            parts.append((summed["entity"].to_numpy(), summed["n"].to_numpy(), _matrix(summed["gram"]), _matrix(summed["rhs"])))
        if last is not None:
            parts.append(last)
        ids, n, gram, rhs = (np.concatenate(some) for some in zip(*parts))
        order = np.argsort(ids, kind="stable")
        ids, first = np.unique(ids[order], return_index=True)
        n, gram, rhs = (np.add.reduceat(some[order], first) for some in (n, gram, rhs))
        last = ids[-1:], n[-1:], gram[-1:], rhs[-1:]
        yield _written(ids[:-1], n[:-1], gram[:-1], rhs[:-1])
    if last is not None:
        yield _written(*last)


def _written(ids: np.ndarray, n: np.ndarray, gram: np.ndarray, rhs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids), pa.array(n), _lists(gram), _lists(rhs)], names=["entity", "n", "gram", "rhs"])


def _sums(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """``(ids, n, gram, rhs)`` of rows in any order; an entity may be in two neighbouring parts."""
    if not batch.num_rows:
        return
    order = np.argsort(batch["entity"].to_numpy(), kind="stable")
    entity, weight, target, counted = (batch[name].to_numpy()[order] for name in ("entity", "weight", "target", "counted"))
    v = _matrix(batch["v"])[order].astype(np.float64)
    rank = v.shape[1]
    step = max(1, HELD_NUMBERS // (rank * rank))
    for at in (slice(start, start + step) for start in range(0, len(order), step)):
        ids, first = np.unique(entity[at], return_index=True)
        outer = (weight[at, None, None] * v[at, :, None] * v[at, None, :]).reshape(-1, rank * rank)
        yield ids, np.add.reduceat(counted[at], first), np.add.reduceat(outer, first), np.add.reduceat(target[at, None] * v[at], first)
