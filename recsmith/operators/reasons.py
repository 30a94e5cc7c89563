"""Why a factor model offers an item: the rated item that adds most to its score.

A user's factor is the solution of a small least-squares problem over the user's ratings,
x = inverse(A) * sum(r w), with w the factors of the rated items. So the score v'x of an offered
item v is a sum with one term r * (inverse(A) v)'w for every rating.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.operators.equations import normal_equations


def strongest_reasons(offers: DataFrame, ratings: DataFrame, items: DataFrame, reg: float) -> DataFrame:
    """``(user, rank, because, contribution)``: for every offer the user's rated item with the largest term, ties to the smaller id.

    ``offers`` holds ``(user, rank, item)`` with ranks from 1, few per user, and ``ratings`` ``(user, item, rating)``; the
    terms of repeated ratings of an item add up. ``items`` is the model's table ``(id, features)``, ``reg`` its regularisation.
    """
    factors = items.select(F.col("id").alias("item"), F.col("features").alias("v"))
    equations = normal_equations(ratings.join(factors, "item"), "user", "v", F.col("rating"))
    offered = offers.join(factors, "item").groupBy("user").agg(F.array_sort(F.collect_list(F.struct("rank", "v"))).alias("offered"))
    asked = equations.join(offered, "user").select("user", "n", "gram", F.col("offered.rank").alias("ranks"), F.flatten("offered.v").alias("v"))
    solved = asked.mapInArrow(lambda batches: _solve(batches, reg), "user bigint, ranks array<int>, sought array<double>")
    rated = ratings.groupBy("user", "item").agg(F.sum(F.col("rating").cast("double")).alias("rating")).join(factors, "item")
    terms = rated.join(solved, "user").mapInArrow(_largest_terms, "user bigint, rank int, because bigint, contribution double")
    best = F.max(F.struct("contribution", (-F.col("because")).alias("last"))).alias("best")
    return terms.groupBy("user", "rank").agg(best).select("user", "rank", (-F.col("best.last")).alias("because"), "best.contribution")


def _solve(batches: Iterable[pa.RecordBatch], reg: float) -> Iterator[pa.RecordBatch]:
    """inverse(A) v for each offer of each user."""
    for batch in batches:
        sought = []
        for n, gram, v in zip(batch["n"].to_pylist(), batch["gram"], batch["v"]):
            gram, v = gram.values.to_numpy(), v.values.to_numpy()
            rank = int(len(gram) ** 0.5)
            sought.append(np.linalg.solve(gram.reshape(rank, rank) + reg * n * np.eye(rank), v.reshape(-1, rank).T).T.ravel())
        yield pa.record_batch([batch["user"], batch["ranks"], pa.array(sought, pa.list_(pa.float64()))], names=["user", "ranks", "sought"])


def _largest_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The largest term of each offer among the ratings of a batch; all of them if several are equal."""
    for batch in batches:
        offers = np.diff(batch["ranks"].offsets.to_numpy())
        for count in np.unique(offers):
            some = batch.filter(pa.array(offers == count))
            order = np.argsort(some["user"].to_numpy(), kind="stable")
            user, item = some["user"].to_numpy()[order], some["item"].to_numpy()[order]
            ranks = some["ranks"].flatten().to_numpy().reshape(-1, count)[order]
            v = some["v"].flatten().to_numpy().reshape(len(order), 1, -1)
            sought = some["sought"].flatten().to_numpy().reshape(len(order), count, -1)
            terms = ((sought * v).sum(axis=2) * some["rating"].to_numpy()[:, None])[order]
            _, first, own = np.unique(user, return_index=True, return_inverse=True)
            rows, cols = np.nonzero(terms == np.maximum.reduceat(terms, first)[own])
            yield pa.record_batch([pa.array(user[rows]), pa.array(ranks[rows, cols]), pa.array(item[rows]), pa.array(terms[rows, cols])], names=["user", "rank", "because", "contribution"])
