"""Alternating least squares with per-entity sums aggregated before the shuffle.

MLlib's ALS gathers all ratings of one item into one task every half-step,
so an item holding a tenth of all ratings makes one task do a tenth of the
work. Here each half-step joins the ratings to the other side's factors and
sums every entity's normal equations batch by batch, so a hot entity ships
few small rows per map task, and then solves all entities' small systems in NumPy, an Arrow batch at a time.

The equations are the usual ones (regularisation scaled by the entity's
count of positive observations, as MLlib does):

- explicit: (sum v v^T + reg * n I) x = sum r v
- implicit: (Y^T Y + sum alpha |r| v v^T + reg * n+ I) x = sum_{r > 0} (1 + alpha r) v

Starting factors are a seeded hash of (seed, id, component), so a fit does
not depend on partitioning. Factors are checkpointed every half-step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.operators.equations import normal_equations
from recsmith.operators.factors import FactorModel
from recsmith.session import materialize

# Largest factor table (rows) that a half-step broadcasts instead of shuffling.
FACTOR_BROADCAST_ROWS = 1_000_000


def initial_factors(ids: DataFrame, id_col: str, rank: int, seed: int) -> DataFrame:
    """Unit-length starting factors from a seeded hash of each id (no dependence on partitioning)."""
    comps = [
        (F.xxhash64(F.lit(seed), F.col(id_col), F.lit(j)).cast("double") / float(2**63)) for j in range(rank)
    ]
    raw = F.array(*comps)
    norm = F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x * x))
    return ids.select(F.col(id_col).alias("id"), F.transform(raw, lambda x: x / norm).alias("features"))


def _gram_total(factors: DataFrame) -> np.ndarray:
    """Y^T Y over a whole factor table: rank x rank numbers, one aggregation."""
    v = F.col("features").cast("array<double>")
    outer = F.flatten(F.transform(v, lambda x: F.transform(v, lambda y: x * y)))
    row = factors.select(array_to_vector(outer).alias("g")).agg(Summarizer.sum(F.col("g")).alias("g")).first()
    flat = np.array(row["g"].toArray()) if row["g"] is not None else None
    return flat


def half_step(
    ratings: DataFrame,
    src: DataFrame,
    src_key: str,
    dst_key: str,
    rank: int,
    reg: float,
    implicit: bool,
    alpha: float,
    broadcast_src: bool = False,
) -> DataFrame:
    """Solve every ``dst_key`` entity's factor given the ``src_key`` side's factors.

    ``broadcast_src`` (set only when the caller has counted the source side
    under a bound) ships the factors to every task, which also removes any
    skew from the join.
    """
    src = src.select(F.col("id").alias(src_key), F.col("features").alias("_v"))
    if broadcast_src:
        src = F.broadcast(src)
    r = F.col("r").cast("double")
    joined = ratings.join(src, src_key)
    if implicit:
        liked = r > 0
        staged = normal_equations(joined, dst_key, "_v", F.when(liked, 1 + alpha * r).otherwise(0.0), alpha * F.abs(r), liked)
    else:
        staged = normal_equations(joined, dst_key, "_v", r)
    base = _gram_total(src.select(F.col("_v").alias("features"))) if implicit else None

    def solve(batches):
        eye = np.eye(rank)
        yty = np.zeros((rank, rank)) if base is None else base.reshape(rank, rank)
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"id": pdf[dst_key], "features": pdf["rhs"]})
                continue
            b = np.stack(pdf["rhs"].to_numpy())
            g = np.stack(pdf["gram"].to_numpy()).reshape(-1, rank, rank)
            n = pdf["n"].to_numpy(dtype=np.float64)
            a = yty[None, :, :] + g + reg * n[:, None, None] * eye[None, :, :]
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0].astype(np.float32)
            yield pd.DataFrame({"id": pdf[dst_key], "features": list(x)})

    return staged.mapInPandas(solve, schema="id bigint, features array<float>")


def fit_als_pre_aggregated(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int,
    max_iter: int,
    reg: float,
    seed: int,
    implicit: bool = False,
    alpha: float = 1.0,
) -> FactorModel:
    """Fit ALS (explicit or implicit) with skew-safe per-entity sums; any 64-bit ids.

    Each iteration solves items from users, then users from items; both
    factor tables are checkpointed every half-step, so lineage never grows.
    """
    # Spread the ratings evenly once (keyed on the pair, so a hot user or item lands in every
    # partition); every half-step then starts from balanced map tasks.
    n_parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = materialize(
        ratings.select(
            F.col(user).cast("bigint").alias("u"), F.col(item).cast("bigint").alias("i"), F.col(rating).cast("double").alias("r")
        ).repartition(n_parts, "u", "i")
    )
    users = materialize(initial_factors(data.select("u").distinct(), "u", rank, seed))
    small_users = users.count() <= FACTOR_BROADCAST_ROWS
    small_items = data.select("i").distinct().count() <= FACTOR_BROADCAST_ROWS
    items = None
    for _ in range(max_iter):
        items = materialize(half_step(data, users, "u", "i", rank, reg, implicit, alpha, small_users))
        users = materialize(half_step(data, items, "i", "u", rank, reg, implicit, alpha, small_items))
    if items is None:
        items = materialize(initial_factors(data.select("i").distinct(), "i", rank, seed + 1))
    return FactorModel(users=users, items=items)
