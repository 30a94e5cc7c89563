"""Latent-factor models: formula-defined factors, least-squares solves and ALS.

A factor model is two tables ``(id, features)``: one for users, one for items.
Scoring a pair is the dot product of its two factors.

``solve_rank2`` is one half-step of alternating least squares in closed form:
per entity it sums the five Gram and right-hand-side entries with a plain
``groupBy`` (partial aggregation, so a hot entity costs one row per map task)
and solves the 2 x 2 system in column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.operators.equations import normal_equations
from recsmith.operators.ids import assign_dense_ids
from recsmith.session import materialize

INT32_MAX = 2**31 - 1
# Largest factor table (rows) that scoring broadcasts instead of shuffling.
FACTOR_BROADCAST_ROWS = 1_000_000


def fixed_user_factor(u: Column | str) -> tuple[Column, Column]:
    """Formula factors of a user: [(u mod 17 - 8) / 4, (u mod 19 - 9) / 4] (non-negative mod)."""
    u = F.col(u) if isinstance(u, str) else u
    return (
        ((F.pmod(u, F.lit(17)) - 8) / 4.0).cast("double"),
        ((F.pmod(u, F.lit(19)) - 9) / 4.0).cast("double"),
    )


def fixed_item_factor(m: Column | str) -> tuple[Column, Column]:
    """Formula factors of an item: [(m mod 101 - 50) / 64, ((7m) mod 103 - 51) / 64]."""
    m = F.col(m) if isinstance(m, str) else m
    seven_m = F.pmod(F.pmod(m, F.lit(103)) * 7, F.lit(103))
    return (
        ((F.pmod(m, F.lit(101)) - 50) / 64.0).cast("double"),
        ((seven_m - 51) / 64.0).cast("double"),
    )


def solve_rank2(
    rows: DataFrame,
    entity: str,
    v0: str,
    v1: str,
    rating: str,
    reg: float,
) -> DataFrame:
    """Per entity, solve (S + reg * n * I) x = b for a rank-2 factor.

    ``rows`` carries one observation per row: the entity, the other side's
    factor (v0, v1) and the rating. S sums v v^T and b sums r v over the
    entity's n rows. Returns ``(entity, n, f0, f1)``.
    """
    a = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(v0) * F.col(v0)).alias("s00"),
        F.sum(F.col(v0) * F.col(v1)).alias("s01"),
        F.sum(F.col(v1) * F.col(v1)).alias("s11"),
        F.sum(F.col(rating) * F.col(v0)).alias("b0"),
        F.sum(F.col(rating) * F.col(v1)).alias("b1"),
    )
    d00 = F.col("s00") + F.lit(reg) * F.col("n")
    d11 = F.col("s11") + F.lit(reg) * F.col("n")
    det = d00 * d11 - F.col("s01") * F.col("s01")
    return a.select(
        entity,
        F.col("n").cast("bigint").alias("n"),
        ((d11 * F.col("b0") - F.col("s01") * F.col("b1")) / det).alias("f0"),
        ((d00 * F.col("b1") - F.col("s01") * F.col("b0")) / det).alias("f1"),
    )


def solve_factors(rows: DataFrame, entity: str, features: str, rating: str, reg: float) -> DataFrame:
    """Per entity, solve (S + reg * n * I) x = b at any rank.

    ``rows`` holds one observation per row: the entity, the other side's
    factor (an array) and the rating. S = sum v v^T and b = sum r v are summed
    inside the tasks before the shuffle, then every entity's small system is
    solved in NumPy, an Arrow batch of entities at a time. Returns
    ``(entity, n, features)``.
    """

    def solve(batches):
        for pdf in batches:
            if not pdf.empty:
                b = np.stack(pdf["rhs"].to_numpy())
                gram = np.stack(pdf["gram"].to_numpy()).reshape(-1, b.shape[1], b.shape[1])
                a = gram + reg * pdf["n"].to_numpy(dtype=np.float64)[:, None, None] * np.eye(b.shape[1])
                yield pd.DataFrame({entity: pdf[entity], "n": pdf["n"], "features": list(np.linalg.solve(a, b[:, :, None])[:, :, 0])})

    equations = normal_equations(rows, entity, features, F.col(rating))
    return equations.mapInPandas(solve, schema=f"`{entity}` bigint, n bigint, features array<double>")


@dataclass
class FactorModel:
    """A fitted factor model as two ``(id, features)`` tables, plus the MLlib model when there is one.

    ``user_map``/``item_map`` hold ``(id, idx)`` when the original ids did not
    fit MLlib's 32-bit index and were renumbered densely.
    """

    users: DataFrame
    items: DataFrame
    als: ALSModel | None = None
    user_map: DataFrame | None = None
    item_map: DataFrame | None = None


def needs_renumbering(df: DataFrame, col: str) -> bool:
    """True when ``col`` holds ids outside MLlib's non-negative 32-bit range."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return r["lo"] is not None and (r["lo"] < 0 or r["hi"] > INT32_MAX)


def _out_of_int_range(df: DataFrame, cols: list[str]) -> dict[str, bool]:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi")]
    r = df.agg(*aggs).first()
    return {c: r[f"{c}_lo"] is not None and (r[f"{c}_lo"] < 0 or r[f"{c}_hi"] > INT32_MAX) for c in cols}


def fit_als(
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
    num_blocks: int = 10,
    method: str = "mllib",
) -> FactorModel:
    """Fit ALS on ``(user, item, rating)`` with any 64-bit ids.

    ``method='mllib'`` is MLlib's blocked ALS; ids outside its 32-bit range are
    renumbered densely first and mapped back in the factor tables. It sums each
    entity's normal equation in one task. ``method='pre_aggregated'`` sums them
    partially before the shuffle (``recsmith.operators.als``), for logs in which
    one user or item holds very many ratings. Neither this choice nor
    ``num_blocks``, MLlib's blocks on each side, ever depends on the data or the
    session, so the same rows and seed give the same model. Rows with a null id
    or a null or NaN rating are skipped.
    """
    # A row without both ids and a finite rating carries no preference; it is skipped.
    # The cleaned triples are computed once, so the checks below and the fit never re-read the source.
    r_col = F.col(rating).cast("double")
    ratings = materialize(
        ratings.where(F.col(user).isNotNull() & F.col(item).isNotNull() & r_col.isNotNull() & ~F.isnan(r_col)).select(
            user, item, rating
        )
    )
    if method == "pre_aggregated":
        from recsmith.operators.als import fit_als_pre_aggregated

        return fit_als_pre_aggregated(ratings, user, item, rating, rank, max_iter, reg, seed, implicit, alpha)
    data = ratings.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("float").alias("r"))
    user_map = item_map = None
    outside = _out_of_int_range(data, ["u", "i"])
    if outside["u"]:
        user_map = assign_dense_ids(data, "u", "idx")
        data = data.join(user_map, "u").drop("u").withColumnRenamed("idx", "u")
    if outside["i"]:
        item_map = assign_dense_ids(data, "i", "idx")
        data = data.join(item_map, "i").drop("i").withColumnRenamed("idx", "i")
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        implicitPrefs=implicit,
        alpha=alpha,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        coldStartStrategy="nan",
        nonnegative=False,
    )
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    model = als.fit(data.select(F.col("u").cast("int"), F.col("i").cast("int"), "r"))
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    if user_map is not None:
        users = users.join(user_map.withColumnRenamed("idx", "id"), "id").select(F.col("u").alias("id"), "features")
    if item_map is not None:
        items = items.join(item_map.withColumnRenamed("idx", "id"), "id").select(F.col("i").alias("id"), "features")
    return FactorModel(users=users, items=items, als=model, user_map=user_map, item_map=item_map)


def predict_pairs(
    model: FactorModel, pairs: DataFrame, user: str, item: str, cold_start: str = "drop", out: str = "prediction"
) -> DataFrame:
    """Score ``pairs`` by the dot product of their factors, in single precision like MLlib.

    ``cold_start='drop'`` removes pairs with an unknown user or item;
    ``'nan'`` keeps them with a NaN score.
    """
    how = "inner" if cold_start == "drop" else "left"
    u = model.users.select(F.col("id").alias(user), F.col("features").alias("_uf"))
    i = model.items.select(F.col("id").alias(item), F.col("features").alias("_if"))
    # A factor table counted under the bound is broadcast, which keeps a hot id's pairs spread out.
    if u.count() <= FACTOR_BROADCAST_ROWS:
        u = F.broadcast(u)
    if i.count() <= FACTOR_BROADCAST_ROWS:
        i = F.broadcast(i)
    joined = pairs.join(u, user, how).join(i, item, how)
    dot = F.aggregate(
        F.zip_with("_uf", "_if", lambda x, y: x * y), F.lit(0.0).cast("float"), lambda acc, v: acc + v
    )
    score = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan")).cast("float")).otherwise(dot)
    return joined.withColumn(out, score).drop("_uf", "_if")


def save_factor_model(model: FactorModel, path: str) -> None:
    """Write both factor tables (and the MLlib model when there is one) under ``path``."""
    model.users.write.mode("errorifexists").parquet(f"{path}/user_factors")
    model.items.write.mode("errorifexists").parquet(f"{path}/item_factors")
    if model.als is not None and model.user_map is None and model.item_map is None:
        model.als.write().save(f"{path}/als")


def load_factor_model(spark, path: str) -> FactorModel:
    """Read a model written by ``save_factor_model``."""
    return FactorModel(users=spark.read.parquet(f"{path}/user_factors"), items=spark.read.parquet(f"{path}/item_factors"))
