"""K-means segments of sparse vectors, refined until nearly every row is nearest to its own segment's mean.

Only the means come to the driver: one number for each segment and dimension.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.session import materialize

SAME = 1e-6  # squared distances below this are worked out again without cancellation


def settled_segments(vectors: DataFrame, k: int, seed: int, unsettled: float = 0.01) -> DataFrame:
    """``(label, segment, distance)`` for each row of ``(label, features)``, as ``read_libsvm`` gives them.

    Segments are moved to their means until at most the share ``unsettled`` of the rows is nearer to another one's
    mean than to its own. ``distance`` is the Euclidean distance from the own segment's mean. There are fewer than
    ``k`` segments only if there are fewer different vectors; their numbers say nothing.
    """
    first = vectors.first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "label double, segment int, distance double")
    centres = np.array(KMeans(k=k, seed=seed, maxIter=20).fit(vectors).clusterCenters())
    parts = F.unwrap_udt("features")
    rows = vectors.select("label", parts["indices"].alias("indices"), parts["values"].alias("values"), F.lit(0).alias("segment"))
    rows = materialize(_placed(rows, centres)).withColumn("segment", F.col("nearest"))
    while True:
        means, filled = _means(rows, k, first["features"].size)
        # A row only moves if another mean is nearer, so the total cost falls in every turn and the loop ends.
        placed = materialize(_placed(rows.select("label", "indices", "values", "segment"), means, filled))
        n, moved, farthest = placed.agg(F.count("*"), F.count_if(F.col("nearest") != F.col("segment")), F.max(F.struct("distance", "label"))).first()
        if len(filled) < k and farthest["distance"] > SAME:
            empty = min(set(range(k)) - set(filled))
            rows = placed.withColumn("segment", F.when(F.col("label") == farthest["label"], empty).otherwise(F.col("segment")))
        elif moved <= unsettled * n:
            return placed.select("label", "segment", "distance")
        else:
            rows = placed.withColumn("segment", F.col("nearest"))


def _means(rows: DataFrame, k: int, width: int) -> tuple[np.ndarray, list[int]]:
    """The mean vector of each segment, and the numbers of those with rows."""
    sizes = {r["segment"]: r["count"] for r in rows.groupBy("segment").count().collect()}
    entries = rows.select("segment", F.inline(F.arrays_zip("indices", "values"))).groupBy("segment", "indices").agg(F.sum("values").alias("total"))
    means = np.zeros((k, width))
    found = entries.toPandas()
    means[found["segment"], found["indices"]] = found["total"] / found["segment"].map(sizes)
    return means, sorted(sizes)


def _placed(rows: DataFrame, centres: np.ndarray, among: list[int] | None = None) -> DataFrame:
    """``rows`` with ``nearest``, the nearest centre's number (the own one if none is nearer), and ``distance`` from the own one."""
    numbers = np.arange(len(centres)) if among is None else np.array(among)
    lengths = (centres**2).sum(axis=1)

    @F.arrow_udf("nearest int, distance double")
    def place(indices: pa.Array, values: pa.Array, segment: pa.Array) -> pa.Array:
        at, value, own = indices.flatten().to_numpy(), values.flatten().to_numpy(), segment.to_numpy()
        sizes = np.diff(indices.offsets.to_numpy())
        row = np.repeat(np.arange(len(own)), sizes)
        total = lambda x: np.bincount(row, x, minlength=len(own))
        squares = np.stack([total(value * value - 2 * value * centre[at]) + length for centre, length in zip(centres, lengths)], axis=1)
        starts = np.cumsum(sizes) - sizes
        for i, j in np.argwhere(squares < SAME):
            rest = centres[j].copy()
            rest[at[starts[i] : starts[i] + sizes[i]]] -= value[starts[i] : starts[i] + sizes[i]]
            squares[i, j] = rest @ rest
        mine = squares[np.arange(len(own)), own]
        best = numbers[squares[:, numbers].argmin(axis=1)]
        nearest = np.where(squares[np.arange(len(own)), best] < mine, best, own) if among is not None else best
        return pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(np.sqrt(mine))], names=["nearest", "distance"])

    return rows.withColumn("place", place("indices", "values", "segment")).select("label", "indices", "values", "segment", "place.*")


def numbered_by_first(segments: DataFrame, segment: str, member: str) -> DataFrame:
    """``segments`` with their numbers replaced by 0, 1, ... in ascending order of each one's smallest member."""
    firsts = segments.groupBy(segment).agg(F.min(member).alias("first")).orderBy("first").collect()  # a row for each segment
    number: Column = F.lit(None).cast("int")
    for i, row in enumerate(firsts):
        number = F.when(F.col(segment) == row[segment], i).otherwise(number)
    return segments.withColumn(segment, number)
