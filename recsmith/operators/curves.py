"""Ordered curves: consecutive-point pairs and trapezoid areas.

Curves are split across partitions by a range partitioning on (key, order),
so one key with a third of all points is spread over many tasks instead of
one window partition. Each (key, partition) segment pairs its own rows with a
window; the last row of a segment pairs with the first row of the key's next
segment through a small table of one row per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.session import materialize

_PART_BITS = 33


def adjacent_pairs(points: DataFrame, key: str, order: list[str], num_partitions: int | None = None) -> DataFrame:
    """Pair every point with the next one of the same key in (order...) ascending.

    ``points`` must be unique in (key, order...). Returns
    ``(key, ord, cur, nxt, first)``: ord numbers the pairs of a key from 1,
    ``cur``/``nxt`` are structs of the point columns, and ``first`` is the key's
    first point (for offsets such as elapsed time).
    """
    spark = points.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in points.columns if c != key]
    ranged = points.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        key,
        *cols,
        F.shiftright(mid, _PART_BITS).alias("_pid"),
        (mid - F.shiftleft(F.shiftright(mid, _PART_BITS), _PART_BITS)).alias("_pos"),
    )
    # Range boundaries are sampled: compute the segments exactly once.
    tagged = materialize(tagged)
    point = F.struct(*[F.col(c) for c in cols])
    seg = tagged.groupBy(key, "_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(point, F.col("_pos")).alias("_head"),
        F.max_by(point, F.col("_pos")).alias("_tail"),
    )
    by_key = Window.partitionBy(key).orderBy("_pid")
    seg = (
        seg.withColumn("_off", F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_next_head", F.lead("_head").over(by_key))
        .withColumn("first", F.first("_head").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    seg = materialize(seg)
    in_seg = Window.partitionBy(key, "_pid").orderBy("_pos")
    inner = (
        tagged.withColumn("_i", F.row_number().over(in_seg))
        .withColumn("nxt", F.lead(point).over(in_seg))
        .where(F.col("nxt").isNotNull())
        .withColumn("cur", point)
        .join(seg.select(key, "_pid", "_off", "first"), [key, "_pid"])
        .select(key, (F.col("_off") + F.col("_i")).cast("bigint").alias("ord"), "cur", "nxt", "first")
    )
    boundary = seg.where(F.col("_next_head").isNotNull()).select(
        key,
        (F.col("_off") + F.col("_n")).cast("bigint").alias("ord"),
        F.col("_tail").alias("cur"),
        F.col("_next_head").alias("nxt"),
        "first",
    )
    return inner.unionByName(boundary)


def trapezoid_area(pairs: DataFrame, key: str, x1: str, y1: str, x2: str, y2: str) -> DataFrame:
    """Sum of (x2 - x1) * (y1 + y2) / 2 per key, in the given order (never re-sorted by x)."""
    term = (F.col(x2) - F.col(x1)) * (F.col(y1) + F.col(y2)) / 2.0
    return pairs.groupBy(key).agg(F.sum(term).alias("area"))
