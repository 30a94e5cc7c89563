"""Dense, order-preserving surrogate ids without a single-partition window.

Distinct keys are range-partitioned and sorted within each partition; every
row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits). The tagged keys are checkpointed once,
because range boundaries are sampled and must not be re-drawn; per-partition
counts (one row per partition, so a proven-small table) give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.session import materialize

_PART_BITS = 33


def number_in_order(df: DataFrame, order: list, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col``: the 1-based (or ``start``-based) position of each row in ``order``.

    ``order`` is a list of sort columns (use ``Column.desc()`` for descending);
    it should be a total order for the positions to be repeatable. The sort is
    Spark's range-partitioned sort, never a single-partition window.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select(
        "*",
        F.shiftright(mid, _PART_BITS).alias("_pid"),
        (mid - F.shiftleft(F.shiftright(mid, _PART_BITS), _PART_BITS)).alias("_pos"),
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(id_col, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint")).drop(
        "_pid", "_pos", "_off"
    )


def assign_dense_ids(
    keys: DataFrame, key: str, id_col: str = "id", start: int | None = 0, num_partitions: int | None = None
) -> DataFrame:
    """Number the distinct non-null values of ``key`` start, start+1, ... in ascending order.

    Returns ``(key, id_col)``. Strings compare by UTF-8 bytes, which is
    Unicode code-point order. The ids do not depend on input order or
    partitioning.
    """
    spark = keys.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n, key).sortWithinPartitions(key)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        key,
        F.shiftright(mid, _PART_BITS).alias("_pid"),
        (mid - F.shiftleft(F.shiftright(mid, _PART_BITS), _PART_BITS)).alias("_pos"),
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.select(key, (F.col("_off") + F.col("_pos") + F.lit(start or 0)).cast("bigint").alias(id_col))
