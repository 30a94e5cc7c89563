"""Connected components of a graph held as a table of links.

Alternating star contraction: every round re-hangs each node's larger neighbours,
then its smaller ones, on the smallest neighbour, until each component is a star
around its smallest node. No node's neighbours are ever gathered into one row:
minima are partially aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.session import output_path, write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node but the roots themselves; root is the smallest node.

    ``links`` has two long columns ``a`` and ``b``. Order, repeats and links from
    a node to itself don't matter; a link with a null end is ignored. A node
    that is absent from the result is its own root.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = _saved(spark, links.distinct())
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _rehang(both, keep_root=False).where("a > b")
        small = _rehang(large.distinct(), keep_root=True)
        stars, after = _saved(spark, small.distinct())
        if after == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after


def _rehang(links: DataFrame, keep_root: bool) -> DataFrame:
    """Replace each link (a, b) by (b, m), where m is the smallest of a and its neighbours.

    Without ``keep_root`` only neighbours above a move; with it, a itself is hung on m too.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(lowest, "a")
    if not keep_root:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b")))


def _saved(spark, links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write a round's links, which cuts the lineage; also their count and an order-free digest."""
    saved = write_parquet(links, output_path(spark, "component-links"))
    return saved, tuple(saved.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
