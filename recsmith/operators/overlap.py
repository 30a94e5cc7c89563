"""Which groups share the most members: exact nearest neighbours of sets.

Counting shared members is a product of the sparse membership matrix with
itself. It is worked out member by member: each one's groups are paired inside
a task, and only the counts of whole batches leave it. A member of very many
groups is dealt to several tasks, and a group with very many members is spread
over all of them by its members.

Two sets of m < n members overlap by m at most. So the first pass only counts
pairs of similar size, which gives every group a k-th best score to beat, and
the second leaves out all pairs whose sizes can't reach it. Both sizes travel with
a pair's count, as their sum, so that a score needs no further join of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.operators.topk import top_k_per_group
from recsmith.session import materialize

TASK_PAIRS = 1 << 26  # pairs of groups of one member that are counted in one task
BATCH_PAIRS = 1 << 22  # pairs that are held at a time


def most_overlapping(members: DataFrame, group: str, member: str, k: int, prior: float = 10.0) -> DataFrame:
    """For every group the k others with the highest ``shared / (size of the union + prior)``.

    ``members`` has one row or more for each member of a group; repeats and rows with a null change nothing. Returns
    ``(group, rank, other, shared, score)``. Equal scores rank by ``other``; groups that share no member with another
    are left out. ``prior`` keeps pairs of tiny groups from topping the lists.
    """
    pairs = members.select(F.col(group).cast("long").alias("g"), F.col(member).alias("m")).dropna().distinct()
    pairs = materialize(pairs)
    sizes = materialize(pairs.groupBy("g").agg(F.count("*").alias("size")))
    alike = _scored(_shared(pairs, sizes.withColumn("least", F.lit(0.0)), prior, alike=True), prior)
    alike = materialize(top_k_per_group(alike, "g", "score", k, "other"))
    least = alike.groupBy("g").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    known = sizes.join(least, "g", "left").na.fill(0.0, ["least"])
    rest = _scored(_shared(pairs, known, prior, alike=False), prior)
    best = top_k_per_group(alike.drop("rank").unionByName(rest), "g", "score", k, "other")
    return best.select(F.col("g").alias(group), F.col("rank").cast("int").alias("rank"), "other", "shared", "score")


def _scored(shared: DataFrame, prior: float) -> DataFrame:
    """Each pair from both sides, with its score."""
    score = F.col("shared") / (F.col("sizes") - F.col("shared") + F.lit(prior))
    sides = F.explode(F.array(F.struct(F.col("a").alias("g"), F.col("b").alias("other")), F.struct(F.col("b").alias("g"), F.col("a").alias("other"))))
    return shared.select(sides.alias("side"), "shared", score.alias("score")).select("side.*", "shared", "score")


def _shared(pairs: DataFrame, sizes: DataFrame, prior: float, alike: bool) -> DataFrame:
    """``(a, b, shared, sizes)`` for pairs of groups a < b whose sizes are within the same power of two, or for all others that matter."""
    listed = pairs.join(sizes, "g").groupBy("m").agg(F.collect_list(F.struct("g", "size", "least")).alias("groups")).where(F.size("groups") > 1)
    n = F.size("groups").cast("long")
    turns = F.ceil(n * n / (2 * TASK_PAIRS)).cast("int")
    dealt = listed.select("m", "groups", turns.alias("turns"), F.explode(F.sequence(F.lit(1), turns)).alias("turn")).repartition("m", "turn")
    asked = dealt.select((F.col("turn") - 1).alias("turn"), "turns", F.col("groups.g").alias("g"), F.col("groups.size").alias("size"), F.col("groups.least").alias("least"))
    counted = asked.mapInArrow(lambda batches: _count_pairs(batches, prior, alike), "a long, b long, shared long, sizes long")
    return counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("sizes").alias("sizes"))


def _count_pairs(batches: Iterable[pa.RecordBatch], prior: float, alike: bool) -> Iterator[pa.RecordBatch]:
    """How many of the lists in each batch hold each pair of groups, and the sum of both groups' sizes."""
    for batch in batches:
        lists = [batch[name].flatten().to_numpy(zero_copy_only=False) for name in ("g", "size", "least")]
        groups, at = np.unique(lists[0], return_index=True)
        size, least = lists[1][at], lists[2][at]
        code = np.searchsorted(groups, lists[0])
        lengths = np.diff(batch["g"].offsets.to_numpy())
        place = np.arange(len(code)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        after = np.repeat(lengths, lengths) - place - 1  # groups that follow in the same list
        turn, turns = (np.repeat(batch[name].to_numpy(), lengths) for name in ("turn", "turns"))
        rows = np.flatnonzero((after > 0) & (place % turns == turn))
        cuts = np.flatnonzero(np.diff(np.cumsum(after[rows]) // BATCH_PAIRS, prepend=0))
        for some in np.split(rows, cuts):
            if len(some):
                left = np.repeat(some, after[some])
                right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(after[some]) - after[some], after[some])
                a, b = np.minimum(code[left], code[right]), np.maximum(code[left], code[right])
                low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
                same = np.frexp(low)[1] == np.frexp(high)[1]
                wanted = same if alike else ~same & (low / (high + prior) >= np.minimum(least[a], least[b]))
                pair, shared = np.unique(a[wanted] * len(groups) + b[wanted], return_counts=True)
                a, b = pair // len(groups), pair % len(groups)
                yield pa.record_batch([pa.array(groups[a]), pa.array(groups[b]), pa.array(shared), pa.array(size[a] + size[b])], names=["a", "b", "shared", "sizes"])
