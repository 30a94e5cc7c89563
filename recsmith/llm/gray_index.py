"""Links between 64-bit fingerprints that differ in few bits, by a Gray-order hierarchical index.

Fingerprints sorted by their rank in the Gray code stand next to similar ones. The
index groups neighbours, and groups of groups, and gives every group the bits that
all its members share. Two groups are compared by those shared bits alone: the
differences add up on the way down, and a pair of groups is dropped, with all
pairs of their members, once they exceed the distance.

The top of the index is spread over the cluster. With a distance of d the 64 bits
are cut into d + 2 segments, of which at least two are equal in any linked pair. So
each fingerprint goes to one bucket for each pair of segments, and each bucket is
indexed and searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANOUT = 8  # members of an index group
CHUNK = 1 << 18  # fingerprints that are indexed together, rounded up to whole buckets
FRONTIER = 1 << 21  # pairs of groups compared at a time


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has one long column ``fingerprint`` of distinct values. The
    result joins the same fingerprints into the same groups as all close pairs
    would, but holds at most one link for each fingerprint and bucket.
    """
    masks = _segment_pairs(max_bits)
    buckets = F.explode(
        F.array(*[F.struct(F.lit(i).alias("no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    )
    spread = fingerprints.select("fingerprint", buckets.alias("bucket")).select("fingerprint", "bucket.no", "bucket.bits")
    sorted_buckets = spread.repartition("no", "bits").sortWithinPartitions("no", "bits")
    return sorted_buckets.mapInArrow(lambda batches: _search(batches, max_bits), "a long, b long").distinct()


def _segment_pairs(max_bits: int) -> list[int]:
    """A mask (as signed 64-bit integer) for every pair of the ``max_bits`` + 2 segments."""
    bounds = np.linspace(0, 64, max_bits + 3).astype(int)
    segments = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(bounds, bounds[1:])]
    masks = [a | b for a, b in combinations(segments, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _search(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Search the buckets of one task, some whole buckets at a time."""

    def found(part: np.ndarray) -> pa.RecordBatch:
        first = np.ones(len(part), bool)
        first[1:] = (part[1:, 1:] != part[:-1, 1:]).any(axis=1)
        prints = part[:, 0].view(np.uint64)
        a, b = link_buckets(prints, np.cumsum(first) - 1, max_bits)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    rest = np.empty((0, 3), np.int64)
    for batch in batches:
        rest = np.concatenate([rest, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
        if len(rest) >= CHUNK:
            last = np.flatnonzero((rest[1:, 1:] != rest[:-1, 1:]).any(axis=1))
            if len(last):
                yield found(rest[: last[-1] + 1])
                rest = rest[last[-1] + 1 :]
    if len(rest):
        yield found(rest)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_buckets(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from grouped fingerprints to the smallest one of their group, within each bucket."""
    size = np.bincount(bucket)
    several = size[bucket] > 1
    prints, bucket = prints[several], bucket[several]
    order = np.lexsort((gray_rank(prints), bucket))
    prints, bucket = prints[order], bucket[order]
    if not len(prints):
        return prints, prints
    levels = _index(prints, bucket)
    near = np.flatnonzero((bucket[1:] == bucket[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits))
    group = _merge(np.arange(len(prints)), near, near + 1)
    roots = np.arange(len(levels[-1]["first"]))
    none = np.zeros(len(roots), np.uint64)
    stack = [(len(levels) - 1, roots, roots, none, none.astype(np.int64))]
    while stack:
        level, a, b, seen, apart = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, a[s], b[s], seen[s], apart[s]) for s in (slice(half), slice(half, None))]
            continue
        node = levels[level]
        fresh = node["shared"][a] & node["shared"][b] & ~seen
        apart = apart + np.bitwise_count((node["bits"][a] ^ node["bits"][b]) & fresh)
        low, high = np.minimum.reduceat(group, node["first"]), np.maximum.reduceat(group, node["first"])
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        keep = (apart <= max_bits) & ~joined
        a, b, seen, apart = a[keep], b[keep], (seen | fresh)[keep], apart[keep]
        if level == 0:
            group = _merge(group, a, b)
        elif len(a):
            stack.append((level - 1, *_children(levels[level], a, b, seen, apart)))
    lowest = np.full(len(prints), np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, prints.view(np.int64))
    root = lowest[group].view(np.uint64)
    linked = root != prints
    return prints[linked], root[linked]


def _index(prints: np.ndarray, bucket: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels from single fingerprints up to one group for each bucket."""
    leaf = np.arange(len(prints))
    levels = [{"bits": prints, "shared": np.full(len(prints), ~np.uint64(0)), "first": leaf}]
    while True:
        below = levels[-1]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        if len(starts) == len(bucket):
            return levels
        place = np.arange(len(bucket)) - np.repeat(starts, np.diff(starts, append=len(bucket)))
        child = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(below["bits"] & below["shared"], child)
        zeros = np.bitwise_and.reduceat(~below["bits"] & below["shared"], child)
        levels.append({"bits": ones, "shared": ones | zeros, "first": below["first"][child], "child": child, "children": np.diff(child, append=len(bucket))})
        bucket = bucket[child]


def _children(node: dict, a: np.ndarray, b: np.ndarray, seen: np.ndarray, apart: np.ndarray) -> tuple:
    """All pairs of members of the paired groups, each pair once."""
    pairs = node["children"][a] * node["children"][b]
    of = np.repeat(np.arange(len(a)), pairs)
    place = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    width = node["children"][b][of]
    left, right = node["child"][a][of] + place // width, node["child"][b][of] + place % width
    once = (a[of] != b[of]) | (left <= right)
    return left[once], right[once], seen[of][once], apart[of][once]


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of every a and b; a group is named by its first member's position."""
    while len(a) and (different := group[a] != group[b]).any():
        a, b = a[different], b[different]
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        target = np.arange(len(group))
        np.minimum.at(target, high, low)
        while (jumped := target[target]).tobytes() != target.tobytes():
            target = jumped
        group = target[group]
    return group
