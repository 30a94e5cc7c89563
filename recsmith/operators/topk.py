"""Top-k selection: per group from scored rows, and from factor tables.

``top_k_per_group`` is a ``row_number`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so a hot key ships at most k rows per
map task.

``top_k_by_dot`` finds every query vector's best candidates without
materialising pairs. A task holds a large share of the queries, and a block of
candidates streams past them, so each vector travels to few tasks. Candidates
are in order of length, the longest first: after the first block each query
knows its k-th best score so far, and vectors too short to reach it are never
multiplied, nor is the query sent to blocks of them. The order is total: score
descending, then candidate id ascending.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recsmith.session import materialize


def top_k_per_group(
    df: DataFrame,
    key: str | list[str],
    score: str,
    k: int,
    tie: str | list[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the k best rows per key by score descending (null and NaN last), ties by ``tie`` ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    ties = [tie] if isinstance(tie, str) else list(tie)
    s = F.col(score)
    clean = F.when(F.isnan(s), F.lit(None)).otherwise(s)
    w = Window.partitionBy(*keys).orderBy(clean.desc_nulls_last(), *[F.col(t).asc() for t in ties])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _top_k_cells(scores: np.ndarray, cids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) indices of each row's k best cells: score descending, then candidate id.

    A partition finds each row's k-th largest score in linear time; only the
    cells at or above it (the winners plus any ties at the cut) are sorted.
    Cells of minus infinity never win.
    """
    n_rows, n_cols = scores.shape
    kk = min(k, n_cols)
    if kk == 0 or n_rows == 0:
        return np.array([], np.int64), np.array([], np.int64)
    kth = np.partition(scores, n_cols - kk, axis=1)[:, n_cols - kk]
    rows, cols = np.nonzero((scores >= kth[:, None]) & (scores > -np.inf))
    order = np.lexsort((cids[cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    keep = (np.arange(rows.size) - starts[rows]) < kk
    return rows[keep], cols[keep]


# A bound on a product of single-precision vectors, computed from their lengths, is widened by this share.
ROUNDING = 1e-4
HELD_BLOCKS = 16  # blocks of queries that a task holds
STREAMED_BLOCKS = 256  # blocks of candidates that a task reads at most
TASKS = 48  # tasks that candidates are dealt to if the queries alone make fewer
HELD_SCORES = 1 << 22  # scores that a task works out at a time
QUERY, EXCLUDED, CANDIDATE = range(3)


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_id: str = "id",
    candidate_id: str = "id",
    features: str = "features",
    out_query: str = "query",
    out_candidate: str = "candidate",
    score_type: str = "double",
    block_size: int = 4096,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """For every query row, the k candidates with the largest dot product.

    ``queries`` and ``candidates`` hold ``(id, features array)``. Returns
    ``(out_query, rank, out_candidate, score)``. ``score_type`` 'float'
    computes in single precision, as factor models store their factors.
    ``exclude`` holds ``(query, candidate)`` pairs, in columns of these names,
    that must not be returned; a query then gets its k best others.
    """
    vector = F.col(features).cast(f"array<{score_type}>")
    length = F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    q = queries.select(F.col(query_id).cast("bigint").alias("qid"), vector.alias("qv"), length.alias("reach"))
    c = candidates.select(F.col(candidate_id).cast("bigint").alias("cid"), vector.alias("cv"), length.alias("size"))
    parts, blocks = _grid(q.count(), c.count(), block_size)
    c = c.withColumn("block", _block_by_length(c, blocks))
    seen = _excluded_cells(exclude, c, blocks) if exclude is not None else None
    first = q.select("qid", "qv", F.lit(0).cast("bigint").alias("block"), F.lit(None).cast("double").alias("least"))
    found = _best_in_blocks(first, c.where("block = 0"), seen, k, parts, 1)
    if blocks > 1:
        # The longest vectors come first: they give high scores early, and a bound for all blocks after them.
        found = materialize(found)
        later = _best_in_blocks(_within_reach(q, found, c, k), c.where("block > 0"), seen, k, parts, blocks)
        found = found.unionByName(later)
    return top_k_per_group(found, "qid", "score", k, "cid").select(
        F.col("qid").alias(out_query),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").alias(out_candidate),
        F.col("score").cast(score_type).alias("score"),
    )


def _grid(n_queries: int, n_candidates: int, block_size: int) -> tuple[int, int]:
    """Into how many parts the queries and the candidates are cut; each pair of parts is a task's work."""
    parts = max(1, -(-n_queries // (HELD_BLOCKS * block_size)))
    spread = min(-(-n_candidates // block_size), -(-TASKS // parts))
    return parts, max(1, spread, -(-n_candidates // (STREAMED_BLOCKS * block_size)))


def _block_by_length(candidates: DataFrame, blocks: int) -> Column:
    """Blocks of about equal size, the longest vectors in the first. Vectors of (nearly) the same length are dealt by id."""
    if blocks == 1:
        return F.lit(0).cast("bigint")
    dealt = F.pmod(F.xxhash64("cid"), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("size") * (1 - ROUNDING * dealt)
    ends = candidates.agg(F.percentile_approx(place, [i / blocks for i in range(1, blocks)])).first()[0] or []
    return F.size(F.filter(F.lit(ends), lambda end: end >= place)).cast("bigint") if ends else F.lit(0).cast("bigint")


def _excluded_cells(exclude: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
    """Excluded pairs with the candidate's block."""
    pairs = exclude.select(F.col("query").cast("bigint").alias("qid"), F.col("candidate").cast("bigint").alias("cid"))
    return pairs.join(candidates.select("cid", "block"), "cid") if blocks > 1 else pairs.withColumn("block", F.lit(0).cast("bigint"))


def _within_reach(queries: DataFrame, found: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query once for every block after the first that may hold one of its k best candidates.

    No score exceeds the product of both lengths, and blocks are in order of length, so a query needs
    the blocks up to some number. One length for each block comes to the driver.
    """
    known = dict(candidates.groupBy("block").agg(F.max("size").alias("longest")).collect())
    longest = [known.get(block, 0.0) for block in range(max(known, default=0) + 1)]
    shortest_first = np.maximum.accumulate(np.array(longest)[::-1])

    @F.arrow_udf("long")
    def blocks_to_see(reach: pa.Array, least: pa.Array) -> pa.Array:
        own, least = reach.to_numpy(zero_copy_only=False), least.to_numpy(zero_copy_only=False)
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where((own > 0) & (least > 0), least / own, 0.0)
        return pa.array(len(longest) - np.searchsorted(shortest_first * (1 + ROUNDING), needed))

    kth = found.groupBy("qid").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    # There is a row for every query, so they are never gathered in the driver to be broadcast.
    asking = queries.join(kth.hint("merge"), "qid", "left").withColumn("last", blocks_to_see("reach", F.coalesce("least", F.lit(0.0))))
    return asking.where("last > 1").select("qid", "qv", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("last") - 1)).alias("block"), "least")


def _best_in_blocks(asked: DataFrame, candidates: DataFrame, seen: DataFrame | None, k: int, parts: int, blocks: int) -> DataFrame:
    """The k best candidates of each asked block, as ``(qid, cid, score)``; those below ``least`` are left out.

    Each task gets the queries of a part, then the excluded pairs, then the candidates of a block, the longest first.
    """
    part = F.pmod(F.xxhash64("qid"), F.lit(parts)).cast("int").alias("part")
    nothing = F.lit(None)
    columns = lambda kind, number, other, v, size: [F.lit(kind).alias("kind"), number.alias("id"), other.cast("bigint").alias("other"), v.alias("v"), size.cast("double").alias("size")]
    met = asked.select("block", part, *columns(QUERY, F.col("qid"), nothing, F.col("qv"), F.col("least")))
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    met = met.unionByName(candidates.select("block", copies, *columns(CANDIDATE, F.col("cid"), nothing, F.col("cv"), F.col("size"))))
    if seen is not None:
        hidden = seen.where("block = 0" if blocks == 1 else "block > 0")
        met = met.unionByName(hidden.select("block", part, *columns(EXCLUDED, F.col("cid"), F.col("qid"), nothing.cast(candidates.schema["cv"].dataType), nothing)))
    cells = met.select((F.col("part") * blocks + F.col("block")).cast("int").alias("cell"), "kind", "id", "other", "v", "size")
    sorted_cells = cells.repartitionById(parts * blocks, "cell").sortWithinPartitions("cell", "kind", F.desc("size"))
    return sorted_cells.mapInArrow(lambda batches: _best_in_cells(batches, k), "qid bigint, cid bigint, score double")


def _best_in_cells(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of each query in each cell, as ``(qid, cid, score)``."""
    number, cell = None, None
    for batch in batches:
        cells, kinds = batch["cell"].to_numpy(), batch["kind"].to_numpy()
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(cells)]):
            if start == stop:
                continue
            if cells[start] != number:
                if cell is not None:
                    yield cell.best()
                number, cell = cells[start], _Cell(k)
            some = batch.slice(start, stop - start)
            if kinds[start] == CANDIDATE:
                cell.offer(some)
            else:
                cell.hold(kinds[start], some)
    if cell is not None:
        yield cell.best()


def _vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["v"].combine_chunks().flatten().to_numpy().reshape(batch.num_rows, -1)


class _Cell:
    """Queries with their k best candidates so far, the best first; empty places have a score of minus infinity.

    In rows of queries the column ``size`` holds the least score that counts, if there is one.
    """

    def __init__(self, k: int):
        self.k = k
        self.held: tuple[list, list] = ([], [])
        self.ids = None

    def hold(self, kind: int, batch: pa.RecordBatch) -> None:
        """Take in queries or excluded pairs. Pairs are many, so only their ids are kept, without the batch around them."""
        if kind == EXCLUDED:
            pairs = batch.select(["id", "other"])
            if pairs["id"].null_count or pairs["other"].null_count:
                pairs = pa.Table.from_batches([pairs]).drop_null()
            self.held[EXCLUDED].append(np.stack([pairs["id"].to_numpy(), pairs["other"].to_numpy()]))
        else:
            self.held[kind].append(batch)

    def _settle(self) -> None:
        """Arrays of all queries by id, and of the excluded pairs by candidate, once both are complete."""
        if not self.held[QUERY]:
            self.ids = np.empty(0, np.int64)
            return
        asked = pa.Table.from_batches(self.held[QUERY])
        order = np.argsort(asked["id"].to_numpy(), kind="stable")
        self.ids, self.vectors = asked["id"].to_numpy()[order], _vectors(asked)[order]
        self.reach = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=np.float64))
        self.least = np.nan_to_num(asked["size"].to_numpy()[order].astype(np.float64), nan=-np.inf)
        self.scores = np.full((len(order), self.k), -np.inf, self.vectors.dtype)
        self.found = np.full((len(order), self.k), np.iinfo(np.int64).max)
        self.seen = None
        if self.held[EXCLUDED]:
            candidate, query = np.concatenate(self.held[EXCLUDED], axis=1)
            self.held[EXCLUDED].clear()
            order = np.argsort(candidate, kind="stable")
            self.seen = candidate[order], query[order]
        self.held = ([], [])

    def offer(self, batch: pa.RecordBatch) -> None:
        """Meet more candidates, none of them longer than those before."""
        if self.ids is None:
            self._settle()
        if not len(self.ids):
            return
        within = self.reach * batch["size"].to_numpy().max() * (1 + ROUNDING)
        asking = np.flatnonzero(~(np.maximum(self.scores[:, -1], self.least) > np.maximum(within, 0)))
        if not len(asking):
            return
        order = np.argsort(batch["id"].to_numpy(), kind="stable")
        cids, offered = batch["id"].to_numpy()[order], _vectors(pa.Table.from_batches([batch]))[order]
        hidden = self._hidden(cids) if self.seen is not None else None
        step = max(1, HELD_SCORES // len(cids))
        for rows in (asking[at : at + step] for at in range(0, len(asking), step)):
            scores = self.vectors[rows] @ offered.T
            if hidden is not None:
                low, high = np.searchsorted(hidden[0], [rows[0], rows[-1] + 1])
                row, column = hidden[0][low:high], hidden[1][low:high]
                place = np.searchsorted(rows, row)
                here = rows[place] == row  # queries that no longer ask are not here
                scores[place[here], column[here]] = -np.inf
            self._keep_best(rows, scores, cids)

    def _hidden(self, cids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query row, candidate column) of excluded pairs, by query row, for all rows that share an id."""
        candidate, query = self.seen
        own, column = _matches(candidate, cids)
        row, pair = _matches(self.ids, query[own])
        order = np.argsort(row, kind="stable")
        return row[order], column[pair][order]

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, cids: np.ndarray) -> None:
        least = np.maximum(self.scores[rows, -1], self.least[rows])
        if np.isneginf(least).any():
            row, column = _top_k_cells(scores, cids, self.k)
            wanted = scores[row, column] >= least[row]
            row, column = row[wanted], column[wanted]
        else:
            row, column = np.nonzero(scores >= least[:, None])
        if not len(row):
            return
        changed = np.unique(row)
        old = rows[changed]
        of = np.concatenate([np.repeat(changed, self.k), row])
        score = np.concatenate([self.scores[old].ravel(), scores[row, column]])
        found = np.concatenate([self.found[old].ravel(), cids[column]])
        order = np.lexsort((found, -score, of))
        first = order[np.searchsorted(of[order], changed)[:, None] + np.arange(self.k)]
        self.scores[old], self.found[old] = score[first], found[first]

    def best(self) -> pa.RecordBatch:
        if self.ids is None:
            self._settle()
        if not len(self.ids):
            return pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=["qid", "cid", "score"])
        rows, places = np.nonzero(self.scores > -np.inf)
        return pa.record_batch([pa.array(self.ids[rows]), pa.array(self.found[rows, places]), pa.array(self.scores[rows, places].astype(np.float64))], names=["qid", "cid", "score"])


def _matches(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (place in ``sorted_values``, place in ``wanted``) with equal values."""
    low, high = np.searchsorted(sorted_values, wanted), np.searchsorted(sorted_values, wanted, side="right")
    count = high - low
    place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return place, np.repeat(np.arange(len(wanted)), count)


def nest_ranked(
    ranked: DataFrame, key: str, item: str, score: str, out_item: str, out_score: str, out_col: str = "recommendations"
) -> DataFrame:
    """Gather each key's ranked rows (few per key) into a best-first array of structs."""
    entry = F.struct(F.col("rank"), F.col(item).alias(out_item), F.col(score).alias(out_score))
    return ranked.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(entry)), lambda e: F.struct(e[out_item].alias(out_item), e[out_score].alias(out_score))
        ).alias(out_col)
    )
