"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt to shards of bounded size. Each shard has a tree of median splits with tight
bounding boxes, which is searched best box first; no vector in a box can score more than the box's
bound. Every query first searches one shard. Its k-th best score there goes along to all shards,
where boxes that can't reach it are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.sources.tables import read_table

SHARD_ROWS = 16_384  # mean number of vectors in one tree
BLOCK_ROWS = 4_096  # mean number of queries that search a tree in one task
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.order = np.arange(len(vectors))
        self.vectors, self.nodes = vectors, []
        self._split(0, len(vectors))
        self.vectors, self.ids = vectors[self.order], ids[self.order]
        self.low, self.high = (np.array([n[i] for n in self.nodes]) for i in (0, 1))

    def _split(self, start: int, stop: int) -> int:
        rows = self.vectors[self.order[start:stop]]
        low, high, node = rows.min(axis=0), rows.max(axis=0), len(self.nodes)
        self.nodes.append([low, high, start, stop, ()])
        if stop - start > LEAF_ROWS and (high > low).any():
            middle = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(rows[:, int((high - low).argmax())], middle)]
            self.nodes[node][4] = (self._split(start, start + middle), self._split(start + middle, stop))
        return node

    def search(self, query: np.ndarray, own: int, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the best k rows but ``own``; rows below ``least`` may be missing."""
        bounds = np.maximum(self.low * query, self.high * query).sum(axis=1)
        ids, scores, boxes = np.empty(0, np.int64), np.empty(0, np.int64), [(-int(bounds[0]), 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if least is not None and -bound < least:
                break
            _, _, start, stop, parts = self.nodes[node]
            if parts:
                for part in parts:
                    heapq.heappush(boxes, (-int(bounds[part]), part))
                continue
            other = self.ids[start:stop] != own
            ids, scores = np.r_[ids, self.ids[start:stop][other]], np.r_[scores, (self.vectors[start:stop] @ query)[other]]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(int(scores[-1]), least) if least is not None else int(scores[-1])
        return ids, scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the k other vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers, of which rows with a null take no part;
    ``is_query`` marks the queries. Equal scores rank by ``vec_id``, from 1. Rows with the query's own id are not
    candidates. Shorter vectors count as if filled up with zeros.
    """
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    queries = vectors.where(is_query).dropDuplicates(["vec_id"])
    shards, blocks = max(1, -(-vectors.count() // SHARD_ROWS)), max(1, -(-queries.count() // BLOCK_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = vectors.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))  # told apart from the queries' columns
    trees = candidates.withColumn("shard", deal(shards)).withColumn("block", numbers(blocks)).groupBy("shard", "block")

    def search(shard: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(shard["vector"].map(len).max(), asking["vector"].map(len).max())
        matrix = lambda rows: np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in rows])
        tree, out = Tree(matrix(shard["vector"]), shard["vec_id"].to_numpy()), []
        for own, query, least in zip(asking["vec_id"], matrix(asking["vector"]), asking["least"]):
            ids, scores = tree.search(query, own, k, None if pd.isna(least) else int(least))
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(out)

    asked = lambda q: q.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).groupBy("shard", "block").cogroup(trees)
    found = lambda q: asked(q).applyInPandas(lambda asking, shard: search(shard, asking), FOUND)
    first = found(queries.withColumns({"shard": deal(shards), "least": F.lit(None).cast("string")}))
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("string").alias("least"))
    everywhere = queries.join(least, F.col("vec_id") == F.col("query_id"), "left").withColumn("shard", numbers(shards))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found(everywhere.select("vec_id", "vector", "shard", "least")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for each one whose id is divisible by 100.

    Components are scaled by 1024 and rounded down; a vector with a null or non-finite component takes no part.
    """
    rows = read_table(spark, sf_dir, "embeddings").where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")))
    return top_products(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0)
