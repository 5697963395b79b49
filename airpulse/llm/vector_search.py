"""Exact search for the highest inner products by the threshold algorithm.

Each dimension has a list of vectors in order of that component. A query reads its lists
from the promising end; once the values reached could not give a better score than the
k-th found, no unread vector can either, and the search stops.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors that share one set of sorted lists, and queries that a task answers with it.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
FIRST_DEPTH = 32

EXACT_SEARCH_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS e
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.e, c.e), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, CAST(row_number() OVER w AS INTEGER) AS rank, vec_id, score
FROM s WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


class SortedLists:
    """Vectors of whole numbers with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.ascontiguousarray(np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32))

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to smaller ids; ``own`` takes no part."""
        n, dims = len(self.ids), np.flatnonzero(query)
        rising = query[dims] < 0
        seen, scored = np.zeros(n, bool), self.ids == own
        best, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        depth, step = 0, FIRST_DEPTH if len(dims) else n
        while depth < n:
            upto = min(n, depth + step)
            if not len(dims) or 2 * np.count_nonzero(scored) > n:  # most vectors are met by now; read the rest in order
                seen[:], upto = True, n
            else:
                seen[self.lists[dims[rising], depth:upto]] = True
                seen[self.lists[dims[~rising], n - upto:n - depth]] = True
            new = np.flatnonzero(seen & ~scored)
            scored |= seen
            found = self.vectors[new] @ query
            if len(scores) == k:
                good = found >= scores[-1]
                new, found = new[good], found[good]
            best, scores = np.concatenate([best, new]), np.concatenate([scores, found])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            depth, step = upto, 2 * step
            if depth < n and len(scores) == k:
                edge = np.where(rising, self.lists[dims, depth - 1], self.lists[dims, n - depth])
                # A tie could still go to a smaller id, so the bound must be lower.
                if self.vectors[edge, dims] @ query[dims] < scores[-1]:
                    break
        return self.ids[best], scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows for each query row.

    Components become ``floor(scale * x)``, and the score is their inner product; equal
    scores go to the smaller id. A query's own id is no candidate. Rows whose vector is
    null or holds a null or non-finite component take no part, nor do null ids; vectors
    of different lengths are not compared. Queries meet all rows block by block, so memory
    per task is bounded and the work is their product at most.
    """
    component = F.col(embedding)
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = (vectors.where(F.col(vec_id).isNotNull() & component.isNotNull()).where(usable)
            .select(F.col(vec_id).cast("long").alias("id"), F.size(component).alias("length"),
                    F.transform(component, lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("v"),
                    is_query.alias("is_query")))
    total = vectors.count()
    blocks, parts = -(-total // BLOCK_ROWS) or 1, -(-total // (BLOCK_ROWS * 4)) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "v", "length", spread(blocks).alias("block"), every(parts).alias("part"))
    queries = rows.where("is_query").select("id", "v", "length", every(blocks).alias("block"),
                                            spread(parts).alias("part"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(table):
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def search(asked, against):
        if not asked.num_rows or not against.num_rows:
            return schema.empty_table()
        (query_ids, q), (ids, v) = matrix(asked), matrix(against)
        if q.shape[1] * max(1, np.abs(q).max(initial=0)) * max(1, np.abs(v).max(initial=0)) >= 2 ** 53:
            q, v = q.astype(np.int64), v.astype(np.int64)  # floats would round such scores
        lists = SortedLists(ids, v)
        found = [lists.top(row, own, k) for own, row in zip(query_ids, q)]
        return pa.table([np.repeat(query_ids, [len(i) for i, _ in found]), np.concatenate([i for i, _ in found]),
                         np.concatenate([s for _, s in found]).astype(np.int64)], schema=schema)

    keys = ("block", "part", "length")
    local = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
