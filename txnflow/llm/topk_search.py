"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into shards. A shard keeps one sorted list per dimension. All queries read
these lists together, from both ends to the same depth, and a matrix product scores every
candidate that they come across. No unseen candidate can score more than the values at that depth
would together, so a query leaves when this bound falls below its k-th best score. Vectors that
spread evenly over many dimensions let no query leave early: then each pair is scored, once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that meet in one task: so many candidates, so many queries.
SHARD_ROWS, BLOCK_ROWS = 16_384, 16_384
_FIRST_DEPTH, _DEEPER = 64, 8
#: Queries that are scored at once.
_SCORED = 256


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as the fastest number type in which no inner product is rounded."""
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else object
    return queries.astype(kind), vectors.astype(kind)


def _best(found: tuple[np.ndarray, np.ndarray], rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of the rows found before and new ones, which are in ascending order; ties go to the smaller row."""
    if len(found[0]) == k:
        at = np.flatnonzero(scores >= found[1][-1])
        rows, scores = rows[at], scores[at]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.concatenate([np.flatnonzero(scores > least), np.flatnonzero(scores == least)[:k]])
        rows, scores = rows[at], scores[at]
    rows, scores = np.concatenate([found[0], rows]), np.concatenate([found[1], scores])
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of the k best vectors and their scores; ties go to the smaller id."""
    queries, vectors = _exact(queries, vectors)
    by_id = np.argsort(ids, kind="stable")
    vectors, sorted_ids = vectors[by_id], ids[by_id]
    own = np.searchsorted(sorted_ids, query_ids, "left"), np.searchsorted(sorted_ids, query_ids, "right")
    n = len(vectors)
    lists = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    place = np.empty_like(lists)
    np.put_along_axis(place, lists, np.arange(n)[:, None], axis=0)
    # The depth at which a vector first turns up, at either end of any list.
    first = np.minimum(place, n - 1 - place).min(axis=1, initial=n - 1)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found = [(np.zeros(0, np.int64), np.zeros(0, vectors.dtype))] * len(queries)
    asking, read, depth = np.arange(len(queries)), 0, min(_FIRST_DEPTH, n)
    while len(asking):
        fresh = np.flatnonzero((first >= read) & (first < depth))
        block = vectors[fresh].T
        skip = np.searchsorted(fresh, own[0]), np.searchsorted(fresh, own[1])
        for start in range(0, len(asking), _SCORED):
            part = asking[start : start + _SCORED]
            for query, scores in zip(part, queries[part] @ block):
                low, high = skip[0][query], skip[1][query]
                others = fresh
                if low < high:
                    others, scores = (np.concatenate([x[:low], x[high:]]) for x in (fresh, scores))
                found[query] = _best(found[query], others, scores, k)
        if depth == n:
            break
        bound = up[asking] @ values[n - depth] + down[asking] @ values[depth - 1]
        asking = asking[[len(found[q][1]) < k or found[q][1][-1] <= most for q, most in zip(asking, bound)]]
        read, depth = depth, min(depth * _DEEPER, n)
    return [(by_id[rows], scores) for rows, scores in found]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank, id and score.

    Both tables have the columns id (long) and vector (array of long). Candidates with the
    query's own id are left out; so are rows with a null in either column. Equal scores rank by
    id. Fewer than k candidates are all returned; repeated candidates each count. Missing
    components count as 0, and scores beyond the range of a long take its nearest end.
    """
    queries, candidates = (t.select("id", "vector").dropna().checkpoint() for t in (queries, candidates))
    shards, blocks = (max(1, -(-t.count() // rows)) for t, rows in ((candidates, SHARD_ROWS), (queries, BLOCK_ROWS)))
    mine = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    # Copies of a repeated candidate would all share a shard; they are few, as ids are.
    left = candidates.select("id", "vector", mine.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        if not near.num_rows or not asked.num_rows:
            return schema.empty_table()
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (near, asked))
        ids, query_ids = near["id"].to_numpy(), asked["id"].to_numpy()
        found = threshold_search(_matrix(asked["vector"], width), query_ids, _matrix(near["vector"], width), ids, k)
        rows = np.concatenate([r for r, _ in found])
        scores = np.array([min(max(int(s), -(2**63)), 2**63 - 1) for _, x in found for s in x], np.int64)
        return pa.Table.from_arrays([pa.array(np.repeat(query_ids, [len(r) for r, _ in found])), pa.array(ids[rows]), pa.array(scores)], schema=schema)

    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
