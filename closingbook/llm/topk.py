"""Exact search for the vectors of largest inner product by the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from closingbook.llm.shared import numbered

#: Vectors that one task holds with their sorted lists, and queries that it answers over them.
SHARD, BLOCK = 8192, 4096


def threshold_search(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) of ``vectors`` for one query, ties to the smaller id.

    ``lists[:, j]`` holds the rows by falling component j. All lists are read downwards in step (upwards for
    negative weights), each new row is scored in full, and the search ends when a row that no list has shown
    yet must score less than the kth result.
    """
    used = np.flatnonzero(query)
    seen, best, names = ids == own, np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
    if not len(used):
        names = np.sort(ids[~seen])[:k]
        return np.zeros(len(names), vectors.dtype), names
    n, depth, step = len(ids), 0, 8
    while depth < n:
        at = np.arange(depth, min(depth + step, n))
        rows = lists[np.where(query[used] > 0, at[:, None], n - 1 - at[:, None]), used]
        shown = np.zeros(n, bool)
        shown[rows] = True
        new = np.flatnonzero(shown & ~seen)
        seen |= shown
        scores = vectors[new] @ query
        if len(scores) > k:  # only what can be among the k best needs sorting
            good = scores >= np.partition(scores, -k)[-k]
            new, scores = new[good], scores[good]
        best, names = np.append(best, scores), np.append(names, ids[new])
        order = np.lexsort((names, -best))[:k]
        best, names = best[order], names[order]
        if len(best) == k and best[-1] > vectors[rows[-1], used] @ query[used]:
            break
        depth, step = depth + step, step * 2
    return best, names


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components as floor(scaled) numbers, short vectors filled with zeros."""
    matrix = np.zeros((len(column), width))
    for row, values in zip(matrix, column.to_pylist()):
        row[:len(values)] = values
    return np.floor(matrix)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of ``vectors`` with the largest inner product per query.

    Components are scaled and rounded down first, so scores are whole numbers. A query's own id is no
    result. Vectors that are null or hold null or non-finite components take no part; missing components of
    shorter vectors count as 0. Scores beyond a long are cut to its range. Ties go to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(~odd).select(
            F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double") * scale).alias("v"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            width = max(max(map(len, t.column("v").to_pylist())) for t in (asked, held))
            left, right = _matrix(asked.column("v"), width), _matrix(held.column("v"), width)
            if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width >= 2 ** 53:
                left, right = (np.vectorize(int, otypes=[object])(m) for m in (left, right))
            ids = held.column("id").to_numpy()
            lists = np.argsort(-right, axis=0, kind="stable")
            for own, query in zip(asked.column("id").to_pylist(), left):
                scores, names = threshold_search(right, ids, lists, query, own, k)
                found += [(own, name, max(-2 ** 63, min(2 ** 63 - 1, int(s)))) for s, name in zip(scores, names.tolist())]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    held, asked = usable(vectors), usable(queries)
    shards, blocks = 1 + held.count() // SHARD, 1 + asked.count() // BLOCK

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
                         numbered(copies).alias(other))

    cells = ["shard", "block"]
    found = spread(asked, "block", blocks, "shard", shards).groupBy(*cells).cogroup(
        spread(held, "shard", shards, "block", blocks).groupBy(*cells)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
