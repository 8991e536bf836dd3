"""Exact search for the largest inner products, a block of rows at a time.

Rows lie in blocks of similar ones. A block keeps the greatest and least weight of each
term, whose products with a query's weights add up to a bound for every row in it. A
query takes the blocks in the order of their bounds, scores the rows of each, and stops
when the next bound is below its k-th best score: no row left can be better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE, BLOCK = 16384, 64  # rows ordered together, and rows of a block
PACK = 1 << 22  # numbers of the queries that are sent to the tasks at a time (32 MB)
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T of whole numbers, exactly; sums beyond 64 bits are cut to their range."""
    sizes = [np.abs(x.astype(float)).max(initial=0) for x in (left, right)]
    if sizes[0] * sizes[1] * left.shape[1] < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return np.clip(left.astype(object) @ right.T.astype(object), LEAST, MOST).astype(np.int64)


class Best:
    """The k best rows of each query so far: by score, then by smaller id."""

    def __init__(self, count: int, k: int):
        self.scores = np.full((count, k), LEAST)
        self.ids = np.full((count, k), MOST)
        self.filled = np.zeros((count, k), bool)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, valid.shape)], axis=1)
        valid = np.concatenate([self.filled[queries], valid], axis=1)
        order = np.lexsort((ids, ~scores, ~valid), axis=1)[:, :k]
        self.scores[queries], self.ids[queries], self.filled[queries] = (np.take_along_axis(x, order, axis=1) for x in (scores, ids, valid))


def search_range(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Bring the best rows of each query up to date with these rows."""
    pivots = rows[:: max(1, len(rows) // BLOCK)].astype(float)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)
    order = np.lexsort((ids, (rows.astype(float) @ pivots.T).argmax(axis=1)))
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), BLOCK)
    upper, lower, least_ids = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts), np.minimum.reduceat(ids, starts)
    signed = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    bounds = whole_products(signed, np.concatenate([upper, lower], axis=1))
    turns = np.argsort(~bounds, axis=1, kind="stable")
    open_ = np.arange(len(queries))
    for turn in range(len(starts)):
        block = turns[open_, turn]
        bound, worst = bounds[open_, block], best.scores[open_, -1]
        going = ~best.filled[open_, -1] | (bound >= worst)
        useful = going & (~best.filled[open_, -1] | (bound > worst) | (least_ids[block] < best.ids[open_, -1]))
        for own in np.unique(block[useful]):
            asked = open_[useful & (block == own)]
            span = slice(starts[own], starts[own] + BLOCK)
            best.add(asked, whole_products(queries[asked], rows[span]), ids[span], query_ids[asked][:, None] != ids[span])
        open_ = open_[going]
        if not len(open_):
            break


def _weights(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            for at in range(0, batch.num_rows, RANGE):
                part = batch.slice(at, RANGE)
                search_range(part["vec_id"].to_numpy(), _weights(part["weights"], queries.shape[1]), query_ids, queries, best)
        query, place = np.nonzero(best.filled)
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": best.ids[query, place], "score": best.scores[query, place]})

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the largest inner product with each query.

    Both tables have vec_id and weights, an array of whole numbers. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id. A query is not compared with
    rows of its own id, nor with rows of another length. Rows with a null id, null weights
    or a null among them take no part. Repeated rows count once.

    The queries go to the tasks in packs of a fixed size, and each pack reads the rows once.
    """
    rows, asked = [
        x.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("weights").cast("array<long>").alias("weights"))
        .where("vec_id is not null and weights is not null and not exists(weights, x -> x is null)").distinct()
        for x in (vectors, queries)
    ]
    found = rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")
    sizes = asked.groupBy(F.size("weights").alias("size")).count().collect()  # lengths of vectors: a handful
    for size, count in sorted((r["size"], r["count"]) for r in sizes):
        packs = count * max(size, 1) // PACK + 1
        same = F.size("weights") == size
        for number in range(packs):
            pack = asked.where(same & (F.pmod(F.xxhash64("vec_id"), F.lit(packs)) == number)).toArrow().combine_chunks()
            if pack.num_rows:
                numbers = _weights(pack["weights"].combine_chunks(), size)
                search = _search(pack["vec_id"].to_numpy(), numbers, k)
                found = found.unionByName(rows.where(same).mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
