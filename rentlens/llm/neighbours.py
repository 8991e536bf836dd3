"""Nearest neighbours by counting collisions of random projections.

Rows are dealt into blocks. In a block, each random direction has the rows sorted by
their projection. A query opens a window around its own place in every order; a row
that lies in enough windows is a candidate, and its true distance is taken. The windows
widen with the search radius over the same arrays, until enough rows are verified
within that radius: any row as near as those has then been a candidate too, but for a
small chance that the threshold sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.vectors import matrix, usable

PROJECTIONS = 64
HALF_WINDOW = 1.0  # of the search radius; a row at that distance falls inside with chance 0.683
LEAST_COLLISIONS = 36  # the mean at that distance, 43.7, less two standard deviations
GROWTH = 1.15
ROW_BLOCK, QUERY_BLOCK = 8192, 4096


def search_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k nearest rows with another id: (query, row ids, distances)."""
    directions = np.random.default_rng(7).standard_normal((rows.shape[1], PROJECTIONS))
    places = (rows @ directions).T
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, axis=1)
    centres = (queries @ directions).T
    radius = np.full(len(queries), 0.1 * np.sqrt(np.median((rows**2).sum(axis=1))))
    low = np.stack([np.searchsorted(line, own) for line, own in zip(places, centres)])
    high = low.copy()
    hits = np.zeros((len(queries), len(rows)), np.uint8)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    open_ = np.arange(len(queries))
    while len(open_):
        reach = HALF_WINDOW * radius[open_]
        lower = np.stack([np.searchsorted(line, own, "left") for line, own in zip(places, centres[:, open_] - reach)])
        upper = np.stack([np.searchsorted(line, own, "right") for line, own in zip(places, centres[:, open_] + reach)])
        lower, upper = np.minimum(lower, low[:, open_]), np.maximum(upper, high[:, open_])
        going = []
        for column, query in enumerate(open_):
            ends = zip(order, lower[:, column].tolist(), low[:, query].tolist(), high[:, query].tolist(), upper[:, column].tolist())
            new = np.concatenate([x for line, a, b, c, d in ends for x in (line[a:b], line[c:d])])
            before = hits[query] >= LEAST_COLLISIONS
            hits[query] += np.bincount(new, minlength=len(rows)).astype(np.uint8)
            chosen = np.flatnonzero((hits[query] >= LEAST_COLLISIONS) & ~before & (ids != query_ids[query]))
            distances = np.sqrt(((rows[chosen] - queries[query]) ** 2).sum(axis=1))
            at, near = np.r_[found[query][0], chosen], np.r_[found[query][1], distances]
            best = np.lexsort((ids[at], near))[:k]
            found[query] = at[best], near[best]
            everything = not lower[:, column].any() and (upper[:, column] == len(rows)).all()
            if not everything and (len(best) < k or near[best[-1]] > radius[query]):
                going.append(query)
        low[:, open_], high[:, open_] = lower, upper
        open_ = np.array(going, np.int64)
        radius[open_] *= GROWTH
    for query, (at, near) in enumerate(found):
        yield query, ids[at], near


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the exact distance; ties go to the smaller vec_id. A query is not compared with
    rows of its own id, nor with vectors of another length. Vectors that are null or zero
    or hold null or non-finite numbers take no part. Repeated rows count once.
    """
    rows, asked = usable(vectors).distinct(), usable(queries).distinct()
    counts = rows.agg(F.count("*")).first()[0], asked.agg(F.count("*")).first()[0]
    row_blocks, query_blocks = counts[0] // ROW_BLOCK + 1, counts[1] // QUERY_BLOCK + 1
    size = F.size("embedding").alias("size")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = rows.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int").alias("block"), every(query_blocks).alias("part"), "vec_id", "embedding")
    asked = asked.select(size, every(row_blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"), "vec_id", "embedding")

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if table.num_rows and wanted.num_rows:
            names = wanted["vec_id"].to_numpy()
            for query, ids, near in search_block(matrix(table["embedding"]), table["vec_id"].to_numpy(), matrix(wanted["embedding"]), names, k):
                out.append((np.full(len(ids), names[query]), ids, near))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["size", "block", "part"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
