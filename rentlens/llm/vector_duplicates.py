"""Find near-duplicate vectors with an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and a pair of codes is a cell
of a grid. A vector lives in the cell of its nearest codes and visits other cells,
nearest first, by walking the sorted codes of both halves together. The target recall is
1: of two duplicates in different cells, the one nearer to the border between them
always visits the other, so the walk ends where no duplicate can be left to find.
Visitors are compared exactly. Large cells are split into blocks. Blocks return counts
and one link per vector, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.graph import components
from rentlens.llm.storage import stored
from rentlens.llm.vectors import matrix, usable

SAMPLE = 20_000  # vectors that the codebooks are fitted on, at most
BLOCK = 2048


def fit_codebook(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Means of count clusters (Lloyd's method)."""
    chance = np.random.default_rng(11)
    codes = points[chance.choice(len(points), count, replace=len(points) < count)]
    for _ in range(rounds):
        nearest = ((codes**2).sum(axis=1) - 2 * points @ codes.T).argmin(axis=1)
        codes = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else codes[k] for k in range(count)])
    return codes


def border_distances(points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest code, and its distance from the border towards every other."""
    squares = (points**2).sum(axis=1)[:, None] + (codes**2).sum(axis=1) - 2 * points @ codes.T
    nearest = squares.argmin(axis=1)
    apart = np.sqrt(((codes[:, None] - codes) ** 2).sum(axis=2))[nearest]
    extra = np.maximum(squares - squares[np.arange(len(points)), nearest][:, None], 0)
    return nearest, np.where(apart > 0, extra / np.maximum(2 * apart, 1e-12), 0)


def nearest_cells(across: np.ndarray, along: np.ndarray, apart: float) -> tuple[np.ndarray, np.ndarray]:
    """The cells that each vector visits, as (vector, cell), given its border distances in both halves.

    apart is the largest distance of two duplicates. The distances of both from the borders
    between them add up to no more than apart where one half differs, so the nearer one is
    within half of it. Where both halves differ, the four distances add up to no more than
    apart times the root of 2, and the nearer one has at most half of that in all.
    """
    count = across.shape[1]
    first, second = np.argsort(across, axis=1, kind="stable"), np.argsort(along, axis=1, kind="stable")
    across, along = np.take_along_axis(across, first, axis=1), np.take_along_axis(along, second, axis=1)
    along = np.column_stack([along, np.full(len(along), np.inf)])
    walking, reached = np.arange(len(across)), np.zeros(across.shape, np.int64)  # how far the second half is read, by place in the first
    vectors, cells = [], []
    while len(walking):
        ahead = across[walking] + np.take_along_axis(along[walking], reached[walking], axis=1)
        one = ahead.argmin(axis=1)
        near = ahead[np.arange(len(walking)), one]
        going = near <= apart / np.sqrt(2)
        walking, one, near = walking[going], one[going], near[going]
        other = reached[walking, one]
        reached[walking, one] += 1
        visited = ((one > 0) & (other > 0)) | (near <= apart / 2)
        vectors.append(walking[visited])
        cells.append((first[walking, one] * count + second[walking, other])[visited])
    return np.concatenate(vectors), np.concatenate(cells)


def _labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of a block."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least cosine, and group what is linked.

    vectors has vec_id and embedding. Returns per row vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable, itself included) and kept
    (whether that is its own). Vectors that are null or zero or hold null or non-finite
    numbers link with nothing; neither do vectors of different length. Equal vectors are
    compared as one. Rows with one vec_id count as one vector. A null vec_id is kept.
    """
    good = usable(vectors)
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("embedding")))
    results = []
    for size, count in sorted((r["size"], r["count"]) for r in classes.groupBy("size").count().collect()):  # lengths of vectors: a handful
        results.append(_linked(classes.where(F.col("size") == size), size, count, cosine))
    empty = classes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).cast("long").alias("n")).where("false")
    found = empty
    for part in results:
        found = found.unionByName(part)
    found = stored(found)
    counts = found.groupBy("a").agg(F.sum("n").alias("more"))
    groups = components(found.select("a", "b"))
    whole = classes.join(counts, classes["node"] == counts["a"], "left").join(groups, "node", "left")
    whole = whole.select("embedding", (F.coalesce("more", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    own = good.join(whole, "embedding").groupBy("vec_id").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def _linked(classes: DataFrame, size: int, count: int, cosine: float) -> DataFrame:
    """(a, b, n): a is linked to b, directly or not, and has n linked vectors more."""
    half = size // 2
    codes = max(2, round(count**0.25 / 2))
    share = min(1.0, 0.9 * SAMPLE / count)
    sample = np.array([r[0] for r in classes.select("embedding").sample(share, seed=3).limit(SAMPLE).collect()] or [classes.first()["embedding"]], float)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    books = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)
    apart = np.sqrt(max(2 - 2 * cosine, 0)) + 1e-6

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = matrix(part["embedding"])
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                first, across = border_distances(units[:, :half], books[0])
                second, along = border_distances(units[:, half:], books[1])
                # A vector's own codes come first in both orders, also where another border is at no distance.
                across[np.arange(len(units)), first] = along[np.arange(len(units)), second] = -1e-9
                row, cell = nearest_cells(across, along, apart)
                order = np.argsort(row, kind="stable")
                row, cell = row[order], cell[order]
                own = first * codes + second
                home = own[row] == cell
                ends = np.searchsorted(row, np.arange(len(units) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(cell), pa.array(own[row]), lists.take(pa.array(np.where(home, row, 0), mask=~home)),
                        *[part[c].take(pa.array(row)) for c in ("node", "copies", "embedding")],
                    ],
                    names=["cell", "own", "visited", "node", "copies", "embedding"],
                )

    # visited has all cells of a vector, in its own cell only.
    visits = classes.select("node", "copies", "embedding").mapInArrow(visit, "cell long, own long, visited array<int>, node long, copies long, embedding array<float>")
    visits = stored(visits)
    sizes = visits.groupBy("cell").agg((F.sum((F.col("cell") == F.col("own")).cast("int")) / BLOCK).cast("int").alias("homes"), (F.count("*") / BLOCK).cast("int").alias("guests"))
    visits = visits.join(F.broadcast(sizes), "cell")  # one row per cell: the square of the codebook's size
    salt = F.xxhash64("node")
    guests = visits.select("cell", F.explode(F.sequence(F.lit(0), "homes")).alias("home"), F.pmod(salt, F.col("guests") + 1).cast("int").alias("guest"), "own", "node", "copies", "embedding")
    homes = visits.where("cell = own").select("cell", F.pmod(salt, F.col("homes") + 1).cast("int").alias("home"), F.explode(F.sequence(F.lit(0), "guests")).alias("guest"), "visited", "node", "copies", "embedding")
    homes = homes.toDF(*homes.columns)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        units = [matrix(t["embedding"]) for t in (left, right)]
        units = [u / np.linalg.norm(u, axis=1, keepdims=True) for u in units]
        ids, copies = [[t[c].to_numpy() for t in (left, right)] for c in ("node", "copies")]
        linked = units[0] @ units[1].T >= cosine
        linked &= ids[0][:, None] != ids[1]
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(rows, columns)]
        a, b = ids[0][rows], ids[1][columns]
        to_a, to_b = _labels(linked, a, b) if len(rows) else (a, b)
        # A visitor counts its links here; the vectors that live here count those whose cell they don't visit themselves.
        visited = right["visited"].combine_chunks().take(pa.array(columns))
        returns = np.zeros((len(columns), codes**2), bool)
        returns[np.repeat(np.arange(len(columns)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()] = True
        unseen = linked & ~returns[:, left["own"].to_numpy()[rows]].T
        counts = np.r_[linked @ copies[1][columns], copies[0][rows] @ unseen]
        return pa.table({"a": np.r_[a, b], "b": np.r_[to_a, to_b], "n": counts.astype(np.int64)})

    keys = ["cell", "home", "guest"]
    return guests.groupBy(keys).cogroup(homes.groupBy(keys)).applyInArrow(compare, "a long, b long, n long")
