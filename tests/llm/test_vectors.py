"""Vector operators against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rentlens.llm import graph, neighbours, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table(spark):
    chance = np.random.default_rng(2)
    base = chance.standard_normal((300, 16))
    points = np.concatenate([base, base[:40] + 0.05 * chance.standard_normal((40, 16)), base[:10]]).astype(np.float32)
    rows = [(k, x.tolist(), 0) for k, x in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [], 1), (None, [1.0] * 16, 1)]
    return spark.createDataFrame([*rows, rows[5], *odd], SCHEMA), points.astype(float)


def test_near_duplicate_vectors(spark, table):
    vectors, points = table
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(points))
    for _ in range(20):
        group = np.where(linked, group, len(points)).min(axis=1)
    found = vector_duplicates.near_duplicate_vectors(vectors).collect()
    assert len(found) == len(points) + 7
    for row in found:
        k = row["vec_id"]
        if k is not None and k < 900:
            assert (row["n_links"], row["component_id"], row["kept"]) == (linked[k].sum() - 1, group[k], group[k] == k)
        else:
            assert (row["n_links"], row["component_id"], row["kept"]) == (0, k, True)
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_of_vectors_that_vary_in_few_directions(spark):
    """Duplicates then lie across the borders of cells far more often than evenly spread offsets would."""
    chance = np.random.default_rng(4)
    points = (chance.standard_normal((2600, 6)) @ chance.standard_normal((6, 256))).astype(np.float32)
    units = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(points)], "vec_id long, embedding array<float>")
    group = np.arange(len(points))
    while (group != (group := np.where(linked, group, len(points)).min(axis=1))).any():
        pass
    found = vector_duplicates.near_duplicate_vectors(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {k: (linked[k].sum() - 1, group[k]) for k in range(len(points))}


def test_nearest_neighbours(spark, table):
    vectors, points = table
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=5).toPandas()
    hits = 0
    for k in range(0, len(points), 10):
        far = np.sqrt(((points - points[k]) ** 2).sum(axis=1))
        far[k] = np.inf
        own = found[found["query_id"] == k].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own["score"].tolist() == far[own["vec_id"]].tolist()
        hits += len(set(np.lexsort((np.arange(len(far)), far))[:5]) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * len(range(0, len(points), 10))
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few, k=5).count() == 6
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), few).count() == 0


def test_groups_of_links_move_them_three_times_a_round(spark, monkeypatch):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(1000, 1040)] + [(7, None)]
    moves, keep = [], graph.stored

    def counted(df):
        moves.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return keep(df)

    monkeypatch.setattr(graph, "stored", counted)
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    least = {n: n for a, b in links if b is not None and a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    assert found == least
    assert len(moves) > 2 and max(moves) <= 3
