"""Inner products, collocations and resampling against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import phrases, products, resampling

VECTORS = "vec_id long, weights array<long>, label int"
DOCS = "doc_id long, text string, lang string, n string, phrase string"


def _best(rows: dict[int, list[int]], query: int, k: int) -> list[tuple]:
    scores = [(sum(a * b for a, b in zip(rows[query], w)), i) for i, w in rows.items() if i != query and len(w) == len(rows[query])]
    return [(query, rank, i, s) for rank, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:k], 1)]


@pytest.mark.parametrize("scale", [20, 2**30])
def test_largest_products(spark, scale):
    chance = np.random.default_rng(4)
    base = chance.integers(-scale, scale, (400, 8))
    rows = {k: x.tolist() for k, x in enumerate(np.concatenate([base, base[:30], np.repeat(base[:1], 200, axis=0)]))}
    rows |= {1000: [0] * 8, 1002: [1, 2], 1004: [3, 4], 1006: []}
    odd = [(2000, None, 1), (2002, [None] * 8, 1), (None, [1] * 8, 1)]
    table = spark.createDataFrame([*((i, w, 0) for i, w in rows.items()), (5, rows[5], 0), *odd], VECTORS).repartition(3)
    found = products.largest_products(table, table.where("vec_id % 2 = 0"), k=5)
    got = sorted(map(tuple, found.collect()))
    assert got == sorted(x for i in rows if i % 2 == 0 for x in _best(rows, i, 5))
    assert products.largest_products(table.where("false"), table).count() == 0
    assert products.largest_products(table, table.where("false")).count() == 0


def test_ranges_and_packs_do_not_change_products(spark, monkeypatch):
    chance = np.random.default_rng(5)
    rows = {k: x.tolist() for k, x in enumerate(chance.integers(-50, 50, (300, 6)))}
    monkeypatch.setattr(products, "PACK", 200)
    table = spark.createDataFrame([(i, w, 0) for i, w in rows.items()], VECTORS)
    found = products.largest_products(table, table.where("vec_id % 3 = 0"), k=4)
    assert sorted(map(tuple, found.collect())) == sorted(x for i in rows if i % 3 == 0 for x in _best(rows, i, 4))
    best = products.Best(300, 4)
    ids, weights = np.array(list(rows)), np.array(list(rows.values()))
    for at in range(0, 300, 70):
        products.search_range(ids[at : at + 70], weights[at : at + 70], ids, weights, best)
    assert all([(i, int(s)) for i, s in zip(best.ids[q], best.scores[q])] == [x[2:] for x in _best(rows, q, 4)] for q in range(300))


def _documents() -> list[tuple]:
    """Invented word salad with set phrases, and odd texts."""
    chance = random.Random(8)
    out = []
    for k in range(300):
        parts = chance.choices(["New  York city", "of the", "in spite\tof", "x", "y Z", "ÉCOLE é", "a, b", "c. d", "one\ntwo", "1st;", "rare%d" % k], k=chance.randrange(40))
        out.append((k, " ".join(parts), chance.choice(["en", "fr", None]), "clash", "clash"))
    return [*out, out[3], (400, None, "en", None, None), (401, "", "de", None, None), (402, "\n , \t", None, None, None), (None, "no id " * 30, "en", None, None), (403, "of the " * 9000, "en", None, None)]


def _collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[k : k + m]) for m in range(1, 5) for k in range(len(words) - m + 1))
    out = []
    for lang, own in counts.items():
        good = {p: a for p, a in own.items() if a >= least and " " in p}
        kept = {p: a for p, a in good.items() if not any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in good.items())}
        best = []
        for p, a in kept.items():
            words = p.split(" ")
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            best.append((-score, -a, p.encode(), p, left, right))
        out += [(lang, rank, p, -a, x, y, own[""], -s) for rank, (s, a, _, p, x, y) in enumerate(sorted(best)[:top], 1)]
    return out


@pytest.mark.parametrize("group, held", [(1 << 19, 1 << 20), (50, 1 << 20), (500, 60)])
def test_collocations(spark, monkeypatch, group, held):
    monkeypatch.setattr(phrases, "GROUP", group)
    monkeypatch.setattr(phrases, "HELD", held)
    rows = _documents()
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = phrases.collocations(docs, top=25)
    assert sorted(map(tuple, found.collect())) == sorted(_collocations(rows, 30, 25))
    assert phrases.collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resample(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 5)
    monkeypatch.setattr(resampling, "_CHUNK", 50)
    rows = _documents()
    target = ["New York city of-the new york", None, "école é"]

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[k : k + m]).encode()) % 100 for m in range(1, longest + 1) for k in range(len(words) - m + 1)]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    scored = []
    for doc_id, text, *_ in rows:
        n, own = features(text)
        chance = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        scored.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))), n))
    able = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0] is None, x[0]))
    ranks = dict((x[0], k) for k, x in enumerate(able[: len(able) * 30 // 100], 1))
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, buckets=100, longest=longest)
    got = [tuple(r) for r in found.collect()]
    assert sorted((x[:4] for x in got), key=str) == sorted((x[:4] for x in scored), key=str)
    assert {x[0]: x[4] for x in got if x[4]} == ranks
    assert sorted(x[4] for x in got if x[4]) == list(range(1, len(able) * 30 // 100 + 1))
    assert resampling.resample(docs.where("false"), docs).count() == 0


def test_kth_largest(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 10)
    chance = random.Random(2)
    for values in ([chance.randrange(10**6) for _ in range(2000)], [7] * 900 + [1] * 900 + [3, 4, 5], [2] * 50, list(range(40)) + [100] * 1000):
        table = spark.createDataFrame([(v,) for v in values], "v long")
        for k in (1, 5, len(values) // 2, 902, len(values)):
            if k <= len(values):
                value = sorted(values, reverse=True)[k - 1]
                assert resampling.kth_largest(table, F.col("v"), k) == (value, sum(v > value for v in values))
