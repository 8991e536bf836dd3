"""Judge the quality of documents from their text and from where they come.

A classifier on a few marks of a text and on its telling words says how much likelier it
is to be good than bad. It learns any other label of 0 and 1, such as toxic, as well. Sites differ as well: the mean over a host's documents, and over a path's
within it, is drawn towards the level above as strongly as the site has few
documents. A document's probability combines its own evidence with its path's rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.storage import stored
from rentlens.llm.words import slices, split_words

# What is measured of a text; each share falls into one of the classes that EDGES bound.
MARKS = ("symbols", "digits", "capitals", "repeats", "long_words", "short_words")
EDGES = (0.001, 0.003, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.8)
CELLS = 1 << 14  # words are counted by a hash of this range
CERTAIN = 4.0  # standard errors by which a word's log-likelihood ratio must differ from 0 to count
TELLING = math.log(10)  # and its least size; long texts hold many words that are only a little telling
LABELLED = 100_000  # documents that a model learns from, about; more labels are thinned by a hash of doc_id
SHRINK = 20.0  # documents that the level above counts as

_KIND = np.zeros(256, np.int8)  # 1 symbol, 2 digit, 3 capital letter
_KIND[33:127] = 1
_KIND[[ord(c) for c in ".,'-"]] = 0
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 2, 3, 0


def _count_kinds(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many symbols, digits and capital letters each data[low:high] has, a row for each kind."""
    kinds = _KIND[data]
    places = (np.flatnonzero(kinds == k) for k in (1, 2, 3))
    return np.stack([np.searchsorted(at, high) - np.searchsorted(at, low) for at in places])


def text_marks(docs: DataFrame, telling: list[int] | None = None) -> DataFrame:
    """doc_id, site, marks (the class of each of MARKS) and words (the cells of its distinct words).

    A text without words has class 0 in all marks. If telling is given, words has only these cells.

    Shares are of the characters, but repeats, long_words and short_words, of the words.
    """

    wanted = np.full(CELLS, telling is None)
    wanted[telling or []] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = split_words(part["text"])
                lower = split_words(part["text"], lower=True)
                cells = (lower.hashes() % np.uint64(CELLS)).astype(np.int64)
                told = np.flatnonzero(wanted[cells])
                told = np.unique(lower.owners()[told] * CELLS + cells[told])
                bounds = np.searchsorted(told, np.arange(part.num_rows + 1) * CELLS).astype(np.int32)
                present = pa.ListArray.from_arrays(bounds, (told % CELLS).astype(np.int32))
                count, owner, size = np.maximum(np.diff(words.first), 1), words.owners(), words.ends - words.starts
                filled = np.flatnonzero(np.diff(words.first))
                shares = np.zeros((part.num_rows, len(MARKS)))
                if len(filled):
                    low, high = words.starts[words.first[filled]], words.ends[words.first[filled + 1] - 1]
                    shares[filled, :3] = (_count_kinds(words.data, low, high) / (high - low)).T
                    hashes = words.hashes() ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    once = np.zeros(len(hashes))
                    once[np.unique(hashes, return_index=True)[1]] = 1
                    for column, value in ((3, 1 - once), (4, size > 20), (5, size < 2)):
                        shares[:, column] = np.bincount(owner, value, part.num_rows) / count
                classes = np.searchsorted(EDGES, shares.ravel(), "right").astype(np.int32)
                marks = pa.ListArray.from_arrays(np.arange(0, len(classes) + 1, len(MARKS), dtype=np.int32), classes)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["site"], marks, present], names=["doc_id", "site", "marks", "words"])

    return docs.mapInArrow(measure, "doc_id long, site string, marks array<int>, words array<int>")


@dataclass
class QualityModel:
    """Log-likelihood ratio, good over bad, of each class of each mark and of each telling word's cell; and the share of good documents."""

    weights: list[list[float]]
    rate: float
    words: dict[int, float] = field(default_factory=dict)
    absent: float = 0.0  # the ratio of a text without telling words; each that is there adds its own


def _described(docs: DataFrame, site: str, telling: list[int] | None = None) -> DataFrame:
    return text_marks(docs.select(F.col("doc_id").cast("long"), F.col(site).cast("string").alias("site"), F.col("text").cast("string")), telling)


def _telling_words(seen: dict[bool, dict[int, int]], total: dict[bool, int]) -> tuple[dict[int, float], float]:
    """What each cell with telling words adds to the log-likelihood ratio, and the ratio without any."""
    out, absent = {}, 0.0
    for cell in sorted(seen[True].keys() | seen[False].keys()):
        good, bad = (seen[kind].get(cell, 0) + 0.5 for kind in (True, False))
        p, q = good / (total[True] + 1), bad / (total[False] + 1)
        ratio = math.log(p / q)
        if abs(ratio) > max(TELLING, CERTAIN * math.sqrt(1 / (good + 0.5) + 1 / (bad + 0.5))):
            without = math.log((1 - p) / (1 - q))
            out[cell] = ratio - without
            absent += without
    return out, absent


def learn_quality(docs: DataFrame, labels: DataFrame, site: str = "source", label: str = "quality", most: int = LABELLED) -> QualityModel:
    """Count the classes of each mark, and the words, among good and bad documents, over about most labelled ones.

    labels has doc_id and the column that label names, 1 for good; rows with a null are left out. Without
    labels of both kinds the evidence is 0 and the rate what the labels say, or 1/2.
    """
    known = labels.select(F.col("doc_id").cast("long"), (F.col(label) > 0).alias("good")).dropna()
    share = min(1.0, most / max(known.count(), 1))
    known = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    docs = docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")
    # Words go as one more mark, with their cells as its classes.
    marks = F.transform("marks", lambda x, i: F.struct(i.alias("mark"), x.alias("class")))
    words = F.transform("words", lambda x: F.struct(F.lit(len(MARKS)).alias("mark"), x.alias("class")))
    marked = _described(docs, site).join(known, "doc_id").select("good", F.inline(F.concat(marks, words)))
    rows = marked.groupBy("good", "mark", "class").count().collect()  # two for each cell and class at most
    counts = [row for row in rows if row["mark"] < len(MARKS)]
    cells = {good: {row["class"]: row["count"] for row in rows if row["mark"] == len(MARKS) and row["good"] == good} for good in (True, False)}
    seen = {good: [[0.5] * (len(EDGES) + 1) for _ in MARKS] for good in (True, False)}
    for row in counts:
        seen[row["good"]][row["mark"]][row["class"]] += row["count"]
    total = {good: sum(row["count"] for row in counts if row["good"] == good and row["mark"] == 0) for good in seen}
    if not all(total.values()):
        return QualityModel([[0.0] * (len(EDGES) + 1) for _ in MARKS], (total[True] + 1) / (sum(total.values()) + 2))
    weights = [[math.log(g / sum(good) * sum(bad) / b) for g, b in zip(good, bad)] for good, bad in zip(seen[True], seen[False])]
    return QualityModel(weights, total[True] / sum(total.values()), *_telling_words(cells, total))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge_quality(docs: DataFrame, model: QualityModel, site: str = "source") -> DataFrame:
    """The probability that each document is good.

    Returns per row doc_id, host and path (of the site column, cut at slashes), evidence
    (log-likelihood ratio of the text), host_rate, path_rate and p_good. A null site is
    an empty host. A null or empty text is judged by the marks of an empty one. Rows
    with a null or repeated doc_id are judged like any other.
    """
    table = F.split(F.lit(",".join(f"{x:.5f}" for line in model.weights for x in line)), ",").cast("array<double>")
    evidence = F.aggregate(
        F.transform("marks", lambda x, i: F.element_at(table, i * (len(EDGES) + 1) + x + 1)), F.lit(0.0), lambda a, b: a + b
    )
    ratios = F.split(F.lit(",".join(f"{model.words[k]:.3f}" if k in model.words else "0" for k in range(CELLS))), ",").cast("array<double>")
    evidence += F.aggregate("words", F.lit(model.absent), lambda total, x: total + F.element_at(ratios, x + 1))
    path = F.regexp_replace(F.coalesce("site", F.lit("")), "^[a-z]+://", "")
    judged = _described(docs, site, sorted(model.words)).select("doc_id", F.element_at(F.split(path, "/"), 1).alias("host"), path.alias("path"), evidence.alias("evidence"))
    judged = stored(judged)
    rate = F.lit(min(max(model.rate, 0.01), 0.99))
    alone = 1 / (1 + F.exp(-(F.col("evidence") + _logit(rate))))
    paths = judged.groupBy("host", "path").agg(F.sum(alone).alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(((F.sum("good") + SHRINK * rate) / (F.sum("n") + SHRINK)).alias("host_rate"))
    sites = paths.join(hosts, "host").select("host", "path", "host_rate", ((F.col("good") + SHRINK * F.col("host_rate")) / (F.col("n") + SHRINK)).alias("path_rate"))
    return judged.join(sites, ["host", "path"]).select(
        "doc_id", "host", "path", "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_rate")))))).alias("p_good")
    )
