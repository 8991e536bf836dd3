"""Predict the languages of a text as a mixture, from character n-grams.

Each language has a model of letter triples, learned from labelled texts. A text's
words each come from one of its languages; expectation maximisation estimates the
share of each. The languages kept are those that raise the likelihood by more than
a penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import Words, slices, split_words

BINS = 1 << 14  # letter triples are counted in so many bins
ROUNDS = 8
UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>"


@dataclass
class LanguageModel:
    """names[k] is the language whose log-probability for bin b is weights[k, b]."""

    names: list[str]
    weights: np.ndarray


def _triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the letters inside words, and the bin of each with its two neighbours."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    data = words.data.astype(np.uint32)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    before[words.starts], after[words.ends - 1] = 32, 32
    codes = (before[at] << 16 | data[at] << 8 | after[at]) * np.uint32(0x9E3779B1)
    return at, (codes >> np.uint32(32 - 14)).astype(np.int32)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the letter triples of each language over all labelled texts.

    labelled has text and lang; rows where either is null are left out. The driver
    receives BINS counts per language at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for part in slices(batch.filter(pc.equal(batch["lang"], lang)), "text"):
                    _, bins = _triples(split_words(part["text"], lower=True))
                    totals[lang] = totals.get(lang, 0) + np.bincount(bins, minlength=BINS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], names=["lang", "bin", "n"])

    texts = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    rows = texts.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), BINS), 0.5)
    for k, name in enumerate(names):
        own = rows[rows["lang"] == name]
        counts[k, own["bin"]] += own["n"]
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def mixture_shares(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of each language, and how many of the largest to keep."""
    texts, kinds = len(words.first) - 1, len(model.names)
    shares, keep = np.full((texts, kinds), 1 / kinds), np.ones(texts, int)
    filled = np.flatnonzero(np.diff(words.first))
    if not len(filled):
        return shares, keep
    at, bins = _triples(words)
    first = np.searchsorted(at, words.starts)
    chance = np.stack([np.add.reduceat(line[bins], first) for line in model.weights], axis=1)
    chance = np.exp(np.maximum(chance - chance.max(axis=1, keepdims=True), -30))
    owner, starts = words.owners(), words.first[filled]
    sizes = np.diff(words.first)[filled]
    for _ in range(ROUNDS):
        belongs = chance * shares[owner]
        belongs /= belongs.sum(axis=1, keepdims=True)
        shares[filled] = np.add.reduceat(belongs, starts) / sizes[:, None]
    order = np.argsort(-shares, axis=1, kind="stable")
    largest = np.take_along_axis(shares, order, axis=1)
    explained = np.cumsum(np.take_along_axis(chance, order[owner], axis=1) * largest[owner], axis=1) / np.cumsum(largest, axis=1)[owner]
    gain = np.add.reduceat(np.log(np.maximum(explained, 1e-30)), starts)
    keep[filled] = 1 + np.argmax(gain - np.arange(kinds) * np.log(sizes + 1)[:, None], axis=1)
    return shares, keep


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every whole text.

    Returns per row doc_id, lang_pred (the language with the largest share), score (that
    share among the languages kept), languages and shares (largest first). A text that is
    null or has no letter, or a model without languages, gives "und" with score 0.
    Only doc_id and text are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                letters = [bool(model.names) and _has_letter(text) for text in part["text"].to_pylist()]
                names, scores, kept, sizes = [UNKNOWN] * len(letters), [0.0] * len(letters), [[]] * len(letters), [[]] * len(letters)
                if any(letters):
                    shares, keep = mixture_shares(split_words(part["text"], lower=True), model)
                    for row in np.flatnonzero(letters):
                        best = np.argsort(-shares[row], kind="stable")[: keep[row]]
                        sizes[row] = (shares[row][best] / shares[row][best].sum()).tolist()
                        kept[row] = [model.names[k] for k in best]
                        names[row], scores[row] = kept[row][0], min(sizes[row][0], 1.0)
                kinds = pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())
                columns = [pa.array(x, kind) for x, kind in zip((names, scores, kept, sizes), kinds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", "lang_pred", "score", "languages", "shares"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, PREDICTED)
