"""Remove passages that an earlier document already has.

Every window of a few words that also starts in a document with a smaller id goes.
Comparing all windows of a corpus is dear, so runs of words are hashed at anchors
first: word places whose remainder by a period is in a difference cover. Any two
places have a common distance to anchors in both documents, so equal windows always
share the hash of an anchored run. Only windows around shared anchors are compared.

Documents are dealt into batches of bounded size. A batch sends each hash once, so a
passage that half of all documents have costs one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import Words, sequence_hashes, split_words

# Difference covers: each distance modulo the period is one between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BATCH_BYTES = 8 << 20
_NO_ID = np.iinfo(np.int64).max


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_NO_ID).to_numpy()


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _words(table: pa.Table) -> Words:
    texts = table["text"].combine_chunks()
    return split_words(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()))


def _anchors(words: Words, period: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs that start at the cover's places in each text."""
    hashes, at = sequence_hashes(words.hashes(), words.first, window - period + 1)
    member = np.zeros(period, bool)
    member[list(COVERS[period])] = True
    text = np.searchsorted(words.first, at, "right") - 1
    chosen = member[(at - words.first[text]) % period]
    return hashes[chosen], at[chosen]


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, and the least and the greatest value of each."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    if not len(first):
        return keys, values, values
    return keys[first], np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """A task's rows at once; shuffle partitions of a few numbers per row are small."""
    held = list(batches)
    return pa.Table.from_batches(held) if held else None


def _repeated(words: Words, ids: np.ndarray, owners: pa.Table, window: int) -> np.ndarray:
    """Whether each word lies in a window that a text with a smaller id has, here or among the owners."""
    hashes, start = sequence_hashes(words.hashes(), words.first, window)
    hashes = hashes.view(np.int64)
    owner = ids[np.searchsorted(words.first, start, "right") - 1]
    keys, least, _ = _least(np.r_[hashes, _column(owners, "h")], np.r_[owner, _column(owners, "least")])
    start = start[least[np.searchsorted(keys, hashes)] < owner]
    covered = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(covered, start, 1)
    np.subtract.at(covered, start + window, 1)
    return np.cumsum(covered, dtype=np.int32)[:-1] > 0


def _without(words: Words, gone: np.ndarray) -> pa.LargeStringArray:
    """The texts without the marked words and the white space after them.

    Lengths are summed over words: a sum over bytes would take eight times the text's memory.
    """
    until = np.r_[words.starts[1:], len(words.data)]
    some = np.diff(words.first) > 0
    until[words.first[1:][some] - 1] = words.bounds[1:][some]
    edges = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edges, words.starts[gone], 1)
    np.subtract.at(edges, until[gone], 1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    lost = np.r_[0, np.cumsum(np.where(gone, until - words.starts, 0))][words.first]
    return pa.LargeStringArray.from_buffers(len(words.bounds) - 1, pa.py_buffer(words.bounds - lost), pa.py_buffer(words.data[kept]))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut from each text the words of windows that a document with a smaller doc_id has.

    Windows are judged on the texts as given. Returns the columns of docs with the text
    left, and n_words and n_removed, which replace columns of these names. The white
    space after a removed word goes with it; a text that loses nothing is unchanged. A
    null text has no words. A row without a doc_id comes after all others. Rows with one
    doc_id are one document and keep what they share.
    """
    period = max(p for p in COVERS if 2 * p <= window + 1)
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    count = total // BATCH_BYTES + 1
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    dealt = docs.select(F.pmod(own, F.lit(count)).alias("batch"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest)

    def anchors(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        words, ids = _words(table), _ids(table)
        hashes, at = _anchors(words, period, window)
        hashes, least, most = _least(hashes, ids[np.searchsorted(words.first, at, "right") - 1])
        return pa.table({"h": hashes.view(np.int64), "batch": np.full(len(hashes), key[0].as_py()), "several": least != most})

    def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is not None:
            hashes, batch = _column(table, "h"), _column(table, "batch")
            keys, least, most = _least(hashes, batch)
            several = least != most
            several |= np.isin(keys, hashes[table["several"].to_numpy()])
            chosen = several[np.searchsorted(keys, hashes)]
            yield pa.RecordBatch.from_arrays([pa.array(batch[chosen]), pa.array(hashes[chosen])], names=["batch", "h"])

    def windows(key: tuple[pa.Scalar], table: pa.Table, shared: pa.Table) -> pa.Table:
        words, ids = _words(table), _ids(table)
        places, at = _anchors(words, period, window)
        at = at[np.isin(places.view(np.int64), _column(shared, "h"))]
        near = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(near, np.maximum(at - period + 1, 0), 1)
        np.subtract.at(near, at + 1, 1)
        hashes, start = sequence_hashes(words.hashes(), words.first, window)
        chosen = np.cumsum(near)[start] > 0
        hashes, start = hashes[chosen], start[chosen]
        hashes, least, _ = _least(hashes, ids[np.searchsorted(words.first, start, "right") - 1])
        return pa.table({"h": hashes.view(np.int64), "batch": np.full(len(hashes), key[0].as_py()), "least": least})

    def first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is not None:
            hashes, own_least = _column(table, "h"), _column(table, "least")
            keys, least, _ = _least(hashes, own_least)
            least = least[np.searchsorted(keys, hashes)]
            chosen = least < own_least
            yield pa.RecordBatch.from_arrays([pa.array(_column(table, "batch")[chosen]), pa.array(hashes[chosen]), pa.array(least[chosen])], names=["batch", "h", "least"])

    def cut(table: pa.Table, owners: pa.Table) -> pa.Table:
        words = _words(table)
        gone = _repeated(words, _ids(table), owners, window)
        removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        texts = table["text"]
        if gone.any():
            left = _without(words, gone)
            texts = pc.if_else(texts.is_valid(), left.cast(pa.string()), None)
        return pa.table({"text": texts, "n_words": np.diff(words.first), "n_removed": removed, "rest": table["rest"]})

    by_batch = dealt.groupBy("batch")
    found = by_batch.applyInArrow(anchors, "h long, batch long, several boolean").repartition("h").mapInArrow(shared_anchors, "batch long, h long")
    found = by_batch.cogroup(found.groupBy("batch")).applyInArrow(windows, "h long, batch long, least long")
    found = found.repartition("h").mapInArrow(first_owners, "batch long, h long, least long")
    result = dealt.select("text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "rest").schema
    left = by_batch.cogroup(found.groupBy("batch")).applyInArrow(cut, result)
    return left.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns], "n_words", "n_removed")
