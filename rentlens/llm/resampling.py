"""Draw the documents that look most like a target corpus (importance resampling).

Words and short runs of words fall into hashed buckets. A bucket's gain is the logarithm
of how much more often the target uses it than the documents do; a document's weight is
the mean gain of what it holds. Random noise added to the weights makes the best scores
a draw without replacement, in proportion to the importance of each document.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.storage import stored

# Lower-cases A-Z; ASCII other than letters and digits becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_CHUNK = 1 << 20  # bytes of a text that are split at a time
_MOST_WORDS = 1_000_000  # features whose bucket a worker keeps
SORTED_ROWS = 100_000  # a bracket with no more rows is sorted


class _Buckets(dict):
    """The bucket of each feature seen so far."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(self) < _MOST_WORDS:
            self[feature] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[np.ndarray, int]:
        """The bucket of every run of 1 to longest words, and the number of words."""
        data, at, tail = (text or "").encode().translate(_LETTERS), 0, []
        found, count = [np.zeros(0, np.int64)], 0
        while at < len(data):
            to = data.find(b" ", at + _CHUNK)
            to = len(data) if to < 0 else to
            words = tail + data[at:to].split()
            count += len(words) - len(tail)
            for size in range(1, longest + 1):
                new = words[max(len(tail) - size + 1, 0) :]
                runs = new if size == 1 else map(b" ".join, zip(*(new[k:] for k in range(size))))
                found.append(np.fromiter(map(self.__getitem__, runs), np.int64))
            tail = words[len(words) - longest + 1 :] if longest > 1 else []
            at = to
        return np.concatenate(found), count


def count_features(docs: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, known.of(text.as_py(), longest)[0], 1)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row per bucket
        out[bucket] = n
    return out


def learn_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share in target over that in docs.

    Every bucket counts one feature more than it has, so that empty ones have a share too.
    """
    own, theirs = (count_features(x, buckets, longest).tolist() for x in (docs, target))
    all_own, all_theirs = sum(own) + buckets, sum(theirs) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_theirs))) for s, t in zip(own, theirs)])


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and n_words of each document.

    The noise of a document depends on seed and doc_id only, not on where it lies.
    """

    def noise(doc_id: str | None) -> int:
        chance = int(hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for batch in batches:
            sizes, weights, words = [], [], []
            for text in batch["text"]:
                features, count = known.of(text.as_py(), longest)
                sizes.append(len(features))
                weights.append(int(gains[features].sum()) // len(features) if len(features) else 0)
                words.append(count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(weights, pa.int64()),
                    pa.array([w + noise(i) for w, i in zip(weights, batch["name"].to_pylist())], pa.int64()),
                    pa.array(words, pa.int64()),
                ],
                names=["doc_id", "n_features", "weight", "score", "n_words"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_features long, weight long, score long, n_words long")


def kth_largest(rows: DataFrame, value: Column, k: int) -> tuple[int, int]:
    """The k-th largest value, and how many rows have a larger one; k is at least 1 and at most the number of rows.

    A quantile sketch gives a bracket that should hold the value. Exact counts of the rows
    outside tell whether it does; if not, it is widened. The search goes on inside until
    few rows are left or all are equal, and only those are sorted.
    """
    inside, above = rows.select(value.alias("v")), 0
    while True:
        low, high, count = inside.agg(F.min("v"), F.max("v"), F.count("*")).first()
        if low == high:
            return low, above
        if count <= SORTED_ROWS:
            for v, n in inside.groupBy("v").count().orderBy(F.desc("v")).collect():
                if above + n >= k:
                    return v, above
                above += n
        place, margin = 1 - (k - above) / count, 0.001
        while True:
            ends = [max(place - margin, 0.0), min(place + margin, 1.0)]
            lower, upper = inside.agg(F.percentile_approx("v", ends, 10_000)).first()[0]
            lower, upper = low if ends[0] == 0 else lower, high if ends[1] == 1 else upper
            larger, within = inside.agg(F.count_if(F.col("v") > upper), F.count_if(F.col("v").between(lower, upper))).first()
            if above + larger < k <= above + larger + within:
                break
            margin *= 4
        if within == count:  # nearly all rows have the greatest or the least value
            greatest, least = inside.agg(F.count_if(F.col("v") == high), F.count_if(F.col("v") == low)).first()
            if k <= above + greatest:
                return high, above
            if k > above + count - least:
                return low, above + count - least
            lower, upper, larger = low + 1, high - 1, greatest
        inside, above = inside.where(F.col("v").between(lower, upper)), above + larger


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add rank, from 1 in the given order over all rows, which stay spread over their partitions."""
    lined = stored(rows.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    parts = lined.groupBy("_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")  # one row per partition
    parts = parts.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    return lined.join(parts, "_part").withColumn("rank", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw percent of the documents that have least_words or more, those most like target first.

    docs has doc_id and text, target has text. Returns every document's doc_id, n_features,
    weight, score, rank (from 1; null for those not drawn) and n_words. Ties go to the
    smaller doc_id. A null or empty text has weight 0; a null doc_id comes last among ties.
    Repeated rows count each.
    """
    scores = stored(score_documents(docs, learn_gains(docs, target, buckets, longest), longest, seed))
    long_enough = scores.where(F.col("n_words") >= least_words)
    want = long_enough.count() * percent // 100
    unranked = F.lit(None).cast("long")
    if not want:
        return scores.select("doc_id", "n_features", "weight", "score", unranked.alias("rank"), "n_words")
    place = -F.coalesce("doc_id", F.lit(2**63 - 1))
    least, above = kth_largest(long_enough, F.col("score"), want)
    last, _ = kth_largest(long_enough.where(F.col("score") == least), place, want - above)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > least) | ((F.col("score") == least) & (place >= last)))
    best = ranked(scores.where(drawn), F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.when(F.col("rank") <= want, F.col("rank")))  # copies of the last row may be too many
    return best.unionByName(scores.where(~drawn).withColumn("rank", unranked)).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
