"""Find words that stand together more often than apart, in each language of a corpus.

Every word starts a suffix, cut to the longest phrase. Suffixes are grouped by their
first words; where these are too frequent for a group's memory, by more of them. Each
group builds the tree of its suffixes by itself, and a phrase's count is the sum of the
leaves below it. Phrases above the place where a group was split get partial counts
from several groups, which are added up at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.storage import stored
from rentlens.llm.words import mix, range_hashes, slices

GROUP = 1 << 19  # suffixes that a group should have at most
HELD = 1 << 20  # different suffixes that a task holds at most
SAMPLE = 16 << 20  # bytes of text that show which first words are frequent
MOST_SPLIT = 20_000  # phrases of one length whose suffixes are spread over groups, at most
_SLICE = 1 << 20
_RUNS = 1 << 19
_CUT = 1 << 14
_SALTS = 64

# Lower-cases A-Z; a tab becomes a space, and every mark that ends a piece a line end.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[65:91] += 32
_MARKS[9] = 32
_MARKS[[*b".,;:!?", *range(10, 14)]] = 10


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[start:end]."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    out = np.empty(offsets[-1], np.uint8)
    for at in range(0, len(starts), _CUT):  # the places of all bytes at once would take many times the strings' memory
        own, first = slice(at, at + _CUT), offsets[at]
        lengths = ends[own] - starts[own]
        places = np.repeat(starts[own] - (offsets[:-1][own] - first), lengths)
        places += np.arange(len(places))
        out[first : first + len(places)] = data[places]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out))


def _suffixes(texts: pa.Array, longest: int, split: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """At each word of each text, the run of up to longest words that starts there and stays in its piece.

    Comes with a hash of the run's first words: one, or more while they are among split.
    """
    texts = pc.binary_join_element_wise(texts.cast(pa.large_binary()).fill_null(b""), pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _MARKS[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    gap = data == 32
    data = data[~(gap & np.r_[True, gap[:-1]])]  # one space between words
    inside = (data != 32) & (data != 10)
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    piece = np.cumsum(data == 10)[starts]
    last = np.searchsorted(piece, piece, "right") - 1
    whole = ends[np.minimum(np.arange(len(starts)) + longest - 1, last)]
    first = range_hashes(data, starts, ends)
    for words in range(2, longest + 1) if len(split) else ():
        longer = range_hashes(data, starts, ends[np.minimum(np.arange(len(starts)) + words - 1, last)])
        first = np.where(np.isin(first, split), longer, first)
    for at in range(0, len(starts), _RUNS):
        yield _cut(data, starts[at : at + _RUNS], whole[at : at + _RUNS]), first[at : at + _RUNS]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for part in slices(batch.filter(pc.equal(batch["lang"], lang)), "text", _SLICE):
                yield lang, part["text"]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def grouped_suffixes(docs: DataFrame, longest: int, groups: int, split: np.ndarray) -> DataFrame:
    """The suffixes of the texts and their counts, packed into one row per slice of text, language and group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            for found, first in _suffixes(texts, longest, split):
                coded = found.dictionary_encode()
                places = coded.indices.to_numpy()
                counts, starts = np.bincount(places, minlength=len(coded.dictionary)).astype(np.uint32), np.zeros(len(coded.dictionary), np.uint64)
                starts[places] = first
                group = (mix(starts + np.uint64(zlib.crc32(lang.encode()))) % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((starts, group))  # equal beginnings side by side, which compresses well
                edges = np.flatnonzero(np.r_[True, np.diff(group[order]) > 0, True]) if len(order) else np.zeros(1, np.int64)
                phrases = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), coded.dictionary.take(pa.array(order)))
                counts = counts[order]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group[order][edges[:-1]]),
                        pa.array([lang] * len(phrases), pa.string()),
                        pc.binary_join(phrases, "\n"),
                        pa.array([counts[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
                    ],
                    names=["group", "lang", "suffixes", "counts"],
                )

    return _texts(docs).mapInArrow(pack, "group long, lang string, suffixes string, counts binary")


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    phrases = pc.split_pattern(batch["suffixes"], "\n")
    langs = batch["lang"].take(pa.array(np.repeat(np.arange(len(phrases)), pc.list_value_length(phrases).to_numpy())))
    counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint32)
    return pa.RecordBatch.from_arrays([langs, phrases.flatten(), pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _without_last_word(phrases: pa.Array) -> pa.Array:
    data = np.frombuffer(phrases.buffers()[2], np.uint8)
    offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset : phrases.offset + len(phrases) + 1].astype(np.int64)
    spaces = np.r_[-1, np.flatnonzero(data[: offsets[-1]] == 32)]
    last = spaces[np.searchsorted(spaces, offsets[1:]) - 1]
    return _cut(data, offsets[:-1], np.maximum(last, offsets[:-1]))


def _hashes(phrases: pa.Array) -> np.ndarray:
    """The hash of each phrase that the grouping of suffixes goes by."""
    if not len(phrases):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset : phrases.offset + len(phrases) + 1].astype(np.int64)
    return range_hashes(np.frombuffer(phrases.buffers()[2] or b"", np.uint8), offsets[:-1], offsets[1:])


def _merged(parts: list[pa.RecordBatch | pa.Table]) -> pa.Table:
    """One row per lang and phrase, with the sum of n."""
    table = pa.concat_tables([pa.table(x.columns, names=["lang", "phrase", "n"]) for x in parts])
    return table.group_by(["lang", "phrase"]).aggregate([("n", "sum")])


def _tree_counts(leaves: pa.Table, longest: int) -> Iterator[pa.RecordBatch]:
    """The count of every phrase of a tree, longest first; the empty phrase counts all words."""
    for words in range(longest, -1, -1):
        depth = pc.add(pc.count_substring(leaves["phrase"], " "), pc.cast(pc.not_equal(leaves["phrase"], ""), pa.int32()))
        full = leaves.filter(pc.equal(depth, words)).combine_chunks()
        yield from full.to_batches()
        if words and full.num_rows:
            phrases = full["phrase"].combine_chunks() if isinstance(full["phrase"], pa.ChunkedArray) else full["phrase"]
            leaves = _merged([leaves.filter(pc.less(depth, words)), full.set_column(1, "phrase", _without_last_word(phrases))])


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """lang, phrase and n of all runs of up to longest words that occur least times; the empty phrase counts all words.

    Words are runs without space and tab, A-Z in lower case; no phrase goes beyond a mark
    of .,;:!? or a line end. A null lang is und.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(size // (6 * GROUP), 4 * tasks)  # several groups for each task even out their sizes
    split = _frequent_starts(docs.sample(min(1.0, SAMPLE / max(size, 1)), seed=5), longest, max(1 / groups / 2, 1 / MOST_SPLIT))
    spread = _hashes(pa.array(split, pa.string()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, whole = [], 0, True

        def counts() -> Iterator[pa.RecordBatch]:
            for part in _tree_counts(_merged(held), longest):
                if whole:
                    scattered = np.isin(_hashes(part["phrase"]), spread)
                    part = part.filter(pc.or_(pc.greater_equal(part["n_sum"], least), pc.or_(pa.array(scattered), pc.equal(part["phrase"], ""))))
                yield pa.RecordBatch.from_arrays(part.columns, names=["lang", "phrase", "n"])

        for batch in batches:
            held.append(_unpacked(batch))
            rows += held[-1].num_rows
            if rows > HELD:
                held = [_merged(held)]
                rows = held[0].num_rows
                if rows > HELD // 2:  # too much for one tree: give its counts as partial ones
                    whole = False
                    yield from counts()
                    held, rows = [], 0
        if held:
            yield from counts()

    found = grouped_suffixes(docs, longest, groups, spread).groupBy("group").applyInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _frequent_starts(sample: DataFrame, longest: int, share: float) -> list[str]:
    """Phrases shorter than longest that start more than this share of the sample's suffixes: 1 / share for each length at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _by_language(batches):
            for found, _ in _suffixes(texts, longest, np.zeros(0, np.uint64)):
                yield pa.RecordBatch.from_arrays(pc.value_counts(found).flatten(), names=["suffix", "n"])

    starts = [F.substring_index("suffix", " ", words) for words in range(1, longest)]
    found = _texts(sample).mapInArrow(count, "suffix string, n long")
    rows = found.select("n", F.explode(F.array_distinct(F.array(*starts))).alias("start"))
    sums = stored(rows.groupBy("start").agg(F.sum("n").alias("n")))
    total = sums.where(~F.contains("start", F.lit(" "))).agg(F.sum("n")).first()[0] or 0
    return [r["start"] for r in sums.where(F.col("n") > share * total).collect()]


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """Each language's best phrases of 2 to longest words, by how rarely their parts occur apart.

    docs has text and lang. Cut after k words, a phrase that occurs a times has a first part
    that occurs l times and a rest that occurs r times; its score is the smallest
    2000000 * a / (l + r) of all cuts, rounded down, so a million means always together.
    Phrases inside a longer one that occurs covered percent as often are left out. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score. Ties go to the more frequent
    phrase, then to the first in byte order. Null and empty texts have no words.
    """
    counts = stored(count_phrases(docs, longest, least))
    words = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    lengths = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda k: part(k, m))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "cast({} as decimal(38,0))".format
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * {exact('longer')} < {covered} * {exact('a')}")

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    scored = cuts.withColumn("score", F.expr(f"cast(2000000 * {exact('a')} div ({exact('l')} + {exact('r')}) as long)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))  # each language is ranked in parts first
    first = best.withColumn("_place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("_place") <= top)
    ranks = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("phrase = ''").select("lang", "n")
    return ranks.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
