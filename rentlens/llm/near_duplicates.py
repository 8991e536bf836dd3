"""Find near-duplicate documents by the word sequences that they share.

A document's set of shingles, runs of a few words, is hashed once. The range of the
hashes is cut into bins, and the least hash of each bin is the signature; an empty bin
borrows from a full one that a fixed random order of bins names. Documents that agree
on a band of the signature are candidates. Within such a bucket each document is
compared with one centre only, so candidates grow with the documents and not with their
square. The centre is the document that shares its buckets with the most others: of many
edited copies, that is the one closest to what they were copied from.

Buckets that still hold several groups are then finished without loss. Each of their
documents lists its rarest shingles, just so many that two similar documents must have one
in common. Documents are compared with one centre per listed shingle first, which joins
most of a large group, and then all pairs of different groups that share one are compared.
Candidates are linked if their full sets are similar enough, and links form groups.
Documents with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.graph import components
from rentlens.llm.storage import stored
from rentlens.llm.words import mix, sequence_hashes, slices, split_words

BANDS, ROWS = 32, 4
_EMPTY = np.uint64(2**64 - 1)
_CELL_BITS = 22  # first bits of a shingle's hash by which its documents are counted


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles as ascending hashes, and where each set starts.

    A text with fewer words than size has them all as one shingle; without words its
    set is empty.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    values, at = sequence_hashes(hashes, words.first, size)
    counts = np.diff(words.first)
    first = np.searchsorted(at, words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            extra[more] = mix(extra[more] + hashes[words.first[short[more]] + k] + np.uint64(k + 1))
        values = np.insert(values, first[short], extra)
        added = np.zeros(len(first), np.int64)
        added[short + 1] = 1
        first = first + np.cumsum(added)
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        values[start:stop].sort()
    owner = np.repeat(np.arange(len(counts)), np.diff(first))
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(counts)))]


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least hash of each bin and set, empty bins filled from full ones."""
    bins = BANDS * ROWS
    out = np.full((len(first) - 1, bins), _EMPTY)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cell = owner * bins + (values >> np.uint64(57)).astype(np.int64)
    least = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else cell
    out.ravel()[cell[least]] = values[least]
    rows = np.flatnonzero((out == _EMPTY).any(axis=1) & (np.diff(first) > 0))
    source, attempt = out[rows], 0
    filled = source.copy()
    while len(rows):
        attempt += 1
        order = mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)
        filled = np.where(filled == _EMPTY, source[:, order.astype(np.int64)], filled)
        over = (filled != _EMPTY).all(axis=1)
        out[rows[over]] = filled[over]
        rows, source, filled = rows[~over], source[~over], filled[~over]
    return out


def _sign(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the set's fingerprint (f1, f2) and one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = shingle_sets(part["text"], size)
                counts = np.diff(first)
                filled = np.flatnonzero(counts)
                prints = np.zeros((2, len(counts)), np.uint64)
                if len(filled):
                    for k in range(2):
                        prints[k, filled] = np.add.reduceat(mix(values + np.uint64(k + 1)), first[filled])
                marks, keys = signatures(values, first), np.zeros((len(counts), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys + marks[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                starts = np.arange(0, (len(counts) + 1) * BANDS, BANDS, dtype=np.int32)
                bands = pa.ListArray.from_arrays(starts, keys.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts), *[pa.array(x.view(np.int64)) for x in prints], bands], names=["doc_id", "n_shingles", "f1", "f2", "bands"]
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """node, its set as hashes, and the distinct first 16 bits of these hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = shingle_sets(part["text"], size)
                found = pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))
                short = (values >> np.uint64(48)).astype(np.uint16).view(np.int16)
                new = np.ones(len(short), bool)
                new[1:] = short[1:] != short[:-1]
                new[first[:-1][np.diff(first) > 0]] = True
                brief = pa.ListArray.from_arrays(np.r_[0, np.cumsum(new)][first].astype(np.int32), short[new])
                yield pa.RecordBatch.from_arrays([part["doc_id"], found, brief], names=["node", "shingles", "brief"])

    return docs.mapInArrow(sets, "node long, shingles array<long>, brief array<short>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least percent of their union.

    The brief sets, a quarter of the size, go first. What two of them share, and the hashes
    that fell together in one of them, is never less than what the full sets share; so only
    pairs that can't be similar go, and few others are left for the full sets.
    """
    for column in ("brief", "shingles"):
        left = sets.select(F.col("node").alias("a"), F.size("shingles").alias("m"), F.col(column).alias("x"))
        right = sets.select(F.col("node").alias("b"), F.size("shingles").alias("n"), F.col(column).alias("y"))
        shared = F.size(F.array_intersect("x", "y")) + F.least(F.col("m") - F.size("x"), F.col("n") - F.size("y"))
        both = pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
        pairs = both.where(100 * F.col("shared") >= percent * (F.col("m") + F.col("n") - F.col("shared"))).select("a", "b")
    return pairs


def _with_centre(rows: DataFrame, key: str) -> DataFrame:
    """Add the node with the most company among those with the same key."""
    return rows.withColumn("centre", F.max_by("node", F.struct("company", "node")).over(Window.partitionBy(key)))


def _links_of(groups: DataFrame) -> DataFrame:
    """The fewest links that hold the groups together."""
    return groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def _pairs(rows: DataFrame, centre: str) -> DataFrame:
    return rows.where(F.col(centre) != F.col("node")).select(F.least(centre, "node").alias("a"), F.greatest(centre, "node").alias("b"))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lists, and where each list starts."""
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return values, np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)


def _rarity(sets: DataFrame) -> np.ndarray:
    """For each cell of hashes a class that grows with the number of its shingles; 0 if there is one at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, n = np.unique(_flat(batch["shingles"])[0] >> np.uint64(64 - _CELL_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(n)], names=["cell", "n"])

    counted = sets.select("shingles").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    rows = counted.toArrow()  # as many as there are cells at most
    classes = np.zeros(1 << _CELL_BITS, np.uint8)
    classes[rows["cell"].to_numpy()] = np.minimum(11 * np.log2(rows["n"].to_numpy()), 255)
    return classes


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set: shingle, node, size (of the set) and place (from the rarest, 0).

    In one order of all shingles, two sets that share percent of their union share one of
    these. Any order will do; with rare ones first few sets meet. Those that no other set
    has are left out where that is known.
    """
    classes = _rarity(sets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = _flat(batch["shingles"])
            rank = classes[values >> np.uint64(64 - _CELL_BITS)].astype(np.uint64)
            keys = (rank << np.uint64(56)) | (values & np.uint64(2**56 - 1))
            for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
                keys[start:stop].sort()
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(keys)) - first[owner]
            at = np.flatnonzero((place <= sizes[owner] - -(-percent * sizes[owner] // 100)) & (keys >> np.uint64(56) > 0))
            node = batch["node"].take(pa.array(owner[at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at].view(np.int64)), node, pa.array(sizes[owner[at]]), pa.array(place[at])], names=["shingle", "node", "size", "place"]
            )

    return sets.select("node", "shingles").mapInArrow(choose, "shingle long, node long, size long, place long")


def _pairs_apart(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different groups that share a listed shingle and can be similar.

    The smaller set of a pair must have the shingle at an earlier place (early) than the
    larger one. What a shingle's largest group has is joined with the others only, so no
    group is joined with itself.
    """
    early = (100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")
    rows = rare.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).withColumn("early", early)
    sizes = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    shared = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"), F.max("early").alias("any"))
    rows = stored(rows.join(shared.where("groups > 1 and any").select("shingle", "main"), "shingle").withColumn("rest", F.col("component") != F.col("main")).drop("main"))
    small = rows.where("early").select("shingle", "rest", *[F.col(c).alias(f"{c}_a") for c in ("node", "size", "place", "component")])
    reach = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))  # no more can be shared
    alike = (F.col("size_a") <= F.col("size")) & (F.col("component_a") != F.col("component")) & ((100 + percent) * reach >= percent * (F.col("size_a") + F.col("size")))
    met = [small.where(a).drop("rest").join(rows.where(b), "shingle").where(alike) for a, b in (("rest", "true"), ("not rest", "rest"))]
    return met[0].unionByName(met[1]).select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least percent of their union.

    Returns per row doc_id, n_shingles (the size of its set), component_id (the smallest
    doc_id that it is linked to, directly or not, or its own) and kept (whether that is
    its own). Documents without words are linked with nothing. Rows with one doc_id count
    as one document. A null doc_id has no component and is kept. Only doc_id and text are
    read. A pair at the threshold shares a band with a chance above 0.9999999, and every
    such pair ends in one group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(_sign(texts, size))
    equal = signed.where("doc_id is not null and n_shingles > 0").groupBy("f1", "f2").agg(F.min("doc_id").alias("node"))
    alone = signed.join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    members = alone.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).repartition("bucket").distinct()
    members = members.withColumn("company", F.count("*").over(Window.partitionBy("bucket"))).where("company > 1")
    members = stored(members.withColumn("company", F.sum("company").over(Window.partitionBy("node"))))
    company = members.select("node", "company").distinct()
    sets = stored(_full_sets(texts.join(company.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), size))
    same = signed.join(equal, ["f1", "f2"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")
    links = stored(_similar(_pairs(_with_centre(members, "bucket"), "centre").distinct(), sets, percent))
    groups = components(links)
    # Finish the buckets that hold several groups.
    grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    bucket = Window.partitionBy("bucket")
    mixed = grouped.select("node", (F.min("component").over(bucket) != F.max("component").over(bucket)).alias("mixed"))
    unfinished = mixed.where("mixed").select("node").distinct()
    rare = stored(_rarest(stored(sets.join(unfinished, "node", "left_semi")), percent))
    met = _with_centre(rare.select("shingle", "node").join(company, "node"), "shingle")
    links = _links_of(groups).unionByName(stored(_similar(_pairs(met, "centre").distinct(), sets, percent)))
    groups = components(links)
    found = stored(_similar(stored(_pairs_apart(rare, groups, percent)), sets, percent))
    if not found.isEmpty():
        groups = components(_links_of(groups).unionByName(found))
    # Documents with equal sets follow the one that stood for them.
    groups = groups.select(F.col("node").alias("b"), "component")
    followed = same.unionByName(same.select(F.col("b").alias("a"), "b")).distinct().join(groups, "b", "left")
    followed = followed.select("a", F.coalesce("component", "b").alias("component"))
    rest = groups.select(F.col("b").alias("a"), "component").join(followed.select("a").distinct(), "a", "left_anti")
    found = followed.unionByName(rest).groupBy("a").agg(F.min("component").alias("component")).withColumnRenamed("a", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
