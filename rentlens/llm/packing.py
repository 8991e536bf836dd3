"""Pack tokenised documents into training sequences of a fixed length.

Document lengths are rounded up to a coarse grid. All ways of filling a window
with up to four grid lengths form the columns of a matrix, and a non-negative
least-squares fit against the histogram of lengths says how often to use each.
The counts are rounded down, what is left over is packed greedily, and the small
gaps are filled by cutting up the last few sequences. The tail of a block is cut
into powers of two, so no sequence needs padding.

Documents are packed where they are read, in blocks of bounded size. Nothing is
shuffled, and one task never holds more than a block and its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tokens import byte_tokenizer
from rentlens.llm.words import slices

GRID = 32
BLOCK_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def window_fillings(grid: int = GRID, parts: int = 4) -> np.ndarray:
    """Every multiset of up to parts lengths with sum grid: one column of counts each."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int, most: int) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < parts:
            for length in range(min(left, most), 0, -1):
                extend([*chosen, length], left - length, length)

    extend([], grid, grid)
    return np.stack([np.bincount(x, minlength=grid + 1)[1:] for x in found], axis=1).astype(float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise |a x - b| over x >= 0 with the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-8 * max(1.0, b.max()):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-12))
            x = x + step * (trial - x)
            used &= x > 1e-10
            x[~used] = 0
            if not used.any():
                break
    return x


_FILLINGS = window_fillings()


def pack_lengths(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token once.

    Each sequence is exactly full, but for the last ones, whose lengths are
    distinct powers of two.
    """
    full, open_, bins = [], [], [[] for _ in range(GRID + 1)]
    unit = -(-window // GRID)
    for doc, length in enumerate(lengths):
        whole = length - length % window
        full += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            bins[-(-(length - whole) // unit)].append((doc, whole, length - whole))
    counts = np.array([len(x) for x in bins[1:]], float)
    if counts.any():
        repeats = np.floor(non_negative_least_squares(_FILLINGS, counts) + 1e-6).astype(int)
        for k in np.flatnonzero(repeats):
            sizes = np.repeat(np.arange(1, GRID + 1), _FILLINGS[:, k].astype(int))
            need = np.bincount(sizes, minlength=GRID + 1)
            for _ in range(repeats[k]):
                if any(len(bins[s]) < need[s] for s in set(sizes.tolist())):
                    break
                open_.append([bins[s].pop() for s in sizes.tolist()])
    room: list[list[list]] = [[] for _ in range(window + 1)]
    for piece in sorted((p for x in bins for p in x), key=lambda p: -p[2]):  # best fit, longest first
        free = next((r for r in range(piece[2], window) if room[r]), None)
        target = room[free].pop() if free else []
        if not free:
            open_.append(target)
            free = window
        target.append(piece)
        room[free - piece[2]].append(target)
    gaps = [[window - sum(p[2] for p in x), x] for x in open_]
    gaps.sort(key=lambda g: g[0])
    loose: list[tuple[int, int, int]] = []
    at = 0
    while at < len(gaps):
        gap, pieces = gaps[at]
        while gap:
            if not loose:
                if at == len(gaps) - 1:
                    break
                loose = gaps.pop()[1]
            doc, start, length = loose.pop()
            part = min(gap, length)
            pieces.append((doc, start, part))
            if length > part:
                loose.append((doc, start + part, length - part))
            gap -= part
        if gap:
            break
        full.append(pieces)
        at += 1
    loose += [p for _, pieces in gaps[at:] for p in pieces]
    left = sum(p[2] for p in loose)
    while left:
        size = min(window, 1 << (left.bit_length() - 1))
        pieces, gap = [], size
        while gap:
            doc, start, length = loose.pop()
            part = min(gap, length)
            pieces.append((doc, start, part))
            if length > part:
                loose.append((doc, start + part, length - part))
            gap -= part
        full.append(pieces)
        left -= size
    return full


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise every text, end it with end_id and pack the ids into sequences.

    Returns one row per piece: doc_id, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids (little-endian unsigned
    32-bit). A null or empty text is the end id alone. Rows with a null or repeated
    doc_id are packed like any other. Only doc_id and text are read. A sequence is
    window ids long or a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_tokenizer(tokenizer), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 32
        names: list = []
        ids: list[bytes] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            lengths = [len(x) // 4 for x in ids]
            sequences = pack_lengths(lengths, window)
            for at in range(0, len(sequences), 500):
                rows = []
                for pieces in sequences[at : at + 500]:
                    offset = 0
                    for doc, start, length in pieces:
                        rows.append((names[doc], start, length, lengths[doc], sequence, offset, ids[doc][4 * start : 4 * (start + length)]))
                        offset += length
                    sequence += 1
                kinds = [*[pa.int64()] * 6, pa.binary()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for part in slices(batch, "text"):
                found = [x + end for x in encoder.encode(part["text"].fill_null("").to_pylist())]
                names += part["doc_id"].to_pylist()
                ids += found
                held += sum(map(len, found)) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    names, ids, held = [], [], 0
        if ids:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
