"""Words and rolling word hashes of whole Arrow text columns, with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13. UTF-8
never uses these bytes inside a character, so texts are split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 18  # bytes hashed at a time; bounds the working memory

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS = powers(_BASE, 2 * _BLOCK)
_INVERSES = powers(_BASE_INVERSE, 2 * _BLOCK)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]; starts and ends ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + _BLOCK, "right")))
        span = int(ends[to - 1] - origin)
        up = _POWERS if span < len(_POWERS) else powers(_BASE, span + 1)
        down = _INVERSES if span < len(_INVERSES) else powers(_BASE_INVERSE, span + 1)
        total = np.zeros(span + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + span]] * up[:span], out=total[1:])
        first, last = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = mix((total[last] - total[first]) * down[first])
        at = to
    return out


@dataclass
class Words:
    """The words of several texts, in order.

    data holds the bytes of all texts; word i covers data[starts[i]:ends[i]], and
    text t owns the words first[t]:first[t + 1] and the bytes bounds[t]:bounds[t + 1].
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; a null text has none. lower turns A-Z into a-z first."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    gap = _SEPARATOR[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = ~gap[edges]
    finishes = ~gap
    finishes[:-1] &= gap[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finishes[last] = ~gap[last]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets), offsets)


def sequence_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size words inside one text.

    Returns the hashes and, for each, the index of its first word.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k : len(words) - size + 1 + k]
    inside = np.ones(len(total), bool)
    for back in range(1, size):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < len(total))]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about size bytes of text each, one row at least."""
    lengths = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = int(lengths[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(lengths, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to
