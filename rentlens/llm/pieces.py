"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A word's characters start as symbols. An agenda holds the adjacent pairs that form
a known piece, best score first and leftmost among equals; the best pair is merged
and its new neighbours join the agenda, until no pair is left. Characters without
a piece become bytes. Words never merge across a space that follows another
character, nor across a line end, so each distinct word is encoded once per Python
worker. Every newly encoded word is compared with the sentencepiece library, a
batch at a time, and a difference stops the job.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentlens.llm.words import slices

_MOST_WORDS = 700_000  # words kept per worker; later ones are encoded again each time
_LONG_WORD = 200  # letters; longer words are merged one by one
_NONE = 1 << 40
_SPACE = "▁"
_WORD = re.compile(r"\n?[^ \n]+|\n| +[^ \n]*")
ENCODED = "doc_id long, n_tokens long, ids string, decoded string"


class PieceTokenizer:
    """A merge-type vocabulary without text normalisation."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        scores = {}
        for i in range(library.get_piece_size()):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)):
                scores[library.id_to_piece(i)] = library.get_score(i)
        if any("\n" in x or _SPACE in x.lstrip(_SPACE) for x in scores):
            raise ValueError("pieces across words or lines are not supported")
        self.ids = [library.piece_to_id(x) for x in scores]
        symbols = {x: k for k, x in enumerate(scores)}
        for x in sorted({c for piece in scores for c in piece}.difference(symbols)):
            symbols[x] = len(symbols)
        self.symbols = len(symbols)
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        # A character's symbol; one that no piece holds gets a number of its own.
        self.characters = np.arange(0x110000, dtype=np.int64) + self.symbols
        for x, k in symbols.items():
            if len(x) == 1:
                self.characters[ord(x)] = k
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for x, score in scores.items():
            for cut in range(1, len(x)):
                if x[:cut] in symbols and x[cut:] in symbols:
                    pairs[symbols[x[:cut]] << 32 | symbols[x[cut:]]] = (order[score], symbols[x])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merges = np.array([pairs[k][0] << 20 | pairs[k][1] for k in self.pairs.tolist()], np.int64)
        self.by_pair = pairs
        self._known: dict[str, bytes] = {}
        self.decimal = [str(i) for i in range(library.get_piece_size())]

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged symbol of each pair; _NONE where it is no piece."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merges[at], _NONE)

    def merge_long(self, word: str) -> tuple[int, ...]:
        """Ids of one word, from a heap of pairs; pairs that a merge has changed are passed over."""
        symbols = self.characters[np.frombuffer(word.replace(" ", _SPACE).encode("utf-32-le"), "<u4")].tolist()
        size, agenda = len(symbols), []
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                pair = symbols[at] << 32 | symbols[after[at]]
                if pair in self.by_pair:
                    heapq.heappush(agenda, (self.by_pair[pair][0], at, pair))

        for at in range(size):
            offer(at)
        while agenda:
            _, at, pair = heapq.heappop(agenda)
            gone = after[at]
            if symbols[at] < 0 or gone >= size or symbols[at] << 32 | symbols[gone] != pair:
                continue
            symbols[at], symbols[gone] = self.by_pair[pair][1], -1
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return self._to_ids(tuple(x for x in symbols if x >= 0))

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word. All words are merged side by side, one pair each at a time."""
        found: list[tuple[int, ...]] = [()] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words).replace(" ", _SPACE)
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(words)), sizes)
        agenda = np.full(len(symbols), _NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        agenda[inside] = self._agenda(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            places = np.arange(len(symbols))
            best = np.minimum.reduceat((agenda >> 20) << 32 | places, first)  # leftmost among equals
            ended = best >> 32 == _NONE >> 20
            if ended.any():
                sizes = np.diff(np.r_[first, len(symbols)])
                over = np.repeat(ended, sizes)
                done, cuts = symbols[over].tolist(), np.r_[0, np.cumsum(sizes[ended])].tolist()
                for word, start, stop in zip(owner[first[ended]].tolist(), cuts, cuts[1:]):
                    found[word] = tuple(done[start:stop])
                moved = np.cumsum(over)
                best = best[~ended] & 0xFFFFFFFF
                best -= moved[best]
                symbols, owner, agenda = symbols[~over], owner[~over], agenda[~over]
            else:
                best &= 0xFFFFFFFF
            if not len(symbols):
                break
            symbols[best] = agenda[best] & 0xFFFFF
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            best -= np.arange(len(best))
            symbols, owner, agenda = symbols[keep], owner[keep], agenda[keep]
            changed = np.concatenate([best, best[best > 0] - 1])
            agenda[changed] = _NONE
            changed = changed[changed < len(symbols) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            agenda[changed] = self._agenda(symbols[changed], symbols[changed + 1])
        return [self._to_ids(x) for x in found]

    def _to_ids(self, symbols: tuple[int, ...]) -> tuple[int, ...]:
        if max(symbols) < len(self.ids):
            return tuple([self.ids[x] for x in symbols])
        ids: list[int] = []
        for x in symbols:
            if x < len(self.ids):
                ids.append(self.ids[x])
            else:
                letter = chr(x - self.symbols) if x >= self.symbols else chr(int(np.flatnonzero(self.characters == x)[0]))
                ids += [self.bytes[b] for b in letter.encode()]
        return tuple(ids)

    def _learn(self, words: list[str]) -> None:
        # The library puts a space before a text: leave out a word's own, or the extra id.
        theirs = self.library.encode([word.removeprefix(" ") for word in words], num_threads=1)
        short = iter(self.merge([word for word in words if len(word) <= _LONG_WORD]))
        for word, other in zip(words, theirs):
            ids = next(short) if len(word) <= _LONG_WORD else self.merge_long(word)
            if ids != tuple(other if word[0] == " " else other[1:]) and word != " ":
                raise ValueError(f"the library encodes {word!r} differently")
            self._known[word] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[tuple[str, list[int]]]:
        """For each text its ids with the end id, as decimal text and as a list."""
        known, parts = self._known, [self._words(text) for text in texts]
        found = [list(map(known.get, words)) for words in parts]
        gaps = [k for k, x in enumerate(found) if None in x]
        new = list({word for k in gaps for word, x in zip(parts[k], found[k]) if x is None})
        for at in range(0, len(new), 50_000):
            self._learn(new[at : at + 50_000])
        for k in gaps:
            found[k] = [known[word] for word in parts[k]]
        if len(known) > _MOST_WORDS:
            for word in new:
                del known[word]
        out = []
        for words in found:
            ids = np.frombuffer(b"".join(words), "<u4").tolist()
            ids.append(self.end)
            out.append((" ".join([self.decimal[i] for i in ids]), ids))
        return out

    @staticmethod
    def _words(text: str) -> list[str]:
        if not text:
            return []
        text = " " + text.replace(_SPACE, " ")
        if "  " in text or "\0" in text:
            return _WORD.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


@functools.cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per file and Python worker."""
    return PieceTokenizer(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text with an end id, and decode the ids again.

    Returns per row doc_id, n_tokens, ids (decimal, joined by one space) and decoded.
    A null or empty text is the end id alone. Rows with a null or repeated doc_id
    are encoded like any other. Only doc_id and text are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                found = tokenizer.encode(part["text"].fill_null("").to_pylist())
                decoded = [tokenizer.library.decode(ids) for _, ids in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(ids) for _, ids in found], pa.int64()), pa.array([x for x, _ in found]), pa.array(decoded)],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)
