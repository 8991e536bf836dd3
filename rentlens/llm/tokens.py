"""Byte-level BPE token ids of whole texts, with each distinct word encoded once.

Byte-level BPE never merges across the start of a run of white space, so a text's
ids are those of its words (with the white space before them) put together. Each
Python worker keeps the words it has seen, which spares most of the encoding.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import tiktoken

_MOST_WORDS = 250_000  # words kept per worker, some 45 MB; later ones are encoded again each time
_SPACES = "\t\r\x0b\x0c\x85\xa0                　"
# How byte-level vocabularies of this kind cut a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("name the folder of the vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def split_before_space(text: str) -> list[str]:
    """Cut a text before each run of white space; joined, the parts give the text."""
    runs = "  " in text or "\n\n" in text or " \n" in text or "\n " in text or "\0" in text
    if runs or any(c in text for c in _SPACES):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _byte_marks() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    marks = {chr(b): b for b in plain}
    marks.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)})
    return marks


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizers file.

    The file's merges must be in the order of their ids, as is usual; words are then
    encoded by tiktoken from the same vocabulary, which is several times faster.
    The file's added tokens, such as an end mark, keep their own ids within a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary, marks = described["model"]["vocab"], _byte_marks()
        merges = [x.split(" ") if isinstance(x, str) else x for x in described["model"]["merges"]]
        if any(vocabulary[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError(f"{path}: the merges are not in the order of their ids")
        ranks = {bytes(marks[c] for c in piece): i for piece, i in vocabulary.items() if i < 256 + len(merges)}
        encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._known = _KnownWords(encoding.encode_ordinary)
        added = described.get("added_tokens") or []
        if any(x.get(flag) for x in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        self._added = {x["content"]: array("I", [x["id"]]).tobytes() for x in added}
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(longest_first)})") if added else None

    def _encode_with_added(self, text: str) -> bytes:
        parts = self._cut.split(text)
        return b"".join(self._added[x] if k % 2 else b"".join(map(self._known.__getitem__, split_before_space(x))) for k, x in enumerate(parts) if x)

    def encode(self, texts: list[str]) -> list[bytes]:
        find, cut = self._known.__getitem__, self._cut
        return [self._encode_with_added(text) if cut and cut.search(text) else b"".join(map(find, split_before_space(text))) for text in texts]


class _KnownWords(dict):
    """Ids of the words seen so far; a new word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(word)).tobytes()
        if len(self) < _MOST_WORDS:
            self[word] = ids
        return ids


@functools.cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per file and Python worker."""
    return ByteTokenizer(path)
