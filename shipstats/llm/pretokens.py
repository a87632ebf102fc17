"""Words of byte-level BPE: the split pattern applied to whole arrays of characters, and a word encoder.

The pattern that comes with the vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

makes a word of each run of letters, of numbers or of other characters, with one
space before it.  Where such runs begin can be told from neighbouring characters
alone, which numpy does for a whole text at once.  Each distinct word then needs
its byte pairs merged only once.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = range(4)
#: Never part of UTF-8, so it can part words.
_CUT = 0xFF
_SUFFIXES = ("re", "ve", "ll", "s", "t", "m", "d")


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        kinds[[ord(c) for c in regex.findall(pattern, everything)]] = kind
    return kinds


def split(texts: list[str]) -> tuple[list[bytes], list[int]]:
    """The words of all texts as UTF-8, one text after the other, and how many words each text has."""
    text = "".join(texts)
    if not text:
        return [], [0] * len(texts)
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = raw if len(raw) == len(text) else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    opens = (ends - sizes)[sizes > 0]
    kind = np.take(_classes(), chars)
    starts = np.empty(len(kind), bool)
    starts[0] = True
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts[opens] = True
    # the last character of white space before a word parts from the rest; a plain space joins the word
    blank = kind == SPACE
    last = np.flatnonzero(blank[:-1] > blank[1:])
    if len(opens) > 1:
        last = last[~np.isin(last + 1, opens)]
    starts[last] = True
    starts[last[chars[last] == 32] + 1] = False
    if "'" in text:
        _part_contractions(text, np.flatnonzero((chars == 39) & starts), ends, starts)
    first = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(first, ends), prepend=0).tolist()
    if chars is not raw:
        first = np.flatnonzero((raw & 0xC0) != 0x80)[first]
    return np.insert(raw, first[1:], _CUT).tobytes().split(b"\xff"), counts


def _part_contractions(text: str, apostrophes: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> None:
    """An apostrophe that begins a word makes a word with a contraction's letters after it."""
    for k, end in zip(apostrophes.tolist(), ends[np.searchsorted(ends, apostrophes, "right")].tolist(), strict=True):
        suffix = next((s for s in _SUFFIXES if text.startswith(s, k + 1, end)), None)
        if suffix:
            starts[k + 1] = False
            if k + 1 + len(suffix) < end:
                starts[k + 1 + len(suffix)] = True


@lru_cache(2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class WordEncoder(dict):
    """Ids of words, each packed as little-endian unsigned 32-bit integers.

    A word is encoded when first asked for and kept; when ``room`` words are kept, they are forgotten.
    """

    def __init__(self, path: str, room: int = 400_000):
        super().__init__()
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
        self._room = room

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self._room:
            self.clear()
        ids = array("I", self._encoding.encode_ordinary(word.decode())).tobytes()
        self[word] = ids
        return ids


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; later batches and tasks find the words of earlier ones."""
    return WordEncoder(path)
