"""Benchmark passages in a corpus: one Aho-Corasick automaton over all test items scans each text once.

Texts and items are brought to the same form: words of letters and digits, A-Z
lower-cased.  Each word of the items becomes one symbol, so that a window of words is
a short string of symbols and the automaton has one node per word, not per character.
Places found among the words are mapped back to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.sources.storage import stage

WINDOW = 10
#: Item words in one automaton (about 100 bytes each for every window they begin); more items are searched in turns.
MAX_WORDS = 200_000

#: UTF-8 bytes: A-Z lower-cased; digits, letters and all beyond ASCII as they are; the rest white space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Stands for words that no item holds.
_OTHER = "\0"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


class ItemFinder:
    """Finds every window of ``window`` words of the items (a shorter item is one window) in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self._symbols: dict[bytes, str] = {}
        self._automaton = ahocorasick.Automaton()
        owners: dict[str, set] = {}
        for item_id, text in items:
            words = "".join(self._symbols.setdefault(w, chr(len(self._symbols) + 1 + 2048 * (len(self._symbols) >= 0xD7FF))) for w in normal_words(text))
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[k:k + window], set()).add(item_id)
        for words, ids in owners.items():
            self._automaton.add_word(words, (len(words), tuple(ids)))
        if owners:
            self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a window, and the ids of the windows' items."""
        hit, ids = np.zeros(len(words) + 1, np.int64), set()
        if len(self._automaton):
            for last, (length, items) in self._automaton.iter("".join(map(self._symbols.get, words, repeat(_OTHER)))):
                hit[last + 1 - length] += 1
                hit[last + 1] -= 1
                ids.update(items)
        return np.cumsum(hit[:-1]) > 0, ids


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Characters of the original text from the first to the last word of each run of hit words."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).tolist()
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _again(text: str, spans: list[dict[str, int]]) -> np.ndarray:
    starts = np.array([m.start() for m in _WORD.finditer(text)])
    hit = np.zeros(len(starts), bool)
    for span in spans:
        hit |= (starts >= span["start"]) & (starts < span["end"])
    return hit


_FOUND = "n_words long, n_hit long, spans array<struct<start: int, end: int>>, items array<string>"
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]


def _scanned(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int, kept: list[str]) -> DataFrame:
    """The columns ``kept`` and those of _FOUND after a search for ``items``; adds to what an earlier turn found."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    continued = "spans" in docs.columns

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(shared.value, window)
        for batch in source:
            rows = []
            for k, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                words = normal_words(text)
                hit, ids = finder.find(words)
                if continued and (earlier := batch.column("spans")[k].as_py()):
                    hit |= _again(text, earlier)
                    ids.update(batch.column("items")[k].as_py())
                n_hit = int(hit.sum())
                rows.append((len(words), n_hit, _spans(text, hit) if n_hit else [], sorted(ids - {None})))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(_TYPES))],
                                             [*kept, "n_words", "n_hit", "spans", "items"])

    return docs.mapInArrow(batches, ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept), _FOUND]))


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items) for every row of ``docs``.

    A word is hit if it lies in a run of ``window`` words that some row of ``items``
    (item_id, text) has too; an item of fewer words must occur whole.  ``spans`` are the
    hit runs as characters of the text, end exclusive; ``items`` the sorted, distinct
    ids found.  An item without an id marks words but is not listed; one without words
    is never found, and a null or empty text has no words.  Repeated rows of ``docs``
    are searched each; its other columns are ignored.

    The items are searched in turns of about ``max_words`` words, each small enough to
    send to every task; a usual benchmark takes one.  An item longer than that makes a
    longer turn.
    """
    texts = docs.select("doc_id", "text")
    sized = items.select(F.col("item_id").cast("string").alias("item_id"), "text", (F.length("text") / 2 + 1).alias("words"))
    turns = int((sized.agg(F.sum("words")).first()[0] or 0) // max_words) + 1
    dealt = stage(sized.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)).alias("turn")), "items") if turns > 1 else sized
    for turn in range(turns - 1):
        chosen = dealt.where(F.col("turn") == turn).select("item_id", "text").collect()
        texts = stage(_scanned(texts, [tuple(r) for r in chosen], window, ["doc_id", "text"]), "passages")
    last = dealt.where(F.col("turn") == turns - 1) if turns > 1 else dealt
    return _scanned(texts, [tuple(r) for r in last.select("item_id", "text").collect()], window, ["doc_id"])
