"""Minimal perfect hashing: n known keys to the numbers 0 to n - 1 in a few bits per key.

Keys go through levels of bit arrays.  On each level a key that hits a bit alone
keeps it; keys that collide go on to the next level, hashed anew.  A key's number
is the count of set bits before its own.  A key outside the known set gets some
number or none, so callers keep a fingerprint per number to tell it apart.
"""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a level per key that reaches it.
LOAD = 2


def _position(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 % 2**64)) * _SPREAD
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD
    return ((mixed >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """Bit arrays of the levels for distinct 64-bit keys."""
    levels = []
    while len(keys):
        hit = _position(keys, len(levels), bits := -(-len(keys) * LOAD // 8) * 8)
        alone = np.bincount(hit, minlength=bits) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[hit]]
    return levels


def lookup(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for a key that no level holds."""
    found = np.full(len(keys), -1, np.int64)
    todo, before = np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        taken = np.unpackbits(np.frombuffer(packed, np.uint8))
        rank = np.cumsum(taken)
        hit = _position(keys[todo], level, len(taken))
        own = taken[hit] == 1
        found[todo[own]] = before + rank[hit[own]] - 1
        todo, before = todo[~own], before + int(rank[-1])
    return found
