"""Labelled examples for the secret scanner, made up and set into real texts.

Keys are random characters of several alphabets and lengths, some with a prefix as
services give them.  Harmless strings of the same shape are ids, numbers, dates,
slugs, file names and identifiers.  None of them was ever in use.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

import numpy as np

_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
              string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789ABCDEF", string.ascii_letters)
_PREFIXES = ("ghp_", "sk-", "xoxb-", "pk_live_", "glpat-", "key-", "npm_", "SG-")
_LEADS = ("key", "credential", "use", "auth:", "bearer", "login", "with", "is", "=", "id", "order", "see", "file", "at", "ref", "number")

Random = np.random.Generator


def _drawn(alphabet: str, n: int, rng: Random) -> str:
    return "".join(np.array(list(alphabet))[rng.integers(0, len(alphabet), n)])


def made_up_key(rng: Random) -> str:
    prefix = str(rng.choice(_PREFIXES)) if rng.random() < 0.25 else ""
    return prefix + _drawn(_ALPHABETS[rng.integers(len(_ALPHABETS))], int(rng.choice((16, 20, 24, 32, 36, 40, 48, 64))), rng)


def _date(rng: Random) -> str:
    return f"{rng.integers(1990, 2040)}-{rng.integers(1, 13):02d}-{rng.integers(1, 29):02d}"


def made_up_harmless(words: list[str], rng: Random) -> str:
    """A string of a key's shape that is none; ``words`` are ordinary words."""
    def some(n: int) -> list[str]:
        return [words[k] for k in rng.integers(0, len(words), n)]

    kinds: list[Callable[[], str]] = [
        lambda: str(uuid.UUID(bytes=rng.bytes(16))),
        lambda: f"{rng.choice(['ORD', 'INV', 'SHP', 'PO', 'REF', 'TKT'])}-{rng.integers(10**10, 10**14)}",
        lambda: f"{rng.choice(['order', 'invoice', 'batch', 'ISBN', 'DE', 'GB'])}{rng.integers(10**12, 10**17)}",
        lambda: f"{_date(rng)}T{rng.integers(24):02d}-{rng.integers(60):02d}-{rng.integers(60):02d}Z",
        lambda: f"{_date(rng)}-" + "-".join(some(3)),
        lambda: "-".join([*some(4), str(rng.integers(1, 3000))]),
        lambda: "_".join([*some(3), f"v{rng.integers(1, 40)}"]),
        lambda: "/".join([*some(4), f"{some(1)[0]}{rng.integers(1, 100)}"]),
        lambda: "".join([some(1)[0].lower(), *(w.capitalize() for w in some(4))]),
        lambda: "".join(w.capitalize() for w in some(4)) + str(rng.integers(1, 3000)),
    ]
    return kinds[rng.integers(len(kinds))]()


def examples(texts: list[str], n: int, accepted: Callable[[str], bool], seed: int = 11) -> list[tuple[str, int, int, int]]:
    """``n`` keys labelled 1 and ``n`` harmless strings labelled 0 as (text, start, end, label), each between words of one of ``texts``.

    Only strings that ``accepted`` takes are used.  Texts without words of ASCII letters give no examples.
    """
    rng = np.random.default_rng(seed)
    words = sorted({w for text in texts for w in text[:2000].split() if w.isascii() and w.isalpha() and len(w) > 2})
    found = []
    for label in (1, 0) if words else ():
        while len(found) < n * (2 - label):
            value = made_up_key(rng) if label else made_up_harmless(words, rng)
            if not accepted(value):
                continue
            text = texts[rng.integers(len(texts))]
            at = text.find(" ", int(rng.integers(len(text)))) + 1
            lead = f"{rng.choice(_LEADS)} " if rng.random() < 0.5 else ""
            before, after = text[max(0, at - 40):at] + lead, " " + text[at:at + 20]
            found.append((before + value + after, len(before), len(before) + len(value), label))
    return found
