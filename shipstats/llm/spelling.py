"""Spelling variants: words that differ by one character, grouped under the most frequent one.

Every word names its three rarest bigrams, its prefix, and picks two of them that do
not overlap, its pivots.  One edit can spoil only one pivot, so of two words that are
one edit apart, one has a pivot that the other holds in its prefix.  Pivots are joined
with prefixes by position and by all that the edit, on one side of the pivot, leaves
alone: one half of that side.  What meets is checked by edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.sources.storage import stage

MIN_CHARS = 5
MIN_COUNT = 3
#: A variant's form occurs at least this many times as often.
LEAD = 2
#: Distinct words that a task counts before it hands them on.
ROOM = 300_000

#: Latin-1 bytes: A-Z lower-cased, other letters as they are, all else white space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(word, n) over all texts, words of at least ``min_chars`` characters."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = {w: n for w, n in counts.items() if len(w) >= min_chars}
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in source:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
                if len(counts) >= ROOM:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Every bigram's place when ordered from rare to frequent; as many entries as the alphabet of 90 letters has pairs."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, 2))
    counted = words.where(F.length("word") > 1).select(F.explode(F.array_distinct(pairs)).alias("gram")).groupBy("gram").count()
    return {r["gram"]: k for k, r in enumerate(counted.orderBy("count", "gram").collect())}


def prefix(word: str, ranks: dict[str, int]) -> list[int]:
    """Positions of the word's three rarest bigrams, and of those that equal the third."""
    grams = [ranks[word[k:k + 2]] for k in range(len(word) - 1)]
    last = sorted(grams)[2]
    return [k for k, rank in enumerate(grams) if rank <= last]


def pivots(word: str, places: list[int], ranks: dict[str, int]) -> tuple[int, int]:
    """The two bigrams among ``places`` that do not overlap and are rarest together.

    Goes through the places in order and keeps, for each, the rarest bigram that
    ends before it.
    """
    best, chosen, before, waiting = None, None, None, []
    for k in places:
        rank = ranks[word[k:k + 2]]
        while waiting and waiting[0][1] <= k - 2:
            before = min(before or waiting[0], waiting[0])
            waiting.pop(0)
        if before and (best is None or before[0] + rank < best):
            best, chosen = before[0] + rank, (before[1], k)
        waiting.append((rank, k))
    return chosen


def _key(side: str, at: int, *kept: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join((side, str(at), *kept))) - 2**63


def _pivot_keys(side: str, word: str, at: int) -> Iterator[int]:
    """An edit after the bigram at ``at`` leaves one half of what follows it alone."""
    after = len(word) - at - 2
    yield _key(side + "1", at, word[:at + 2 + after // 2])
    yield _key(side + "2", at, word[:at + 2], word[at + 2 + after // 2:])


def _prefix_keys(side: str, word: str, at: int) -> Iterator[int]:
    """The keys that a word of the same length, or one more or less, has for a pivot here."""
    after = len(word) - at - 2
    for half in {n // 2 for n in (after - 1, after, after + 1) if n >= 0 and n // 2 <= after}:
        yield _key(side + "1", at, word[:at + 2 + half])
    for half in {n - n // 2 for n in (after - 1, after, after + 1) if n >= 0 and n - n // 2 <= after}:
        yield _key(side + "2", at, word[:at + 2], word[len(word) - half:])


def pivot_keys(word: str, ranks: dict[str, int]) -> set[int]:
    """An edit spares the first pivot and lies after it, or spares the second and lies before it."""
    first, second = pivots(word, prefix(word, ranks), ranks)
    return {*_pivot_keys("after", word, first), *_pivot_keys("before", word[::-1], len(word) - 2 - second)}


def prefix_keys(word: str, ranks: dict[str, int]) -> set[int]:
    return {key for at in prefix(word, ranks)
            for key in (*_prefix_keys("after", word, at), *_prefix_keys("before", word[::-1], len(word) - 2 - at))}


def _keyed(words: DataFrame, keys: Callable[[str, dict[str, int]], set[int]], ranks: dict[str, int], name: str) -> DataFrame:
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                found = [list(keys(w, ranks)) for w in part.column(0).to_pylist()]
                rows = pa.array([k for k, f in enumerate(found) for _ in f], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([x for f in found for x in f], pa.int64()), *(c.take(rows) for c in part.columns)],
                                                 ["key", name, f"n_{name}"])

    return words.select("word", "n").mapInArrow(batches, f"key long, {name} string, n_{name} long")


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): all pairs of distinct ``words`` exactly one inserted, deleted or replaced character apart, once each.

    ``words`` (word, n) holds letters as :func:`letter_runs` gives them, at least 4 in each word.
    """
    ranks = bigram_ranks(words)
    # Spark takes the keys for as small a table as the words and would broadcast them.
    met = _keyed(words, pivot_keys, ranks, "p").join(_keyed(words, prefix_keys, ranks, "q").hint("merge"), "key")
    near = met.where((F.col("p") != F.col("q")) & (F.abs(F.length("p") - F.length("q")) <= 1) & (F.levenshtein("p", "q", 1) == 1))
    ordered = F.col("p") < F.col("q")
    return near.select(F.least("p", "q").alias("a"), F.when(ordered, F.col("n_p")).otherwise(F.col("n_q")).alias("n_a"),
                       F.greatest("p", "q").alias("b"), F.when(ordered, F.col("n_q")).otherwise(F.col("n_p")).alias("n_b")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from ``word`` to ``form`` end.

    Each round doubles the links that a word has followed.  Counts at least double
    with each link, so a chain of links is shorter than the count's binary digits.
    """
    found = stage(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = stage(found.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "variant-roots")
        found = further.drop("moved")
        if further.where("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, lead: float = LEAD) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each distinct word of all texts.

    Words are runs of letters with A-Z lower-cased, of at least ``min_chars`` (4 or
    more) characters and ``min_count`` occurrences.  ``n_near`` counts the words one
    character away.  ``form`` is the most frequent of them, the first in code-point
    order among equals, if it occurs ``lead`` times as often (2 or more); else null.  ``root`` is
    where the forms lead in the end, the word itself if it has none.  A null or empty
    text has no words; without words the table is empty.  Columns other than text are
    ignored, and repeated rows count each time.
    """
    if min_chars < 4 or lead < 2:
        raise ValueError("words need 4 characters or more, and forms twice the count or more")
    words = stage(word_counts(docs, min_chars).where(F.col("n") >= min_count), "words")
    pairs = near_pairs(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("form"), F.col("n_b").alias("form_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("form"), F.col("n_a").alias("form_n")))).alias("near")).select("near.*")
    best = pairs.groupBy("word").agg(F.count("form").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    has_form = -F.col("best.col1") >= lead * F.col("n")
    known = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.col1")).alias("form_n")), "variants")
    return known.join(roots(known.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
