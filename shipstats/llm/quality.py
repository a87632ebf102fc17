"""Text quality by weak supervision: rules vote, and their accuracies are learned from how they agree.

Each rule calls a text good or bad or abstains.  No labels are needed:
expectation-maximisation estimates how often each rule votes "good" on good and on
bad texts, and from these the probability that a text is good.  Only counts of vote
patterns, at most 3 to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A text with fewer words fails, as does one with more than this percentage of its words in repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A text goes when it is good with less than this probability; in doubt it stays.
MIN_GOOD = 0.2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_ended_lines", "n_upper", "n_letters", "n_top_word", "n_distinct_words", "n_echoes")


class _Numbering(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


_FACTORS = np.random.default_rng(11).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(numbers: np.ndarray) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice; ``numbers`` names the words."""
    n = len(numbers) - WINDOW + 1
    if n < 2:
        return 0
    mixed = numbers.astype(np.uint64)
    hashes = sum(mixed[k:k + n] * _FACTORS[k] for k in range(WINDOW))
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    # equal windows have equal hashes; the few that do are compared in full
    starts = np.flatnonzero(np.isin(hashes, twice))
    windows = [numbers[k:k + WINDOW].tobytes() for k in starts.tolist()]
    counts = Counter(windows)
    covered = np.zeros(len(numbers) + 1, np.int64)
    for start, window in zip(starts.tolist(), windows, strict=True):
        if counts[window] > 1:
            covered[start] += 1
            covered[start + WINDOW] -= 1 if start + WINDOW <= len(numbers) else 0
    return int((np.cumsum(covered)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; words are parted by ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    numbering = _Numbering()
    numbers = np.fromiter(map(numbering.__getitem__, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = np.frombuffer(raw, np.uint8)
    upper = int(((letters >= 65) & (letters <= 90)).sum())
    lower = int(((letters >= 97) & (letters <= 122)).sum())
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(numbers), len(lines), sum(line.rstrip()[-1:] in b".!?\"':" for line in lines), upper, upper + lower,
        int(np.bincount(numbers).max()) if words else 0, len(numbering),
        int((numbers[1:] == numbers[:-1]).sum()))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``MEASURES``; earlier columns of these names are replaced."""
    docs = docs.drop(*MEASURES)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.array([measure(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values.T)], [*batch.schema.names, *MEASURES])

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES)]))


def _share(count: str, of: str) -> Column:
    return F.col(count) / F.greatest(F.col(of), F.lit(1))


@dataclass(frozen=True)
class Rule:
    """Votes 1 (good) where ``good`` holds, -1 where ``bad`` does, else 0 (abstains)."""

    name: str
    good: Column
    bad: Column

    def vote(self) -> Column:
        return F.when(F.col("n_words") < MIN_WORDS, 0).when(self.good, 1).when(self.bad, -1).otherwise(0)


def default_rules() -> list[Rule]:
    symbols, repeats, ended = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words"), _share("n_ended_lines", "n_lines")
    upper, top, echoes = _share("n_upper", "n_letters"), _share("n_top_word", "n_words"), _share("n_echoes", "n_words")
    length, distinct = _share("word_chars", "n_words"), _share("n_distinct_words", "n_words")
    return [
        Rule("few symbols", symbols < 0.02, symbols > 0.1),
        Rule("little repetition", repeats < 0.05, repeats > 0.15),
        Rule("lines end as sentences", ended > 0.95, ended < 0.7),
        Rule("few capitals", upper < 0.15, upper > 0.3),
        Rule("no dominant word", top < 0.12, top > 0.2),
        Rule("words of common length", length.between(3, 7), ~length.between(2.5, 7.5)),
        Rule("varied words", distinct > 0.5, distinct < 0.3),
        Rule("no echoed words", echoes < 0.05, echoes > 0.2),
    ]


@dataclass(frozen=True)
class RuleModel:
    """``good`` is the share of good texts; ``rates[rule][vote + 1]`` is how often the rule votes so on (good, bad) texts."""

    good: float
    rates: tuple[tuple[tuple[float, float], ...], ...]

    def probability(self, rules: list[Rule]) -> Column:
        """The probability that a text is good, given its votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, rates in zip(rules, self.rates, strict=True):
            down, none, up = (math.log(on_good / on_bad) for on_good, on_bad in rates)
            odds = odds + F.when(rule.vote() == 1, up).when(rule.vote() == -1, down).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, turns: int = 200) -> RuleModel:
    """Expectation-maximisation over vote patterns (rows of ``votes``) that occur ``counts`` times.

    Texts go bad in different ways that seldom meet in one text, so it starts from
    the guess that one bad vote is enough.  From there a rule that others contradict
    loses its weight.  One vote of each kind is added to every rule's counts, so no rate reaches 0 or 1.
    """
    good = np.where((votes == -1).any(axis=1), 0.1, 0.9)
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    share, rates = 0.5, np.zeros((votes.shape[1], 3, 2))
    for _ in range(turns):
        weights = np.stack([counts * good, counts * (1 - good)], axis=1)
        seen = np.einsum("prv,pc->rvc", cast, weights) + 1
        before, rates = rates, seen / seen.sum(axis=1, keepdims=True)
        share = float((weights[:, 0].sum() + 1) / (counts.sum() + 2))
        logs = np.einsum("prv,rvc->pc", cast, np.log(rates)) + np.log([share, 1 - share])
        good = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -500, 500)))
        if np.abs(rates - before).max() < 1e-9:
            break
    return RuleModel(share, tuple(tuple((float(a), float(b)) for a, b in rule) for rule in rates))


def fit(measures: DataFrame, rules: list[Rule]) -> RuleModel:
    """The rules' accuracies over all rows of ``measures`` (see ``measured``)."""
    votes = [rule.vote().cast("int").alias(f"v{k}") for k, rule in enumerate(rules)]
    patterns = measures.select(*votes).groupBy(*(f"v{k}" for k in range(len(rules)))).count().collect()
    table = np.array([tuple(r) for r in sorted(patterns)], np.int64).reshape(-1, len(rules) + 1)
    return learn_accuracies(table[:, :-1], table[:, -1].astype(float))


def judged(measures: DataFrame, model: RuleModel, rules: list[Rule]) -> DataFrame:
    """``measures`` with ``base_failed``, ``p_good`` and ``kept``.

    A text fails outright with fewer than ``MIN_WORDS`` words (null and empty texts
    too) or more than ``MAX_REPEAT_PERCENT`` of its words in repeated windows; any
    other is kept unless the rules make it good with a probability below ``MIN_GOOD``.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measures.withColumn("base_failed", failed).withColumn("p_good", model.probability(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_GOOD)))
