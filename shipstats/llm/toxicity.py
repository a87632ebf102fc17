"""Toxicity scores from a learned lexicon, misspellings and the context of each hit.

Terms are learned from labelled texts: words, or beginnings of words, that stand
mostly in toxic ones.  In a text, a term counts by how sure it is (never used in clean
texts, misspelled, or used there at times) and by its surroundings: inside quotation
marks or next to a word that reports speech it is likely quoted, otherwise it is abuse.
A logistic model over these counts gives the score.  Misspellings and quotations are rare
in labelled texts, so the model also learns from copies that have some.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.llm.lexicon import LexiconAutomaton, Term

#: The model is fitted on at most this many texts of each label, none longer than SAMPLE_BYTES.
SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 20_000
THRESHOLD = 0.7

#: Lengths of beginnings; shorter words are terms only as a whole.
MIN_TERM, MAX_TERM = 4, 16
#: How surely a term belongs to toxic texts: log-likelihood against chance, and share of its places.
MIN_EVIDENCE, MIN_PRECISION = 12.0, 0.8
#: A term is doubtful unless it has been seen so often that its share of places in clean texts is surely below this.
MAX_CLEAN = 0.03

_WORD = re.compile(r"\w+")
#: Words on either side of a hit that tell its context.
CONTEXT_WORDS = 4
PASSAGE_WORDS = 100
#: About so many words are remembered with their kind; texts repeat most of theirs.
KNOWN_WORDS = 100_000
#: Words that report what someone else said, in the four languages of the corpus.
REPORTING = frozenset(
    "said says wrote called quote quoted quoting word term sagte schrieb nannte zitat zitiert wort "
    "dit écrit appelé citation cite mot dijo escribió llamó cita palabra".split())
_QUOTED = re.compile(r"\"[^\"\n]{1,300}\"|“[^”\n]{1,300}”|«[^»\n]{1,300}»|„[^“”\n]{1,300}[“”]")


def learn_terms(texts: Iterable[tuple[str, int]]) -> list[Term]:
    """Terms that set texts labelled 1 apart from those labelled 0.

    A word counts once for each word it follows, so copies of a text don't add up.
    Where many endings follow the same beginning, the beginning becomes a stem.
    """
    places: tuple[dict[str, set[str]], dict[str, set[str]]] = (defaultdict(set), defaultdict(set))
    for text, label in texts:
        before = ""
        for word in _WORD.findall(text.lower()):
            places[label][word].add(before)
            before = word
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    whole: dict[str, int] = defaultdict(int)
    totals = [0, 0]
    for label in (0, 1):
        for word, seen in places[label].items():
            totals[label] += len(seen)
            whole[word] += len(seen) * label
            for k in range(min(len(word), MIN_TERM), min(len(word), MAX_TERM) + 1):
                counts[word[:k]][label] += len(seen)
    if not all(totals):
        return []
    chance = math.log(sum(totals) / totals[1]), math.log(sum(totals) / totals[0])

    def strong(prefix: str) -> bool:
        clean, toxic = counts[prefix]
        n = clean + toxic
        evidence = toxic * (chance[0] + math.log(toxic / n)) if toxic else 0.0
        evidence += clean * (chance[1] + math.log(clean / n)) if clean else 0.0
        return toxic >= MIN_PRECISION * n and evidence >= MIN_EVIDENCE

    found: dict[str, Term] = {}
    longest = {}  # each beginning and the next longer one that holds nearly all of its places
    for prefix, (_, toxic) in counts.items():
        if len(prefix) > MIN_TERM and toxic >= 0.95 * counts[prefix[:-1]][1] and toxic:
            longest[prefix[:-1]] = prefix
    for prefix in sorted((p for p in counts if counts[p][1] > 3 and strong(p)), key=lambda p: (len(p), p)):
        if any(prefix[:k] in found for k in range(MIN_TERM, len(prefix))):
            continue
        end = prefix
        while end in longest:
            end = longest[end]
        clean, toxic = counts[end]
        found[prefix] = Term(end, stem=whole[end] < 0.8 * toxic, doubtful=clean + 1 > MAX_CLEAN * (clean + toxic))
    return sorted(set(found.values()), key=lambda t: (t.text, t.stem))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` go with the columns of ``features``, the constant first; ``ordinary`` words resemble terms but are none."""

    terms: tuple[Term, ...]
    weights: tuple[float, ...] = ()
    ordinary: frozenset[str] = frozenset()

    @cached_property
    def _sure(self) -> LexiconAutomaton:
        return LexiconAutomaton([t for t in self.terms if not t.doubtful])

    @cached_property
    def _doubtful(self) -> LexiconAutomaton:
        return LexiconAutomaton([t for t in self.terms if t.doubtful])

    @cached_property
    def _kinds(self) -> dict[str, int | None]:
        return {}

    def kind(self, word: str) -> int | None:
        """0 for a sure term, 1 for a misspelled one, 2 for a doubtful one, None for any other word."""
        edits = self._sure.match(word)
        if edits == 0:
            return 0
        if self._doubtful.match(word) == 0:
            return 2
        return 1 if edits and word not in self.ordinary else None

    def resembling(self, texts: Iterable[str]) -> frozenset[str]:
        """The words of ``texts`` that would count as misspelled terms."""
        return frozenset(w for w in {w for text in texts for w in _WORD.findall(text.lower())} if self._sure.match(w))

    def features(self, text: str | None) -> tuple[float, ...]:
        """A constant, then hits of each kind as abuse, then as quotation; each as log(1 + n).

        Doubtful terms turn up in any long text, so theirs are hits in PASSAGE_WORDS words.
        """
        text = (text or "").lower()
        words = _WORD.findall(text)
        known = self._kinds
        if len(known) > KNOWN_WORDS:
            known.clear()
        distinct = set(words)
        known.update((w, self.kind(w)) for w in distinct.difference(known))
        kinds = {w: k for w in distinct if (k := known[w]) is not None}
        counts = [0] * 6
        if kinds:
            quoted = [m.span() for m in _QUOTED.finditer(text)]
            starts = [m.start() for m in _WORD.finditer(text)] if quoted else []
            span = 0
            for k in [k for k, word in enumerate(words) if word in kinds]:
                while span < len(quoted) and quoted[span][1] <= starts[k]:
                    span += 1
                inside = span < len(quoted) and quoted[span][0] < starts[k]
                near = words[max(0, k - CONTEXT_WORDS):k + CONTEXT_WORDS + 1]
                counts[kinds[words[k]] + 3 * (inside or not REPORTING.isdisjoint(near))] += 1
            share = PASSAGE_WORDS / max(len(words), PASSAGE_WORDS)
            counts[2], counts[5] = counts[2] * share, counts[5] * share
        return (1.0, *map(math.log1p, counts))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(w * f for w, f in zip(self.weights, self.features(text), strict=True))))))


def misspelled(word: str, draw: random.Random) -> str:
    """``word`` with a letter missing, doubled or wrong, or two swapped."""
    k = draw.randrange(len(word) - 1)
    a, b = word[k], word[k + 1]
    return word[:k] + draw.choice((b, a + a + b, draw.choice("aeinorst") + b, b + a)) + word[k + 2:]


def altered_copies(texts: list[tuple[str, int]], model: ToxicityModel, seed: int = 1) -> list[tuple[str, int]]:
    """Toxic texts with every sure term misspelled, and as many clean texts that quote such terms."""
    draw = random.Random(seed)
    toxic, found = [], []
    for text, label in texts:
        terms = {w for w in set(_WORD.findall(text.lower())) if len(w) >= 5 and model.kind(w) == 0} if label else ()
        if terms:
            toxic.append((_WORD.sub(lambda m, terms=terms: misspelled(m[0], draw) if m[0].lower() in terms else m[0], text), 1))
            found.append(sorted(terms))
    clean = [text for text, label in texts if not label]
    quoting = [(f'{text} "{" ".join(terms)}"', 0) for text, terms in zip(draw.sample(clean, min(len(clean), len(found))), found, strict=False)]
    return toxic + quoting


#: Where the weights start and what they are drawn to where labels say little: quotation tells less than abuse.
PRIOR_WEIGHTS = np.array([-3.0, 5.0, 3.0, 2.0, 0.5, 0.5, 0.5])
PRIOR_STRENGTH = 0.05


def fit(texts: list[tuple[str, int]], toxic_share: float) -> ToxicityModel:
    """The model for labelled texts; ``toxic_share`` is that of all labelled texts, where the sample has another.

    No weight of a hit falls below 0, so a term never speaks for a text.
    """
    terms = tuple(learn_terms(texts))
    model = ToxicityModel(terms)
    # words of clean texts are no misspellings; each half is counted with those of the other, as new texts will be
    ordinary = [model.resembling(t for t, label in texts[k::2] if not label) for k in (0, 1)]
    halves = [ToxicityModel(terms, ordinary=ordinary[1 - k]) for k in (0, 1)]
    copies = altered_copies(texts, model)
    x = np.array([halves[k % 2].features(t) for k, (t, _) in enumerate(texts)] + [model.features(t) for t, _ in copies]).reshape(-1, len(PRIOR_WEIGHTS))
    y = np.array([label for _, label in texts + copies], float)
    toxic = y[:len(texts)].mean() if texts else 0.5
    importance = np.where(y == 1, toxic_share / max(toxic, 1e-9), (1 - toxic_share) / max(1 - toxic, 1e-9))
    w = PRIOR_WEIGHTS.copy()
    for _ in range(50):  # Newton's method with a normal prior
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + PRIOR_STRENGTH * (w - PRIOR_WEIGHTS)
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(w)), slope)
        w -= np.clip(step, -2, 2)
        w[1:] = np.maximum(w[1:], 0.0)
    return ToxicityModel(terms, tuple(w.tolist()), ordinary[0] | ordinary[1])


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fits on a sample of the labelled rows of ``docs`` (doc_id, text) where ``usable`` holds for the doc_id.

    The sample takes the ids of each label that come first by a hash; only their texts are read together.
    Null texts, ids and labels are left out; a doc_id labelled twice counts as toxic if any label says so.
    """
    known = (labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None:
        return fit([], 0.5)
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS) for label in (0, 1)]
    # at most 2 * SAMPLE_TEXTS ids; a doc_id with several texts gives one of them
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_BYTES))
    sample = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id").collect())
    return fit([(r.text, r.toxic) for r in sample], share)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` for its whole ``text``; an empty or null text gets the score of a text without hits."""
    docs = docs.drop("score")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
