"""Secrets in text: exact rules, and a character network for what the rules miss.

Three rules find assigned passwords and tokens, access key ids and long hexadecimal
strings.  Every other run of letters and digits that could be a key is a candidate,
which a convolutional network judges together with the text around it.  It learns
from labelled findings: what the rules find in a sample of the texts, and made-up keys
of many kinds set into these texts, against ordinary long words and harmless strings
of a key's shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.llm import char_cnn, secret_examples
from shipstats.llm.char_cnn import CharCnn

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT_AND_LETTER = r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
_CAPITAL_WITHIN = r"(?=[A-Z0-9+/_=-]*+[a-z][a-z0-9+/_=-]*+[A-Z])"
_RUN = r"(?<![A-Za-z0-9+/_=-])(?:{})[A-Za-z0-9+/_=-]{{16,}}"
#: A run of at least 16 characters with a digit and a letter, or with a capital after a small letter.
_CANDIDATE = re.compile(_RUN.format(f"{_DIGIT_AND_LETTER}|{_CAPITAL_WITHIN}"))
#: Runs with digits are too often keys to stand for ordinary text.
_DOUBTFUL = re.compile(_RUN.format(_DIGIT_AND_LETTER))
_PLAIN = re.compile(r"[^\s\"']{10,}")

#: The network is trained on at most this many findings of each label and on so many made-up ones, from texts no longer than SAMPLE_BYTES.
SAMPLE_FINDINGS = 1500
MADE_UP = 1500
SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 20_000

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the rules find, by start and then by kind; ends are exclusive."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_in_order)


def _in_order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _left_over(text: str, start: int, end: int, base: list[Span]) -> list[tuple[int, int]]:
    """The parts of text[start:end] that no span of ``base`` covers; what only leads up to an assignment is its name."""
    parts = []
    for kind, a, b in base:
        if a < end and start < b:
            if start < a and (kind != "assign" or _CANDIDATE.fullmatch(text, start, a)):
                parts.append((start, a))
            start = max(start, b)
    if start < end:
        parts.append((start, end))
    return [(a, b) for a, b in parts if any(map(str.isalnum, text[a:b]))]


def find_secrets(text: str | None, network: CharCnn | None) -> tuple[list[Span], list[Span]]:
    """What the rules find, and that together with what the network adds outside it."""
    text = text or ""
    base = rule_spans(text)
    if network is None:
        return base, base
    others = [part for m in _CANDIDATE.finditer(text) for part in _left_over(text, *m.span(), base)]
    if not others:
        return base, base
    codes = [char_cnn.window(text, a, b) for a, b in others]
    likely = network.probability(np.array([w for c in codes for w in c]))
    added, at = [], 0
    for (a, b), windows in zip(others, codes, strict=True):
        if likely[at:at + len(windows)].max() >= network.threshold:
            added.append(("model", a, b))
        at += len(windows)
    return base, sorted(base + added, key=_in_order)


def train_on_findings(findings: list[tuple[str, int, int, int]]) -> CharCnn | None:
    """A network for labelled findings (text, start, end, label); None without both labels.

    Each finding is also shown without the text around it, so that a key is known by its looks alone.
    """
    codes, labels = [], []
    for text, start, end, label in findings:
        for shown in (char_cnn.window(text, start, end)[:1], char_cnn.window(text[start:end], 0, end - start)[:1]):
            codes += shown
            labels.append(label)
    if len(set(labels)) < 2:
        return None
    return char_cnn.train(np.array(codes), np.array(labels, float))


def findings_of_rules(texts: list[str]) -> list[tuple[str, int, int, int]]:
    """The values that the rules find, labelled 1, and other long runs of characters, labelled 0."""
    secret, other = [], []
    for text in texts:
        spans = rule_spans(text)
        for kind, a, b in spans:
            value = _ASSIGN.fullmatch(text, a, b) if kind == "assign" else None
            secret.append((text, value.start(2) if value else a, b, 1))
        plain = [m.span() for m in _PLAIN.finditer(text)]
        step = max(1, len(plain) // 3)
        other += [(text, a, b, 0) for a, b in plain[::step] if not any(c < b and a < d for _, c, d in spans) and not _DOUBTFUL.search(text, a, b)]
    pick = np.random.default_rng(5)
    return [group[k] for group in (secret, other) for k in pick.permutation(len(group))[:SAMPLE_FINDINGS].tolist()]


def train(docs: DataFrame) -> CharCnn | None:
    """Trains on the rules' findings in a sample of ``docs``: half of it texts that may hold some, half any texts.

    The sample is chosen by a hash of the text, and only its texts are brought together; copies count once.
    """
    short = docs.select("text", F.xxhash64("text").alias("key")).where(F.octet_length("text").between(1, SAMPLE_BYTES))
    likely = F.col("text").rlike(r"(?i)(passw|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    chosen = [part.select("key").distinct().orderBy("key").limit(SAMPLE_TEXTS // 2) for part in (short.where(likely), short)]
    keys = chosen[0].union(chosen[1]).distinct()
    rows = short.join(F.broadcast(keys), "key").groupBy("key").agg(F.first("text").alias("text")).collect()
    return train_on_texts([r.text for r in sorted(rows)])


def train_on_texts(texts: list[str]) -> CharCnn | None:
    """A network for what the rules find in ``texts`` and for made-up examples set into them."""
    def unruled(value: str) -> bool:
        return bool(_CANDIDATE.fullmatch(value)) and not rule_spans(value)

    return train_on_findings(findings_of_rules(texts) + secret_examples.examples(texts, MADE_UP, unruled))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def scanned(docs: DataFrame, network: CharCnn | None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` of every whole ``text``; a null or empty text has none."""
    docs = docs.drop("base_spans", "spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [find_secrets(t.as_py(), network) for t in batch.column("text")]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "base_spans", "spans"])

    spans = T._parse_datatype_string(_SPANS)
    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField("base_spans", spans), T.StructField("spans", spans)]))


def masked(docs: DataFrame, network: CharCnn | None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; null texts stay null."""

    def hide(text: str | None) -> str | None:
        spans = find_secrets(text, network)[1]
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]]) if spans else text

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = pa.array([hide(t.as_py()) for t in batch.column("text")], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(batches, docs.schema)
