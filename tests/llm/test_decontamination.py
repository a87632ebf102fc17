"""Benchmark passages against a plain search; items and texts are made up."""

import random
import re

import pytest

from shipstats.llm import decontamination
from tests.llm.rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_search(text, items, window):
    places = [m.span() for m in WORD.finditer(lowered(text))]
    words = [lowered(text)[a:b] for a, b in places]
    hit, found = [False] * len(words), set()
    for item_id, item in items:
        item_words = WORD.findall(lowered(item))
        size = min(window, len(item_words))
        for k in range(len(item_words) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item_words[k:k + size]:
                    hit[at:at + size] = [True] * size
                    found.add(item_id)
    spans = []
    for k, on in enumerate(hit):
        if on and k and hit[k - 1]:
            spans[-1] = (spans[-1][0], places[k][1])
        elif on:
            spans.append(places[k])
    return len(words), sum(hit), spans, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("max_words", [200_000, 40])
def test_passages_match_a_plain_search(spark, max_words):
    rng = random.Random(2)
    vocabulary = ["Été", "b2", "c", "the", "of", "naïve", "中文", "x\U0001F600y"]
    items = [(k, rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(4, 14)))) for k in range(12)]
    items += [(3, "other other other"), (None, "known to nobody"), (50, None), (51, " !? "), (100, "naïve c")]
    texts = [(k, " ".join(rng.choices([*vocabulary, "other"], k=rng.randint(0, 40)))) for k in range(40)]
    texts += [(40 + k, f"Before,\t{item.upper()}... After {item} and known to NOBODY") for k, (_, item) in enumerate(items) if item]
    texts += [(90, None), (90, ""), (91, "the of " * 3000)]
    found = decontamination.benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), 6, max_words)
    rows = [(r.doc_id, r.n_words, r.n_hit, [tuple(s) for s in r.spans], r["items"]) for r in found.collect()]
    assert sorted(rows) == sorted((k, *plain_search(t, items, 6)) for k, t in texts)


def test_spans_are_places_in_the_original_text(spark):
    text = "Well \U0001F600: One, TWO three; four."
    items = spark.createDataFrame([("q1", "one two-three")], "item_id string, text string")
    (row,) = decontamination.benchmark_passages(documents(spark, [(1, text)]), items).collect()
    assert [text[s.start:s.end] for s in row.spans] == ["One, TWO three"] and row["items"] == ["q1"]


def test_nothing_to_search(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_passages(documents(spark, []), items).count() == 0
    assert decontamination.benchmark_passages(documents(spark, [(1, "some text")]), items).first().n_hit == 0
