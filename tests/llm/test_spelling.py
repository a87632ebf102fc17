"""Spelling variants against all pairs of words; the words are made up."""

import random
from collections import Counter

import pytest

from shipstats.llm import spelling
from shipstats.sources.storage import stage
from tests.llm.rows import documents

LETTERS = "abcdéß"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words():
    """Words over few letters, so that many are one edit apart, with repeated bigrams and runs of one letter."""
    rng = random.Random(4)
    words = {"".join(rng.choices(LETTERS, k=rng.randint(5, 8))) for _ in range(400)} | {"a" * n for n in range(5, 12)}
    for word in list(words)[:200]:
        at = rng.randrange(len(word))
        words |= {w for w in (word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "z" + word[at + 1:]) if len(w) >= 5}
    return sorted(words)


def plain_variants(texts, min_count=3):
    runs = Counter()
    for text in texts:
        word = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            else:
                runs[word] += 1
                word = ""
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= min_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n[w], len(near[w]), form[w], form[w] and n[form[w]], root(w)) for w in n}


def test_every_pair_one_edit_apart_is_found(spark):
    words = made_up_words()
    frame = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    pairs = [(r.a, r.b) for r in spelling.near_pairs(frame).collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if a < b and one_apart(a, b)}


def test_variants_match_a_plain_count(spark):
    rng = random.Random(5)
    words = made_up_words()
    texts = [" ".join(rng.choices(words, weights=[1 + 40 * (k % 7 == 0) for k in range(len(words))], k=300)) for _ in range(40)]
    texts += [None, "", "short one", "Mixed MIXED mixed'mixed_ÉTUDE ÉTUDE ÉTUDE étude 中文mixeds\U0001F600mixeds mixeds", "word " * 2000 + "wordy " * 900 + "wordys " * 400 + "ywordys " * 3]
    found = spelling.spelling_variants(documents(spark, [(k // 2, t) for k, t in enumerate(texts)]))
    rows = [tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(texts)
    assert ("ywordys", 3, 1, "wordys", 400, "wordy") in rows


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [(1, None), (2, "12 !")])).count() == 0


def test_shorter_words_are_refused(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(documents(spark), min_chars=3)


def test_keys_are_never_broadcast(spark):
    """Each word has dozens of them, so a table that looks small would fill the driver's memory."""
    words = stage(spark.createDataFrame([(w, 3) for w in made_up_words()], "word string, n long"), "words")
    plan = spelling.near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
