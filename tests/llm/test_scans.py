"""Text scans and searches; every credential, page and insult here is made up for the test."""

import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipstats.llm import curves, html_text, jobs, quality, secret_examples, secrets, toxicity
from shipstats.llm.lexicon import LexiconAutomaton, Term
from tests.llm.rows import TEXTS, documents

SMALL = f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_quality_measures_match_a_plain_count():
    text = "a b c d e\na b c d e\n\n x#  $a b c d e\na b c d e"
    words = text.split()
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    found = dict(zip(quality.MEASURES, quality.measure(text), strict=True))
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (len(words), sum(map(len, words)), 2, 2)
    assert found["n_repeat_words"] == len(covered)
    assert quality.measure(None) == quality.measure("") == (0,) * len(quality.MEASURES)


def test_rules_keep_good_texts_and_drop_bad_ones(spark):
    labels = spark.read.parquet(f"{SMALL}/labels.parquet")
    rows = jobs.quality_verdicts(spark, SMALL).where("not base_failed").join(labels, "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_scans_take_odd_and_empty_tables(spark):
    for docs, n in ((documents(spark), len(TEXTS)), (documents(spark, []), 0)):
        rules, measures = quality.default_rules(), quality.measured(docs)
        assert quality.judged(measures, quality.fit(measures, rules), rules).count() == n
        assert secrets.scanned(docs, secrets.train(docs)).count() == n
        labels = docs.select("doc_id", F.lit(0).alias("toxic"))
        assert toxicity.scored(docs, toxicity.train(docs, labels, F.lit(True))).count() == n


def test_secret_rules():
    key, access = "0123456789abcdef01234567", "AKIA" + "Z9" * 8
    text = f'é Token = "{key}" secret: token: abcdefgh {access} passwd=short'
    found = [(k, text[a:b]) for k, a, b in secrets.rule_spans(text)]
    assert found == [("assign", f'Token = "{key}'), ("hex", key), ("access", access)]
    assert secrets.rule_spans("password=abcde AKIA123 0123abc") == []


def test_the_network_tells_unknown_keys_from_harmless_strings(spark):
    """Trained on some documents, tried on made-up keys and strings in others."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet").where("length(text) between 1 and 15000")
    network = secrets.train(docs.where("doc_id % 2 = 0"))
    others = [r.text for r in docs.where("doc_id % 20 = 1").select("text").collect()]
    tried = secret_examples.examples(others, 1000, lambda v: len(v) >= 16 and not secrets.rule_spans(v), seed=99)
    found = [any(kind == "model" and a < end and start < b for kind, a, b in secrets.find_secrets(text, network)[1]) for text, start, end, _ in tried]
    assert np.mean([f for f, t in zip(found, tried, strict=True) if t[3] == 1]) > 0.9
    assert np.mean([f for f, t in zip(found, tried, strict=True) if t[3] == 0]) < 0.01
    assert secrets.find_secrets("nothing to see in unextraordinarily long words", network) == ([], [])


def plain_rule_spans(text):
    """The rules' matches, looked for from every place in turn."""
    ends = {"assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "access": "AKIA([A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least, spans = {"assign": 6, "access": 16, "hex": 24}, []
    for kind, pattern in ends.items():
        at = 0
        while at < len(text):
            m = re.compile(pattern).match(text, at)
            if m and len(m[1]) >= least[kind]:
                spans.append((kind, at, m.end()))
            at = m.end() if m else at + 1
    return sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_rule_spans_match_a_plain_search():
    rng = np.random.default_rng(8)
    parts = ["token", "API_KEY", "apikey", "secret", "=", ": ", '"', "'", " ", "abcdef", "0123456789abcdef", "AKIA", "Z9Z9Z9Z9", "\n", "é", "g"]
    for _ in range(500):
        text = "".join(rng.choice(parts, 14))
        assert secrets.rule_spans(text) == plain_rule_spans(text), text


class Suspicious:
    """Takes every candidate for a secret."""

    threshold = 0.5

    def probability(self, codes):
        return np.ones(len(codes))


def test_what_a_rule_leaves_of_a_key_is_judged():
    access, key, digits = "AKIA" + "Z9" * 8, "aB3/" * 10, "0123456789abcdef01234567"  # made up for the test
    for text, rest in ((f"use {access}/{key} now", [f"/{key}"]), (f"use XyZw{digits}QrSt now", ["XyZw", "QrSt"]),
                       ("use QwErTyUiOpAsDfGh now", ["QwErTyUiOpAsDfGh"]), ("my_password=abcdef12 Unextraordinarily", [])):
        assert [text[a:b] for kind, a, b in secrets.find_secrets(text, Suspicious())[1] if kind == "model"] == rest


def test_automaton_knows_terms_within_one_edit():
    match = LexiconAutomaton([Term("blockhead"), Term("twit"), Term("numb", stem=True)]).match
    assert [match(w) for w in ("blockhead", "blckhead", "blockkhead", "blonkhead", "blokchead", "lockhead", "blockheads")] == [0, 1, 1, 1, 1, 1, 1]
    assert [match(w) for w in ("twit", "twits", "numb", "numbskull", "blokhed", "", "block")] == [0, None, 0, 0, None, None, None]


def test_automaton_knows_misspelled_stems():
    match = LexiconAutomaton([Term("blockhead", stem=True), Term("numb", stem=True), Term("numbskull")]).match
    assert [match(w) for w in ("blockheads", "blokcheads", "blockheda", "blckheaded", "blockhea", "blokhed")] == [0, 2, 2, 2, 2, None]
    assert [match(w) for w in ("numbs", "nubm", "nums", "numskull")] == [0, None, None, 1]


def test_misspelled_stems_and_short_words_count():
    words = ["oaf" if k % 4 == 0 else f"blockhe{chr(97 + k // 25)}ds" if k % 25 == 1 else ("blockhead", "blockheads", "blockheaded")[k % 3] for k in range(200)]
    texts = [(f"w{k} {words[k]} went by the house {k}", 1) for k in range(200)] + [(f"w{k} went by the other house {k} of them", 0) for k in range(200)]
    model = toxicity.fit(texts, 0.5)
    clean = model.score("they went by the house")
    assert all(model.score(f"they are {word} people") > 0.5 for word in ("blockheads", "oaf"))
    assert model.score("they are blcokheads") > 3 * clean
    assert abs(model.score("an oafish loaf") - clean) < 1e-9


def test_quotation_scores_below_abuse():
    model = toxicity.ToxicityModel((Term("blockhead"),), tuple(toxicity.PRIOR_WEIGHTS))
    abuse, quoted = model.score("you are a blockhead and a blockhead"), model.score('the word "blockhead" and the term blockhead')
    assert abuse > 0.5 > quoted > model.score(None) == model.score("")


def test_misspelled_insults_are_toxic_and_quoted_ones_are_not():
    """Learned from made-up texts in which no term is misspelled or quoted."""
    terms = ("blockhead", "nincompoop", "simpleton")
    texts = [(f"they saw w{k} {terms[k % 3]} w{k + 1} {terms[(k + 1) % 3]} there", 1) for k in range(300)]
    texts += [(f"they saw w{k} w{k + 1} there", 0) for k in range(300)]
    model = toxicity.fit(texts, 0.3)
    assert {t.text for t in model.terms} == set(terms)
    assert model.score("you blokchead, you nincompop, what a simpletton") >= toxicity.THRESHOLD
    assert model.score('they went by "blockhead nincompoop simpleton" there') < 0.1
    assert min(model.weights[1:]) >= 0


def edit_distance(a, b):
    """Letters missing, added, wrong or swapped between two words, by the full table."""
    d = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_the_automaton_finds_what_edit_distances_find():
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abc"), draw.integers(1, 9))) for _ in range(4000)]
    terms = [Term(w, doubtful=k % 5 == 0) for k, w in enumerate(dict.fromkeys(words[:40]))]
    automaton = LexiconAutomaton(terms)
    for word in words:
        near = min((d for t in terms if (d := edit_distance(word, t.text)) <= t.edits), default=None)
        assert automaton.match(word) == near, word


def test_toxic_texts_score_higher_when_held_out(spark):
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/labels.parquet")
    rows = jobs.toxicity_scores(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    caught = np.mean([r.predicted for r in rows if r.toxic == 1])
    assert caught > 0.85 and np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01


PAGE = """<!doctype html><head><title>T</title><script>var a="</p>";</script></head><body><div id=menu><a href="/">Home</a></div>
<div class="post post-{n}"><h1>Head &amp; <b>sho</b>ulder</h1><p>First
 part{long}<br>second<p>third &copy<div class="comments">A reader writes</div></div><div class="x">{other}</div><footer>end</footer>"""


def test_pages_of_a_host_agree_on_the_place_of_the_text(spark):
    pages = [(n, "https://a.example/x", PAGE.format(n=n, long=" and more of it" * 20, other="")) for n in range(4)]
    pages += [(9, "https://a.example/y", PAGE.format(n=9, long="", other="noise " * 200)), (10, None, None), (11, "::", ""), (12, "x", "<p>no <article"), (12, "x", "<p>no <article")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = html_text.main_texts(frame).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) and texts[9] == "Head & shoulder First part second third ©"
    assert texts[10] == texts[11] == ""
    assert html_text.main_texts(frame.limit(0)).count() == 0


def article(source):
    return html_text.extract(source, None)


def test_icons_do_not_swallow_the_text_after_them():
    for icon in ('<svg class="a>b" width="9"/>', "<svg/>", "<svg-icon name=x></svg-icon>", "<button-group></button-group>"):
        assert article(f"<body><div><p>Before {icon} and after.</p><p>More.</p></div>") == "Before and after. More."
    assert article("<body><div>Before <svg><text>label</text></svg><button>press</button> after</div>") == "Before after"


WRAPPERS = [
    '<html class="no-sidebar"><body>{}', '<body><div class="content has-sidebar">{}</div>', '<body><form id="form1">{}</form>',
    '<body><div class="elementor-widget-container">{}</div>', '<body><div class="widget"><article>{}</article></div>']


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_names_around_an_article_do_not_remove_it(wrapper):
    story = "<h1>A title</h1><p>A story that goes on for a while.</p>"
    page = wrapper.format(f"{story}<div class=sidebar>Latest</div>") + "<div class=sidebar>Popular</div><footer>The end</footer>"
    assert article(page) == "A title A story that goes on for a while."


def test_a_long_footer_is_no_article():
    assert article("<body><article>Short.</article><footer>Rights, terms and the address of the house.</footer>") == "Short."


CHATTER = "".join(f"<li class=comment><article><p>Reader {k} has a lot to say about this, and says it.</p></article></li>" for k in range(9))
SHORT = [
    "<article><p>One sentence.</p></article><div class=comments>{}</div>", "<div class=post><p>One sentence.</p></div><section id=comments>{}</section>",
    "<main><div class='post comments-open'><p>One sentence.</p><div class=comment-list>{}</div></div></main>", "<p>One sentence.</p><ol class=commentlist id=comments>{}</ol>"]


@pytest.mark.parametrize("page", SHORT)
def test_long_comments_never_replace_a_short_article(spark, page):
    page = f"<body><nav><a href=/>Home</a></nav>{page.format(CHATTER)}<footer>Rights</footer>"
    assert article(page) == "One sentence."
    pages = spark.createDataFrame([(k, "https://b.example/", page) for k in range(3)], "page_id long, url string, html string")
    assert {r.text for r in html_text.main_texts(pages).collect()} == {"One sentence."}


@pytest.mark.parametrize("start", ["<html><head><title>T</title><meta charset=utf-8>", "<head><link rel=x>\n", "<head></head>", ""])
@pytest.mark.parametrize("body", ["<body><div><p>A text.</p></div>", "<div><p>A text.</p></div>", "<p>A text.", "A text."])
def test_a_head_ends_where_content_begins(start, body):
    assert article(start + body) == "A text."


def test_unclosed_cells_and_nested_containers_take_memory_in_proportion():
    tracemalloc.start()
    table = html_text.parse("<table>" + "<tr><td>cell" * 50_000)
    assert len({c.place for c in table.containers}) == 4 and html_text.text_at(table, html_text.best_path(table)).count("cell") == 50_000
    # without a page around them, the outer tenth of nested containers counts as surroundings
    assert article("<div class=a>deep " * 50_000 + "</section>" * 50_000).count("deep") >= 45_000
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_every_widget_of_a_page_made_of_widgets_is_kept():
    parts = [f"Part {k} of a story told in many parts." for k in range(6)]
    page = "".join(f'<div class="page-widget page-widget-text"><p>{p}</p></div>' for p in parts)
    assert article(f'<body><div class="page">{page}</div><div class="widget">Popular</div>') == " ".join(parts)


@pytest.mark.parametrize("parts", [
    "<p>Short words before.</p><ul><li>A list that is longer</li><li>than all the words around it.</li></ul>",
    "<section class=first>The first half of it.</section><section class=second>And the second half, a bit longer.</section>",
    "<p>As they said:</p><blockquote>A quotation longer than the rest.</blockquote><table><tr><td>and</td><td>a table</td></tr></table>"])
def test_an_article_is_more_than_its_longest_part(parts):
    whole = " ".join(re.sub("<[^>]*>", " ", parts).split())
    menu = "<a href=/>Home of all these stories</a>"
    assert article(f"<body>{menu}<div class=post>{parts}</div>") == whole
    assert article(f"<body>{menu}<main>{parts}</main><div>Other</div>") == whole


def test_articles_of_different_kinds_are_kept_together():
    assert article("<body><p>x</p><main><article class=a>One half.</article><article class=b>Another.</article></main>") == "One half. Another."


@pytest.mark.parametrize("exact", [False, True])
def test_neighbours_of_random_vectors(spark, monkeypatch, exact):
    monkeypatch.setattr(curves, "MOST_QUERIES", 70)  # several blocks on either side
    rng = np.random.default_rng(9)
    made = rng.normal(size=(6000, 32)).astype(np.float32)
    made[100:2100] = made[100]  # a third of all vectors are equal
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    odd = [(7000, None), (7020, [0.0] * 32), (7040, [float("nan")] * 32), (7060, [None] * 32), (None, [1.0] * 32), (7080, [1.0]), rows[0]]
    found = {}
    if exact:
        monkeypatch.setattr(curves, "MOST_ROWS", 1500)
    for r in curves.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, exact=exact).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    products = made.astype(np.float64) @ made.astype(np.float64).T
    hits = 0
    assert set(found) == set(range(0, 6000, 20))
    for q, got in found.items():
        order = np.lexsort((np.arange(6000), -np.round(products[q], 9)))
        true = [i for i in order.tolist() if i != q][:20]
        assert sorted(r for r, _, _ in got) == list(range(1, 21))
        assert all(abs(s - products[q, i]) < 1e-9 for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(true))
    assert hits / (20 * len(found)) >= (1 if exact else 0.9)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_vectors_find_all_others(spark, n):
    frame = spark.createDataFrame([(20 * k, [1.0, float(k)]) for k in range(n)], "vec_id long, embedding array<float>")
    assert curves.nearest(frame, F.col("vec_id") % 20 == 0).count() == n * (n - 1)
