"""The main text of web pages, from the place in the page that a host's pages agree on.

Every page votes for the smallest container that holds nearly all of its running text, named by
the tags and classes on the way to it with numbers generalised ("body>div.post-#").
The path with most votes on a host is then used for all its pages, so a page whose
own text is short, or drowned in other matter, is still cut at the right place.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.sources.storage import stage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|select|button|iframe|svg|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that can hold an article or parts of a page; others only shape the text inside them.
_CONTAINERS = frozenset("html head body main article section div td th tr table tbody ul ol dl nav aside header footer form figure blockquote details center".split())
#: Containers that an article can be made of; lists, tables, quotes and figures are parts of the one around them.
_VOTING = frozenset("html body main article section div td center form aside header footer nav".split())
#: Elements inside which text is one block.
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre br hr address figcaption caption summary thead tfoot fieldset legend".split())
#: Elements that mostly surround an article; so does a header outside of one.
_AROUND = frozenset("nav aside footer form".split())
#: Signs that no amount of text outweighs where an article element stands elsewhere.
_SURE = frozenset(("<nav", "<aside", "<footer", "<header"))
_MAIN = frozenset(("main", "article"))
#: Words in a class, id or role that speak for what surrounds an article.
_AROUND_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pagination "
    "pager popup promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Signs of what readers wrote.
_COMMENTS = frozenset(("comment", "comments", "disqus", "-comment", "-comments", "-disqus"))
_WORDS = re.compile(r"[a-z]+")
#: Names that tell what the page has elsewhere, such as "has-sidebar" or "comments-open".
_ELSEWHERE = re.compile(r"(?:has|no|with|without|hide)[-_]|.*[-_](?:open|closed|enabled|disabled)$")
#: What an opening tag ends within its table if it was left open.
_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "tbody": ("tbody",)}
#: Signs that stand on more than this share of a page's running text say nothing there.
MOST = 0.5


@dataclass(slots=True)
class _Container:
    """``place`` is a hash of the path to the container, which may be long."""

    label: str
    place: int
    parent: int
    tag: str
    inside_main: bool = False
    signs: frozenset[str] = frozenset()
    marked: bool = False
    skipped: bool = False
    text: int = 0


@dataclass
class Page:
    """Containers of a page, each after the one around it, and its blocks of text as (container, text)."""

    containers: list[_Container] = field(default_factory=lambda: [_Container("", xxhash.xxh3_64_intdigest(""), -1, "")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _label(tag: str, attributes: str, inside_main: bool) -> tuple[str, frozenset[str]]:
    """The container's name in a path, and the signs that it surrounds an article: "<nav", "sidebar", or "-widget" within a longer name."""
    names = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAMES.findall(attributes)} if "=" in attributes else {}
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names.get("class", "")).split()))])
    signs = {f"<{tag}"} if tag in _AROUND or (tag == "header" and not inside_main) else set()
    if tag not in _MAIN and tag not in ("html", "body"):
        for name in {n for value in names.values() for n in value.split()}:
            words = _WORDS.findall(name)
            if not _ELSEWHERE.match(name):
                signs.update(w if len(words) == 1 else f"-{w}" for w in words if w in _AROUND_NAMES)
    return label, frozenset(signs)


def _whole(containers: list[_Container], skipping: bool) -> list[int]:
    """The running text in each container and those inside it, without skipped ones if ``skipping``."""
    whole = [0 if skipping and c.skipped else c.text for c in containers]
    for k in range(len(containers) - 1, 0, -1):
        whole[containers[k].parent] += whole[k]
    return whole


def _mark(containers: list[_Container]) -> None:
    """Marks what surrounds the article.

    A sign counts for nothing where it stands on most of the page's running text, or around its longest article or main element.
    Beside such an element a long footer is still a footer.  Comments of readers stay comments however long
    they are, unless the page has no text but them and what else surrounds an article.
    """
    above: list[frozenset[str]] = []
    held: dict[str, int] = defaultdict(int)
    for c in containers:
        around = above[c.parent] if above else frozenset()
        above.append(around | c.signs if c.signs else around)
        for sign in above[-1]:
            held[sign] += c.text
    whole = _whole(containers, False)
    told = any(c.text and (not signs or (c.inside_main or c.tag in _MAIN) and not signs & _COMMENTS) for c, signs in zip(containers, above, strict=True))
    comments = _COMMENTS if told else frozenset()
    longest = max((k for k, c in enumerate(containers) if c.tag in _MAIN and whole[k] and not above[k] & comments), key=whole.__getitem__, default=0)
    void = above[longest] | {s for s, text in held.items() if text > MOST * whole[0] and s not in comments and not (longest and s in _SURE)}
    for c in containers[1:]:
        c.marked = c.tag == "head" or not c.signs <= void
        c.skipped = c.marked or containers[c.parent].skipped


def parse(source: str) -> Page:
    """Reads a page; tags may be unclosed, badly nested or cut off."""
    page, stack, parts, linked = Page(), [0], [], False
    containers, paths, still_open = page.containers, [xxhash.xxh3_64()], Counter()
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def close(depth: int) -> None:
        still_open.subtract(containers[k].tag for k in stack[depth:])
        del stack[depth:], paths[depth:]

    def end(tags: tuple[str, ...], within: str = "") -> None:
        """Closes the innermost open container of ``tags`` and all in it."""
        if any(still_open[t] for t in tags):
            for depth in range(len(stack) - 1, 0, -1):
                if containers[stack[depth]].tag in tags:
                    return close(depth)
                if containers[stack[depth]].tag == within:
                    return None
        return None

    for tag in _MARKUP.finditer(source):
        piece = source[at:tag.start()]
        at = tag.end()
        if piece:
            if still_open["head"] and not piece.isspace():
                end(("head",))
            parts.append(piece)
            if not linked:
                containers[stack[-1]].text += len(piece.strip())
        name = (tag[3] or tag[6] or "").lower()
        closing = tag[2] or tag[5]
        if name == "a":
            linked = not closing
        elif name in _BLOCKS:
            flush()
            linked = False
            if name != "head" and not closing:
                end(("head",))
            if name in _CONTAINERS:
                if not closing:
                    if name in _ENDS:
                        end(_ENDS[name], "table")
                    parent = containers[stack[-1]]
                    inside_main = parent.inside_main or parent.tag in _MAIN
                    label, signs = _label(name, tag[4] or tag[7] or "", inside_main)
                    path = paths[-1].copy()
                    path.update(f">{label}")
                    containers.append(_Container(label, path.intdigest(), stack[-1], name, inside_main, signs))
                    stack.append(len(containers) - 1)
                    paths.append(path)
                    still_open[name] += 1
                else:
                    end((name,))
    if source[at:].strip():
        end(("head",))
    parts.append(source[at:])
    containers[stack[-1]].text += len(source[at:].strip())
    flush()
    _mark(containers)
    return page


#: Nearly all of a page's running text.
SHARE = 0.9


def _path(containers: list[_Container], k: int) -> str:
    labels = []
    while k > 0:
        labels.append(f">{containers[k].label}")
        k = containers[k].parent
    return "".join(reversed(labels))


def best_path(page: Page) -> str:
    """The path to the article; "" if there is none, or if it lies in no container.

    That is the article or main element with most of the page's running text.  Without one, or where several
    kinds of them share the text, it is the smallest container with nearly all of it.
    """
    containers = page.containers
    whole = _whole(containers, True)
    wanted = whole[0]
    for tag in ("article", "main"):
        outermost, first, inside = defaultdict(int), {}, [False] * len(containers)
        for k, c in enumerate(containers[1:], 1):
            inside[k] = inside[c.parent] or c.tag == tag
            if c.tag == tag and not inside[c.parent]:
                outermost[c.place] += whole[k]
                first.setdefault(c.place, k)
        held = sum(outermost.values())
        if held > MOST * wanted:
            most = max(outermost.values())
            if most >= SHARE * held:
                return min(_path(containers, first[place]) for place, text in outermost.items() if text == most)
    # at most one container at each depth holds that much, and the deepest comes last
    return next((_path(containers, k) for k, c in reversed([*enumerate(containers)]) if c.tag in _VOTING and whole[k] >= SHARE * wanted > 0), "")


def text_at(page: Page, path: str) -> str | None:
    """The blocks inside containers at ``path``, joined by spaces; None if the page has no such container."""
    inside, place = [False] * len(page.containers), xxhash.xxh3_64_intdigest(path)
    for k, c in enumerate(page.containers):
        inside[k] = c.place == place or (c.parent >= 0 and inside[c.parent] and not c.marked)
    if not any(inside):
        return None
    return " ".join(text for k, text in page.blocks if inside[k])


def extract(source: str | None, path: str | None) -> str:
    """The text at the host's ``path``, or where the page itself would have voted if it lacks that place."""
    if not source:
        return ""
    page = parse(source)
    found = text_at(page, path) if path else None
    return found if found is not None else text_at(page, best_path(page)) or ""


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.withColumn("__host", F.lower(host))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path that most of a host's pages vote for; ties go to the first in order."""

    def votes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            paths = [best_path(parse(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    counted = (_with_host(pages).select("__host", "html").mapInArrow(votes, "host string, path string")
               .where(F.col("path") != "").groupBy("host", "path").count())
    first = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return counted.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path")


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``: the main text of each ``html``.

    ``pages`` needs url and html and is read twice.  A null or empty page, or one
    without an article, has an empty text.  Pages without a readable url vote as one
    host.  Repeated rows stay; an earlier column named text is replaced.
    """
    pages = pages.drop("text")
    paths = stage(host_paths(pages), "host-paths").select(F.col("host").alias("__host"), F.col("path").alias("__path"))
    placed = _with_host(pages).join(paths, "__host", "left").drop("__host")
    columns = pages.columns

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [extract(h.as_py(), p.as_py()) for h, p in zip(batch.column("html"), batch.column("__path"), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    return placed.mapInArrow(batches, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
