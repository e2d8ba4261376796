"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a regular expression without alternatives over the tags of a page:
each element's content is a sequence of elements and text slots, of which some
may be missing (optional), come several times (repeated), or repeat as a whole.
Pages of one host are aligned one after another.  A tag that the wrapper doesn't
expect makes the parts between optional; one that came before makes the
sequence a repeated group; text of any wording is a slot.

As wrappers align with each other like pages do, every task makes one per host
of its own pages and only these small results are brought together, in two
steps, so a host with a large share of all pages is no burden to a single task.
The slots' sizes tell which part of a host's pages is the article, and text that
all pages have word for word in a slot is known as the host's own, not the
article's.  Names such as "sidebar" are only hints: an element with most of the
text that varies is never taken for a side column.
"""

from __future__ import annotations

import html as references
import json
import re
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import read_table
from weekcast.session import checkpoint_dir

#: Comments, elements whose content isn't markup, tags (also cut off at the end), and text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|template|noscript|iframe|svg|annotation(?:-xml)?|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[!?/a-z](?:=\s*(?:"[^"]*"|'[^']*')?|[^=>])*+>?|[^<]+|<""", re.S | re.I)  # only a quote after = holds a value
NAME = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are words in a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span strike strong sub "
                   "sup time tt u var math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mspace".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper than this belong to the one around them.
DEEPEST = 200
#: Elements that a new one of the given kinds ends without a closing tag.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
#: Elements that seldom hold main text, and names that mark others of the same use.
ASIDE = frozenset("nav header footer aside form button menu dialog head select fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal "
    "overlay newsletter subscribe signup sidebar aside menu nav navbar navigation breadcrumb breadcrumbs pagination header masthead footer comment "
    "comments disqus respond replies related recommended share sharing social widget toolbar search login".split())
#: Elements and names that mark the article.
MAIN_TAGS, MAIN_NAMES = ("article", "main"), frozenset("article articlebody main content post entry story".split())
TEXT = "#"


class Tag(NamedTuple):
    name: str
    closes: bool
    label: str
    aside: bool

    @property
    def inline(self) -> bool:
        """Whether the element is part of a line of text; one beside the article is a block of its own."""
        return self.name in INLINE and not self.aside


class Place(NamedTuple):
    """Where a host's pages have the article: the labels down to its element, elements that count in spite of their names, and (element, text digest) of constant text."""

    path: str
    opened: frozenset[str] = frozenset()
    constant: frozenset[tuple[str, int]] = frozenset()

    def packed(self) -> str:
        return json.dumps([self.path, sorted(self.opened), sorted(self.constant)])

    @staticmethod
    @lru_cache(maxsize=1 << 12)
    def unpacked(held: str) -> Place:
        path, opened, constant = json.loads(held)
        return Place(path, frozenset(opened), frozenset(map(tuple, constant)))


def block_text(words: list[str]) -> str:
    """The text of a block, white space being one space."""
    return " ".join(references.unescape("".join(words)).split())


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


@lru_cache(maxsize=1 << 14)
def read_tag(source: str) -> Tag | None:
    """A tag's name, its label in wrappers (with class and id, digits left out) and whether its element is beside the article."""
    if not (match := NAME.match(source)):
        return None
    name = match[2].lower()
    if match[1]:
        return Tag(name, True, name, False)
    values = {m[1].lower(): next(v for v in (*m.groups()[1:], "") if v is not None) for m in ATTRIBUTE.finditer(source)}
    names = [n for v in values.values() for n in v.lower().split()]
    parts = {p for n in names if not n.startswith(("no-", "has-", "with-")) for p in re.split(r"[^a-z]+", n)}
    aside = name in ASIDE or name not in ("html", "body", "main", "article") and bool(parts & ASIDE_NAMES)
    return Tag(name, False, ".".join([name, *dict.fromkeys(filter(None, (re.sub(r"[^a-z_-]+", "", n) for n in names)))]), aside)


def walk(source: str):
    """Yields ("open", tag), ("close", tag), ("text", text) and ("gap", None) of a page, every element closed.

    Elements deeper than ``DEEPEST`` only leave the gaps between their blocks.
    """
    stack: list[Tag] = []

    def edge(kind: str, tag: Tag):
        if len(stack) < DEEPEST:
            yield kind, tag
        elif tag.name not in INLINE:
            yield "gap", None

    def close(depth: int):
        while len(stack) > depth:
            tag = stack.pop()
            yield from edge("close", tag)

    for match in TOKEN.finditer(source):
        token = match[0]
        if token[0] != "<" or len(token) == 1:
            yield "text", token
            continue
        if match[1] or (tag := read_tag(token)) is None:
            continue
        if tag.closes:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == tag.name), None)
            if depth is not None:
                yield from close(depth)
            elif tag.name not in INLINE:
                yield "gap", None
        elif tag.name in VOID:
            if tag.name in ("br", "hr"):
                yield "text", " "
        else:
            ended = {"p"} if tag.name not in INLINE else set()
            ended |= ENDED.get(tag.name, set())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].name in ended:
                    yield from close(k)
                    break
                if stack[k].name not in INLINE:
                    break
            yield from edge("open", tag)
            stack.append(tag)
    yield from close(0)


class Part:
    """An element of a wrapper: how often it comes and what it holds.

    A text slot has the digests and lengths of the texts that each of its pages has there.
    """

    __slots__ = ("label", "chars", "optional", "repeated", "again", "parts", "aside", "pages", "same")

    def __init__(self, label: str, aside: bool = False):
        self.label, self.aside, self.chars = label, aside, 0
        self.optional = self.repeated = self.again = False
        self.parts: list[Part] = []
        self.pages, self.same = 1, {}

    def align(self, content: list[Part], first: bool = False, one_page: bool = False) -> None:
        """Fit the content of another occurrence, on the same page or another; what doesn't match becomes optional or repeated."""
        at, seen = 0, set()
        for other in content:
            place = next((k for k, part in enumerate(self.parts) if part.label == other.label), None)
            if place is None:
                other.optional |= not first
                self.parts.insert(at, other)
                place = at
            else:
                part = self.parts[place]
                if place == at - 1 and part.label in seen:
                    part.repeated = True
                elif place < at:
                    self.again = True  # the sequence starts over
                part.take(other, one_page)
            seen.add(other.label)
            at = place + 1
        for part in self.parts:
            part.optional |= self.again or part.label not in seen

    def constant_chars(self) -> int:
        """Characters of text that is the same on all pages; a single page doesn't tell."""
        return min(self.chars, self.pages * sum(self.same.values())) if self.pages > 1 else 0

    def take(self, other: Part, one_page: bool = False) -> None:
        """Join another element of the same label."""
        if one_page:
            self.same |= other.same
        else:
            self.same = {k: size for k, size in self.same.items() if k in other.same}
            self.pages += other.pages
        self.chars += other.chars
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.again |= other.again
        self.align(other.parts, one_page=one_page)

    def packed(self) -> list:
        return [self.label, self.chars, self.aside, self.optional, self.repeated, self.again, [p.packed() for p in self.parts],
                self.pages, list(self.same.items())]

    @staticmethod
    def unpacked(held: list) -> Part:
        part = Part(held[0], held[2])
        part.chars, part.optional, part.repeated, part.again = held[1], held[3], held[4], held[5]
        part.parts = [Part.unpacked(p) for p in held[6]]
        part.pages, part.same = held[7], dict(held[8])
        return part

    def __str__(self) -> str:
        """The wrapper as a regular expression."""
        inner = " ".join(map(str, self.parts))
        inner = f"({inner})+" if self.again else inner
        own = TEXT if self.label == TEXT else f"<{self.label}>{inner}</>"
        return f"({own})+" * self.repeated + own * (not self.repeated) + "?" * self.optional


def page_wrapper(source: str) -> Part:
    """The wrapper of one page."""
    stack: list[tuple[Part, list[Part]]] = [(Part(""), [])]
    words: list[str] = []

    def end_block():
        text = block_text(words)
        words.clear()
        if text:
            content = stack[-1][1]
            if not content or content[-1].label != TEXT:
                content.append(Part(TEXT))
            content[-1].chars += len(text)
            content[-1].same[digest(text)] = len(text)

    for kind, what in walk(source):
        if kind == "text":
            words.append(what)
        elif kind == "gap" or not what.inline:
            end_block()
            if kind == "open":
                stack.append((Part(what.label, what.aside), []))
            elif kind == "close":
                part, content = stack.pop()
                part.align(content, True, True)
                stack[-1][1].append(part)
    end_block()
    root, content = stack[0]
    root.align(content, True, True)
    return root


def main_place(wrapper: Part) -> Place:
    """Where the article is.

    Among elements marked as article, the outermost with the most text; without
    one, the deepest that still holds most of the text beside menus and the like.
    An element named like a menu counts as any other if it has more varying text
    than all that is not so named, or most of the host's within the article.
    Constant text isn't part of the article, unless it is most of it: then the
    pages are copies of one another.
    """
    opened: set[str] = set()
    varying: dict[int, int] = {}

    def vary(part: Part) -> int:
        varying[id(part)] = (part.chars - part.constant_chars() if part.label == TEXT else 0) + sum(map(vary, part.parts))
        return varying[id(part)]

    def visible(part: Part, path: str, asides: list | None = None):
        """Yields the text slots below ``part``, with the path of their element, and lists the outermost elements beside the article."""
        for inner in part.parts:
            below = f"{path}/{inner.label}"
            if inner.label == TEXT:
                yield path, inner
            elif not inner.aside or below in opened:
                yield from visible(inner, below, asides)
            elif asides is not None:
                asides.append((varying[id(inner)], below))

    def marked() -> tuple[Part, str] | None:
        for wanted in (lambda n: n.split(".")[0] == MAIN_TAGS[0], lambda n: n.split(".")[0] == MAIN_TAGS[1],
                       lambda n: bool(set(re.split(r"[^a-z]+", n)[1:]) & MAIN_NAMES)):
            found, level = [], [(wrapper, "")]
            while level and not found:
                found = [(size, path, p) for p, path in level if wanted(p.label) and (size := sum(t.chars for _, t in visible(p, path)))]
                level = [(q, below) for p, path in level for q in p.parts if q.label != TEXT
                         for below in [f"{path}/{q.label}"] if not q.aside or below in opened]
            if found:
                _, path, part = max(found, key=lambda f: f[:2])
                return part, path
        return None

    total = vary(wrapper)
    while True:
        place, asides = marked(), []
        seen = sum(varying[id(t)] for _, t in visible(*(place or (wrapper, "")), asides))
        size, path = max(asides, default=(0, ""))
        if size <= (total / 2 if place else seen):
            break
        opened.add(path)
    part, path = place or (wrapper, "")
    if not place:
        held = lambda p, at: 0 if p.aside and at not in opened else sum(t.chars for _, t in visible(p, at))
        while inner := [(p, at) for p in part.parts if p.label != TEXT and not p.repeated
                        for at in [f"{path}/{p.label}"] if 5 * held(p, at) > 4 * held(part, path)]:
            part, path = inner[0]
    slots = list(visible(part, path))
    constant = frozenset((at, k) for at, t in slots if t.pages > 1 for k in t.same)
    copies = 2 * sum(t.constant_chars() for _, t in slots) > sum(t.chars for _, t in slots)
    return Place(path, frozenset(opened), frozenset() if copies else constant)


def article_text(source: str, place: Place | None) -> str:
    """The text of the article of a page: that at ``place``, or where the page's own wrapper sees it if there is no such element."""
    place = place or main_place(page_wrapper(source))
    blocks, words, there = [], [], place.path == ""
    headings, parent = [], ""  # constant headings that stay if other text follows in their element
    state = [("", False, there)]  # path, aside, within the article

    def end_block():
        nonlocal headings, parent
        text = block_text(words)
        words.clear()
        if not text:
            return
        above, _, element = state[-1][0].rpartition("/")
        if not (place.constant and (state[-1][0], digest(text)) in place.constant):
            blocks.extend([*headings, text] if state[-1][0].startswith(parent) else [text])
            headings = []
        elif element.split(".")[0] in HEADINGS:
            headings, parent = [*headings, text] if above == parent else [text], above
        else:
            headings = []

    for kind, what in walk(source):
        if kind == "text":
            if state[-1][2] and not state[-1][1]:
                words.append(what)
        elif kind == "gap" or not what.inline:
            end_block()
            if kind == "open":
                above, aside, within = state[-1]
                below = f"{above}/{what.label}"
                within = within or below == place.path
                there |= within
                state.append((below, aside or what.aside and below not in place.opened, within))
            elif kind == "close":
                state.pop()
    end_block()
    return " ".join(blocks) if there else article_text(source, None)


def infer_wrappers(pages: DataFrame, groups: int = 16) -> DataFrame:
    """(host, wrapper) for every host of ``pages`` (host, html), the wrapper as JSON; all pages take part."""
    def of_pages(batches):
        held: dict[str, Part] = {}
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = page_wrapper(source or "")
                held.setdefault(host, page) is page or held[host].take(page)
            if len(held) > 5000:
                yield packed(held)
                held = {}
        yield packed(held)

    def packed(held: dict[str, Part]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([json.dumps(p.packed()) for p in held.values()], pa.string())],
                                          ["host", "wrapper"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Part.unpacked(json.loads(w)) for w in sorted(rows.wrapper))
        for other in others:
            first.take(other)
        return pd.DataFrame({"host": rows.host[:1], "wrapper": [json.dumps(first.packed())]})

    parts = pages.select("host", "html").mapInArrow(of_pages, "host string, wrapper string")
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups))).applyInPandas(joined, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(joined, "host string, wrapper string")


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without user and port; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def with_article(pages: DataFrame, broadcast_hosts: int = 100_000) -> DataFrame:
    """``pages`` with ``article``, the main text of ``html``, in place of any such column.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts,
    styles and reader comments are left out, wherever they stand, and so is text
    that all pages of a host have in the same place.  White space in
    a block is one space, and so is the break between blocks.  Null and empty
    pages have an empty text; pages without an address share one wrapper.
    """
    @F.arrow_udf("string")
    def path(column: pa.Array) -> pa.Array:
        return pa.array([main_place(Part.unpacked(json.loads(w))).packed() for w in column.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def extract(sources: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([article_text(s.as_py() or "", Place.unpacked(p.as_py())) for s, p in zip(sources, paths)], pa.string())

    pages = pages.drop("article", "_host", "_path").withColumn("_host", host_of(F.col("url")))
    checkpoint_dir(pages.sparkSession)
    paths = infer_wrappers(pages.withColumnRenamed("_host", "host").select("host", "html")).select(
        F.col("host").alias("_host"), path("wrapper").alias("_path")).checkpoint()
    if paths.count() <= broadcast_hosts:
        paths = F.broadcast(paths)
    return pages.join(paths, "_host", "left").withColumn("article", extract("html", "_path")).drop("_host", "_path")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return with_article(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
