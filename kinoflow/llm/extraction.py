"""Main text of web pages by composite text density (Sun, Song and Liao, 2011).

Every element gets a density: its characters per tag, scaled down the more of
them are link text.  An element's sum is the total density of its child
elements; the one with the largest sum is the main content.  The lowest
density on the path from the body to it is the threshold for everything beside
that path: denser parts belong to the text too, and so do
parts without any link, which may just be short.  An ``article`` or ``main``
element around the content counts as a whole.  Elements that are no running
text by their kind or name (scripts, menus, adverts, forms, comments) are left
out before densities are taken.  Forms and names are no proof, as some wrap the
whole page: one that holds an article, or most of the text of a page without any,
is left to the densities.  Adverts and comments can outgrow a short article, and
a comment does not count for one.

The parser is forgiving: unclosed and misnested tags, missing ends and stray
``<`` all give a tree.  A null or empty page, and one without text, gives the
empty text.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.sources.tables import read_table

# Comments and declarations, then tags; anything else is text.  A quote opens a value only behind an
# equals sign, and no part of a tag is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[\s/=]++|[^\s/>=]++"
    r"(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+|))?+)*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)

# Elements whose content is text up to their own end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr", "br"}
# Start tags that end an open element of the listed kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "table", "select", "body", "article", "section", "div", "blockquote"}
# Parts of a page that are not its text, by element and by words in class, id or role.
_LEFT_OUT = _RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "template", "svg",
                    "canvas", "object", "audio", "video", "dialog", "menu"}
_LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget"}
_COMMENTS = {"comment", "comments", "disqus"}
# Pieces of running text, left out only when a whole class, id or role says so: a paragraph of the
# class search-results is no search box.
_RUNNING = _INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"}
_WHOLE = {"article", "main"}
# Elements that can stand in a head; any other, or text, ends a head left open.
_IN_HEAD = _RAW - {"textarea", "iframe", "xmp"} | {"head", "template", "base", "link", "meta"}


def _names(name: str, attributes: str) -> set[str]:
    """The names in an element's class, id and role, and their words unless it is running text."""
    apart = r"\s+" if name in _RUNNING else r"[\s_-]+"
    return {w for m in _NAMES.findall(attributes) for w in re.split(apart, "".join(m).lower())}


class _Open:
    """Open elements, each with the block element it stands in, and where each name is among them."""

    def __init__(self) -> None:
        self.elements = [("body", 0)]
        self.places: dict[str, list[int]] = {}
        self.holders = [0]

    def push(self, name: str, element: int) -> None:
        self.places.setdefault(name, []).append(len(self.elements))
        if name in _HOLDS:
            self.holders.append(len(self.elements))
        self.elements.append((name, element))

    def close(self, place: int | None) -> list[tuple[str, int]]:
        """Close what is open from ``place`` on."""
        if place is None:
            return []
        closed = self.elements[place:]
        del self.elements[place:]
        for name, _ in closed:
            self.places[name].pop()
        while self.holders[-1] >= place:
            self.holders.pop()
        return closed

    def last(self, name: str) -> int | None:
        return self.places[name][-1] if self.places.get(name) else None

    def ended_by(self, name: str) -> int | None:
        """The first element inside the innermost holder that a start tag of ``name`` ends."""
        ends = _ENDS.get(name, set()) if name in _INLINE or name in _ENDS else {"p"}
        found = []
        for places in filter(None, map(self.places.get, ends)):
            # a list may itself be what ends, so the holder's own place counts
            at = bisect_left(places, self.holders[-1])
            found += places[at:at + 1]
        return min(found, default=None)


class _Page:
    """Block and doubtful elements in page order as parallel lists, and the text runs."""

    def __init__(self) -> None:
        self.parent, self.name = [-1], ["body"]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.doubtful: set[int] = set()
        self.comments: set[int] = set()
        self.runs: list[tuple[int, int, str]] = []  # element, block number, text

    def add(self, parent: int, name: str) -> int:
        self.parent.append(parent)
        self.name.append(name)
        for counts, start in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
            counts.append(start)
        return len(self.parent) - 1


def _read(page: str) -> _Page:
    tree = _Page()
    opened = _Open()
    stack = opened.elements
    links = skipped = block = at = 0
    while at <= len(page):
        found = _MARKUP.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if stack[-1][0] == "head" and (text.strip() or found and found["name"] and not found["end"]
                                       and found["name"].lower() not in _IN_HEAD | {"html"}):
            opened.close(len(stack) - 1)
            skipped -= 1
        if text and not skipped:
            element = stack[-1][1]
            tree.runs.append((element, block, text))
            length = len(text.strip())
            tree.chars[element] += length
            tree.link_chars[element] += length if links else 0
        if not found:
            break
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name in ("html", "body") or name in _VOID:
            if name == "br" and not skipped:
                tree.runs.append((stack[-1][1], block, " "))
            elif name == "hr":
                block += 1
            continue
        closed = opened.close(opened.last(name) if found["end"] else opened.ended_by(name))
        if closed:
            links -= sum(n == "a" and e >= 0 for n, e in closed)
            skipped -= sum(e < 0 for _, e in closed)
            block += any(n not in _INLINE for n, _ in closed)
        if found["end"]:
            continue
        if name in _RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if skipped or name in _LEFT_OUT:
            opened.push(name, -1)
            skipped += 1
            block += name not in _INLINE
            continue
        inside = stack[-1][1]
        names = _names(name, found["attributes"])
        doubtful = name == "form" or (name not in _WHOLE and not names.isdisjoint(_LEFT_OUT_NAMES))
        if name in _INLINE:
            if doubtful:
                inside = tree.add(inside, name)
                tree.doubtful.add(inside)
            else:
                tree.tags[inside] += 1
            if name == "a":
                tree.link_tags[inside] += 1
                links += 1
            opened.push(name, inside)
        else:
            block += 1
            opened.push(name, tree.add(inside, name))
            if doubtful:
                tree.doubtful.add(stack[-1][1])
            if not names.isdisjoint(_COMMENTS):
                tree.comments.add(stack[-1][1])
    return tree


def _leave_out(tree: _Page) -> None:
    """Empty the doubtful elements that do not hold the page's text."""
    n = len(tree.parent)
    text = [chars - in_links for chars, in_links in zip(tree.chars, tree.link_chars)]
    articles = [name in _WHOLE and i not in tree.comments for i, name in enumerate(tree.name)]
    for i in range(n - 1, 0, -1):
        text[tree.parent[i]] += text[i]
        articles[tree.parent[i]] |= articles[i]
    out = [False] * n
    for i in range(1, n):
        holds = articles[i] if articles[0] else 2 * text[i] > text[0]
        out[i] = out[tree.parent[i]] or (i in tree.doubtful and not holds)
        if out[i]:
            tree.chars[i] = tree.tags[i] = tree.link_chars[i] = tree.link_tags[i] = 0
    tree.runs = [run for run in tree.runs if not out[run[0]]]


def _chosen(tree: _Page) -> list[bool]:
    """Which elements' own text belongs to the main text."""
    n = len(tree.parent)
    for i in range(n - 1, 0, -1):  # children follow their parents
        for counts in (tree.chars, tree.tags, tree.link_chars, tree.link_tags):
            counts[tree.parent[i]] += counts[i]
    link_share = tree.link_chars[0] / max(1, tree.chars[0])
    density = []
    for chars, tags, in_links, link_tags in zip(tree.chars, tree.tags, tree.link_chars, tree.link_tags):
        if not chars:
            density.append(0.0)
            continue
        base = math.log(chars / max(1, chars - in_links) * in_links + link_share * chars + math.e)
        ratio = chars / max(1, in_links) * tags / max(1, link_tags)
        # the base is 1 on pages without links, where its logarithm would vanish
        density.append(chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, 1.001)))
    sums = [0.0] * n
    for i in range(1, n):
        sums[tree.parent[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path, whole, i = set(), best, best
    threshold = density[best]
    while i >= 0:
        path.add(i)
        threshold = min(threshold, density[i])
        if tree.name[i] in _WHOLE:
            whole = i
        i = tree.parent[i]
    chosen = [False] * n
    chosen[0] = True
    inside = [False] * n
    inside[0] = whole == 0
    for i in range(1, n):
        up = tree.parent[i]
        beside = up in path and i not in path
        # a short paragraph has few characters per tag whatever it says, so text without links belongs too
        inside[i] = inside[up] or i == whole or (beside and (density[i] >= threshold > 0 or not tree.link_chars[i]))
        chosen[i] = inside[i] or i in path
    return chosen


def main_text(page: str | None) -> str:
    """The page's main text: blocks in page order, joined by an empty line."""
    if not page:
        return ""
    tree = _read(page)
    _leave_out(tree)
    chosen = _chosen(tree)
    blocks: dict[int, list[str]] = {}
    for element, block, text in tree.runs:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_text(df: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page; a column of that name is replaced."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return df.withColumn(out, extract(F.col(page)))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
