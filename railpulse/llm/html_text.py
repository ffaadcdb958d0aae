"""Main text of web pages by composite text density.

For every element of the page the number of characters per tag is computed and
lowered the more of them are links. The element whose children have the largest
summed density is the core of the article; elements on the way down from the
body set the density that other parts must reach. The article is the article
element around the core or, without one, the smallest element that holds all
parts which reach that density; lists of links between them are left out.

Elements that never hold article text (menus, forms, scripts and the like) are
left out beforehand. Others are suspected by the words of their class, id and
role (adverts, reader comments): they have no say in where the article is, and
stay out unless they lie inside it and their own text reads like the article's,
as in a section named "related-work". The body as a whole is no such article.
Adverts, notices and reader comments stay out in any case.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Possessive repeats and no "<" outside quotes: a tag that never closes ends the attempt at the next "<".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
NAMING = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg math object".split())
LEFT_OUT = frozenset("nav footer aside form button select dialog menu head".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
KEPT = PARAGRAPHS | frozenset("html body main article".split())
NOISE = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice alert newsletter subscribe subscription sidebar widget menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead footer comment comments disqus replies share sharing social related recommended popup modal overlay "
    "login signup search contentinfo complementary".split())
# Of these, the ones whose name settles it, however much they read like an article.
SURE_NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner cookie cookies consent notice newsletter "
    "comment comments disqus replies".split())
P_ONLY = frozenset(["p"])
CLOSED_BY = {
    "li": frozenset("li p".split()), "dt": frozenset("dt dd p".split()), "dd": frozenset("dt dd p".split()),
    "tr": frozenset("tr td th p".split()), "td": frozenset("td th p".split()), "th": frozenset("td th p".split()),
}


class _Page:
    """Elements in page order: parent, tag, whether left out, whether suspected by its own name, and whether in such a one.

    Also the pieces of text with the element that holds each. ``open`` counts the open elements by tag and
    ``blocks`` has the places of open block elements, so that broken pages take no longer than others.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.out = [0], ["html"], [False]
        self.named, self.sure, self.suspect = [False], [False], [False]
        self.open, self.blocks = Counter(), []
        self.pieces: list[tuple[int, str | None]] = []
        stack, at, size = [0], 0, len(html)
        while at < size:
            token = TOKEN.search(html, at)
            start = token.start() if token else size
            if start > at:
                self.pieces.append((stack[-1], html[at:start]))
            if not token:
                break
            at = token.end()
            if not token[2]:
                continue
            tag = token[2].lower()
            if token[1]:
                self._close(stack, tag)
                continue
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else size
                continue
            self._open(stack, tag, token[3])

    def _cut(self, stack: list[int], depth: int) -> None:
        """Close all elements from this place in the stack on."""
        self.open.subtract(self.tag[i] for i in stack[depth:])
        del stack[depth:]
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()

    def _close(self, stack: list[int], tag: str) -> None:
        if self.open[tag] > 0:
            depth = len(stack) - 1
            while self.tag[stack[depth]] != tag:
                depth -= 1
            if tag not in INLINE:
                self.pieces.append((stack[depth], None))
            self._cut(stack, depth)

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        if tag not in INLINE:
            while self.blocks and self.tag[stack[self.blocks[-1]]] in CLOSED_BY.get(tag, P_ONLY):
                self._cut(stack, self.blocks[-1])
            self.pieces.append((stack[-1], None))
        if tag in VOID:
            return
        above = stack[-1]
        self.parent.append(above)
        self.tag.append(tag)
        self.out.append(self.out[above] or self._left_out(tag, attributes))
        name = self._noise_name(tag, attributes)
        self.named.append(bool(name))
        self.sure.append(not name.isdisjoint(SURE_NOISE))
        self.suspect.append(self.suspect[above] or self.named[-1])
        if not attributes.rstrip().endswith("/"):
            if tag not in INLINE:
                self.blocks.append(len(stack))
            self.open[tag] += 1
            stack.append(len(self.tag) - 1)

    def _left_out(self, tag: str, attributes: str) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.open["article"]:
            return True
        return bool(attributes) and tag not in KEPT and HIDDEN.search(attributes) is not None

    def _noise_name(self, tag: str, attributes: str) -> set[str]:
        """The words in an element's class, id and role that mark noise."""
        if not attributes or tag in KEPT or tag in INLINE and any(self.open[paragraph] for paragraph in PARAGRAPHS):
            return set()
        return {w for m in NAMING.findall(attributes) for w in re.findall(r"[a-z]+", "".join(m).lower())} & NOISE


def _content(page: _Page) -> int:
    """The element that holds the article; what isn't article text inside it is marked as left out."""
    count = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * count, [1] * count, [0] * count, [0] * count
    for element, piece in page.pieces:
        if piece and not page.out[element]:
            chars[element] += len(piece) - piece.count(" ")
    for i in range(count - 1, 0, -1):
        if page.out[i]:
            continue
        above = page.parent[i]
        if page.tag[i] == "a":
            link_chars[i], link_tags[i] = chars[i], tags[i]
        if page.suspect[i] and not page.suspect[above]:
            continue
        chars[above] += chars[i]
        tags[above] += tags[i]
        link_chars[above] += link_chars[i]
        link_tags[above] += link_tags[i]
    share = link_chars[0] / max(1, chars[0])

    def density(i: int) -> float:
        if not chars[i] or page.out[i]:
            return 0.0
        plain = max(1, chars[i] - link_chars[i])
        base = math.log(chars[i] / plain * link_chars[i] + share * chars[i] + math.e)
        weight = math.log(max(1.0, chars[i] / max(1, link_chars[i]) * tags[i] / max(1, link_tags[i]))) / math.log(base + 1)
        return chars[i] / tags[i] * weight

    densities = [0.0 if page.suspect[i] else density(i) for i in range(count)]
    sums = [0.0] * count
    for i in range(1, count):
        sums[page.parent[i]] += densities[i]
    # The densest element inside each one.
    core = list(range(count))
    for i in range(count - 1, 0, -1):
        core[page.parent[i]] = max(core[page.parent[i]], core[i], key=lambda k: (sums[k], -k))
    path = [core[0]]
    while path[-1]:
        path.append(page.parent[path[-1]])
    # The least density on the way from the body to the densest element is what a part of the page must reach.
    threshold = min(densities[i] for i in path)
    articles = [i for i in path if page.tag[i] == "article"]
    top = articles[-1] if articles else _around_parts(page, path, core, densities, threshold, chars, link_chars)
    for i in range(1, count):
        noise = page.sure[i] or page.named[i] and (page.tag[top] in ("html", "body") or 2 * link_chars[i] > chars[i]
                                   or page.tag[i] not in INLINE and density(i) < threshold)
        page.out[i] = page.out[i] or i > top and (noise or page.out[page.parent[i]])
    return top


def _around_parts(page: _Page, path: list[int], core: list[int], densities: list[float], threshold: float,
                  chars: list[int], link_chars: list[int]) -> int:
    """The smallest element on ``path`` with all parts that reach the threshold; lists of links between them are left out."""
    count = len(core)
    parts = {core[0]} | {core[i] for i in range(count) if densities[i] and densities[i] >= threshold}
    held = [int(i in parts) for i in range(count)]
    for i in range(count - 1, 0, -1):
        held[page.parent[i]] += held[i]
    top = next(i for i in path if held[i] == len(parts))
    within = [i in parts for i in range(count)]
    for i in range(top + 1, count):
        above = page.parent[i]
        within[i] = within[i] or within[above]
        links = not within[i] and not held[i] and page.tag[i] not in KEPT | INLINE and 2 * link_chars[i] > chars[i]
        page.out[i] = page.out[i] or links
    return top


def main_text(html: str | None) -> str:
    """The article's text: character references decoded, blocks in page order, white space runs as one space."""
    if not html:
        return ""
    page = _Page(html)
    top = _content(page)
    inside = [False] * len(page.tag)
    inside[top] = True
    for i in range(top + 1, len(inside)):
        inside[i] = inside[page.parent[i]]
    kept = [" " if piece is None else unescape(piece) for element, piece in page.pieces if inside[element] and not page.out[element]]
    return " ".join("".join(kept).split())


def extract_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every row with ``text`` and its number of characters ``n_chars``.

    A null or empty page, or one without any article text, has the empty text.
    Rows are independent: repeated ones give repeated results, an empty table
    none. Other columns of the table are ignored.
    """
    chosen = pages.select(*(f"`{c}`" for c in keep), "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*keep, "text", "n_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(extract, f"{schema}, text string, n_chars long")
