"""The main text of web pages, from how text is spread over the lines of a page.

1. Markup is stripped.  Every block of a page (paragraph, heading, list item) is a
   line.  Elements that never hold article text, such as menus, forms, adverts and
   reader comments, go at once, told by their tag, their ARIA role or the words in
   their ``class`` and ``id``.
2. A line weighs as much as the text it has outside links.  If a page marks its
   article, lines outside of it weigh nothing, and lines inside are never a gap.
3. The weights are summed over windows of neighbouring lines.  Where the sums surge,
   the main text begins, and where they dive, it ends.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.sources.tables import read_table

WINDOW = 3
# Characters in a window that mark running text.
SURGE = 80
# A stretch of text counts if it has at least this share of the longest one's.
SHARE = 0.25

# Elements without text for readers.
_SILENT = {
    "audio", "button", "canvas", "datalist", "iframe", "noscript", "object", "script", "select", "style", "svg",
    "template", "textarea", "title", "video",
}
_AROUND = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# Formatting within a line; it has no effect on lines, and is often left unclosed.
_INLINE = {
    "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "param", "source", "track"}
_NOT_BLOCKS = {"label", "span", "ruby", "rb", "rt", "rp"}
_TEXT_BLOCKS = {
    "blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td", "th",
}
_LANDMARKS = {"article", "main"}

# Words of class and id values.
_COMMENTS = re.compile(r"comments?|commentlist|disqus|respond|replies")
_BOILERPLATE = re.compile(
    r"ads?|adsbygoogle|adsense|advert\w*|banner|breadcrumbs?|consent|cookies?|copyright|footer|gdpr|login|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|notification|outbrain|pager|pagination|popup|promo\w*|recommended|related|search"
    r"|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|subscription|taboola|teasers?|toolbar|widget"
)
_HEADER = re.compile(r"header|masthead|banner")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# "has-sidebar" and the like describe the layout around an element.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\w+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _part(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """What an element is to the page: ``silent``, ``around``, ``header``, ``comments``, a landmark, or nothing special."""
    values = {name: value or "" for name, value in attrs}
    if tag in _SILENT or "hidden" in values or _HIDDEN.search(values.get("style", "")):
        return "silent"
    if tag in ("html", "body"):
        return ""
    words = {w.lower() for w in _WORD.findall(_LAYOUT.sub(" ", f"{values.get('class', '')} {values.get('id', '')}"))}
    if any(_COMMENTS.fullmatch(w) for w in words):
        return "comments"
    role = values.get("role", "").lower()
    if tag in _LANDMARKS or role in _LANDMARKS:
        return tag if tag in _LANDMARKS else role
    if tag == "header" or role == "banner" or any(_HEADER.fullmatch(w) for w in words):
        return "header"
    if tag in _AROUND or role in _ROLES:
        return "around"
    return "hint" if any(_BOILERPLATE.fullmatch(w) for w in words) else ""


class _Element:
    """A span of text pieces; ``closed`` tells whether its own end tag (or an allowed omission) ended it."""

    __slots__ = ("tag", "part", "start", "end", "closed")

    def __init__(self, tag: str, part: str, start: int):
        self.tag, self.part, self.start, self.end, self.closed = tag, part, start, start, False


class _Page(HTMLParser):
    """Text pieces of a page, the breaks between its blocks, and the elements that matter."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # A piece is (text, inside a link); a break is (None, whether a text block begins).
        self.pieces: list[tuple[str | None, bool]] = []
        self.elements: list[_Element] = []
        self.headings: list[int] = []
        self._stack: list[_Element] = []
        self._open: dict[str, int] = {}
        self._link = False
        self.feed(html)
        self.close()
        while self._stack:
            self._pop(closed=False)

    def _pop(self, closed: bool) -> None:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        element.end, element.closed = len(self.pieces), closed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link = True
        elif tag == "br":
            self.pieces.append((" ", False))
        elif tag == "hr":
            self.pieces.append((None, False))
        elif tag not in _INLINE and tag not in _VOID:
            if tag not in _NOT_BLOCKS and tag not in _SILENT:
                # A paragraph ends where the next block begins, a list item where the next one does.
                if self._stack and self._stack[-1].tag == "p":
                    self._pop(closed=True)
                if tag == "li" and self._stack and self._stack[-1].tag == "li":
                    self._pop(closed=True)
                self.pieces.append((None, tag in _TEXT_BLOCKS))
            element = _Element(tag, _part(tag, attrs), len(self.pieces))
            if tag == "h1":
                self.headings.append(element.start)
            if element.part:
                self.elements.append(element)
            self._stack.append(element)
            self._open[tag] = self._open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif self._open.get(tag):
            while self._stack[-1].tag != tag:
                self._pop(closed=False)
            self._pop(closed=True)
            if tag not in _NOT_BLOCKS and tag not in _SILENT:
                self.pieces.append((None, False))

    def handle_data(self, data: str) -> None:
        self.pieces.append((data, self._link))


def _covered(spans: list[tuple[int, int]], n: int) -> list[bool]:
    """For each of ``n`` pieces, whether any span holds it."""
    change = [0] * (n + 1)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    depth, out = 0, []
    for step in change[:n]:
        depth += step
        out.append(depth > 0)
    return out


def _article(page: _Page) -> tuple[list[tuple[int, int]], tuple[int, int] | None]:
    """Spans of the page's articles (else of its main part), and the one with the most text."""
    n = len(page.pieces)
    aside = _covered([(e.start, e.end) for e in page.elements if e.closed and e.part in ("around", "comments", "silent")], n)
    total = [0]
    for (text, _), out in zip(page.pieces, aside):
        total.append(total[-1] + (0 if out or text is None else len(text)))
    # A form or the like around most of the text is a wrapper of the whole page.
    for tag in ("article", "main"):
        spans = [(e.start, e.end) for e in page.elements if e.part == tag]
        inner = [(a, b) for a, b in spans if total[b] > total[a]]
        if inner:
            return inner, max(inner, key=lambda s: total[s[1]] - total[s[0]])
        if spans and all(a == b or aside[a] for a, b in spans):
            wrapped = [s for s in spans if s[0] < s[1] and any(
                e.tag == "form" and e.start <= s[0] and e.end >= s[1] for e in page.elements
            )]
            if wrapped:
                return wrapped, max(wrapped, key=lambda s: s[1] - s[0])
    return [], None


def page_lines(page: _Page) -> list[tuple[str, int, bool]]:
    """Per line its text, its weight, and whether it is a text block of its own, such as a paragraph."""
    n = len(page.pieces)
    articles, largest = _article(page)
    begins = sorted({a for a, _ in articles} | set(page.headings))
    dropped = []
    for e in page.elements:
        if e.part in _LANDMARKS:
            continue
        start, end = e.start, e.end
        if not e.closed:
            # Without an end tag, it reaches no farther than to the article.
            after = bisect_right(begins, start)
            end = min(end, begins[after]) if after < len(begins) else end
        wraps = largest and start <= largest[0] and end >= largest[1]
        own = e.part == "header" and any(a <= start and end <= b for a, b in articles)
        if e.part == "silent" or not (wraps or own):
            dropped.append((start, end))
    gone, inside = _covered(dropped, n), _covered(articles, n)
    lines: list[tuple[str, int, bool]] = []
    held: list[str] = []
    weight, marked, block = 0, False, False

    def flush() -> None:
        text = " ".join("".join(held).split())
        if text:
            own = 0 if articles and not marked else max(weight, SURGE) if marked else weight
            lines.append((text, own, block))

    for (text, value), out, within in zip(page.pieces, gone, inside):
        if text is None:
            flush()
            held, weight, marked, block = [], 0, False, value
        elif not out:
            held.append(text)
            weight += 0 if value else len(text.strip())
            marked = marked or (within and not text.isspace())
    flush()
    return lines


def text_stretches(lines: list[tuple[str, int, bool]]) -> list[tuple[int, int]]:
    """First and last line of every stretch between a surge and a dive of the window sums."""
    weights = [w for _, w, _ in lines]
    reach = WINDOW // 2
    sums = [sum(weights[max(0, i - reach) : i + reach + 1]) for i in range(len(lines))]
    if not any(weights):
        return []
    # Short pages have no window full of text.
    level = max(1, min(SURGE, max(sums) // 4))
    found, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total >= level and start is None:
            start = i
        elif total < level and start is not None:
            a, b = start, i - 1
            # Windows reach over the text's ends: what is neither a text block nor long goes.
            while a <= b and not (lines[a][2] and 2 * weights[a] >= len(lines[a][0]) or weights[a] >= level):
                a += 1
            while b >= a and not (lines[b][2] and 2 * weights[b] >= len(lines[b][0]) or weights[b] >= level):
                b -= 1
            if a <= b:
                found.append((a, b))
            start = None
    return found


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one to a line; empty if there is none.

    Character references are decoded and white space within a block becomes one
    space.  Unclosed and misplaced tags are tolerated.
    """
    if not html:
        return ""
    cut = html.rfind("<")
    if cut >= 0 and html[cut + 1 : cut + 2].isalpha() and html.find(">", cut) < 0:
        html = html[:cut]  # a page that breaks off within a tag
    lines = page_lines(_Page(html))
    stretches = text_stretches(lines)
    sizes = [sum(w for _, w, _ in lines[a : b + 1]) for a, b in stretches]
    stretches = [s for s, size in zip(stretches, sizes) if size >= SHARE * max(sizes)]
    kept: list[str] = []
    last = None
    for a, b in stretches:
        between = lines[last + 1 : a] if last is not None else []
        # Short lines between two stretches belong to the text, unless they are links.
        if all(block and 2 * weight >= len(text) for text, weight, block in between):
            kept += [text for text, _, _ in between]
        kept += [text for text, _, _ in lines[a : b + 1]]
        last = b
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts = [main_text(html) for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole page of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (characters), one row per
    input row.  Null and empty pages, and pages without text, give an empty text.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, f"{kinds}, text string, n_chars long"
    )


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages"))
