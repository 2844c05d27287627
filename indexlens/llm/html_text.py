"""Main text of web pages from the distribution of text over their lines.

Markup is stripped so that every block element gives a line, without the text of
page furniture such as menus, adverts and forms.  Text lengths are summed over a
sliding window of lines.  The main text begins where the sums surge and ends where
they dive for the last time; all lines in between are kept, and so are short lines
next to them in the same part of the page.

Links outside paragraphs and headings have no length.  An ``article`` or ``main``
element is a weight: the more of the page's text it holds, the more its lines count
and the less all others do.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.llm.shipping import ship_package

#: Lines in a window, and the text in a window that is a surge on any page.  A page with
#: less text than that has its surge at half of its fullest window.
WINDOW = 3
SURGE = 80

#: Elements whose content isn't markup and never text of the page.
RAW = "script|style|noscript|title|textarea|iframe|noembed|noframes"
#: Elements around the main content, and elements for page furniture or for what isn't text.
CONTENT = {"article", "main"}
FURNITURE = set("nav footer aside form header button dialog menu select svg object template annotation annotation-xml".split())
#: Names in an element's class, id or role that mark page furniture.
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie"
    " cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo"
    " related search share sharing sidebar social sponsored subscribe toolbar widget".split())
#: Words that may stand beside these in a compound name such as "site-header".
PLAIN_NAMES = set(
    "area articles bar block bottom box button buttons container form global icons inner item items left links list"
    " main page posts primary right row secondary section site stories top wrap wrapper".split())
#: Blocks of running text, in which links count as text; menus use others.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "figcaption"}
#: Elements that divide a page into parts, and the other elements that begin a line.  All others are inline.
PARTS = set("html body main article section div td th".split())
BLOCKS = PROSE | PARTS | set(
    "address aside caption center dd details dialog dir dl dt fieldset figure footer form frameset head header hgroup hr"
    " legend li menu nav ol optgroup option pre search summary table tbody tfoot thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the second set, unless one of the third set was opened since.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}

# Every alternative that has begun also ends, at the latest where the page does, so the search takes linear time.
_INSIDE = r"((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>?"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){_INSIDE}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)|<(/?)([a-z][^\s/<>]*+){_INSIDE}"
    r"|<[!?/][^>]*+>?|([^<]+|<)", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_MARKED = re.compile(r"class|id|role|hidden|style", re.I)
_CLOSED = re.compile(r"(?:^|[\s\"'])/\s*$")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


class Line(NamedTuple):
    text: str
    length: int
    content: bool
    heading: bool
    part: int


class _Open(NamedTuple):
    tag: str
    furniture: str
    content: bool
    part: int


def _names_furniture(name: str, content: bool) -> bool:
    """Whether a whole name marks furniture; "site-header" does, "no-sidebar" and "social-policy" don't."""
    words = {word for word in re.split(r"[-_]+", name) if word}
    marks = words & FURNITURE_NAMES
    return bool(marks) and words - marks <= PLAIN_NAMES and not (content and marks == {"header"})


def _is_furniture(tag: str, attributes: str, content: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and content):
        return True
    if not _MARKED.search(attributes):
        return False
    values = {name.lower(): "".join(value).lower() for name, *value in _ATTRIBUTE.findall(attributes)}
    return ("hidden" in values or values.get("aria-hidden") == "true" or bool(_NO_DISPLAY.search(values.get("style", "")))
            or any(_names_furniture(name, content) for key in ("class", "id", "role") for name in values.get(key, "").split()))


class _Elements:
    """The open elements of a page, with the places of each tag."""

    def __init__(self) -> None:
        self.stack = [_Open("", "", False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks = [0]
        self._parts = 0
        self._articles = 0

    def _last(self, tags: set[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)

    def _cut(self, place: int) -> None:
        while len(self.stack) > place:
            tag = self.stack.pop().tag
            self._places[tag].pop()
            if tag in BLOCKS:
                self._blocks.pop()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            if self.stack[self._blocks[-1]].tag == "p":
                self._cut(self._blocks[-1])
            ended, bounds = ENDS.get(tag, (set(), set()))
            if (place := self._last(ended)) > self._last(bounds):
                self._cut(place)
        if tag in VOID or _CLOSED.search(attributes):
            return
        above = self.stack[-1]
        furniture, content, part = above.furniture, above.content or tag in CONTENT, above.part
        self._articles += tag == "article"
        if tag in {"html", "body", "main"} or tag == "article" and self._articles == 1:
            # Some pages lie in a form as a whole.
            furniture = "" if furniture == "form" else furniture
        elif not furniture and _is_furniture(tag, attributes, above.content):
            furniture = tag
        if tag in PARTS:
            self._parts += 1
            part = self._parts
        self._places[tag].append(len(self.stack))
        if tag in BLOCKS:
            self._blocks.append(len(self.stack))
        self.stack.append(_Open(tag, furniture, content, part))

    def close(self, tag: str) -> None:
        """End the last open element of a tag; an inline one only within its block."""
        place = self._last({tag})
        if place and (tag in BLOCKS or place > self._blocks[-1]):
            self._cut(place)


def page_lines(html: str) -> list[Line]:
    """One line per block with text outside furniture; links have a length only in running text."""
    lines: list[Line] = []
    elements = _Elements()
    parts: list[str] = []
    linked, in_link, block = 0, False, ""

    def close_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            length = len(text) if block in PROSE else max(0, len(text) - linked)
            lines.append(Line(text, length, elements.stack[-1].content, block in PROSE and block[0] == "h", elements.stack[-1].part))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        _, _, closing, tag, attributes, text = token.groups()
        if text:
            if not elements.stack[-1].furniture:
                text = unescape(text) if "&" in text else text
                parts.append(text)
                linked += len(text) if in_link else 0
        elif tag:
            tag = tag.lower()
            if tag in BLOCKS:
                close_line()
                block = "" if closing else tag
            elif tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            if closing:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
    close_line()
    return lines


def _strengths(lines: list[Line]) -> list[float]:
    """Lengths of the lines, weighted by whether they lie in a content element that holds most text."""
    inside = sum(line.length for line in lines if line.content)
    doubt = (1 - inside / max(1, sum(line.length for line in lines))) ** 4
    return [line.length / max(doubt, 1e-3) if line.content else line.length * doubt for line in lines]


def main_text(html: str | None) -> str:
    """Blocks of the main text joined by blank lines; empty if there is none."""
    lines = page_lines(html or "")
    strengths = _strengths(lines)
    sums = [sum(strengths[i:i + WINDOW]) for i in range(len(lines))]
    if not any(sums):
        return ""
    surge = min(SURGE, max(sums) / 2)
    begin = next(i for i in range(len(lines)) if sum(strengths[max(0, i - WINDOW + 1):i + 1]) >= surge)
    end = next(i for i in reversed(range(len(lines))) if sums[i] >= surge)
    parts = {line.part for line in lines[begin:end + 1]}
    near = [i for i, line in enumerate(lines) if strengths[i] >= 1 and line.part in parts]
    begin, end = min([begin, *near]), max([end, *near])
    # A headline may lie in a part of its own, with a date or an author after it.
    begin = next((i for i in range(max(0, begin - WINDOW), begin) if lines[i].heading and strengths[i] >= 1), begin)
    return "\n\n".join(line.text for line in lines[begin:end + 1])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``, the main text, and ``n_chars``, its code points.

    A null or empty page has an empty text.  Existing columns of these two names
    are replaced.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    text = F.arrow_udf(extract, "string")(F.col(html_col))
    return pages.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop(
        *{html_col} - {"text", "n_chars"})


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
