"""Visible text of web pages, laid out as a reader sees it.

A tree builder follows the tags, adding the end tags that HTML lets authors
leave out. Elements are laid out as they close: paragraphs stand apart, list
items carry their marks and indents, and table cells line up in columns.
Whatever a browser would not show (scripts, styles, hidden elements) is left
out; nothing else is.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from waymark.llm.tasks import map_texts
from waymark.tables import table_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_MAY_HIDE = re.compile("hidden|none|visib", re.I)
_NOT_DISPLAYED = re.compile(r"(?:^|[;\s])display\s*:\s*none\b", re.I)
_VISIBILITY = re.compile(r"(?:^|[;\s])visibility\s*:\s*(\w+)", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_WHITE = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = frozenset("head script style template noscript title datalist iframe noembed noframes object audio video canvas".split())
#: Drawings and formulas: here a tag can close itself, and these elements are not shown.
_FOREIGN = frozenset(["svg", "math"])
_HOLDS_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
_UNSEEN_FOREIGN = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
#: Whatever else starts inside an open head ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
_APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure form fieldset article section hr".split())
_BLOCKS = _APART | frozenset(
    "html body address aside center dd details dialog dir div dt figcaption footer header hgroup legend li main "
    "menu nav option search summary thead tbody tfoot tr td th caption".split()
)
#: A start tag ends these open elements, unless one of the listed ancestors comes first.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = _BLOCKS - {"html", "body", "option", "td", "th", "tr", "thead", "tbody", "tfoot", "caption"}

#: Elements of which only a part shows until they are opened.
_OPENED = frozenset(["details", "dialog"])

#: Bounds that HTML sets to the columns and rows of a cell; 0 rows reach to the end of the table.
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534

#: A cell's lines, and how many columns and rows it takes.
_Cell = tuple[list[str], int, int]


class _Element:
    """An open element; blocks gather their own lines, others write into the block around them."""

    __slots__ = ("apart", "block", "count", "faded", "foreign", "inline", "lines", "number", "pre", "rows", "shut", "span", "tag", "unseen")

    def __init__(self, tag: str, around: _Element | None, unseen: bool, foreign: bool = False):
        self.tag = tag
        self.unseen = unseen
        self.foreign = foreign
        self.faded = bool(around and around.faded)  # keeps its place but is not seen; what is in it can be
        self.shut = False
        self.pre = tag == "pre" or bool(around and around.pre)
        self.block = self if around is None or tag in _BLOCKS else around.block
        if self.block is self:
            self.lines: list[str] = []
            self.inline: list[str] = []
            self.apart = False
            self.count = 0
            self.number: int | None = None
            self.span = (1, 1)
            self.rows: list[list[_Cell]] = []

    def end_line(self, forced: bool = False) -> None:
        if self.inline:
            text = "".join(self.inline)
            self.inline = []
            if self.pre:
                self.add(text.strip("\r\n").split("\n"), False)
                return
            text = _WHITE.sub(" ", text).strip(" ")
            if text or forced:
                self.add([text], False)
        elif forced:
            self.lines.append("")

    def add(self, lines: list[str], apart: bool) -> None:
        """Take finished lines, with an empty one before and after those that stand apart."""
        if not lines:
            return
        if self.lines and (apart or self.apart) and self.lines[-1]:
            self.lines.append("")
        if self.lines:
            self.lines += lines
        else:
            self.lines = lines  # not copied at every level of a deep page
        self.apart = apart


def _table(rows: list[list[_Cell]]) -> list[str]:
    """Lay cells out in columns as wide as their longest line; cells of several lines go on below each other."""
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # columns that cells of rows above still reach into, and for how many rows
    for row in rows:
        column, cells, reaching = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, across, down in row:
            while column in taken:
                column += 1
            cells.append((column, column + across, lines))
            if down > 1:
                reaching.update(dict.fromkeys(range(column, column + across), down - 1))
            column += across
        taken = reaching
        placed.append(cells)
    starts = sorted({start for cells in placed for start, _, _ in cells})
    widths = [0] * len(starts)
    spans = []
    for cells in placed:
        for start, end, lines in cells:
            first, after = bisect_left(starts, start), bisect_left(starts, end)
            spans.append((after - first, first, max(map(len, lines), default=0)))
    for n, first, width in sorted(spans):
        widths[first + n - 1] += max(0, width - sum(widths[first : first + n]) - 3 * (n - 1))
    at = dict(zip(starts, accumulate((w + 3 for w in widths), initial=0)))
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0) or bool(cells)):
            line = ""
            for start, _, lines in cells:
                if i and i >= len(lines):
                    continue
                line = (line.ljust(at[start] - 3) + " | " if at[start] else "") + (lines[i] if i < len(lines) else "")
            out.append(line.rstrip())
    return out


def _attributes(source: str) -> dict[str, str]:
    """Names and values; of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _number(found: dict[str, str], name: str) -> int | None:
    value = _NUMBER.match(found.get(name, ""))
    return int(value[1]) if value else None


def _visibility(source: str, foreign: bool) -> tuple[bool, bool | None]:
    """Whether the attributes take an element out of the page, and whether they fade it (None: as around it)."""
    if not _MAY_HIDE.search(source):
        return False, None
    found = _attributes(source)
    style = found.get("style", "")
    gone = "hidden" in found or _NOT_DISPLAYED.search(style) is not None or (foreign and found.get("display") == "none")
    said = _VISIBILITY.findall(style) or ([found["visibility"]] if foreign and "visibility" in found else [])
    return gone, said[-1].lower() in ("hidden", "collapse") if said else None


class _Page:
    def __init__(self) -> None:
        self.open = [_Element("#page", None, False)]
        self.tags: Counter[str] = Counter()  # of open elements, so that the way up is only searched for what is there

    def end_head(self) -> None:
        """Authors may leave out </head> and <body>; the first content ends the head."""
        if self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> bool:
        """Take a start tag; tells whether its element can have content."""
        if tag not in _IN_HEAD:
            self.end_head()
        if tag in _IMPLIED_ENDS:
            self.end_implied(*_IMPLIED_ENDS[tag])
        if tag in _ENDS_PARAGRAPH:
            self.end_implied({"p"}, {"td", "th", "table", "button", "object"})
        around = self.open[-1]
        if tag == "br" and not around.unseen:
            around.block.end_line(forced=True)
        foreign = tag in _FOREIGN or (around.foreign and around.tag not in _HOLDS_HTML)
        if foreign and attributes.endswith("/") and _ATTRIBUTE.sub("", attributes).endswith("/"):
            return False
        if tag in _VOID:
            return True
        gone, faded = _visibility(attributes, foreign)
        unseen = around.unseen or gone or tag in _UNSEEN or (foreign and tag in _UNSEEN_FOREIGN) or (around.shut and tag != "summary")
        element = _Element(tag, around, unseen, foreign)
        element.faded = element.faded if faded is None else faded
        if tag in _OPENED and "open" not in _attributes(attributes):
            element.shut = tag == "details"
            element.unseen = element.unseen or tag == "dialog"
        if foreign and not unseen and (tag == "text" or (tag == "tspan" and not {"x", "y", "dy"}.isdisjoint(_attributes(attributes)))):
            element.block.inline.append(" ")  # labels have places of their own in a drawing
        if tag in ("ol", "li", "td", "th") and attributes:
            found = _attributes(attributes)
            if tag == "ol":
                element.count = (1 if (first := _number(found, "start")) is None else first) - 1
            elif tag == "li":
                element.number = _number(found, "value")
            else:
                down = _number(found, "rowspan")
                element.span = (min(max(_number(found, "colspan") or 1, 1), _MOST_COLUMNS), down if down and down > 0 else _MOST_ROWS if down == 0 else 1)
        self.open.append(element)
        self.tags[tag] += 1
        return True

    def end_implied(self, tags: set[str], stop: set[str]) -> None:
        if not any(self.tags[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return self.close(i)
            if self.open[i].tag in stop:
                return None

    def end(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                return self.close(i)
            if self.open[i].tag in ("td", "th", "table") and tag not in ("tr", "tbody", "thead", "tfoot", "table", "body", "html"):
                return None  # a stray end tag does not leave its cell

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            if element.block is element and not element.unseen:
                element.end_line()
                self.place(element, self.open[-1].block)

    def place(self, done: _Element, around: _Element) -> None:
        """Lay a finished block out inside the one around it."""
        around.end_line()
        lines = done.lines
        if done.tag in ("td", "th"):
            around.rows = around.rows or [[]]
            if done.rows:
                lines = lines + _table(done.rows)
            around.rows[-1].append(([x for x in lines if x], *done.span))
            return
        if done.tag == "tr" and not done.rows:
            done.rows = [[]]
        if done.rows:
            if done.tag == "table" or around.tag not in ("table", "thead", "tbody", "tfoot"):
                lines = lines + _table(done.rows)
            else:
                around.rows += done.rows
                done.rows = []
        while lines and not lines[-1]:
            lines.pop()
        if done.tag == "li" and lines:
            around.count = around.count + 1 if done.number is None else done.number
            mark = f"{around.count}. " if around.tag == "ol" else "- "
            lines = [mark + lines[0], *(" " * len(mark) + x if x else x for x in lines[1:])]
        elif done.tag in ("dd", "blockquote"):
            lines = ["  " + x if x else x for x in lines]
        nested = done.tag in ("ul", "ol") and around.tag == "li"
        around.add(lines, done.tag in _APART and not nested)


def visible_text(page: str | None) -> str:
    """Text that a browser would show of a page, with its layout in plain text."""
    page, built, at = page or "", _Page(), 0
    last = page.rfind(">")  # behind it there can be no tag, only a comment without end
    while at <= last and (found := _MARKUP.search(page, at)) is not None:
        _write(built, page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if found["end"]:
            built.end(tag)
            continue
        if built.start(tag, found["attributes"]) and tag in _RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            _write(built, page[at : close.start() if close else len(page)])
            at = close.end() if close else len(page)
            built.end(tag)
    _write(built, page[at:].partition("<!--")[0])
    built.close(1)
    top = built.open[0]
    top.end_line()
    if top.rows:
        top.add(_table(top.rows), True)
    return "\n".join(top.lines).strip("\n")


def _write(page: _Page, text: str) -> None:
    if page.open[-1].tag == "head" and html.unescape(text).strip(" \t\n\r\f"):
        page.end_head()
    element = page.open[-1]
    if text and not (element.unseen or element.faded or element.shut):
        element.block.inline.append(html.unescape(text) if "&" in text else text)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column by ``text``, the visible text of each whole page.

    Null, empty and unseen pages give an empty text; broken markup is read the
    way browsers mend it. All other columns stay.
    """
    return map_texts(pages, lambda found: {"text": [visible_text(x) for x in found]}, "text string", html_column, dropped=(html_column,))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html"))
