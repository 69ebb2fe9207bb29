"""Text of web pages as a browser would lay it out.

A page is read into a tree, with the end tags that HTML lets authors leave out
put in; what the page does not show is left out; the rest is written as plain
text with blank lines between paragraphs, marked lists and aligned table columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seatline.llm.styles import Cascade, media_applies

MAX_DEPTH = 200  # deeper elements become siblings, as in browsers
MAX_SPAN = {"colspan": 1000, "rowspan": 65534}  # as in browsers
MAX_COLUMN = 60  # wider cells are not padded to their column

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NEWLINE = re.compile(r"\r\n?|\n")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
HIDDEN = frozenset("audio canvas datalist head iframe noembed noframes noscript object script style svg template title video".split())
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPHS = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header hgroup html legend li main nav section summary tbody td tfoot th thead tr".split()
)
CHOICES = frozenset(("option", "optgroup"))  # on lines of their own, yet inside a paragraph
#: Opening the element on the left ends those on the right that are open, up to the nearest element of ``WALLS``.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(("tbody", "thead", "tfoot"), {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}), "body": {"head"},
}
WALLS = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select", "datalist"}, "optgroup": {"select"},
    **dict.fromkeys(("td", "th", "tr", "tbody", "thead", "tfoot"), {"table"}), "body": set(),
}


@dataclass
class Element:
    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


@dataclass
class Hidden:
    """Elements (by ``id``) that are not displayed, and those displayed whose own text cannot be seen."""

    gone: set[int] = field(default_factory=set)
    unseen: set[int] = field(default_factory=set)


def find_hidden(root: Element, sheets: list[str]) -> Hidden:
    """What the style sheets, the elements' own styles and HTML itself hide on a normal screen."""
    cascade, hidden = Cascade(sheets), Hidden()
    path: list[frozenset[str]] = []
    todo = [(root, 0, True)]
    while todo:
        element, depth, visible = todo.pop()
        attrs = element.attrs
        path[depth:] = [frozenset((element.tag, f"#{attrs.get('id')}", *(f".{c}" for c in attrs.get("class", "").split())))]
        displayed, seen = cascade.decide(path, attrs.get("style", ""))
        if displayed is None:
            displayed = "hidden" not in attrs and (element.tag != "dialog" or "open" in attrs)
        if element.tag in HIDDEN or not displayed:
            hidden.gone.add(id(element))
            continue
        visible = visible if seen is None else seen
        if not visible:
            hidden.unseen.add(id(element))
        todo += [(child, depth + 1, visible) for child in element.children if isinstance(child, Element)]
    return hidden


def parse(page: str) -> tuple[Element, Hidden]:
    """The tree of a page, and what of it is hidden."""
    root = Element("html")
    stack, open_tags, sheets, at = [root], Counter(), [], 0

    def close(tags: set[str], walls: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the nearest of ``walls``, with all in it."""
        if not any(open_tags[t] for t in tags):
            return
        cut = None
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in walls:
                break
            if stack[i].tag in tags:
                cut = i
        if cut is not None:
            for gone in stack[cut:]:
                open_tags[gone.tag] -= 1
            del stack[cut:]

    def end_head() -> None:
        """End a head that is open when something comes that cannot stand in it."""
        if stack[-1].tag == "head":
            open_tags["head"] -= 1
            stack.pop()

    def add_text(text: str) -> None:
        text = unescape(text)
        if text.strip(" \t\n\r\f"):
            end_head()
        stack[-1].children.append(text)

    while at < len(page):
        less = page.find("<", at)
        token = _TOKEN.match(page, less) if less >= 0 else None
        if token is None:  # text up to the next possible tag; a lone "<" is text
            end = page.find("<", less + 1) if less >= 0 else -1
            add_text(page[at : end if end >= 0 else len(page)])
            at = end if end >= 0 else len(page)
            continue
        if less > at:
            add_text(page[at:less])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            if open_tags[tag]:
                inner = max(i for i, e in enumerate(stack) if e.tag == tag)
                if not any(e.tag in ("td", "th", "table") for e in stack[inner + 1 :]) or tag == "table":
                    for gone in stack[inner:]:
                        open_tags[gone.tag] -= 1
                    del stack[inner:]
            elif tag == "br":
                stack[-1].children.append(Element("br"))
            continue
        if tag not in HEAD_CONTENT:
            end_head()
        if tag in BLOCKS:
            close({"p"}, {"table", "td", "th", "caption", "button"})
        if tag in ENDS:
            close(ENDS[tag], WALLS[tag])
        if tag in ("td", "th") and stack[-1].tag in ("table", "tbody", "thead", "tfoot"):
            stack[-1].children.append(Element("tr"))
            stack.append(stack[-1].children[-1])
            open_tags["tr"] += 1
        attrs = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(token["attrs"])}
        element = Element(tag, attrs)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            content = page[at : end.start() if end else len(page)]
            if tag == "style" and media_applies(attrs.get("media", "")):
                sheets.append(content)
            element.children.append(unescape(content) if tag == "textarea" else content)
            close_at = page.find(">", end.start()) if end else -1
            at = close_at + 1 if close_at >= 0 else len(page)
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
            open_tags[tag] += 1
    return root, find_hidden(root, sheets)


class _Flow:
    """Lines of text that grow by inline text, line breaks and gaps."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = 0

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.parts.append(text)

    def preformatted(self, text: str) -> None:
        first, *rest = _NEWLINE.split(text)
        self.parts.append(first)
        for line in rest:
            self.end_line(keep_empty=True)
            self.parts.append(line)

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.parts).rstrip(" \t")
        self.parts = []
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines += lines

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


def _render(element: Element, flow: _Flow, hidden: Hidden, preformatted: bool = False) -> None:
    """Write what an element holds; ``preformatted`` text keeps its line breaks and spaces, at any depth."""
    number = int(element.attrs["start"]) if re.fullmatch(r"-?\d{1,9}", element.attrs.get("start", "")) else 1
    for child in element.children:
        if isinstance(child, str):
            if id(element) not in hidden.unseen:
                (flow.preformatted if preformatted else flow.text)(child)
            continue
        if id(child) in hidden.gone:
            continue
        tag = child.tag
        if tag == "br":
            flow.end_line(keep_empty=True)
            continue
        gap = int(tag in PARAGRAPHS and not (tag in ("ul", "ol", "menu") and element.tag == "li"))
        if tag in BLOCKS or tag in CHOICES:
            flow.block(gap)
        if tag == "li":
            mark, number = (f"{number}. ", number + 1) if element.tag == "ol" else ("- ", number)
            inner = _Flow()
            _render(child, inner, hidden, preformatted)
            inner.end_line()
            if inner.lines or id(child) not in hidden.unseen:
                flow.add([(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(inner.lines)] or [mark.rstrip()])
        elif tag == "table":
            flow.add(_table(child, hidden, preformatted))
        elif tag == "pre":
            inner = _Flow()
            _render(child, inner, hidden, preformatted=True)
            inner.end_line()
            filled = [i for i, line in enumerate(inner.lines) if line]
            if filled:  # without the blank lines around it
                flow.add(inner.lines[filled[0] : filled[-1] + 1])
        else:
            _render(child, flow, hidden, preformatted)
        if tag in BLOCKS or tag in CHOICES:
            flow.block(gap)


def _table(table: Element, hidden: Hidden, preformatted: bool = False) -> list[str]:
    """Lines of a table: columns two spaces apart, each as wide as its widest line up to ``MAX_COLUMN``."""
    caption, rows = _Flow(), []
    groups = [table]
    for group in groups:
        for part in group.children:
            if isinstance(part, str):
                caption.text("" if id(table) in hidden.unseen else part)  # text outside the cells is shown before the table
            elif part.tag == "tr" and id(part) not in hidden.gone:
                rows.append(part)
            elif part.tag in ("tbody", "thead", "tfoot") and id(part) not in hidden.gone:
                rows += [r for r in part.children if isinstance(r, Element) and r.tag == "tr" and id(r) not in hidden.gone]
                rest = [r for r in part.children if isinstance(r, str) or r.tag != "tr"]
                _render(Element("div", children=rest), caption, hidden)
            else:
                _render(Element("div", children=[part]), caption, hidden, preformatted and part.tag == "caption")
    caption.end_line()
    grid: list[dict[int, list[str]]] = []
    taken: Counter[int] = Counter()  # rows that a cell from above still covers, by column
    widths: Counter[int] = Counter()
    span = lambda cell, name: min(int(cell.attrs[name]), MAX_SPAN[name]) if re.fullmatch(r"[1-9]\d{0,8}", cell.attrs.get(name, "")) else 1
    for row in rows:
        cells, column, below = {}, 0, Counter({c: n - 1 for c, n in taken.items() if n > 1})
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Element) and id(cell) in hidden.gone:
                continue
            cell = cell if isinstance(cell, Element) and cell.tag in ("td", "th") else Element("td", children=[cell])
            while taken[column]:
                column += 1
            inner = _Flow()
            _render(cell, inner, hidden, preformatted)
            inner.end_line()
            cells[column] = inner.lines
            width = max(map(len, inner.lines), default=0)
            if span(cell, "colspan") == 1 and width <= MAX_COLUMN:
                widths[column] = max(widths[column], width)
            for c in range(column, column + span(cell, "colspan")):
                below[c] = max(below[c], span(cell, "rowspan") - 1)
            column += span(cell, "colspan")
        taken = +below
        grid.append(cells)
    lines = []
    for cells in grid:
        for i in range(max(map(len, cells.values()), default=0)):
            line, at = "", 0
            for column in sorted(cells):
                left = sum(widths[c] + 2 for c in range(column))
                line = line.ljust(left) if len(line) < left or not line else line + "  "
                line += cells[column][i] if i < len(cells[column]) else ""
            lines.append(line.rstrip())
    return caption.lines + lines


def page_text(page: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text."""
    root, hidden = parse(page or "")
    flow = _Flow()
    _render(root, flow, hidden)
    flow.end_line()
    return "\n".join(flow.lines).replace("\xa0", " ").strip("\n")


@F.arrow_udf(StringType())
def page_text_column(pages: pa.Array) -> pa.Array:
    return pa.array([page_text(p.as_py()) for p in pages], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each page; one row per input row, whatever its ids."""
    return pages.select("page_id", "url", page_text_column("html").alias("text"))
