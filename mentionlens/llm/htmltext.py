"""The visible text of web pages, laid out much as a browser shows it.

Tags build a stack of open elements.  End tags that authors may leave out are
implied, so an unclosed ``<p>``, ``<li>`` or ``<td>`` ends where the next one begins.
Elements that are not shown give no text.  Blocks start on their own line,
paragraphs and headings stand between blank lines, list items get a bullet or their
number, and the cells of a table are padded to columns.  Several line breaks in a row
leave one blank line.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

from pyspark.sql import DataFrame

from mentionlens.llm.textmap import map_texts

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio",
          "video", "datalist"}
#: What may stand in a head; any other opening tag, and text, ends it.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "ol", "optgroup",
                   "option", "section", "summary", "ul"}
TABLE_PARTS = {"thead", "tbody", "tfoot", "tr", "td", "th"}
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
#: An opening tag ends these open elements, up to the nearest element named after them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
REMOVED_STYLE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY_STYLE = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Lists nested deeper than this are indented no further.
INDENTED = 20
BLANKS = re.compile(r"[ \t\r\n\f]+")


@dataclass
class _Element:
    tag: str
    #: not displayed, which goes for all it holds
    removed: bool
    #: invisible, unless something inside is made visible again
    invisible: bool
    #: for numbered lists, the next number
    number: int = 0
    #: for table cells, the columns and rows covered
    span: tuple[int, int] = (1, 1)

    @property
    def unseen(self) -> bool:
        return self.removed or self.invisible


def _whole(value: str | None, otherwise: int, pattern: str = r"\d{1,9}") -> int:
    return int(value) if re.fullmatch(pattern, value or "", re.A) else otherwise


class _Area:
    """Lines of text being laid out: the page itself or one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = False

    def write(self, text: str, as_is: bool = False) -> None:
        if not as_is and (self.line.endswith(" ") or not self.line):
            text = text.removeprefix(" ")
        if text:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.line += text

    def new_line(self, spaced: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.gap |= spaced

    def break_line(self) -> None:
        """End the line; an empty one stays as a blank line."""
        self.new_line(spaced=not self.line.strip())

    def text(self) -> str:
        self.new_line()
        return "\n".join(self.lines)


class PageText(HTMLParser):
    """Feed it a page, then read ``text()``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        #: where the open elements of each name stand in ``open``, so that no search walks through unclosed tags
        self.places: dict[str, list[int]] = defaultdict(list)
        self.areas = [_Area()]
        #: rows of cells: text, and the columns and rows covered
        self.tables: list[list[list[tuple[str, tuple[int, int]]]]] = []

    def _last(self, tags: set[str]) -> int:
        """Place of the innermost open element of these names, or -1."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        ends, within = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in BLOCKS and tag not in ("li", "dd", "dt"):
            ends, within = ends | {"p"}, within | {"td", "th", "li", "table", "div"}
        elif tag in ("li", "dd", "dt"):
            ends = ends | {"p"}
        border = self._last(within)
        ended = [places[i] for places in map(self.places.__getitem__, ends) if (i := bisect_right(places, border)) < len(places)]
        if ended:
            self._close(min(ended))
        named, outer = dict(attrs), self.open[-1] if self.open else _Element("", False, False)
        style = named.get("style") or ""
        visibility = VISIBILITY_STYLE.findall(style)
        element = _Element(tag, outer.removed or tag in UNSEEN or "hidden" in named or bool(REMOVED_STYLE.search(style)),
                           visibility[-1].lower() != "visible" if visibility else outer.invisible)
        if tag in VOID:
            if tag == "br" and not element.unseen:
                self.areas[-1].break_line()
            elif tag == "hr" and not element.unseen:
                self.areas[-1].new_line()
            return
        if tag == "ol":
            element.number = _whole(named.get("start"), 1, r"-?\d{1,9}")
        elif tag in ("td", "th"):
            # The largest values that browsers accept; 0 rows reach to the table's end.
            element.span = (min(max(_whole(named.get("colspan"), 1), 1), 1000),
                            min(_whole(named.get("rowspan"), 1), 65534) or 65534)
        self.places[tag].append(len(self.open))
        self.open.append(element)
        if element.unseen:
            return
        if tag == "table":
            self.areas[-1].new_line(spaced=True)
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.areas.append(_Area())
        elif tag in BLOCKS:
            self.areas[-1].new_line(tag in SPACED)
        if tag == "li":
            depth, mark, inner = len(self.places["ul"]) + len(self.places["ol"]), "- ", self._last({"ul", "ol"})
            if depth and self.open[inner].tag == "ol":
                mark = f"{self.open[inner].number}. "
                self.open[inner].number += 1
            self.areas[-1].write("  " * (min(depth, INDENTED) - 1) + mark, as_is=True)

    def handle_endtag(self, tag: str) -> None:
        found = self._last({tag})
        # The end of a bold or coloured stretch doesn't end the paragraphs begun in it.
        if tag in FORMATTING and 0 <= found < self._last(BLOCKS) and not self.open[found].unseen:
            return
        # Inside a cell, only the ends of the table's own parts reach out of it.
        if found >= 0 and (tag in {"table", "body", "html"} | TABLE_PARTS - {"td", "th"} or self._last({"td", "th"}) <= found):
            self._close(found)

    def handle_data(self, data: str) -> None:
        if BLANKS.sub("", data):
            self._end_head()
        if self.open and self.open[-1].unseen:
            return
        if self.places["pre"] or self.places["textarea"]:
            first, *rest = data.split("\n")
            self.areas[-1].write(first, as_is=True)
            for line in rest:
                self.areas[-1].lines.append(self.areas[-1].line)
                self.areas[-1].line = line
        else:
            self.areas[-1].write(BLANKS.sub(" ", data))

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def _close(self, start: int) -> None:
        """Close the element at ``start`` and all inside it."""
        while len(self.open) > start:
            element = self.open.pop()
            tag = element.tag
            self.places[tag].pop()
            if element.unseen:
                continue
            if tag in ("td", "th") and self.tables and len(self.areas) > 1:
                self.tables[-1][-1].append((self.areas.pop().text(), element.span))
            elif tag == "table" and self.tables:
                self._write_table(self.tables.pop())
            elif tag in BLOCKS:
                self.areas[-1].new_line(tag in SPACED)

    def _write_table(self, rows: list[list[tuple[str, tuple[int, int]]]]) -> None:
        """One line per row, or several where a cell has several, with columns as wide as their widest line."""
        area = self.areas[-1]
        area.new_line(spaced=True)
        #: by column, the first row that no cell from above covers
        free: dict[int, int] = {}
        widths: dict[int, int] = {}
        placed = []
        for r, row in enumerate(rows):
            cells, column = {}, 0
            for text, (across, down) in row:
                while free.get(column, 0) > r:
                    column += 1
                cells[column] = text.split("\n")
                widths[column] = max(widths.get(column, 0), *map(len, cells[column]))
                if down > 1:
                    free.update(dict.fromkeys(range(column, column + across), r + down))
                column += across
            if any(text for text, _ in row):
                placed.append(cells)
        columns = sorted(widths)
        for cells in placed:
            last = max(cells)
            for k in range(max(map(len, cells.values()))):
                lines = [(cells[c][k] if c in cells and k < len(cells[c]) else "").ljust(widths[c])
                         for c in takewhile(lambda c: c <= last, columns)]
                area.write("  ".join(lines), as_is=True)
                area.new_line()
        area.gap = True

    def text(self) -> str:
        self.close()
        self._close(0)
        return self.areas[0].text()


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for a missing page."""
    page = PageText()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Each page's id and ``text``; repeated rows are each laid out, broken markup is read as far as it goes."""
    return map_texts(pages, id_col, html_col, "text string", lambda held: {"text": [page_text(h) for h in held]})
