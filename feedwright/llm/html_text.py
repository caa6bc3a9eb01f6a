"""The visible text of web pages, laid out as a browser would show it.

A page is first built into a tree, with the end tags that HTML implies. A walk
over the tree then writes what is visible: blocks start lines and paragraphs
are set apart by an empty one, lists are indented with their marks, table
cells stand in aligned columns, and white space counts only where it is
preformatted.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.tables import table

#: Comments, tags and other markup. In a tag, '>' counts only outside quotes.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>?""", re.S)
#: The same where quotes are broken, so that each tag ends at the next '>', and after the last '>' of a page.
LOOSE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>?", re.S)
UNENDED = re.compile(r"()()<[!?/][^>]*+")
OPENED = re.compile("<[a-zA-Z]")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
WHOLE_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
RAW_ENDS = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in RAW}
HIDDEN = frozenset("head script style title template noscript iframe datalist object audio video canvas svg noembed noframes select input link meta".split())
PARTED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = PARTED | frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav section summary caption".split())
CELLS = frozenset(("td", "th"))
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
#: All other start tags, and text, end an open head.
IN_HEAD = frozenset("base link meta title noscript noframes style script template".split())
#: What a start tag ends if it is open, and the tags beyond which it ends nothing.
IMPLIED = {
    **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "body", "html", "caption"}, (frozenset("p"), CELLS | {"li", "dd", "table", "button", "div", "blockquote"})),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "tr": (frozenset(("tr", "caption")), frozenset(("table",))),
    **dict.fromkeys(CELLS, (CELLS, frozenset(("table", "tr")))),
    **dict.fromkeys(SECTIONS, (SECTIONS | {"tr", "caption"}, frozenset(("table",)))),
    "body": (frozenset(("head",)), frozenset()),
}
#: Cells longer than this don't widen their column.
WIDEST = 40
#: Columns that one cell may span, and cells from rows above that a row leaves room for.
MOST_COLUMNS, MOST_ABOVE = 1000, 64


class Node:
    """A tag's content; ``visible`` is None where it is as around the tag."""

    __slots__ = ("tag", "shown", "visible", "attributes", "parts")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes, self.parts = tag, attributes or {}, []
        style = self.attributes.get("style", "")
        self.shown = tag not in HIDDEN and "hidden" not in self.attributes and not NOT_DISPLAYED.search(style)
        found = VISIBILITY.search(style)
        self.visible = found and found[1].lower() == "visible"

    def number(self, name: str, default: int) -> int:
        found = WHOLE_NUMBER.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default


class Path:
    """The open nodes from the root down, and where each tag is among them, so that no search passes all of them."""

    def __init__(self, root: Node):
        self.nodes, self.places = [root], {}

    def open(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def close(self, place: int) -> None:
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def innermost(self, tags: frozenset[str] | set[str]) -> int:
        """The place of the last open node with one of the tags, 0 for none."""
        return max((found[-1] for tag in tags if (found := self.places.get(tag))), default=0)


def build(page: str) -> Node:
    """The tree of a page; a node's parts are nodes and texts. Broken markup never fails, and takes time in proportion to its size."""
    root = Node("")
    path, at, look = Path(root), 0, 0
    pattern, last = TOKEN, page.rfind(">")

    def write(text: str) -> None:
        if path.nodes[-1].tag == "head" and text.strip(" \t\n\r\f"):
            path.close(len(path.nodes) - 1)
        path.nodes[-1].parts.append(text)

    while (start := page.find("<", look)) >= 0:
        m = (pattern if start < last else UNENDED).match(page, start)
        if m is None:
            if pattern is TOKEN and start < last and OPENED.match(page, start):
                pattern = LOOSE
            else:
                look = start + 1
            continue
        if start > at:
            write(page[at:start])
        at = look = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            stop = CELLS | {"table"} if tag not in CELLS | SECTIONS | {"table", "tr", "body", "html"} else {"table"} - {tag}
            place = path.innermost({tag})
            if place and place >= path.innermost(stop):
                path.close(place)
            continue
        if path.nodes[-1].tag == "head" and tag not in IN_HEAD:
            path.close(len(path.nodes) - 1)
        if tag in IMPLIED:
            ended, stop = IMPLIED[tag]
            while (place := path.innermost(ended)) > path.innermost(stop):
                path.close(place)
                if tag not in SECTIONS:
                    break
        attributes = {}
        for name, value in ATTRIBUTE.findall(m[3]):
            attributes.setdefault(name.lower(), value.strip("\"'"))
        node = Node(tag, attributes)
        path.nodes[-1].parts.append(node)
        if tag in ("pre", "textarea"):  # a line break right after the tag doesn't count
            at = look = at + (2 if page.startswith("\r\n", at) else page.startswith("\n", at))
        if tag in RAW:
            end = m.start() if (m := RAW_ENDS[tag].search(page, at)) else len(page)
            node.parts.append(page[at:end])
            at = look = end
        elif tag not in EMPTY:
            path.open(node)
    write(page[at:])
    return root


class Box:
    """Lines of text under way: the page's own, or those of a table cell."""

    def __init__(self):
        self.lines, self.line, self.gap, self.marks, self.indent = [], [], False, [], 0

    def write(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for line in rest:
                self.end(True)
                self.line.append(line)
            return
        text = SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] in ("", " ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end(self, kept: bool = False) -> None:
        """Ends the line, if there is one."""
        text = "".join(self.line).replace("\xa0", " ").rstrip()
        self.line = []
        if text or kept and self.lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            mark = self.marks.pop() if self.marks else ""
            self.lines.append((" " * max(0, self.indent - len(mark)) + mark + text).rstrip())
            self.marks = []


def placed(rows: list[list[tuple[list[str], int, int]]]) -> list[list[tuple[int, int, list[str]]]]:
    """(first column, column after the last, lines) of each row's cells (lines, columns, rows), beside those that reach down from above."""
    out, above = [], []
    for row in rows:
        column, cells, below = 0, [], []
        for lines, columns, deep in row:
            for first, after, _ in above:  # in order of columns
                if first <= column < after:
                    column = after
            cells.append((column, column + columns, lines))
            if deep > 1:
                below.append((column, column + columns, deep))
            column += columns
        above = sorted((first, after, deep - 1) for first, after, deep in above + below if deep > 1)[:MOST_ABOVE]
        out.append(cells)
    return out


def laid_out(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """The lines of a table: each row's cells side by side, in columns of one width."""
    grid = placed(rows)
    # Columns in which no cell starts take no room.
    number = {column: k for k, column in enumerate(sorted({first for cells in grid for first, _, _ in cells}))}
    wide = [0] * len(number)
    for cells in grid:
        for first, after, lines in cells:
            if after - first == 1:
                wide[number[first]] = max(wide[number[first]], *(min(len(x), WIDEST) for x in lines), 0)
    begin = [0, *accumulate(w + 2 for w in wide)]
    out = []
    for cells in grid:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for n, (first, _, lines) in enumerate(cells):
                line = (line + "  " * (n > 0)).ljust(begin[number[first]]) + (lines[k] if k < len(lines) else "")
            out.append(line.rstrip())
    return out


def page_text(page: str | None) -> str:
    """All visible text of a page; an empty text for null and for pages that show nothing."""
    boxes, tables, counts, kept = [Box()], [], [], 0
    todo: list[tuple[Node | str, bool, bool]] = [(build(page or ""), False, True)]
    while todo:
        node, leaving, visible = todo.pop()
        box = boxes[-1]
        if isinstance(node, str):
            if visible and not (tables and len(tables) == len(boxes) and not node.strip()):  # space between cells
                box.write(html.unescape(node) if "&" in node else node, kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if not node.shown:
                continue
            visible = visible if node.visible is None else node.visible
            if tag == "br":
                box.end(True)
                continue
            if tag in BLOCKS:
                box.end()
                box.gap |= tag in PARTED and not (tag in ("ul", "ol") and counts)
            if tag in ("ul", "ol", "menu"):
                counts.append(node.number("start", 1) - 1 if tag == "ol" else None)
                box.indent += 3
            elif tag == "li":
                if counts and counts[-1] is not None:
                    counts[-1] = node.number("value", counts[-1] + 1)
                if visible:
                    box.marks.append(f"{counts[-1]}. " if counts and counts[-1] is not None else "- ")
            elif tag in ("blockquote", "dd"):
                box.indent += 3
            elif tag in ("pre", "textarea"):
                kept += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELLS and tables:
                if not tables[-1]:
                    tables[-1].append([])
                boxes.append(Box())
            todo.append((node, True, visible))
            todo.extend((x, False, visible) for x in reversed(node.parts))
            continue
        if tag in CELLS and tables:
            box.end()
            columns = min(max(node.number("colspan", 1), 1), MOST_COLUMNS)
            tables[-1][-1].append((boxes.pop().lines, columns, node.number("rowspan", 1) or len(page)))  # 0: down to the last row
        elif tag == "table":
            for line in laid_out(tables.pop()):
                box.write(line, True)
                box.end()
        if tag in ("pre", "textarea"):
            kept -= 1
        if tag in BLOCKS:
            box.end()
            box.gap |= tag in PARTED and not (tag in ("ul", "ol") and len(counts) > 1)
        if tag in ("ul", "ol", "menu"):
            counts.pop()
        if tag in ("ul", "ol", "menu", "blockquote", "dd"):
            box.indent -= 3
        elif tag == "li":
            box.marks = []
    boxes[0].end()
    return "\n".join(boxes[0].lines).strip("\n")


def visible_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html). Repeated pages are each rendered."""

    def work(batches):
        for batch in batches:
            texts = pa.array([page_text(x) for x in batch.column("html").to_pylist()], pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(work, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return visible_texts(table(spark, source_dir, "pages"))
