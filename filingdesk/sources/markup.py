"""Parse listing rows from a page's HTML, recovering from malformed tables as a browser does."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5

from filingdesk.functions.text import WHITE_SPACE

# CSS class of a listing table, and the 1-based position of the cell that links to the filing.
LISTING_CLASS = "styled-table-new"
LINK_CELL = 10

_SECTIONS = frozenset(("tbody", "thead", "tfoot"))
_TABLE_PARTS = _SECTIONS | {"tr", "td", "th", "caption", "colgroup", "col"}
_VOID_TAGS = frozenset(
    "area base br embed hr img input link meta param source track wbr".split()
)

# Fast path: most rows are simple and well-formed. Matching them as a single token is several
# times faster than parsing tag by tag.
_SIMPLE_ATTRIBUTES = r'(?:\s[\w-]++="[^<>"]*+")*+'
_SIMPLE_TEXT = r"[^<&]*+(?:&\#?\w++;[^<&]*+)*+"
_SIMPLE_CONTENT = (
    rf"{_SIMPLE_TEXT}(?:</?(?:a|b|i|br|img|span){_SIMPLE_ATTRIBUTES}>{_SIMPLE_TEXT})*+"
)
_SIMPLE_ROW = rf"<tr{_SIMPLE_ATTRIBUTES}>(?:\s*+<td{_SIMPLE_ATTRIBUTES}>{_SIMPLE_CONTENT}</td>)++\s*+</tr>"
_SIMPLE_TAG = re.compile(r"<(/?\w+)([^>]*)>")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""
    (?: ({_SIMPLE_ROW})
      | (?i: <(script|style|title|textarea|noscript|noframes|noembed|iframe|xmp|template)
             (?=[\s/>]){_ATTRIBUTES}> (.*?) (?=</\2[\s/>]|\Z) )    # content that holds no rows
      | <(/?[a-zA-Z][^\s/>]*+) ({_ATTRIBUTES})>                    # any other tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                # a comment
      | </?[a-zA-Z].*                                              # a tag cut short
      | <[!?/][^>]*+>?                                             # a declaration
    ) ((?:[^<]++|<(?![a-zA-Z!?/]))*+)                              # the text that follows
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?[0-9A-Za-z]+[;=]?")


@dataclass(slots=True)
class ListingRow:
    """A parsed table row: the text of each cell and the filing link ('' if absent)."""

    cells: list[str] = field(default_factory=list)
    href: str = ""


def listing_rows(html: str) -> list[ListingRow]:
    """Return the direct child rows of each listing table's body, in document order."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    rows: list[ListingRow] = []
    texts: list[str] = []
    tables: list[_OpenTable] = []
    for simple_row, raw_tag, raw_text, tag, attributes, text in _TOKEN.findall(html):
        tag = tag.lower()
        if tag == "table":
            if tables and not tables[-1].cell:
                tables.pop()
            classes = re.split(r"[ \t\n\f]", _get_attribute(attributes, "class"))
            tables.append(_OpenTable(texts, rows if LISTING_CLASS in classes else []))
        elif not tables:
            continue
        elif tag == "/table":
            tables.pop().close_cell()
        elif tag:
            tables[-1].add_tag(tag, attributes)
        elif simple_row:
            tables[-1].add_tidy_row(simple_row)
        elif raw_text and raw_tag.lower() != "template":
            is_escaped = raw_tag.lower() in ("title", "textarea")
            texts.append(unescape(raw_text) if is_escaped else raw_text)
        if text and tables:
            tables[-1].add_text(unescape(text))
    for table in tables:
        table.close_cell()
    return rows


class _OpenTable:
    """Parser state for a table's open section, row and cell. Nested tables share a text buffer."""

    def __init__(self, texts: list[str], body_rows: list[ListingRow]):
        self.texts = texts
        self.body_rows = body_rows
        self.table_start = len(texts)
        self.section = ""
        self.row: ListingRow | None = None
        self.cell = ""
        self.cell_start = 0
        self.cell_tags: list[tuple[str, str]] = []

    def add_tag(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PARTS:
            self._open(tag)
        elif tag == f"/{self.cell}":
            self.close_cell()
        elif (tag == "/tr" and self.row) or tag == f"/{self.section}":
            self.close_cell()
            self.row, self.section = None, self.section if tag == "/tr" else ""
        else:
            self.cell_tags.append((tag, attributes))

    def add_text(self, text: str) -> None:
        if self.cell or not text.strip(" \t\n\f"):
            self.texts.append(text)
        else:
            # HTML foster parenting: browsers move text outside a cell to just before the table.
            self.texts.insert(self.table_start, text)
            self.table_start += 1

    def add_tidy_row(self, row_html: str) -> None:
        self._open("tr")
        cells = row_html.split("</td>")
        texts = unescape(_SIMPLE_TAG.sub("", "\0".join(cells))).split("\0")
        self.texts += texts
        self.row.cells = [text.strip(WHITE_SPACE) for text in texts[:-1]]
        if len(cells) > LINK_CELL:
            self.row.href = _find_direct_link(
                _SIMPLE_TAG.findall(cells[LINK_CELL - 1])[1:]
            )
        self.row = None

    def close_cell(self) -> None:
        if self.cell == "td":
            self.row.cells.append(
                "".join(self.texts[self.cell_start :]).strip(WHITE_SPACE)
            )
            if len(self.row.cells) == LINK_CELL:
                self.row.href = _find_direct_link(self.cell_tags)
        elif self.cell == "th":
            self.row.cells.append("")
        self.cell = ""

    def _open(self, tag: str) -> None:
        self.close_cell()
        if tag in ("td", "th"):
            if self.row is None:
                self._open("tr")
            self.cell, self.cell_start, self.cell_tags = tag, len(self.texts), []
        elif tag == "tr":
            self.row, self.section = ListingRow(), self.section or "tbody"
            if self.section == "tbody":
                self.body_rows.append(self.row)
        else:
            self.row = None
            self.section = tag if tag in _SECTIONS else ""
            self.cell = tag if tag == "caption" else ""


def _find_direct_link(tags: Iterable[tuple[str, str]]) -> str:
    """Return the href of the first link that is a direct child of the cell, or '' if absent."""
    open_tags: list[str] = []
    for tag, attributes in tags:
        name = tag.removeprefix("/")
        if name in open_tags and (name != tag or name in ("a", "p")):
            del open_tags[: open_tags.index(name) + 1]
        if tag == "a" and not open_tags:
            return _get_attribute(attributes, "href").strip(WHITE_SPACE)
        if name == tag and name not in _VOID_TAGS:
            open_tags.insert(0, name)
    return ""


def _get_attribute(attributes: str, attribute_name: str) -> str:
    """Return the decoded value of the first ``attribute_name`` attribute, or '' if absent."""
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return _ENTITY.sub(_decode_in_attribute, "".join(value))
    return ""


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an HTML entity, preserving query parameters that resemble one, such as ``&copy=1``."""
    encoded = entity.group()
    return unescape(encoded) if encoded[1] == "#" else html5.get(encoded[1:], encoded)
