"""Slow, pure-Python references for logic SQL cannot express. They share no code with the package."""

import math
import re
from collections import defaultdict
from datetime import datetime
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support.rows import TRADE, midnight

SPACES = "".join(
    chr(n) for n in range(0x3001) if chr(n).isspace() and not 0x1C <= n <= 0x1F
)
SECTIONS = ("tbody", "thead", "tfoot")
PARENTS = {
    "td": ("tr",),
    "th": ("tr",),
    "tr": SECTIONS,
    **dict.fromkeys(SECTIONS, ("table",)),
}


class TreeBuilder(HTMLParser):
    """Build an element tree from HTML, inserting any omitted table tags."""

    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        if tag in PARENTS:
            if (depth := self._open_in_table(PARENTS[tag])) is None:
                self.handle_starttag(PARENTS[tag][0], [])
            else:
                del self.path[depth + 1 :]
        element = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if (depth := self._open_in_table([tag])) is not None:
            del self.path[depth:]

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data

    def _open_in_table(self, tags):
        for depth, element in reversed(list(enumerate(self.path))):
            if element.tag in tags or element.tag == "table":
                return depth if element.tag in tags else None
        return None


def parse_listing_rows(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    document = builder.path[0]
    tables = [
        e for e in document.iter() if "styled-table-new" in e.get("class", "").split()
    ]
    body_rows = {row for table in tables for row in table.findall("tbody/tr")}
    for row in filter(body_rows.__contains__, document.iter()):
        cells = [cell for cell in row if cell.tag in ("td", "th")]
        links = [
            link
            for cell in cells[9:10]
            if cell.tag == "td"
            for link in cell.findall("a")
        ]
        texts = ["".join(cell.itertext()) if cell.tag == "td" else "" for cell in cells]
        href = links[0].get("href", "") if links else ""
        yield [text.strip(SPACES) for text in texts], href.strip(SPACES)


def trade_date(text):
    _require(re.fullmatch(r"[A-Za-z]{3} +[0-9]{1,2} +'[0-9]{2}", text))
    return datetime.strptime(text, "%b %d '%y")


def filing_time(text, year):
    _require(
        re.fullmatch(r"[A-Za-z]{3} +[0-9]{1,2} +[0-9]{1,2}:[0-9]{2} +(AM|PM)", text)
    )
    return datetime.strptime(
        f"{year} {re.sub(' 00?:', ' 12:', text)}", "%Y %b %d %I:%M %p"
    )


def price(text):
    text = text.lower()
    _require(re.fullmatch(r"[0-9a-z.+-]+", text) and text not in ("+nan", "-nan"))
    value = float.fromhex(text) if "0x" in text and "p" in text else float(text)
    _require(not math.isinf(value) or "inf" in text)
    return value


def integer(text):
    digits = text.replace(",", "")
    _require(re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63)
    return int(digits)


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except (ValueError, OverflowError):
        return None


def reference_ingest(pages):
    """Return the trades filed on the previous day for each complete run."""
    pages_by_run = defaultdict(list)
    for page in pages:
        if page["feed"] in ("buy", "sale"):
            pages_by_run[page["fetched_at"]].append(page)
    return [
        {"fetched_at": fetched_at, "feed": page["feed"], **trade}
        for fetched_at, run_pages in sorted(pages_by_run.items())
        if len({page["feed"] for page in run_pages}) == 2
        and None not in [page["html"] for page in run_pages]
        for page in run_pages
        for cells, href in list(parse_listing_rows(page["html"]))[1:]
        if (
            trade := parse_or_none(
                _parse_trade, cells + [""] * 10, href, fetched_at.year
            )
        )
        and midnight(fetched_at, -1) < trade["notification_date"] < midnight(fetched_at)
    ]


def loaded_days(pages):
    """Map each filing day to the trades from its earliest run that passes storage validation."""
    trades_by_run = defaultdict(list)
    trades_by_day = {}
    for row in reference_ingest(pages):
        trades_by_run[row["fetched_at"]].append({name: row[name] for name in TRADE})
    for trades in trades_by_run.values():
        if all(map(is_storable, trades)):
            trades_by_day.setdefault(trades[0]["notification_date"].date(), trades)
    return trades_by_day


def is_storable(trade):
    string_values = [value for value in trade.values() if isinstance(value, str)]
    return len(trade["ticker"]) <= 20 and max(map(len, string_values)) <= 2000


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def _parse_trade(cells, href, year):
    side = cells[4] if cells[4] in ("Buy", "Sale") else ""
    numbers = [price(cells[5]), *map(integer, cells[6:9])]
    values = [
        *cells[:3],
        trade_date(cells[3]),
        side,
        *numbers,
        filing_time(cells[9], year),
        href,
    ]
    return dict(zip(TRADE, values, strict=True))


def _require(condition):
    if not condition:
        raise ValueError
