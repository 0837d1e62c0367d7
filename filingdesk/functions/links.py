"""HTML links to ticker quote pages and the multi-ticker screener."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link templates for the quote site. Placeholders: host, query value, link text.
_QUOTE_LINK = "<a href='https://%s/quote.ashx?t=%s'>%s</a>"
_SCREENER_LINK = "<a href='https://%s/screener.ashx?v=340&t=%s&o=ticker'>%s</a>"

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


@dataclass(frozen=True)
class LinkStyle:
    """Link options: the host, the screener link label and whether to escape tickers."""

    host: str = "quotes.example"
    label: str = "Open ALL in Screener"
    escape: bool = False


DEFAULT_LINKS = LinkStyle()


def quote_link(ticker: Column, style: LinkStyle = DEFAULT_LINKS) -> Column:
    """Build a link to a ticker's quote page."""
    query_value, label = (
        (F.url_encode(ticker), html_text(ticker)) if style.escape else (ticker, ticker)
    )
    return F.format_string(_QUOTE_LINK, F.lit(style.host), query_value, label)


def screener_link(tickers: Column, style: LinkStyle = DEFAULT_LINKS) -> Column:
    """Build a single screener link for an array of tickers."""
    if style.escape:
        tickers = F.transform(tickers, F.url_encode)
    query_value = F.array_join(tickers, ",")
    return F.format_string(
        _SCREENER_LINK, F.lit(style.host), query_value, F.lit(style.label)
    )


def html_text(text: Column) -> Column:
    """Escape text for use between HTML tags."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
