"""Parse listing rows into typed trade records and filter them to each run's report day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions import cells
from filingdesk.functions.dates import report_day, utc_day, utc_midnight
from filingdesk.functions.text import trimmed, remove_commas
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import read_listing_rows

ROW_LINEAGE_COLUMNS = ("listing_id", "feed", "fetched_at", "row_index")

# Listing cells follow the order of TRADE_FIELDS; the last cell also contains the filing link.
CELL_POSITIONS = {
    name: position for position, name in enumerate(TRADE_FIELDS[:-1], start=1)
}

# Rejection reason for each validated field, in validation order.
REJECT_REASONS = {
    "transaction_date": "date",
    "notification_date": "secDate",
    "cost": "cost",
    "shares": "shares",
    "value": "value",
    "shares_total": "sharesTotal",
}


@dataclass(frozen=True)
class IngestRules:
    """Options for recovering trades that the strict defaults drop.

    Attributes:
        skip_rows: Number of leading rows per page to skip as headers. With 0, every row is
            parsed, and actual headers are rejected like any other unparseable row.
        grouped_prices: Accept prices with thousands separators.
        roll_year: Use the previous year if a filing would otherwise be dated after the fetch day.
        include_midnight: Keep filings timestamped 12:00 AM.
    """

    skip_rows: int = 1
    grouped_prices: bool = False
    roll_year: bool = False
    include_midnight: bool = False


STRICT = IngestRules()
LENIENT = IngestRules(
    skip_rows=0, grouped_prices=True, roll_year=True, include_midnight=True
)


def parse_rows(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Add typed trade fields to each listing row, using null for cells that fail to parse.

    ``reason`` identifies the first invalid field and ``bad_text`` holds its cell text; both are
    null for valid rows. Each field's trimmed source text is kept as ``<field>_text``.
    """
    texts = {
        f"{name}_text": cells.cell_text(position)
        for name, position in CELL_POSITIONS.items()
    }
    reasons = (
        F.when(F.isnull(name), reason) for name, reason in REJECT_REASONS.items()
    )
    invalid_texts = (
        F.when(F.isnull(name), field_cell(name)) for name in REJECT_REASONS
    )
    # The generator blocks predicate pushdown, so each cell is parsed only once.
    parsed = rows.withColumns(texts).select(
        "*", F.inline(F.array(_parsed_fields(rules)))
    )
    return parsed.withColumns(
        {
            "ticker": field_cell("ticker"),
            "owner": field_cell("owner"),
            "relationship": field_cell("relationship"),
            "transaction_type": cells.parse_trade_type(field_cell("transaction_type")),
            "url": trimmed("href"),
            "reason": F.coalesce(*reasons),
            "bad_text": F.coalesce(*invalid_texts),
        }
    )


def field_cell(field: str) -> Column:
    """Return the trimmed source text column that :func:`parse_rows` adds for a trade field."""
    return F.col(f"{field}_text")


def _parsed_fields(rules: IngestRules) -> Column:
    cost_text = (
        remove_commas(field_cell("cost"))
        if rules.grouped_prices
        else field_cell("cost")
    )
    filed_at = cells.parse_filing_time(
        field_cell("notification_date"), utc_day("fetched_at"), rules.roll_year
    )
    return F.struct(
        cells.trade_date(field_cell("transaction_date")).alias("transaction_date"),
        filed_at.alias("notification_date"),
        cells.price(cost_text).alias("cost"),
        cells.grouped_integer(field_cell("shares")).alias("shares"),
        cells.grouped_integer(field_cell("value")).alias("value"),
        cells.grouped_integer(field_cell("shares_total")).alias("shares_total"),
    )


def is_header(rules: IngestRules = STRICT) -> Column:
    """Check whether a row is treated as a header, based only on its position."""
    return F.col("row_index").between(0, rules.skip_rows - 1)


def is_rejected() -> Column:
    """Check whether any cell in a parsed row failed to parse."""
    return F.col("reason").isNotNull()


def is_too_old(rules: IngestRules = STRICT) -> Column:
    """Check whether a trade was filed before its run's report day.

    Midnight at the start of that day also counts as too old unless ``include_midnight`` is set.
    """
    filed_at = F.col("notification_date")
    day_start = utc_midnight(report_day("fetched_at"))
    return filed_at < day_start if rules.include_midnight else filed_at <= day_start


def is_too_new() -> Column:
    """Check whether a trade was filed after its run's report day."""
    return F.col("notification_date") >= utc_midnight(utc_day("fetched_at"))


def is_from_report_day(rules: IngestRules = STRICT) -> Column:
    """Check whether a trade was filed on its run's report day and should be loaded."""
    return ~is_too_old(rules) & ~is_too_new()


def parse_body_rows(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Apply :func:`parse_rows` to non-header rows, keeping both accepted and rejected rows."""
    return parse_rows(rows.filter(~is_header(rules)), rules)


def accepted_rows(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Return the non-header rows that have no parse failures."""
    return parse_body_rows(rows, rules).filter(~is_rejected())


def recovered_by() -> Column:
    """Return the first lenient option required to keep a report-day trade, or ``none``."""
    is_year_end = F.year(utc_day("notification_date")) < F.year(utc_day("fetched_at"))
    return (
        F.when(is_header(STRICT), "first_row")
        .when(field_cell("cost").contains(","), "grouped_price")
        .when(is_year_end, "year_end")
        .when(is_too_old(STRICT), "midnight")
        .otherwise("none")
    )


def parse_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing rows into typed trades, dropping each page's first row and invalid rows."""
    return accepted_rows(read_listing_rows(spark, data_dir)).select(
        *ROW_LINEAGE_COLUMNS, *TRADE_FIELDS
    )


def last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades filed on the day before their run, excluding those filed at midnight."""
    report_day_rows = accepted_rows(read_listing_rows(spark, data_dir)).filter(
        is_from_report_day()
    )
    return report_day_rows.select(*ROW_LINEAGE_COLUMNS, *TRADE_FIELDS)


def lenient_ingest(
    spark: SparkSession, data_dir: str, rules: IngestRules = LENIENT
) -> DataFrame:
    """Return each run's previous-day trades, tagged with the option that recovered them, if any."""
    return (
        accepted_rows(read_listing_rows(spark, data_dir), rules)
        .filter(is_from_report_day(rules))
        .select(
            *ROW_LINEAGE_COLUMNS, *TRADE_FIELDS, recovered_by().alias("recovered_by")
        )
    )
