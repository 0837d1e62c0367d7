"""The daily digest: a summary and two rankings, rendered as HTML chat messages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.links import (
    DEFAULT_LINKS,
    LinkStyle,
    quote_link,
    screener_link,
)
from filingdesk.functions.trades import (
    count_and_value,
    is_buy,
    is_buy_or_sale,
    sum_columns,
)
from filingdesk.operators.calendar import build_date_spine
from filingdesk.plans.reports.daily import (
    LIST_LENGTH,
    TOP_BUY,
    TOP_SELL,
    compute_ticker_net,
    rank_top_tickers,
)
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

SUMMARY = "summary"
# Message kinds in send order; ``seq`` is the 1-based index into this list.
MESSAGE_KINDS = [SUMMARY, TOP_BUY, TOP_SELL]

# Message markup, headings and line formats.
PARSE_MODE = "HTML"
_SUMMARY_HEADING = "<b>Transaction count and total_value (in $):</b>"
_SUMMARY_LINE = "%s: %s (%s)"
_RANKING_HEADING = "<b>Top %s %s:</b>"
_RANKING_LINE = "%s: %s"


def render_summaries(trades: DataFrame) -> DataFrame:
    """Render one summary message per filing day, with a line for each transaction type."""
    type_totals = trades.groupBy("notification_day", "transaction_type").agg(
        *count_and_value()
    )
    return _summaries(type_totals)


def render_rankings(
    trades: DataFrame, links: LinkStyle = DEFAULT_LINKS, length: int = LIST_LENGTH
) -> DataFrame:
    """Render the top-buy and top-sell messages for each filing day that has a buy or a sale."""
    return _rankings(_ticker_totals(trades.filter(is_buy_or_sale())), links, length)


def render_digest(
    trades: DataFrame, links: LinkStyle = DEFAULT_LINKS, length: int = LIST_LENGTH
) -> DataFrame:
    """Render each filing day's available messages as outbox rows, scanning ``trades`` once."""
    ticker_totals = _ticker_totals(trades)
    type_totals = ticker_totals.groupBy("notification_day", "transaction_type").agg(
        *sum_columns("transaction_count", "total_value")
    )
    messages = _summaries(type_totals).unionByName(
        _rankings(ticker_totals, links, length)
    )
    return messages.select(
        "notification_day",
        _seq(),
        "kind",
        F.lit(PARSE_MODE).alias("parse_mode"),
        "text",
    )


def missing_messages(trades: DataFrame) -> DataFrame:
    """Find the messages that cannot be rendered for each calendar day spanned by ``trades``."""
    filing_days = materialize(
        trades.groupBy("notification_day").agg(
            F.bool_or(is_buy_or_sale()).alias("has_rankings")
        )
    )
    has_rankings = F.col("has_rankings")
    reason = F.when(has_rankings.isNull(), "no_trades").when(
        ~has_rankings & (F.col("kind") != SUMMARY), "no_buy_or_sale"
    )
    return (
        build_date_spine(filing_days, "notification_day")
        .join(filing_days, "notification_day", "left")
        .withColumn("kind", F.explode(F.lit(MESSAGE_KINDS)))
        .select("notification_day", _seq(), "kind", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _seq() -> Column:
    return (
        F.array_position(F.lit(MESSAGE_KINDS), F.col("kind")).cast("int").alias("seq")
    )


def _ticker_totals(trades: DataFrame) -> DataFrame:
    keys = ["notification_day", "transaction_type", "ticker"]
    return materialize(trades.groupBy(*keys).agg(*count_and_value()))


def _summaries(type_totals: DataFrame) -> DataFrame:
    line = F.format_string(
        _SUMMARY_LINE, "transaction_type", "transaction_count", "total_value"
    )
    text = F.concat_ws(
        "\n", F.lit(_SUMMARY_HEADING), _collect_sorted_lines("transaction_type", line)
    )
    summaries = type_totals.groupBy("notification_day").agg(text.alias("text"))
    return summaries.select("notification_day", F.lit(SUMMARY).alias("kind"), "text")


def _rankings(ticker_totals: DataFrame, links: LinkStyle, length: int) -> DataFrame:
    """Render a line per top ticker, then a screener link to all tickers traded on that side."""
    net_df = compute_ticker_net(ticker_totals.withColumnRenamed("total_value", "value"))
    line = F.format_string(
        _RANKING_LINE, quote_link(F.col("ticker"), links), "net_value"
    )
    ranked_lines = rank_top_tickers(net_df, ["notification_day"], length=length).select(
        "notification_day", "kind", "rank", line.alias("line")
    )
    traded_tickers = ticker_totals.filter(is_buy_or_sale()).select(
        "notification_day",
        F.when(is_buy(), TOP_BUY).otherwise(TOP_SELL).alias("kind"),
        "ticker",
    )
    side = F.when(F.col("kind") == TOP_BUY, "buy").otherwise("sell")
    text = F.concat_ws(
        "\n",
        F.format_string(_RANKING_HEADING, F.lit(length), side),
        _collect_sorted_lines("rank", F.col("line")),
        screener_link(F.sort_array(F.collect_list("ticker")), links),
    )
    message_parts = ranked_lines.unionByName(traded_tickers, allowMissingColumns=True)
    return message_parts.groupBy("notification_day", "kind").agg(text.alias("text"))


def _collect_sorted_lines(sort_col: str, line: Column) -> Column:
    """Aggregate non-null lines into an array sorted by ``sort_col``."""
    keyed_line = F.when(line.isNotNull(), F.struct(sort_col, line.alias("line")))
    return F.sort_array(F.collect_list(keyed_line))["line"]


def daily_digest(
    spark: SparkSession,
    data_dir: str,
    links: LinkStyle = DEFAULT_LINKS,
    day: date | None = None,
) -> DataFrame:
    """Render each filing day's messages without writing to the outbox."""
    return render_digest(read_trades(spark, data_dir, day), links)


def summary_message(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Render each filing day's summary of trade count and value per transaction type."""
    return render_summaries(read_trades(spark, data_dir, day))


def ranking_messages(
    spark: SparkSession,
    data_dir: str,
    links: LinkStyle = DEFAULT_LINKS,
    day: date | None = None,
) -> DataFrame:
    """Render each filing day's top-buy and top-sell messages, with quote and screener links."""
    return render_rankings(read_trades(spark, data_dir, day), links)


def digest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the digest messages that cannot be produced because a summary or ranking is empty."""
    return missing_messages(read_trades(spark, data_dir))
