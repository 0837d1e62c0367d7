"""Save all six daily reports for a run date to one table."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import BUY, SALE
from filingdesk.plans.reports import daily
from filingdesk.plans.reports.tickers import traded_tickers
from filingdesk.sources.inputs import read_trades
from filingdesk.sources.table import PartitionedTable
from filingdesk.sources.warehouse import Warehouse

REPORTS = {
    "type_totals": daily.type_totals,
    "relationship_totals": daily.relationship_totals,
    "top_buy": partial(daily.top_tickers, kind=daily.TOP_BUY),
    "top_sell": partial(daily.top_tickers, kind=daily.TOP_SELL),
    "buy_tickers": partial(traded_tickers, side=BUY),
    "sale_tickers": partial(traded_tickers, side=SALE),
}
REPORT_LINES = (
    "notification_day DATE, report STRING, transaction_type STRING, relationship STRING, "
    "ticker STRING, rank INT, transaction_count BIGINT, total_value BIGINT"
)


def report_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the report table, partitioned by report day. Columns that a report lacks are null."""
    return warehouse.table("daily_reports", REPORT_LINES, "notification_day")


def save_reports(trades: DataFrame, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Overwrite and return the reports for the day before ``run_date``, reading only that day."""
    day_trades = daily.filter_previous_day_filings(trades, run_date)
    reports = [
        plan(day_trades).withColumn("report", F.lit(name))
        for name, plan in REPORTS.items()
    ]
    report_lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    )
    table = report_table(warehouse)
    table.replace_partitions(report_lines)
    return table.read_partitions([run_date - timedelta(days=1)])


def yesterday_reports(
    spark: SparkSession, data_dir: str, run_date: date = daily.DEFAULT_RUN_DATE
) -> DataFrame:
    """Save all six reports for the day before ``run_date`` and return their combined rows."""
    return save_reports(
        read_trades(spark, data_dir), Warehouse.scratch(spark), run_date
    )
