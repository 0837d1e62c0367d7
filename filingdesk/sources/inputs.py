"""Readers for a data directory that stores each input table as ``<name>.parquet``.

A warehouse root has the same layout, so every query can also run on the tables written by jobs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingdesk import schemas
from filingdesk.functions.trades import filing_day, is_filed_on


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_trades(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read loaded trades with ``notification_day``, optionally only those filed on ``day``."""
    trades = _read(spark, data_dir, "insider_trades", schemas.INSIDER_TRADES)
    if "notification_day" not in trades.columns:
        trades = trades.select("*", filing_day())
    return trades if day is None else trades.filter(is_filed_on(day))


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load log, which records the filing days covered by each load."""
    return _read(spark, data_dir, "load_log", schemas.LOAD_LOG)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of fetched listing pages."""
    return _read(spark, data_dir, "page_snapshots", schemas.PAGE_SNAPSHOTS)


def read_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listing rows that a collector has already parsed into cells."""
    return _read(spark, data_dir, "listing_rows", schemas.LISTING_ROWS)


def read_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches staged for loading."""
    return _read(spark, data_dir, "staged_batches", schemas.STAGED_BATCHES)


def read_staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but unvalidated staged trades and add ``notification_day``."""
    return _read(spark, data_dir, "staged_trades", schemas.STAGED_TRADES).select(
        "*", filing_day()
    )


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
