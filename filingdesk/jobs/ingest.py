"""Ingest saved pages or collected listing rows, and quarantine rows that fail to parse."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk import schemas
from filingdesk.functions.trades import filing_day
from filingdesk.plans.ingest.history import listed_trades
from filingdesk.plans.ingest.pages import (
    COMPLETE,
    page_rows,
    filter_complete_run_pages,
    run_status,
)
from filingdesk.plans.ingest.records import (
    LENIENT,
    ROW_LINEAGE_COLUMNS,
    STRICT,
    IngestRules,
    accepted_rows,
    is_from_report_day,
    is_rejected,
    parse_body_rows,
)
from filingdesk.sources.inputs import read_listing_rows, read_pages
from filingdesk.sources.table import Table
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table, new_folder

logger = logging.getLogger(__name__)

ACCEPTED_ROWS = f"listing_id BIGINT, feed STRING, fetched_at TIMESTAMP, row_index INT, {schemas.STAGED_TRADES}"
LISTED_TRADES = f"{schemas.TRADE}, first_seen TIMESTAMP, last_seen TIMESTAMP, runs_seen BIGINT, copies BIGINT"


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a set of runs. Each run is a batch, submitted at its fetch time.

    Attributes:
        runs: Every run, complete or not, with its ``status``.
        trades: The trades to load from the complete runs.
        rejected: Rows of complete runs that failed to parse, with the raw cells and a ``reason``.
    """

    runs: DataFrame
    trades: DataFrame
    rejected: DataFrame


def ingest_runs(pages: DataFrame, rules: IngestRules = STRICT) -> IngestResult:
    """Parse the pages of every complete run once, and report failed runs and rejected rows."""
    runs = materialize_table(
        run_status(pages).select(
            "*", _batch_id(), F.col("fetched_at").alias("submitted_at")
        )
    )
    log_failed_runs(runs.filter(F.col("status") != COMPLETE))
    rows = page_rows(filter_complete_run_pages(pages, runs))
    parsed = parse_body_rows(rows.withColumnRenamed("snapshot_id", "listing_id"), rules)
    return IngestResult(
        runs,
        *_split_accepted_rejected(
            parsed.filter(is_rejected() | is_from_report_day(rules))
        ),
    )


def quarantine_rows(
    rows: DataFrame, warehouse: Warehouse, rules: IngestRules = STRICT
) -> None:
    """Parse whole runs of listing rows and write them to the accepted and rejected tables."""
    accepted, rejected = _split_accepted_rejected(parse_body_rows(rows, rules))
    warehouse.rejected_rows.replace_partitions(rejected)
    warehouse.table("accepted_rows", ACCEPTED_ROWS, "batch_id").replace_partitions(
        accepted
    )


def recover_rejected(warehouse: Warehouse, rules: IngestRules = LENIENT) -> DataFrame:
    """Return the quarantined rows that parse under ``rules``, as staged trades ready to merge."""
    recovered = accepted_rows(warehouse.rejected_rows.read(), rules)
    return recovered.select(
        *ROW_LINEAGE_COLUMNS, *schemas.TRADE_FIELDS, "batch_id", filing_day()
    )


def log_failed_runs(failed_runs: DataFrame) -> None:
    """Log one line for each failed run or batch, given its ``submitted_at`` and ``status``."""
    timestamp = F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ssXXX")
    for submitted_at, status in sorted(
        failed_runs.select(timestamp, "status").distinct().collect()
    ):
        logger.warning("Nothing is loaded from %s: %s", submitted_at, status)


def _split_accepted_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize parsed rows, log rejection counts by reason, and return (accepted, rejected)."""
    raw_columns = [
        F.when(is_rejected(), F.col(name)).alias(name) for name in ("cells", "href")
    ]
    rows = materialize_table(
        parsed.select(
            *ROW_LINEAGE_COLUMNS,
            *schemas.TRADE_FIELDS,
            "reason",
            "bad_text",
            *raw_columns,
        )
    ).select("*", _batch_id())
    accepted = rows.filter(~is_rejected()).drop("reason", "bad_text", "cells", "href")
    rejected = rows.filter(is_rejected()).drop(*schemas.TRADE_FIELDS)
    if counts := dict(rejected.groupBy("reason").count().collect()):
        logger.warning("Rejected rows by reason: %s", counts)
    return accepted.select("*", filing_day()), rejected


def _batch_id() -> Column:
    return F.unix_micros("fetched_at").alias("batch_id")


def ingest_last_day(
    spark: SparkSession, data_dir: str, rules: IngestRules = STRICT
) -> DataFrame:
    """Return the trades filed on the previous day for each complete run of saved pages."""
    result = ingest_runs(read_pages(spark, data_dir), rules)
    Warehouse.scratch(spark).rejected_rows.replace_partitions(result.rejected)
    return result.trades.select("fetched_at", "feed", *schemas.TRADE_FIELDS)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed listing rows and return each with the first field that failed."""
    warehouse = Warehouse.scratch(spark)
    quarantine_rows(read_listing_rows(spark, data_dir), warehouse)
    return warehouse.rejected_rows.read().select(
        *ROW_LINEAGE_COLUMNS, "reason", "bad_text"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades recovered by reprocessing quarantined rows under the lenient rules."""
    warehouse = Warehouse.scratch(spark)
    quarantine_rows(read_listing_rows(spark, data_dir), warehouse)
    return recover_rejected(warehouse).drop("batch_id", "notification_day")


def listing_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trade history from overlapping listings, with first- and last-seen times."""
    history = Table(spark, new_folder(spark, "listed_trades"), LISTED_TRADES)
    history.append(listed_trades(read_listing_rows(spark, data_dir)))
    return history.read()
