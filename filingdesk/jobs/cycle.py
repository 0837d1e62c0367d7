"""End-to-end pipeline from saved pages to published digests, for daily runs and backfills."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.links import DEFAULT_LINKS, LinkStyle
from filingdesk.jobs.ingest import ingest_runs
from filingdesk.jobs.loading import (
    ALREADY_LOADED,
    INVALID,
    load_batches,
    load_earliest_valid_batches,
)
from filingdesk.jobs.publishing import publish_days
from filingdesk.plans.audit.batches import summarize_batch_days
from filingdesk.plans.ingest.pages import COMPLETE, filter_pages_by_runs
from filingdesk.plans.ingest.records import STRICT, IngestRules
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import read_pages, table_path
from filingdesk.sources.table import Table
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

DEFAULT_RUN_TIME = datetime(2024, 12, 24, 9, tzinfo=UTC)

ABSENT = "absent"
MISSING_MESSAGES = "missing_messages"

PROCESSED_RUNS = "fetched_at TIMESTAMP, pages BIGINT, page_ids BIGINT, rules STRING"


@dataclass(frozen=True)
class RunResult:
    """Outcome of a daily run: whether it published to the outbox, and its first failure, if any."""

    day: date
    published: bool
    failure: str | None


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def run_day(
    pages: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    rules: IngestRules = STRICT,
    link_style: LinkStyle = DEFAULT_LINKS,
) -> RunResult:
    """Load the previous day's trades from the run fetched at ``run_time`` and publish the digest.

    A missing, incomplete, invalid or replayed run is a no-op. A run interrupted at any point
    can be completed by rerunning it.
    """
    with scratch_scope(warehouse.spark):
        return _run_day(pages, warehouse, to_utc(run_time), rules, link_style)


def _run_day(
    pages: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    rules: IngestRules,
    link_style: LinkStyle,
) -> RunResult:
    day = run_time.date() - timedelta(days=1)
    ingest = ingest_runs(pages.filter(F.col("fetched_at") == F.lit(run_time)), rules)
    run = ingest.runs.first()
    if run is None or run.status != COMPLETE:
        return _finish_run(day, published=False, failure=run.status if run else ABSENT)

    (outcome,) = load_batches(ingest.runs, ingest.trades, warehouse)
    is_replay = outcome.status == ALREADY_LOADED and not _find_unpublished_days(
        {day}, ingest.runs, warehouse
    )
    if is_replay or outcome.status == INVALID:
        return _finish_run(day, published=False, failure=outcome.status)

    warehouse.rejected_rows.replace_partitions(ingest.rejected)
    incomplete_days = publish_days([day], warehouse, link_style)
    return _finish_run(
        day, published=True, failure=MISSING_MESSAGES if incomplete_days else None
    )


def backfill(
    pages: DataFrame,
    warehouse: Warehouse,
    rules: IngestRules = STRICT,
    link_style: LinkStyle = DEFAULT_LINKS,
) -> list[date]:
    """Load and publish each unlogged filing day from its earliest valid run; return those days.

    Runs fully processed by an earlier backfill are skipped unless their pages or the ingest rules
    have changed.
    """
    processed = Table(
        warehouse.spark, table_path(warehouse.root, "handled_runs"), PROCESSED_RUNS
    )
    runs = pages.groupBy("fetched_at").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("snapshot_id")).alias("page_ids"),
        F.lit(repr(rules)).alias("rules"),
    )
    with scratch_scope(warehouse.spark):
        pending = materialize(runs.join(processed.read(), runs.columns, "left_anti"))
        if pending.isEmpty():
            return []
        new_days = load_runs(
            filter_pages_by_runs(pages, pending), warehouse, rules, link_style
        )
        processed.append(pending)
    return new_days


def load_runs(
    pages: DataFrame, warehouse: Warehouse, rules: IngestRules, link_style: LinkStyle
) -> list[date]:
    """Parse entire runs, load and publish any new filing days, and return those days.

    Failed runs and missing messages are logged and do not block the remaining runs.
    """
    ingest = ingest_runs(pages, rules)
    warehouse.rejected_rows.replace_partitions(ingest.rejected)
    batch_days = materialize(summarize_batch_days(ingest.runs, ingest.trades))
    new_days = load_earliest_valid_batches(batch_days, ingest.trades, warehouse)
    skipped_days = set(warehouse.trades.partitions_of(batch_days)).difference(new_days)
    publish_days(
        [*new_days, *_find_unpublished_days(skipped_days, ingest.runs, warehouse)],
        warehouse,
        link_style,
    )
    return new_days


def _find_unpublished_days(
    days: set[date], runs: DataFrame, warehouse: Warehouse
) -> list[date]:
    """Return the ``days`` that were loaded from one of ``runs`` but never published."""
    published_days = warehouse.outbox.partitions_of(
        warehouse.outbox.read_partitions(days)
    )
    unpublished_trades = warehouse.trades.read_partitions(
        days.difference(published_days)
    )
    source_batches = unpublished_trades.select(
        "notification_day", "batch_id"
    ).distinct()
    return warehouse.trades.partitions_of(
        source_batches.join(runs, "batch_id", "left_semi")
    )


def _finish_run(day: date, published: bool, failure: str | None) -> RunResult:
    if failure:
        logger.error("The run for %s failed: %s", day, failure)
    else:
        logger.info("The run for %s succeeded", day)
    return RunResult(day, published, failure)


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the previous day's trades and return the digest, or no rows if the run is rejected."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    result = run_day(read_pages(spark, data_dir), warehouse, run_time)
    return warehouse.outbox.read_partitions([result.day] if result.published else [])


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the page archive, loading each filing day once, and return the new trades."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    days = backfill(read_pages(spark, data_dir), warehouse)
    return warehouse.trades.read_partitions(days).select(
        "notification_day", *TRADE_FIELDS
    )
