"""Write digests to the outbox for downstream delivery."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.links import DEFAULT_LINKS, LinkStyle
from filingdesk.functions.trades import is_filed_on
from filingdesk.jobs.merging import merge_late_trades
from filingdesk.plans.reports.digest import MESSAGE_KINDS, render_digest
from filingdesk.sources.inputs import read_staged_trades, read_trades
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize

logger = logging.getLogger(__name__)


def publish(
    trades: DataFrame,
    warehouse: Warehouse,
    links: LinkStyle = DEFAULT_LINKS,
    expected_days: Collection[date] = (),
) -> list[date]:
    """Overwrite the messages of every filing day in ``trades``, which must contain complete days.

    Returns:
        The published or expected days that have fewer than the three digest messages.
    """
    messages = materialize(render_digest(trades, links))
    warehouse.outbox.replace_partitions(messages)
    counts = dict.fromkeys(expected_days, 0)
    counts.update(messages.groupBy("notification_day").count().collect())
    incomplete_days = sorted(
        day for day, count in counts.items() if count < len(MESSAGE_KINDS)
    )
    for day in incomplete_days:
        logger.warning("The digest of %s has only %d of its messages", day, counts[day])
    return incomplete_days


def publish_days(
    days: Collection[date], warehouse: Warehouse, links: LinkStyle = DEFAULT_LINKS
) -> list[date]:
    """Read the trades for ``days`` from the store and :func:`publish` their digests."""
    return (
        publish(warehouse.trades.read_partitions(days), warehouse, links, days)
        if days
        else []
    )


def refresh_days(
    days: Collection[date], warehouse: Warehouse, links: LinkStyle = DEFAULT_LINKS
) -> DataFrame:
    """Upsert and return the new or changed messages for ``days``."""
    keys = ["notification_day", "seq"]
    warehouse.outbox.finish_rewrites()
    existing = warehouse.outbox.read_partitions(days).select(
        *keys, F.col("text").alias("sent")
    )
    changes = materialize(
        render_digest(warehouse.trades.read_partitions(days), links)
        .join(existing, keys, "left")
        .filter(~F.col("text").eqNullSafe(F.col("sent")))
        .withColumn("action", F.when(F.isnull("sent"), "inserted").otherwise("updated"))
        .drop("sent")
    )
    warehouse.outbox.upsert(changes, keys)
    return changes


def publish_digest(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    links: LinkStyle = DEFAULT_LINKS,
) -> DataFrame:
    """Publish the three messages for every filing day, or only ``day``, and return the outbox."""
    warehouse = Warehouse.scratch(spark)
    trades = read_trades(spark, data_dir)
    if day is None:
        publish(trades, warehouse, links)
    else:
        publish(trades.filter(is_filed_on(day)), warehouse, links, [day])
    return warehouse.outbox.read()


def digest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late trades into the store and return the messages that must be re-sent."""
    history = read_trades(spark, data_dir)
    warehouse = Warehouse.scratch(spark, history)
    publish(history, warehouse)
    inserted = merge_late_trades(read_staged_trades(spark, data_dir), warehouse)
    return refresh_days(warehouse.trades.partitions_of(inserted), warehouse)
