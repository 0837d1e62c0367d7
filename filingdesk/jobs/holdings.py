"""A merge-on-read table of each insider's latest reported holding per ticker.

Upserts append only changed holdings, and reads select the latest version of each.
Periodic compaction removes superseded versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.joins import broadcast_if_small
from filingdesk.plans.positions.holdings import (
    POSITION_KEYS,
    get_latest_holdings,
    recency_key,
)
from filingdesk.sources.inputs import read_staged_trades, read_trades
from filingdesk.sources.table import PartitionedTable, PartitionRewrite
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table, scratch_scope

HOLDINGS = (
    "ticker STRING, owner STRING, shares_total BIGINT, transaction_date TIMESTAMP, "
    "notification_date TIMESTAMP, inserted_in INT, updated_in INT, bucket INT"
)
# Part of the table's physical layout: changing it requires a full rebuild.
NUM_BUCKETS = 16
REVISIONS_PER_COMPACTION = 30


def holdings_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of all holding versions, hash-partitioned by ticker and owner."""
    return warehouse.table("holdings", HOLDINGS, "bucket")


def read_holdings(warehouse: Warehouse) -> DataFrame:
    """Return the current holding for each position."""
    return _get_latest_versions(holdings_table(warehouse).read())


def upsert_holdings(trades: DataFrame, warehouse: Warehouse, revision: int) -> None:
    """Upsert holdings from trades in any order; only a more recent holding replaces a stored one.

    ``revision`` is recorded on the rows that this call inserts or updates.
    """
    table = holdings_table(warehouse)
    table.finish_rewrites()
    bucket = F.pmod(F.xxhash64(*POSITION_KEYS), F.lit(NUM_BUCKETS)).cast("int")
    with scratch_scope(warehouse.spark):
        incoming = get_latest_holdings(trades)
        if table.exists():
            changes = _filter_new_or_updated(incoming, table.read()).fillna(
                {"inserted_in": revision}
            )
        else:
            changes = incoming.withColumn("inserted_in", F.lit(revision))
        table.append(
            changes.withColumns({"updated_in": F.lit(revision), "bucket": bucket})
        )
    if revision and revision % REVISIONS_PER_COMPACTION == 0:
        stage_compaction(warehouse).finish()


def stage_compaction(warehouse: Warehouse) -> PartitionRewrite:
    """Stage a rewrite of the table without superseded versions; call ``finish()`` to commit it."""
    table = holdings_table(warehouse)
    table.finish_rewrites()
    return PartitionRewrite(table, read_holdings(warehouse))


def _filter_new_or_updated(incoming: DataFrame, versions: DataFrame) -> DataFrame:
    """Return incoming holdings that are new or more recent, with any existing ``inserted_in``."""
    incoming = materialize_table(incoming)
    key_bytes = 32 + F.octet_length(F.concat_ws("", *POSITION_KEYS))
    incoming_keys = broadcast_if_small(incoming.select(*POSITION_KEYS), key_bytes)
    recency = recency_key("transaction_date", "notification_date")
    existing = _get_latest_versions(
        versions.join(incoming_keys, POSITION_KEYS, "left_semi")
    )
    return incoming.join(
        existing.select(*POSITION_KEYS, "inserted_in", recency.alias("stored")),
        POSITION_KEYS,
        "left",
    ).filter(F.isnull("stored") | (recency > F.col("stored")))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("*"), recency_key("transaction_date", "notification_date")
    )
    return (
        versions.groupBy(*POSITION_KEYS).agg(latest.alias("latest")).select("latest.*")
    )


def holdings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build holdings from history, upsert staged trades, and return each row with its action."""
    warehouse = Warehouse.scratch(spark)
    upsert_holdings(read_trades(spark, data_dir), warehouse, revision=0)
    staged = warehouse.set_aside_invalid(read_staged_trades(spark, data_dir))
    upsert_holdings(staged, warehouse, revision=1)
    action = (
        F.when(F.col("inserted_in") == 1, "inserted")
        .when(F.col("updated_in") == 1, "updated")
        .otherwise("unchanged")
    )
    holdings = read_holdings(warehouse).withColumn("action", action)
    return holdings.drop("inserted_in", "updated_in", "bucket")
