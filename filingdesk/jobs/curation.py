"""The curated trades table, the recommended source for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk import schemas
from filingdesk.functions.text import ascii_upper
from filingdesk.functions.trades import is_filed_on_any
from filingdesk.operators.joins import broadcast_if_small, lookup_join
from filingdesk.plans.audit.loads import (
    compute_daily_checksums,
    find_candidate_duplicate_days,
    find_double_loaded_trades,
)
from filingdesk.plans.audit.trades import failed_plausibility_checks
from filingdesk.plans.network.names import resolve_names
from filingdesk.sources.inputs import read_trades
from filingdesk.sources.table import PartitionedTable
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table, scratch_scope

SECOND_COPY = "second_copy"

CURATED_TRADES = (
    "id STRING, notification_day DATE, ticker STRING, owner STRING, canonical_owner STRING, "
    "relationship STRING, transaction_date TIMESTAMP, transaction_type STRING, cost DOUBLE, "
    "shares BIGINT, value BIGINT, shares_total BIGINT, notification_date TIMESTAMP, url STRING"
)
QUARANTINED_TRADES = (
    f"{schemas.INSIDER_TRADES}, reasons ARRAY<STRING>, notification_day DATE"
)


def curated_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of trades that passed curation."""
    return warehouse.table("curated_trades", CURATED_TRADES, "notification_day")


def quarantined_trades_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of rejected trades, with their original values and all ``reasons``."""
    return warehouse.table("uncurated_trades", QUARANTINED_TRADES, "notification_day")


def curate(trades: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the curated and quarantine partitions from all ``trades`` and reconcile row counts.

    Duplicates from double-loaded days and implausible trades are quarantined; an empty URL alone
    does not reject a trade. Tickers are uppercased before owner name variants are resolved.

    Returns:
        The curated trades, read back from their table.
    """
    curated = curated_table(warehouse)
    quarantine = quarantined_trades_table(warehouse)
    with scratch_scope(warehouse.spark):
        checksums = materialize_table(compute_daily_checksums(trades).drop("ids"))
        input_count = sum(row.trades for row in checksums.collect())
        checked = _with_rejection_reasons(trades, checksums)
        is_valid = F.size("reasons") == 0
        valid = checked.filter(is_valid).withColumn("ticker", ascii_upper("ticker"))
        canonical_names = resolve_names(valid).select(
            "ticker", "owner", "canonical_owner"
        )
        rejected = materialize_table(checked.filter(~is_valid))
        quarantine.replace_partitions(rejected)
        curated.replace_partitions(
            lookup_join(valid, canonical_names, ["ticker", "owner"])
        )
        quarantined = quarantine.read_partitions(quarantine.partitions_of(rejected))

    cleaned = curated.read()
    if (output_count := cleaned.count() + quarantined.count()) != input_count:
        raise RuntimeError(
            f"{output_count} trades were kept or set aside, but {input_count} are stored"
        )
    return cleaned


def _with_rejection_reasons(trades: DataFrame, checksums: DataFrame) -> DataFrame:
    candidates = find_candidate_duplicate_days(checksums).dropna(
        subset="notification_day"
    )
    days = [row.notification_day for row in candidates.collect()]
    # Materialize the input: ranking duplicates samples it before sorting, causing repeated scans.
    duplicates = find_double_loaded_trades(
        materialize_table(trades.filter(is_filed_on_any(days)))
    )
    flags = materialize_table(
        duplicates.select("id", F.array(F.lit(SECOND_COPY)).alias("reasons"))
    )
    reasons = F.concat(
        F.coalesce("reasons", F.array()),
        F.array_remove(failed_plausibility_checks(), "empty_url"),
    )
    return trades.join(broadcast_if_small(flags, 128), "id", "left").withColumn(
        "reasons", reasons
    )


def curated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with normalised tickers and names, minus double loads and implausible rows."""
    warehouse = Warehouse.scratch(spark)
    return curate(read_trades(spark, data_dir), warehouse)
