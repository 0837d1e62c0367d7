"""Explicit DDL schemas for the input tables. No reader in this package infers a schema."""

TRADE_FIELD_TYPES = {
    "ticker": "STRING",
    "owner": "STRING",
    "relationship": "STRING",
    "transaction_date": "TIMESTAMP",
    "transaction_type": "STRING",
    "cost": "DOUBLE",
    "shares": "BIGINT",
    "value": "BIGINT",
    "shares_total": "BIGINT",
    "notification_date": "TIMESTAMP",
    "url": "STRING",
}
TRADE_FIELDS = tuple(TRADE_FIELD_TYPES)
TRADE = ", ".join(
    f"{name} {data_type}" for name, data_type in TRADE_FIELD_TYPES.items()
)

INSIDER_TRADES = f"id STRING, {TRADE}"
LOAD_LOG = "seq BIGINT, updated_at DATE"
PAGE_SNAPSHOTS = "snapshot_id BIGINT, feed STRING, fetched_at TIMESTAMP, html STRING"
LISTING_ROWS = (
    "listing_id BIGINT, feed STRING, fetched_at TIMESTAMP, "
    "row_index INT, cells ARRAY<STRING>, href STRING"
)
STAGED_BATCHES = "batch_id BIGINT, submitted_at TIMESTAMP"
STAGED_TRADES = f"batch_id BIGINT, {TRADE}"
