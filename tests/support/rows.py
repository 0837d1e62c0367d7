"""Builders for small test input tables. All names, trades and URLs are synthetic."""

import html
import uuid
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from filingdesk.functions.trades import filing_day

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
TRADE = {
    "ticker": pa.string(),
    "owner": pa.string(),
    "relationship": pa.string(),
    "transaction_date": UTC_TIMESTAMP,
    "transaction_type": pa.string(),
    "cost": pa.float64(),
    "shares": pa.int64(),
    "value": pa.int64(),
    "shares_total": pa.int64(),
    "notification_date": UTC_TIMESTAMP,
    "url": pa.string(),
}
FETCH = {"feed": pa.string(), "fetched_at": UTC_TIMESTAMP}
TABLES = {
    "insider_trades": {"id": pa.string(), **TRADE},
    "load_log": {"seq": pa.int64(), "updated_at": pa.date32()},
    "page_snapshots": {"snapshot_id": pa.int64(), **FETCH, "html": pa.string()},
    "listing_rows": {
        "listing_id": pa.int64(),
        **FETCH,
        "row_index": pa.int32(),
        "cells": pa.list_(pa.string()),
        "href": pa.string(),
    },
    "staged_batches": {"batch_id": pa.int64(), "submitted_at": UTC_TIMESTAMP},
    "staged_trades": {"batch_id": pa.int64(), **TRADE},
}
HEADER = [
    "Ticker",
    "Owner",
    "Role",
    "Traded",
    "Type",
    "Price",
    "Shares",
    "Value",
    "Held",
    "Filed",
]


def parse_time(text):
    """Parse an ISO 8601 timestamp. All test timestamps are naive datetimes in UTC."""
    return datetime.fromisoformat(text)


def day(text):
    return parse_time(text).date()


def midnight(timestamp, day_offset=0):
    return datetime(timestamp.year, timestamp.month, timestamp.day) + timedelta(
        days=day_offset
    )


def trade(ticker="AAA", side="Buy", value=100, filed="2024-06-24 10:00", **overrides):
    return {
        "id": str(uuid.uuid4()),
        "ticker": ticker,
        "owner": "Owner",
        "relationship": "CEO",
        "transaction_date": parse_time("2024-06-21"),
        "transaction_type": side,
        "cost": 10.0,
        "shares": 10,
        "value": value,
        "shares_total": 1000,
        "notification_date": parse_time(filed),
        "url": "https://filings.example/1",
        **overrides,
    }


def batch(batch_id, submitted_at):
    return {"batch_id": batch_id, "submitted_at": parse_time(submitted_at)}


def to_cells(record):
    return [
        record["ticker"],
        record["owner"],
        record["relationship"],
        f"{record['transaction_date']:%b %d '%y}",
        record["transaction_type"] or "Option Exercise",
        f"{record['cost']:,.2f}",
        *(f"{record[name]:,}" for name in ("shares", "value", "shares_total")),
        f"{record['notification_date']:%b %d %I:%M %p}",
    ]


def listing_html(records):
    rows = ["".join(f"<th>{title}</th>" for title in HEADER)]
    for record in records:
        *texts, filed_at = map(html.escape, to_cells(record))
        link = f'<a href="{html.escape(record["url"])}">{filed_at}</a>'
        rows.append("".join(f"<td>{text}</td>" for text in (*texts, link)))
    body = "".join(f"<tr>{row}</tr>\n" for row in rows)
    return f'<html><body><table class="styled-table-new">{body}</table></body></html>'


def page(feed, fetched_at, content):
    snapshot_id = uuid.uuid4().int >> 66
    return {
        "snapshot_id": snapshot_id,
        "feed": feed,
        "fetched_at": parse_time(fetched_at),
        "html": content,
    }


def make_run_pages(fetched_at, buys=(), sales=()):
    return [
        page("buy", fetched_at, listing_html(buys)),
        page("sale", fetched_at, listing_html(sales)),
    ]


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(TABLES[table_name]))


def make_frame(spark, table_name, rows):
    """Build a DataFrame from ``rows`` with the schema that the reader for ``table_name`` returns."""
    df = spark.createDataFrame(arrow_table(table_name, rows))
    return df.select("*", filing_day()) if table_name.endswith("trades") else df


def make_trades_frame(spark, rows):
    return make_frame(spark, "insider_trades", rows)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
