"""Check scrape runs for completeness and extract rows from saved listing pages."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.sources import markup
from filingdesk.sources.inputs import read_pages

BUY_FEED = "buy"
SALE_FEED = "sale"
COMPLETE = "complete"

_PAGE_COLUMNS = ["snapshot_id", "feed", "fetched_at"]
_PAGE_ROWS = (
    "snapshot_id BIGINT, feed STRING, fetched_at TIMESTAMP, "
    "row_index INT, cells ARRAY<STRING>, href STRING"
)
_PAGES_PER_BATCH = 64

# Pickle the extraction code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_status(pages: DataFrame) -> DataFrame:
    """Return page counts and a status for each run. Supports streaming DataFrames.

    A run is complete if it has both feeds and no failed listing fetches.
    """
    is_listing = F.col("feed").isin(BUY_FEED, SALE_FEED)
    counts = [
        F.count_if(F.col("feed") == BUY_FEED).alias("buy_pages"),
        F.count_if(F.col("feed") == SALE_FEED).alias("sale_pages"),
        (F.count("*") - F.count_if(is_listing)).alias("other_pages"),
        F.count_if(is_listing & F.col("html").isNull()).alias("failed_pages"),
    ]
    status = (
        F.when(F.col("buy_pages") == 0, "missing_buy")
        .when(F.col("sale_pages") == 0, "missing_sale")
        .when(F.col("failed_pages") > 0, "failed_page")
        .otherwise(COMPLETE)
    )
    return pages.groupBy("fetched_at").agg(*counts).withColumn("status", status)


def filter_pages_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages that belong to the given runs.

    Run timestamps are collected into a filter, avoiding a join that would shuffle the pages.
    """
    run_times = runs.select(F.unix_micros("fetched_at")).collect()
    return pages.filter(
        F.col("fetched_at").isin([F.timestamp_micros(F.lit(ts)) for (ts,) in run_times])
    )


def filter_complete_run_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the buy and sale pages of runs that :func:`run_status` marked complete."""
    listings = pages.filter(F.col("feed").isin(BUY_FEED, SALE_FEED))
    return filter_pages_by_runs(listings, runs.filter(F.col("status") == COMPLETE))


def page_rows(pages: DataFrame) -> DataFrame:
    """Extract the cell text and filing link of each listing row, indexed from 0 per page.

    This is the only ingest step that runs in Python, because Spark cannot parse malformed HTML.
    """
    fetched_pages = pages.filter(F.col("html").isNotNull()).select(
        *_PAGE_COLUMNS, "html"
    )
    return fetched_pages.mapInArrow(_extract_rows, _PAGE_ROWS)


def _extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            yield _parse_page_batch(batch.slice(start, _PAGES_PER_BATCH))


def _parse_page_batch(pages: pa.RecordBatch) -> pa.RecordBatch:
    page_indexes, row_indexes, rows = [], [], []
    for page_index, html in enumerate(pages["html"].to_pylist()):
        extracted_rows = markup.listing_rows(html)
        page_indexes += [page_index] * len(extracted_rows)
        row_indexes += range(len(extracted_rows))
        rows += extracted_rows
    return (
        pages.select(_PAGE_COLUMNS)
        .take(pa.array(page_indexes, pa.int32()))
        .append_column("row_index", pa.array(row_indexes, pa.int32()))
        .append_column(
            "cells", pa.array([row.cells for row in rows], pa.list_(pa.string()))
        )
        .append_column("href", pa.array([row.href or "" for row in rows], pa.string()))
    )


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text and filing link of each listing row in the saved pages."""
    return page_rows(read_pages(spark, data_dir))
