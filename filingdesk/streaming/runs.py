"""Streaming jobs for fetched pages and listing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk import schemas
from filingdesk.functions.dates import utc_day
from filingdesk.functions.links import DEFAULT_LINKS, LinkStyle
from filingdesk.jobs.cycle import load_runs
from filingdesk.operators.joins import broadcast_if_small
from filingdesk.plans.ingest.pages import run_status
from filingdesk.plans.ingest.records import STRICT, IngestRules, accepted_rows
from filingdesk.sources.inputs import read_listing_rows, read_pages
from filingdesk.sources.warehouse import Warehouse
from filingdesk.streaming.job import StreamJob, split_into_deliveries
from filingdesk.workspace import materialize_table

RUN_STATUS = (
    "fetched_at TIMESTAMP, buy_pages BIGINT, sale_pages BIGINT, other_pages BIGINT, "
    "failed_pages BIGINT, status STRING, month DATE"
)
ANNOUNCEMENTS = (
    "url STRING, first_seen TIMESTAMP, feed STRING, "
    "ticker STRING, owner STRING, notification_date TIMESTAMP"
)


class DailyCycle(StreamJob):
    """Ingests runs as they arrive, loads each filing day once and publishes its digest.

    Runs must arrive complete and in order. The load log tracks which days are already loaded.
    """

    name = "daily_cycle"
    input_schema = schemas.PAGE_SNAPSHOTS

    def __init__(
        self,
        warehouse: Warehouse,
        rules: IngestRules = STRICT,
        links: LinkStyle = DEFAULT_LINKS,
    ):
        super().__init__(warehouse)
        self.rules = rules
        self.links = links

    def commit(self, rows: DataFrame, epoch: int) -> None:
        load_runs(rows, self.warehouse, self.rules, self.links)

    def result(self) -> DataFrame:
        return self.warehouse.outbox.read()


class FeedPairing(StreamJob):
    """Maintains each run's page counts and status, even when its pages arrive out of order."""

    name = "feed_pairing"
    input_schema = schemas.PAGE_SNAPSHOTS
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.runs = warehouse.table("run_status", RUN_STATUS, "month")

    def transform(self, stream: DataFrame) -> DataFrame:
        return run_status(stream).withColumn(
            "month", F.trunc(utc_day("fetched_at"), "month")
        )

    def commit(self, rows: DataFrame, epoch: int) -> None:
        self.runs.upsert(rows, ["fetched_at"])

    def result(self) -> DataFrame:
        return self.runs.read().drop("month")


class NewFilings(StreamJob):
    """Emits one announcement per filing, from the first row that lists it.

    A filing may be listed again at any later time, so URLs are deduplicated against all earlier
    announcements.
    """

    name = "new_filings"
    input_schema = schemas.LISTING_ROWS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.announcements = self.epoch_table("announcements", ANNOUNCEMENTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        sort_cols = [F.col("fetched_at").alias("first_seen"), "listing_id", "row_index"]
        row = F.struct(*sort_cols, "feed", "ticker", "owner", "notification_date")
        return (
            accepted_rows(stream)
            .filter(F.col("url") != "")
            .select("url", row.alias("row"))
        )

    def commit(self, rows: DataFrame, epoch: int) -> None:
        filings = materialize_table(rows.groupBy("url").agg(F.min("row").alias("row")))
        urls = broadcast_if_small(filings.select("url"), 32 + F.octet_length("url"))
        announced = self.announcements.read().filter(F.col("epoch") < epoch)
        new_filings = filings.join(
            announced.join(urls, "url", "left_semi"), "url", "left_anti"
        )
        self.announcements.replace_partition(epoch, new_filings.select("url", "row.*"))

    def result(self) -> DataFrame:
        return self.announcements.read().drop("epoch")


def incremental_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page archive through the daily cycle as a stream of runs and return the outbox."""
    deliveries = split_into_deliveries(
        read_pages(spark, data_dir), F.unix_seconds("fetched_at")
    )
    return DailyCycle(Warehouse.scratch(spark)).replay(deliveries)


def stream_feed_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run's buy and sale pages as they arrive and report whether it is ready to load."""
    deliveries = split_into_deliveries(
        read_pages(spark, data_dir), F.hash("snapshot_id")
    )
    return FeedPairing(Warehouse.scratch(spark)).replay(deliveries)


def stream_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one announcement per filing, from its first appearance in a listing."""
    deliveries = split_into_deliveries(
        read_listing_rows(spark, data_dir), F.unix_seconds("fetched_at")
    )
    return NewFilings(Warehouse.scratch(spark)).replay(deliveries)
