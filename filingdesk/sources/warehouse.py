"""Tables maintained by the jobs: the trade store, its load log, the outbox and the quarantine."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from filingdesk import schemas
from filingdesk.functions.constraints import first_violation, is_invalid
from filingdesk.operators.copies import count_copies, repeat_rows, find_missing_copies
from filingdesk.sources.inputs import read_load_log, read_trades, table_path
from filingdesk.sources.table import PartitionedTable, Table
from filingdesk.workspace import new_folder

# A new log is seeded with a marker this many days before the first run. That day was never loaded.
INITIAL_SEQ = 0
INITIAL_MARKER_AGE = timedelta(days=100)

STORED_TRADES = f"{schemas.INSIDER_TRADES}, batch_id BIGINT, notification_day DATE"
MESSAGES = "notification_day DATE, seq INT, kind STRING, parse_mode STRING, text STRING"
REJECTED_ROWS = (
    f"{schemas.LISTING_ROWS}, reason STRING, bad_text STRING, batch_id BIGINT"
)
INVALID_TRADES = f"{schemas.STAGED_TRADES}, reason STRING"
_LOG_FILE_SCHEMA = (
    f"{schemas.LOAD_LOG}, "
    "verdicts ARRAY<STRUCT<batch_id: BIGINT, submitted_micros: BIGINT, status: STRING>>"
)


class TradeStore(PartitionedTable):
    """Trades partitioned by filing day. ``batch_id`` identifies a row's source batch, if any.

    Rows written without an ``id`` get a new UUID. It is generated in the write task, after the
    last shuffle, so task retries cannot produce duplicate ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_TRADES, "notification_day")

    def append_batches(
        self, trades: DataFrame, batch_ids: list[int], days: Iterable[date]
    ) -> None:
        """Append the given batches, filed on ``days``, skipping rows an interrupted run wrote."""
        self.finish_rewrites()
        in_batches = F.col("batch_id").isin(batch_ids)
        trades = trades.where(in_batches)
        existing = self.read_partitions(days).where(in_batches)
        if not existing.isEmpty():
            keys = ["batch_id", "notification_day", *schemas.TRADE_FIELDS]
            missing = find_missing_copies(
                count_copies(trades, keys, "wanted"), existing, keys
            )
            trades = repeat_rows(missing, "missing")
        self.append(trades)

    def _declared_columns(self, rows: DataFrame) -> DataFrame:
        defaults = {"id": F.uuid(), "batch_id": F.lit(None).cast("long")}
        missing_cols = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        return super()._declared_columns(rows.withColumns(missing_cols))


class BatchVerdict(NamedTuple):
    """The load outcome for one submission of a batch."""

    batch_id: int
    submitted_micros: int
    status: str


@dataclass(frozen=True)
class LogState:
    """The load log state needed to run the next load."""

    marker: date | None
    next_seq: int
    loaded_days: frozenset[date]
    verdicts: Mapping[tuple[int, int], str]


def is_real_load() -> Column:
    """Return a predicate that matches actual loads and excludes the initial marker row."""
    return F.col("seq") != INITIAL_SEQ


def latest_load_marker() -> Column:
    """Aggregate log rows to the marker: the latest day of the last load, not of all loads."""
    return F.max(F.struct("seq", "updated_at"))


class LoadLog(Table):
    """The append-only log of loaded days. A day counts as loaded once it is recorded here."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.LOAD_LOG)
        self._with_verdicts = Table(spark, path, _LOG_FILE_SCHEMA)

    def state(self) -> LogState:
        """Read the marker, the next sequence number, the loaded days and the batch outcomes."""
        loaded_days = F.collect_set(F.when(is_real_load(), F.col("updated_at")))
        aggs = latest_load_marker(), loaded_days, F.flatten(F.collect_list("verdicts"))
        latest_entry, days, batches = self._with_verdicts.read().agg(*aggs).first()
        last_seq, marker = latest_entry or (INITIAL_SEQ, None)
        verdicts = {
            (batch_id, submitted): status for batch_id, submitted, status in batches
        }
        return LogState(marker, last_seq + 1, frozenset(days), verdicts)

    def record(
        self, entries: Iterable[tuple[int, date]], verdicts: Sequence[BatchVerdict] = ()
    ) -> None:
        """Append ``(seq, day)`` entries and their batch outcomes as a single file."""
        if rows := [{"seq": seq, "updated_at": day} for seq, day in entries]:
            rows[-1]["verdicts"] = verdicts
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(self._with_verdicts.schema)
            )
            self._with_verdicts.append(
                self.spark.createDataFrame(arrow_table).coalesce(1)
            )


class Warehouse:
    """The tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.trades = TradeStore(spark, table_path(root, "insider_trades"))
        self.log = LoadLog(spark, table_path(root, "load_log"))
        self.outbox = self.table("outbox", MESSAGES, "notification_day")
        self.rejected_rows = self.table("rejected_rows", REJECTED_ROWS, "batch_id")
        self.invalid_trades = self.table("invalid_trades", INVALID_TRADES, "batch_id")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        trades: DataFrame | None = None,
        log: DataFrame | None = None,
    ) -> Self:
        """Create a warehouse in the shared directory, optionally seeded with the given tables."""
        warehouse = cls(spark, new_folder(spark, "warehouse"))
        if trades is not None:
            warehouse.trades.append(trades)
        if log is not None:
            warehouse.log.append(log)
        return warehouse

    @classmethod
    def scratch_copy(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a scratch warehouse seeded with the trades and load log in ``data_dir``."""
        return cls.scratch(
            spark, read_trades(spark, data_dir), read_load_log(spark, data_dir)
        )

    def table(self, name: str, schema: str, *partition_cols: str) -> PartitionedTable:
        """Return a table under the warehouse root, partitioned by ``partition_cols``."""
        return PartitionedTable(
            self.spark, table_path(self.root, name), schema, *partition_cols
        )

    def initialise(self, run_date: date) -> None:
        """Create the trade store, the load log and the initial marker if they do not exist."""
        self.trades.create()
        self.log.create()
        if self.log.state().marker is None:
            self.log.record([(INITIAL_SEQ, run_date - INITIAL_MARKER_AGE)])

    def set_aside_invalid(self, staged: DataFrame) -> DataFrame:
        """Quarantine the staged trades that violate a constraint and return the valid ones."""
        invalid = staged.where(is_invalid()).withColumn("reason", first_violation())
        self.invalid_trades.replace_partitions(invalid)
        return staged.where(~is_invalid())
