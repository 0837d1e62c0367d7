"""Load validated batches into the store. Trades are always written before their log entry."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.constraints import is_invalid
from filingdesk.functions.dates import report_day
from filingdesk.jobs.ingest import log_failed_runs
from filingdesk.sources.inputs import read_staged_batches, read_staged_trades
from filingdesk.sources.warehouse import LogState, BatchVerdict, Warehouse
from filingdesk.workspace import materialize_table

logger = logging.getLogger(__name__)

EMPTY = "empty"
ALREADY_LOADED = "already_loaded"
INVALID = "invalid"
LOADED = "loaded"

_TERMINAL_STATUSES = (LOADED, ALREADY_LOADED)
_OUTCOME_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "status": pa.string(),
        "batch_rows": pa.int64(),
        "marker_after": pa.date32(),
        "store_rows": pa.int64(),
    }
)


@dataclass(frozen=True)
class BatchOutcome:
    """The result of attempting to load a batch."""

    batch_id: int
    submitted_micros: int
    status: str
    batch_rows: int
    days: frozenset[date]
    marker_after: date | None


def load_batches(
    batches: DataFrame, trades: DataFrame, warehouse: Warehouse
) -> list[BatchOutcome]:
    """Process batches in submission order, appending each in full or not at all.

    Empty batches are skipped. A batch with a trade filed on the marker date is a replay, and one
    that violates a constraint is invalid. Any other batch is loaded and moves the marker to the day
    before its submission. A single Spark job writes the trades of all loaded batches.

    A load is always safe to retry. Batch statuses are logged together with the markers, so a batch
    that was loaded, or rejected as a replay, is treated as a replay in later loads.
    """
    log_state = warehouse.log.state()
    outcomes = _evaluate_batches(batches, trades, log_state)
    if loaded := [outcome for outcome in outcomes if outcome.status == LOADED]:
        days = {day for batch in loaded for day in batch.days}
        warehouse.trades.append_batches(
            trades, [batch.batch_id for batch in loaded], days
        )
        verdicts = (
            BatchVerdict(batch.batch_id, batch.submitted_micros, batch.status)
            for batch in outcomes
        )
        warehouse.log.record(
            enumerate((batch.marker_after for batch in loaded), log_state.next_seq),
            [
                verdict
                for verdict in verdicts
                if log_state.verdicts.get(verdict[:2]) not in _TERMINAL_STATUSES
            ],
        )
    return outcomes


def load_earliest_valid_batches(
    batch_days: DataFrame, trades: DataFrame, warehouse: Warehouse
) -> list[date]:
    """Load each unlogged filing day from its earliest valid batch and return the loaded days.

    The selected batch overwrites any rows that an interrupted load left in the day's partition.

    Args:
        batch_days: The filing days of each batch, as returned by ``summarize_batch_days``.
    """
    log_failed_runs(
        batch_days.filter(~F.col("is_valid")).withColumn("status", F.lit(INVALID))
    )
    log_state = warehouse.log.state()
    earliest_batches = materialize_table(
        batch_days.filter(
            F.col("is_valid") & ~F.col("notification_day").isin(*log_state.loaded_days)
        )
        .groupBy("notification_day")
        .agg(
            F.min_by("batch_id", F.struct("submitted_at", "batch_id")).alias("batch_id")
        )
    )
    if days := warehouse.trades.partitions_of(earliest_batches):
        warehouse.trades.replace_partitions(
            trades.join(earliest_batches, earliest_batches.columns, "left_semi")
        )
        warehouse.log.record((log_state.next_seq, day) for day in days)
    return days


def _evaluate_batches(
    batches: DataFrame, trades: DataFrame, log_state: LogState
) -> list[BatchOutcome]:
    """Evaluate one summary row per batch on the driver, as each status depends on earlier ones."""
    summaries = trades.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.bool_or(is_invalid()).alias("is_invalid"),
        F.collect_set("notification_day").alias("days"),
    )
    pending_batches = batches.join(summaries, "batch_id", "left").select(
        F.unix_micros("submitted_at").alias("submitted"),
        *summaries.columns,
        report_day("submitted_at").alias("day"),
    )
    outcomes, marker = [], log_state.marker
    for batch in sorted(pending_batches.collect()):
        key = (batch.batch_id, batch.submitted)
        days = frozenset(batch.days or ())
        if not batch.rows:
            status = EMPTY
        elif log_state.verdicts.get(key) in _TERMINAL_STATUSES:
            status = ALREADY_LOADED
        elif marker in days or batch.is_invalid:
            status = ALREADY_LOADED if marker in days else INVALID
            logger.warning("Batch %d is refused: %s", batch.batch_id, status)
        else:
            status, marker = LOADED, batch.day
        outcomes.append(BatchOutcome(*key, status, batch.rows or 0, days, marker))
    return outcomes


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged batches in order; return the status, marker and store row count after each."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    batches = read_staged_batches(spark, data_dir)
    trades = read_staged_trades(spark, data_dir)
    outcomes = load_batches(batches, trades, warehouse)

    rows = []
    store_rows = warehouse.trades.read().count()
    for outcome in reversed(outcomes):
        rows.append({**asdict(outcome), "store_rows": store_rows})
        store_rows -= outcome.batch_rows if outcome.status == LOADED else 0
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1], _OUTCOME_SCHEMA))
