"""Shared streaming support: a landing directory source, checkpointing and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filingdesk.sources.folders import make_folder
from filingdesk.sources.table import PartitionedTable
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import scratch_scope

DELIVERIES = 3


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a landing directory into warehouse tables.

    Each delivery is a subdirectory. Related files must appear atomically, so a producer writes the
    subdirectory elsewhere and then moves it in. Each micro-batch reads all new files.
    """

    name: str
    input_schema: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def epoch_table(self, name: str, schema: str) -> PartitionedTable:
        """Return a sink partitioned by epoch, so a retried micro-batch overwrites its output."""
        return self.warehouse.table(name, f"{schema}, epoch BIGINT", "epoch")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, with any state managed by Spark."""
        return stream

    @abstractmethod
    def commit(self, rows: DataFrame, epoch: int) -> None:
        """Write one micro-batch. After a failure it is retried with the same rows and epoch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        By default it processes the available files and stops. Given a trigger ``interval`` such
        as "1 minute", it keeps running.
        """
        make_folder(self.warehouse.spark, landing_dir)
        reader = self.warehouse.spark.readStream.schema(self.input_schema)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(landing_dir, recursiveFileLookup=True))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_and_release)
            .option("checkpointLocation", f"{self.warehouse.root}/progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def replay(self, deliveries: Iterable[DataFrame]) -> DataFrame:
        """Write and process each delivery, restarting the stream for each; return the result."""
        landing_dir = f"{self.warehouse.root}/landing/{self.name}"
        schema = StructType.fromDDL(self.input_schema)
        for index, delivery in enumerate(deliveries):
            delivery.to(schema).write.parquet(f"{landing_dir}/delivery-{index}")
            self.start(landing_dir).awaitTermination()
        return self.result()

    def _commit_and_release(self, rows: DataFrame, epoch: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.commit(rows, epoch)


def split_into_deliveries(
    rows: DataFrame, split_key: Column, num_deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Split ``rows`` into ascending ranges of ``split_key``, which must be a non-null integer."""
    quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
    bounds = (
        rows.agg(F.percentile_approx(split_key, quantiles)).first()[0]
        if quantiles
        else None
    )
    for upper_bound in sorted(set(bounds or ())):
        yield rows.filter(split_key <= upper_bound)
        rows = rows.filter(split_key > upper_bound)
    yield rows
