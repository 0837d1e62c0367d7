"""Parquet tables read and written by jobs. Each table supports one writer at a time."""

import secrets
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingdesk.sources.folders import ManagedFolder, exists, make_folder, list_folder
from filingdesk.workspace import materialize

# Spark's readers ignore names that start with an underscore.
_REWRITES_FOLDER = "_rewrites"
_COMPLETE_MARKER = "_complete"
_SWAPPED_MARKER = "_swapped"
_WRITER_MARKER_PREFIX = "_by_"


class Table:
    """A directory of Parquet files with a declared schema. Reads as empty until first written."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def create(self) -> None:
        """Create the table if it does not exist."""
        make_folder(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self._read_folders([self.path])

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        # The staging directory is named after the attempt id. With the default of 0, an append
        # would also commit any files left there by a killed append.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(rows).options(**options).mode("append").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._declared_columns(rows).write

    def _declared_columns(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(self.spark, path)]
        if not existing_paths:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)


class PartitionedTable(Table):
    """A table partitioned by a date or integer column, so updates rewrite only affected partitions.

    With ``subpartitions``, a write overwrites only the subpartitions that it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        *subpartitions: str,
    ):
        super().__init__(spark, path, schema)
        self.partition = partition
        self._layout = (partition, *subpartitions)

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the sorted partition values in ``rows``, collecting only one per partition."""
        return sorted(
            value for (value,) in rows.select(self.partition).distinct().collect()
        )

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read_folders(
            [f"{self.path}/{self.partition}={value}" for value in values]
        )

    def append(self, rows: DataFrame) -> None:
        self.finish_rewrites()
        super().append(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. This operation is idempotent."""
        self.finish_rewrites()
        self._overwrite(self._writer(rows))

    def replace_partition(self, value: object, rows: DataFrame) -> None:
        """Overwrite one partition without a shuffle. Empty ``rows`` leave it unchanged."""
        self.finish_rewrites()
        self.swap_in(rows.withColumn(self.partition, F.lit(value)))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``. The keys must determine the partition."""
        self.finish_rewrites()
        rows = materialize(self._declared_columns(rows))
        if partitions := self.partitions_of(rows):
            unchanged_rows = self.read_partitions(partitions).join(
                rows, list(keys), "left_anti"
            )
            PartitionRewrite(self, unchanged_rows.unionByName(rows)).finish()

    def unfinished_partitions(self, job: str) -> list:
        """Return the partitions of an interrupted rewrite owned by ``job``, if there is one.

        Any later write would have completed the rewrite, so the other partitions are unchanged
        since that job read them.
        """
        for name in list_folder(self.spark, f"{self.path}/{_REWRITES_FOLDER}"):
            staging_dir = f"{self.path}/{_REWRITES_FOLDER}/{name}"
            markers = list_folder(self.spark, staging_dir)
            if (
                f"{_WRITER_MARKER_PREFIX}{job}" in markers
                and _COMPLETE_MARKER in markers
                and _SWAPPED_MARKER not in markers
            ):
                rows = self.spark.read.schema(self.schema).parquet(
                    f"{staging_dir}/rows"
                )
                return self.partitions_of(rows)
        return []

    def finish_rewrites(self) -> None:
        """Commit any fully staged rewrite and mark it so that it is never applied again.

        Every write calls this first, as must any job that reads the table in order to modify it.
        """
        for name in list_folder(self.spark, f"{self.path}/{_REWRITES_FOLDER}"):
            staging_dir = f"{self.path}/{_REWRITES_FOLDER}/{name}"
            markers = list_folder(self.spark, staging_dir)
            if _COMPLETE_MARKER in markers and _SWAPPED_MARKER not in markers:
                self.swap_in(
                    self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
                )
                make_folder(self.spark, f"{staging_dir}/{_SWAPPED_MARKER}")

    def swap_in(self, rows: DataFrame) -> None:
        """Overwrite partitions with ``rows`` that are already clustered by partition."""
        self._overwrite(super()._writer(rows).partitionBy(*self._layout))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        clustered = rows.hint("rebalance", self.partition)
        return super()._writer(clustered).partitionBy(*self._layout)

    def _overwrite(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )


class PartitionRewrite:
    """A recoverable overwrite of partitions with rows derived from those same partitions.

    Spark deletes a partition before moving its replacement in, so a crash in between would lose
    data. The new rows are durably staged first, which lets any later writer complete the rewrite.
    """

    def __init__(self, table: PartitionedTable, rows: DataFrame):
        self.table = table
        self._copy = ManagedFolder(
            table.spark, f"{table.path}/{_REWRITES_FOLDER}", "copy"
        )
        staged_path = f"{self._copy.path}/rows"
        rows.to(table.schema).hint("rebalance", table.partition).write.parquet(
            staged_path
        )
        make_folder(table.spark, f"{self._copy.path}/{_COMPLETE_MARKER}")
        self.rows = table.spark.read.schema(table.schema).parquet(staged_path)

    def signed(self, job: str) -> Self:
        """Mark the staged rewrite as owned by ``job``, so it can identify it after a restart."""
        make_folder(self.table.spark, f"{self._copy.path}/{_WRITER_MARKER_PREFIX}{job}")
        return self

    def finish(self) -> None:
        """Commit the new partitions and delete the staging directory."""
        self.table.finish_rewrites()
        self._copy.remove(first=_COMPLETE_MARKER)
