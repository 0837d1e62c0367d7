"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from filingdesk.sources.folders import ManagedFolder, qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingdesk-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit. It must not be read afterwards."""
    folder = ManagedFolder(spark, shared_folder(spark), "job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, for results that are read repeatedly."""
    if _scope.get():
        # All checkpoints share one directory, so a scope could not delete only its own.
        return materialize_table(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table.

    Has more startup overhead than :func:`materialize`, but later reads can prune columns, and Spark
    plans them from the actual size instead of an estimate that compounds over iterative self-joins.
    """
    spark, scope = df.sparkSession, _scope.get()
    path = f"{scope.path}/{uuid.uuid4().hex}" if scope else new_folder(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
