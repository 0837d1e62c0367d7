"""Helpers for running NumPy and Arrow code on size-bounded blocks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

_MAX_CACHED_WORD_LENGTH = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Any]


class WorkerLocal:
    """A value built lazily from broadcast arguments and cached per Python worker across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return the value, which stays cached as long as the worker holds the broadcast."""
        state = self._shared.value
        if "value" not in state:
            state["value"] = self._build(*state["arguments"])
        return state["value"]


class WordCache(dict):
    """Memoizes a function for up to ``capacity`` short words.

    Frequent words tend to appear first, so a full cache accepts no new entries until it is cleared
    after many misses. The function should not reference the cache, because an idle worker would
    never garbage-collect the reference cycle.
    """

    def __init__(self, func: Callable[[bytes], Any], capacity: int) -> None:
        self._function = func
        self._capacity = capacity
        self._misses = 0

    def __missing__(self, word: bytes) -> Any:
        self._misses += 1
        if self._misses % (16 * self._capacity) == 0:
            self.clear()
        value = self._function(word)
        if len(self) < self._capacity and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks instead of 64 MB, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * BLOCK_BYTES)


def block_slices(values: pa.Array) -> list[slice]:
    """Slice non-null texts or vectors into blocks of about ``BLOCK_BYTES``. No value is split."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, prepend=-1)
    )
    return [slice(start, stop) for start, stop in pairwise([*starts, len(values)])]


def map_blocks(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each block of rows, sized by the bytes in ``column``, to columns matching ``schema``."""
    _set_default_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(batch[column]):
                yield pa.record_batch(
                    list(func(batch[block_slice])), schema=arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group of rows, sorted by ``id``, to NumPy columns matching ``schema``.

    Unlike ``applyInArrow``, this packs many groups into one Arrow batch, which reduces overhead
    when most groups have only two rows. Keys must be integers, and the caller must bound the
    group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            columns = zip(*map(func, groups), strict=True)
            yield pa.record_batch(
                [np.concatenate(col) for col in columns], schema=arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "id")
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_values = np.stack([rows[key].to_numpy() for key in keys])
        boundaries = 1 + np.flatnonzero(
            (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
        )
        groups = [
            rows[start:stop] for start, stop in pairwise([0, *boundaries, len(rows)])
        ]
        pending = [groups.pop()]
        if groups:
            yield groups
    if pending:
        yield pending
