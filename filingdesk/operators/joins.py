"""Joins against a materialized table that minimize shuffling of the much larger side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.workspace import materialize_table

BROADCAST_LIMIT_SETTING = "spark.filingdesk.broadcastBytes"
BROADCAST_LIMIT = 32 << 20

# Number of 64-bit words per Bloom filter block (one row). Each key sets one bit in every word.
_BLOCK_WORDS = 4
_BLOCK_BYTES = 24 + 8 * _BLOCK_WORDS
# Keys per block that give false positive rates of about 0.04% and 50%, respectively.
_FEWEST_BLOCK_KEYS, _MOST_BLOCK_KEYS = 8, 118


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, an aggregate with one row per ``keys``.

    The lookup table is materialized first so that Spark knows its size before reading ``df``.
    If it is below Spark's broadcast threshold, ``df`` is not shuffled. Otherwise, both sides read
    a fresh shuffle, which adaptive query execution (AQE) needs to split a skewed key across tasks.
    """
    return df.join(materialize_table(lookup), list(keys), how)


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT)))


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Measure a materialized ``table`` and add a broadcast hint if it is within the limit.

    This avoids shuffling a much wider other side. A larger table gets a sort-merge join hint;
    otherwise Spark might still broadcast either side based on its compressed file size.
    """
    size_bytes = table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(table)
        if size_bytes <= broadcast_limit(table)
        else table.hint("merge")
    )


def sparse_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: Column | int = 32,
) -> DataFrame:
    """Join ``df`` to a materialized ``table`` that matches only a small fraction of its rows.

    A table within the broadcast limit is broadcast. For a larger table, a Bloom filter on the first
    join key is broadcast instead, and only rows that pass it are shuffled. If no filter within the
    limit would reject half of the unmatched rows, all rows are shuffled. Every strategy produces
    the same result.

    Args:
        how: ``inner``, ``left`` or ``left_anti``. The last two may scan ``df`` twice.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"a sparse join cannot be {how}")
    # Preserve column order in anti joins: joining by name would move the keys to the front.
    on = [df[key] == table[key] for key in keys] if how == "left_anti" else list(keys)
    row_count, size_bytes = table.agg(F.count("*"), F.sum(F.lit(row_bytes))).first()
    limit_bytes = broadcast_limit(table)
    if (size_bytes or 0) <= limit_bytes:
        return df.join(F.broadcast(table), on, how)
    # Without a hint, Spark may broadcast ``df``: it sizes exploded rows by their source file.
    merge_hinted = table.hint("merge")
    num_blocks = min(row_count // _FEWEST_BLOCK_KEYS + 1, limit_bytes // _BLOCK_BYTES)
    if row_count > num_blocks * _MOST_BLOCK_KEYS:
        return df.join(merge_hinted, on, how)

    bloom, might_contain = _bloom_filter(table, keys[0], num_blocks, df[keys[0]])
    joined = df.join(bloom, might_contain, "left_semi").join(merge_hinted, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        df.join(bloom, might_contain, "left_anti"), allowMissingColumns=True
    )


def _bloom_filter(
    table: DataFrame, key: str, num_blocks: int, probe: Column
) -> tuple[DataFrame, list[Column]]:
    """Build a broadcast blocked Bloom filter and the join conditions that test ``probe`` on it.

    The filter has at most ``num_blocks`` rows.
    See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
    """

    def locate_bits(value: Column) -> tuple[Column, list[Column]]:
        # Cast to the key's type, because equal numbers of different widths hash differently.
        key_hash = F.xxhash64(value.try_cast(table.schema[key].dataType))
        positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOCK_WORDS)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ]
        return F.shiftrightunsigned(key_hash, 6 * _BLOCK_WORDS) % num_blocks, masks

    block, masks = locate_bits(table[key])
    words = [F.bit_or(mask).alias(f"word{i}") for i, mask in enumerate(masks)]
    bloom = materialize_table(table.groupBy(block.alias("block")).agg(*words))
    block, masks = locate_bits(probe)
    bit_checks = [
        bloom[f"word{i}"].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    ]
    return F.broadcast(bloom), [block == bloom["block"], *bit_checks]
