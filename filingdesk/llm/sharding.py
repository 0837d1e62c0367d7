"""Size-bounded sharding using extendible hashing.

See Fagin et al., "Extendible Hashing" (1979). A bucket holds the rows whose key hash starts with
its bit prefix, and splits on the next bit only while it exceeds the size limit. Adding rows can
therefore split a shard, but never moves a row to a neighboring shard.

A bucket's id is its prefix with a leading 1 bit: the root is 1, and the children of b are 2b
and 2b + 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.operators.joins import broadcast_if_small
from filingdesk.workspace import materialize_table

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_BITS_PER_PASS = 8


def plan_shards(
    df: DataFrame, key: str, size: Column, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Plan buckets covering all keys: ``shard``, ``prefix``, ``n_rows``, ``n_bytes``, ``fits``.

    Rows with the same key, including null, always share a shard. A single key that exceeds the
    limit gets its own shard. Only then is ``fits`` false, and ``n_parts`` is the number of shards
    it would fill. A null ``size`` counts as 0. A split may leave one child empty, and empty input
    returns only the empty root.
    """
    size = F.coalesce(size, F.lit(0)).cast("bigint")
    pending = materialize_table(
        df.select(_leaf_bucket(key).alias("address"), size.alias("n_bytes"))
    )
    must_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    pass_stats = []
    for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
        pass_stats.append(
            materialize_table(_compute_bucket_stats(pending, min_depth, max_depth))
        )
        frontier = (
            pass_stats[-1]
            .filter(must_split & (F.col("shard") >= 1 << max_depth))
            .select("shard")
        )
        if frontier.isEmpty():
            break
        in_frontier = _ancestor_bucket(
            F.col("address"), _HASH_BITS - max_depth
        ) == F.col("shard")
        pending = pending.join(broadcast_if_small(frontier), in_frontier, "left_semi")

    bucket_stats = reduce(DataFrame.union, pass_stats)
    children = F.explode(F.array(2 * F.col("shard"), 2 * F.col("shard") + 1))
    root = df.sparkSession.range(1, 2, numPartitions=1).toDF("shard")
    return materialize_table(
        root.union(bucket_stats.filter(must_split).select(children))
        .join(bucket_stats, "shard", "left")
        .fillna(0)
        .filter(~must_split)
        .select(
            "shard",
            F.substr(F.bin("shard"), F.lit(2)).alias("prefix"),
            "n_rows",
            "n_bytes",
            (F.col("n_bytes") <= max_bytes).alias("fits"),
            F.greatest(F.ceil(F.col("n_bytes") / max_bytes), F.lit(1)).alias("n_parts"),
        )
    )


def assign_shards(
    df: DataFrame, key: str, shards: DataFrame, column: str = "shard"
) -> DataFrame:
    """Add or replace ``column`` with each row's shard id, including for keys not in the plan.

    All rows and all other columns are preserved, regardless of column names.
    """
    return _unpack_rows(_assign_buckets(df, key, shards), column)


def write_shards(
    df: DataFrame, key: str, shards: DataFrame, output_dir: str
) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and return the written table.

    An oversized shard is split across up to ``n_parts`` tasks, each writing its own file.
    """
    num_parts = F.col("bucket.n_parts")
    # Salting with the source partition id spreads even exact duplicates and is stable on retry.
    salt = F.pmod(F.xxhash64(F.to_json("row"), F.spark_partition_id()), num_parts)
    bucketed = _assign_buckets(df, key, shards).withColumn(
        "part", F.when(num_parts > 1, salt)
    )
    assigned = _unpack_rows(bucketed.repartition("bucket.shard", "part"), "shard")
    ordered = assigned.sortWithinPartitions("shard", key)
    ordered.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _assign_buckets(df: DataFrame, key: str, shards: DataFrame) -> DataFrame:
    """Pack each ``row`` into a struct and look up its ``bucket`` in the hash directory.

    The directory's global depth is derived from the number of shards. Shallower buckets span
    several slots and deeper buckets share a slot, so a single very deep bucket cannot inflate
    the directory.
    """
    global_depth = (shards.count() - 1).bit_length()
    shard, depth = F.col("shard"), F.length("prefix")
    free_bits = F.greatest(global_depth - depth, F.lit(0))
    ancestor = _ancestor_bucket(shard, F.greatest(depth - global_depth, F.lit(0)))
    slots = F.sequence(
        _descendant_bucket(ancestor, free_bits),
        _descendant_bucket(ancestor + 1, free_bits) - 1,
    )
    directory = materialize_table(
        shards.select(
            F.explode(slots).alias("slot"), shard, depth.alias("depth"), "n_parts"
        )
        .groupBy("slot")
        .agg(F.collect_list(F.struct("shard", "depth", "n_parts")).alias("buckets"))
    )

    def contains_row(bucket: Column) -> Column:
        return (
            _ancestor_bucket(F.col("address"), _HASH_BITS - bucket["depth"])
            == bucket["shard"]
        )

    return (
        df.select(F.struct("*").alias("row"), _leaf_bucket(key).alias("address"))
        .withColumn(
            "slot", _ancestor_bucket(F.col("address"), _HASH_BITS - global_depth)
        )
        .join(broadcast_if_small(directory, 40 + 40 * F.size("buckets")), "slot")
        .select("row", F.filter("buckets", contains_row)[0].alias("bucket"))
    )


def _unpack_rows(bucketed: DataFrame, column: str) -> DataFrame:
    names = bucketed.schema["row"].dataType.names
    fields = [
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() != column.lower()
    ]
    return bucketed.select(*fields, F.col("bucket.shard").alias(column))


def _compute_bucket_stats(df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Aggregate every non-empty bucket from ``min_depth`` to ``max_depth`` in a single scan."""
    df = df.select("*", F.lit(1).alias("n_rows")).withColumns(
        {"lowest": F.col("address"), "highest": F.col("address")}
    )
    aggregates = (
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    return (
        df.groupBy(
            _ancestor_bucket(F.col("address"), _HASH_BITS - max_depth).alias("cell")
        )
        .agg(*aggregates)
        .withColumn(
            "levels", F.explode(F.sequence(F.lit(0), F.lit(max_depth - min_depth)))
        )
        .groupBy(_ancestor_bucket(F.col("cell"), F.col("levels")).alias("shard"))
        .agg(*aggregates)
    )


def _leaf_bucket(key: str) -> Column:
    """Return the key's bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _ancestor_bucket(bucket: Column, levels: Column | int) -> Column:
    return F.call_function("shiftright", bucket, F.lit(levels))


def _descendant_bucket(bucket: Column, levels: Column) -> Column:
    return F.call_function("shiftleft", bucket, levels)
