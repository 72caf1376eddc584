"""Joins and counts for skewed data, where a single hot key may account for a large share of all rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
an aggregated side does not. These operators salt the key instead, and replicate a row of the other
side only for the salt values that occur with its key, so rare keys add no overhead.
"""

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    first,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from gapsmith.session import checkpoint_with_metric, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 32
# Broadcast up to this many hot key hashes (tens of megabytes); use a shuffle join above that.
_MAX_BROADCAST_KEYS = 1_000_000


def _salt(salt_by: Sequence[str], num_buckets: int | Column) -> Column:
    return pmod(xxhash64(*salt_by), lit(num_buckets))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes each row is small.

    A larger table is returned unchanged; Spark splits its hot keys if it is joined directly from its scan.
    """
    return broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def is_first_in_batch(key: str, order_by: str) -> Column:
    """Return true for the first row of each ``key`` within an Arrow batch. Batch boundaries are arbitrary.

    Filtering on this reduces duplicates without a shuffle, so a hot key cannot overload the task
    that performs the final deduplication. Only these two columns are serialized to Python.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array, sort_values: pa.Array) -> pa.Array:
        sort_indices = pc.sort_indices(sort_values)
        mask = np.zeros(len(keys), bool)
        mask[
            sort_indices.take(
                pc.index_in(pc.unique(keys), keys.take(sort_indices))
            ).to_numpy()
        ] = True
        return pa.array(mask)

    return is_first(key, order_by)


def with_size_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    size_col: str,
    bucket_size: int,
) -> DataFrame:
    """Add a bucket id column, ``bundle``, shared by rows with equal ``keys`` unless the key is oversized.

    A key whose total ``size_col`` exceeds ``bucket_size`` is salted by ``salt_by`` into buckets of about that size.
    """
    key_hash = xxhash64(*keys)
    num_buckets = ceil(F.sum(size_col) / bucket_size)
    bucket_counts = rows.groupBy(key_hash.alias("_crowded")).agg(
        num_buckets.alias("_ways")
    )
    hot_keys, num_hot_keys = checkpoint_with_metric(
        bucket_counts.where(col("_ways") > 1), count("*")
    )
    if not num_hot_keys:
        return rows.withColumn("bundle", key_hash)
    hot_keys = broadcast(hot_keys) if num_hot_keys <= _MAX_BROADCAST_KEYS else hot_keys
    bucket_id = xxhash64(key_hash, _salt(salt_by, col("_ways")))
    return rows.join(hot_keys, key_hash == col("_crowded"), "left").select(
        *rows.columns, bucket_id.alias("bundle")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    will_grow: bool = False,
    in_parts: bool = False,
    salt: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is unique on ``keys``, salting each key by the ``salt_by`` columns.

    Set ``will_grow`` if rows expand downstream, to stop Spark from coalescing partitions that look small.
    Set ``in_parts`` to merge partial rows with equal ``keys`` and ``salt_by`` values in the same shuffle,
    taking the first non-null value of each column. A ``salt`` column, such as the one added by
    ``with_size_buckets``, overrides the computed salt. ``partitions`` defaults to the session's
    shuffle partition count.
    """
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", col(salt) if salt else _salt(salt_by, partitions)
    )
    replicated_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    if will_grow or in_parts:
        salted_df = salted_df.repartition(partitions, *keys, "_salt")
    if in_parts:
        first_values = (
            first(name, True).alias(name)
            for name in rows.columns
            if name not in (*keys, *salt_by)
        )
        # A sort-merge join keeps rows ordered; Spark would otherwise broadcast them if their compressed files look small.
        salted_df = (
            salted_df.groupBy(*keys, "_salt", *salt_by).agg(*first_values).hint("merge")
        )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast-join ``lookup`` if its measured size is within the broadcast threshold, else use ``salted_join``."""
    row_bytes = octet_length(to_json(struct(*lookup.columns))) + _ROW_OVERHEAD_BYTES
    lookup, lookup_bytes = checkpoint_with_metric(lookup, F.sum(row_bytes))
    if lookup_bytes <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
) -> DataFrame:
    """Inner-join on keys that are skewed on both sides, salting each side to split matches into a grid of tiles."""
    num_buckets = math.isqrt(get_shuffle_partitions(left.sparkSession)) + 1
    left = left.withColumn("_row", _salt(left_id_cols, num_buckets))
    right = right.withColumn("_column", _salt(right_id_cols, num_buckets))
    tiles = (
        left.select(*keys, "_row")
        .distinct()
        .join(right.select(*keys, "_column").distinct(), list(keys))
    )
    return (
        left.join(tiles, [*keys, "_row"])
        .join(right.join(tiles, [*keys, "_column"]), [*keys, "_row", "_column"])
        .drop("_row", "_column")
    )


def with_group_size(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of rows sharing each row's non-null ``keys``, without shuffling a group to one partition."""
    salted_df = rows.withColumn(
        "_salt", _salt(salt_by, get_shuffle_partitions(rows.sparkSession))
    )
    group_sizes = (
        salted_df.groupBy(*keys, "_salt")
        .count()
        .select(
            *keys,
            "_salt",
            F.sum("count").over(Window.partitionBy(*keys)).alias(output_col),
        )
    )
    return salted_df.join(group_sizes, [*keys, "_salt"]).drop("_salt")
