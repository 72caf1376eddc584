"""Hash-bucketed Parquet tables that support key lookups without a full scan.

Rows are sorted by the hash bucket of their key and written in small pages. Parquet stores min/max
statistics for each page, so a bucket filter skips non-matching files, row groups and pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64

NUM_BUCKETS = 1 << 14
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


def _bucket_id(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(NUM_BUCKETS)).cast("int")


def assign_buckets(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a ``bucket`` column, then rebalance and sort within partitions by it for writing."""
    return (
        df.withColumn("bucket", _bucket_id(key_columns))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
    )


def build_bucket_filter(keys_df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Build a bucket filter for the keys in ``keys_df``; match all rows if they span too many buckets for pruning to help."""
    bucket_ids = keys_df.agg(collect_set(_bucket_id(key_columns))).first()[0]
    if len(bucket_ids) > NUM_BUCKETS // 16:
        return lit(True)
    return (
        expr(f"bucket IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else lit(False)
    )
