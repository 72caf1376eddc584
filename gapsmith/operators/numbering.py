"""Consecutive row numbering for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint, get_shuffle_partitions


def with_positions(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the group size as ``group_rows``.

    Rows are range-partitioned regardless of group size and numbered within each partition. The
    window that computes partition offsets only processes one count per group and partition. Range
    boundaries are sampled, so the partitioned data is checkpointed before it is used. Group keys
    must not be null, and ``order_by`` must be unique within a group.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_by, *order_by
        )
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            "*",
            struct(lit(0).alias("_all"), *group_by).alias("_group"),
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - col("size")
    offsets = (
        sorted_df.groupBy("_group", "_range")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            "_group",
            "_range",
            (preceding_rows - col("first_row")).alias("_offset"),
            F.sum("size").over(group_window).alias("group_rows"),
        )
    )
    position = (col("_row") + col("_offset")).alias("position")
    return lookup_join(sorted_df, offsets, ["_group", "_range"], ["_row"]).select(
        *df.columns, position, "group_rows"
    )
