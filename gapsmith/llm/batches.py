"""Helpers for processing documents with NumPy inside Spark tasks, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.llm.words import sizes_to_offsets

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough that the arrays derived from one slice of text stay in the CPU cache.
_SLICE_BYTES = 1 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MiB of text. A single text is never split, even if it is larger."""
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(row_bytes)[:-1] // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's ``slice_batches`` and cast the columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches)):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply ``func`` to each slice independently, using ``map_partitions``."""
    return map_partitions(df, schema, lambda batches: map(func, batches))


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, items: np.ndarray | Columns
) -> pa.ListArray:
    """Group ``items`` into ``num_lists`` lists by their ``parent_indices``, which must be in ascending order.

    If ``items`` is a mapping of columns, the list elements are structs.
    """
    values = (
        pa.record_batch(dict(items)).to_struct_array()
        if isinstance(items, Mapping)
        else pa.array(items)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists)).astype(
            np.int32
        ),
        values,
    )


def to_unsigned(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret Spark's signed 64-bit hashes as ``uint64``."""
    return column.to_numpy().view(np.uint64)


def to_signed(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret hashes as ``int64``, since Spark has no unsigned types."""
    return hashes.view(np.int64)
