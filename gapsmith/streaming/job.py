"""Shared infrastructure for streaming jobs: sources, lifecycle and exactly-once writes.

Late rows are always processed, so there are no watermarks and per-key state is retained indefinitely.
State is kept in RocksDB, on disk rather than on the heap, unless the session configures another state store.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapsmith.operators.skew import is_first_in_batch
from gapsmith.session import get_shuffle_partitions, work_folder
from gapsmith.sources.schemas import SCHEMAS
from gapsmith.sources.store import ChangeLog, KeyedLog, list_paths

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_log(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_log(log_df: DataFrame, table: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored log as a stream of micro-batches, for backfilling a streaming job."""
    spark = log_df.sparkSession
    folder = work_folder(log_df.sparkSession, "replay")
    log_df.write.option(
        "maxRecordsPerFile", math.ceil(log_df.count() / num_batches)
    ).parquet(folder)
    num_files = len(list_paths(spark, f"{folder}/*.parquet"))
    return read_log(spark, folder, table, math.ceil(num_files / num_batches))


def replay_folder(
    spark: SparkSession, path: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay the Parquet log at ``path`` in place, falling back to ``replay_log`` if it has too few files."""
    num_files = len(list_paths(spark, f"{path}/*.parquet"))
    if num_files < num_batches:
        return replay_log(
            spark.read.schema(SCHEMAS[table]).parquet(path), table, num_batches
        )
    return read_log(spark, path, table, math.ceil(num_files / num_batches))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``. Pre-filters because ``dropDuplicates`` alone would shuffle every duplicate."""
    return stream.where(is_first_in_batch(key, key)).dropDuplicates([key])


def foreach_batch_idempotent(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    commit_log: ChangeLog,
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch(batch_df, label)`` with each micro-batch's updated rows.

    ``write_batch`` must write to ``commit_log`` last, as that marks the batch as committed. A committed
    batch that is retried after a restart goes to the noop sink, which restores Spark's state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if commit_log.has(label):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def read_totals(log: ChangeLog) -> DataFrame:
    """Read the current running totals from a log maintained by ``add_to_totals``."""
    return log.rows(log.parts()[-1:]).drop("load_no")


def add_to_totals(
    log: ChangeLog, increments_df: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Add ``increments_df`` to the running totals per key, and append the new totals to ``log``."""
    metrics = [name for name in increments_df.columns if name not in keys]
    totals_df = (
        increments_df.unionByName(read_totals(log))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    log.append(totals_df, label)


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started within the block keep their own copy of them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """Base class for streaming jobs that store their results and checkpoints in ``output`` and resume from them."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def log(self, name: str, schema: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.output}/{name}", schema)

    def keyed_log(self, name: str, schema: str, keys: Sequence[str]) -> KeyedLog:
        return KeyedLog(self.spark, f"{self.output}/{name}", schema, keys)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger: object
    ) -> list[StreamingQuery]:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``.

        The number of state ``partitions`` is fixed on the first start and defaults to the session's
        shuffle partition count.
        """
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = partitions or get_shuffle_partitions(
            self.spark
        )
        with _override_conf(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        queries = self.start(stream, partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
