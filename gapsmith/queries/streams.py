"""Queries that backfill a streaming job from a stored log and return its result."""

from pyspark.sql import DataFrame, SparkSession

from gapsmith.session import get_shuffle_partitions, count_input_splits, work_folder
from gapsmith.sources.tables import read_table, read_tables
from gapsmith.streaming.editor import ServiceHealth
from gapsmith.streaming.job import StreamJob, replay_folder
from gapsmith.streaming.losses import LossMonitor
from gapsmith.streaming.mappings import DatapointBuild, PairIngest
from gapsmith.streaming.predictions import AccuracyLeaderboard, CompletionProgress


def _backfill(job: StreamJob, folder: str, table_name: str) -> DataFrame:
    """Replay a log through ``job``, with one state partition per shuffle partition, or fewer for a small log."""
    spark = job.spark
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        count_input_splits(read_table(spark, folder, table_name)),
    )
    stream_df = replay_folder(spark, f"{folder}/{table_name}.parquet", table_name)
    return job.catch_up(stream_df, min(max_partitions, get_shuffle_partitions(spark)))


def stream_map_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain the distinct identifier-test pairs from a stream of mapping rows."""
    return _backfill(
        PairIngest(spark, work_folder(spark, "pairs")), folder, "identifier_tests"
    )


def stream_fim_build(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Build datapoints from a stream of mapping rows and report them by name and kind."""
    return _backfill(
        DatapointBuild(spark, work_folder(spark, "datapoints"), seed),
        folder,
        "identifier_tests",
    )


def stream_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming accuracy leaderboard by configuration and extension."""
    static_dfs = read_tables(spark, folder, "fim_problems", "model_configs")
    return _backfill(
        AccuracyLeaderboard(spark, work_folder(spark, "board"), *static_dfs),
        folder,
        "predictions",
    )


def stream_completion_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily completions and failures per configuration."""
    return _backfill(
        CompletionProgress(spark, work_folder(spark, "progress")), folder, "predictions"
    )


def stream_autocomplete_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly request volume and error rate of the completion service."""
    return _backfill(
        ServiceHealth(spark, work_folder(spark, "health")), folder, "editor_requests"
    )


def stream_loss_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report each training run's progress and recent loss, and whether it has diverged."""
    return _backfill(
        LossMonitor(spark, work_folder(spark, "monitor")), folder, "loss_steps"
    )
