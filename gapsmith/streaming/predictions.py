"""Streaming jobs over the predictions of a running evaluation."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from gapsmith.functions.text import or_empty_string
from gapsmith.operators.cache import CACHE_KEY
from gapsmith.operators.scores import score
from gapsmith.session import checkpoint, work_folder
from gapsmith.sources.buckets import assign_buckets, build_bucket_filter
from gapsmith.sources.store import BUCKETED_PARQUET, publish
from gapsmith.streaming.job import (
    StreamJob,
    add_to_totals,
    foreach_batch_idempotent,
    deduplicate_stream,
    read_totals,
)

_SCORE_SCHEMA = "problem_id bigint, config_id bigint, ext string, is_correct boolean"
_BOARD_SCHEMA = "config_id bigint, ext string, scored bigint, correct bigint"
_PROGRESS_SCHEMA = """
    saved_day date, config_id bigint, attempts bigint, unreadable bigint, empty_answers bigint,
    output_chars bigint"""


class AccuracyLeaderboard(StreamJob):
    """Maintains the accuracy per configuration and file extension in ``board``.

    The streaming state holds the latest prediction for each problem-configuration pair. When a batch
    updates a pair, its previous score is subtracted from the totals and its new score is added. A batch
    reads only the buckets containing its problems and scores.
    """

    def __init__(
        self, spark: SparkSession, output: str, dataset: DataFrame, configs: DataFrame
    ):
        super().__init__(spark, output)
        self.dataset, self.configs = dataset, configs
        self.scores = self.keyed_log("scores", _SCORE_SCHEMA, CACHE_KEY)
        self.board = self.log("board", _BOARD_SCHEMA)

    @cached_property
    def problems(self) -> DataFrame:
        """The dataset columns needed for scoring, stored bucketed by ``problem_id``."""
        ground_truth_df = assign_buckets(
            self.dataset.select("problem_id", "import_filepath", "middle"),
            ["problem_id"],
        )
        return publish(
            ground_truth_df, work_folder(self.spark, "truths"), BUCKETED_PARQUET
        )

    def _store(self, updates_df: DataFrame, label: str) -> None:
        def to_increments(scores_df: DataFrame, sign: int) -> DataFrame:
            correct = col("is_correct").cast("int") * sign
            return scores_df.select(
                "config_id", "ext", lit(sign).alias("scored"), correct.alias("correct")
            )

        updates_df = checkpoint(updates_df)
        scored_df = score(
            updates_df,
            self.problems.where(build_bucket_filter(updates_df, ["problem_id"])),
            self.configs,
        )
        self.scores.upsert(scored_df.select(*CACHE_KEY, "ext", "is_correct"), label)
        current_df, replaced_df = self.scores.last_change()
        add_to_totals(
            self.board,
            to_increments(current_df, 1).union(to_increments(replaced_df, -1)),
            ["config_id", "ext"],
            label,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latest_prediction = F.max(struct("saved_at", "prediction_id", "predicted_code"))
        latest_df = stream.groupBy(*CACHE_KEY).agg(
            latest_prediction.predicted_code.alias("predicted_code")
        )
        return {"board": foreach_batch_idempotent(latest_df, self._store, self.board)}

    def result(self) -> DataFrame:
        return read_totals(self.board).withColumn(
            "accuracy", col("correct") / col("scored")
        )


class CompletionProgress(StreamJob):
    """Maintains daily totals of attempts, failures and output size per configuration in ``progress``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.progress = self.log("progress", _PROGRESS_SCHEMA)

    def _store(self, attempts_df: DataFrame, label: str) -> None:
        add_to_totals(
            self.progress,
            attempts_df.drop("prediction_id"),
            ["saved_day", "config_id"],
            label,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        predicted_code = col("predicted_code")
        attempts_df = stream.select(
            "prediction_id",
            to_date("saved_at").alias("saved_day"),
            "config_id",
            lit(1).alias("attempts"),
            predicted_code.isNull().cast("int").alias("unreadable"),
            predicted_code.eqNullSafe("").cast("int").alias("empty_answers"),
            length(or_empty_string(predicted_code)).alias("output_chars"),
        )
        return {
            "progress": foreach_batch_idempotent(
                deduplicate_stream(attempts_df, "prediction_id"),
                self._store,
                self.progress,
            )
        }

    def result(self) -> DataFrame:
        return read_totals(self.progress)
