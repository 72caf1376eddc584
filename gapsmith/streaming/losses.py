"""Monitors active training runs through their step logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from gapsmith.operators.losses import (
    STEP_KEY,
    update_run_summaries,
    get_latest_steps,
    get_run_status,
)
from gapsmith.session import checkpoint
from gapsmith.streaming.job import StreamJob, foreach_batch_idempotent

_STEP_SCHEMA = "run_id bigint, epoch_no int, phase string, step_no int, loss double"
_RUN_SCHEMA = """
    run_id bigint, steps bigint, diverged_steps bigint,
    recent array<struct<epoch_no: int, step_no: int, loss: double>>"""


class LossMonitor(StreamJob):
    """Maintains the latest loss of each training step in ``steps``, and a summary of each run in ``runs``.

    A restarted run may replace any of its steps, even the one at which it diverged. A batch
    looks up only the steps it replaces and the summaries of the affected runs, regardless of run length.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.steps = self.keyed_log("steps", _STEP_SCHEMA, STEP_KEY)
        self.runs = self.keyed_log("runs", _RUN_SCHEMA, ["run_id"])

    def _store(self, updates_df: DataFrame, label: str) -> None:
        self.steps.upsert(checkpoint(updates_df), label)
        steps_df, replaced_df = self.steps.last_change()
        self.runs.upsert(
            update_run_summaries(self.runs.look_up(steps_df), steps_df, replaced_df),
            label,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        steps_df = get_latest_steps(stream.where(col("phase") == "train"))
        return {"runs": foreach_batch_idempotent(steps_df, self._store, self.runs)}

    def result(self) -> DataFrame:
        return get_run_status(self.runs.current())
