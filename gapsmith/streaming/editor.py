"""Answers editor requests as they arrive, and monitors the health of the completion service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, length, lit, to_date, try_divide
from pyspark.sql.streaming import DataStreamWriter

from gapsmith.functions.text import or_empty_string
from gapsmith.operators.editor import ANSWER_COLUMNS, with_answers
from gapsmith.session import checkpoint
from gapsmith.streaming.job import (
    StreamJob,
    add_to_totals,
    foreach_batch_idempotent,
    deduplicate_stream,
    read_totals,
)

_HOURLY_KEYS = ("request_day", "request_hour")
_STATUS_COUNTS = {"answered": "ok", "empty_inputs": "empty", "errors": "error"}


class ServiceHealth(StreamJob):
    """Writes each answer exactly once to ``answers``, and maintains hourly metrics in ``health``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.answers = self.log(
            "answers",
            "request_id bigint, status string, completion string, shown_text string",
        )
        self.health = self.log(
            "health",
            """request_day date, request_hour int, requests bigint, answered bigint,
            empty_inputs bigint, errors bigint, completion_chars bigint""",
        )

    def _store(self, answers_df: DataFrame, label: str) -> None:
        answers_df = checkpoint(answers_df)
        self.answers.append(answers_df.select(*ANSWER_COLUMNS), label)
        increments_df = answers_df.select(
            to_date("requested_at").alias("request_day"),
            hour("requested_at").alias("request_hour"),
            lit(1).alias("requests"),
            *(
                (col("status") == status).cast("int").alias(name)
                for name, status in _STATUS_COUNTS.items()
            ),
            length(or_empty_string("completion")).alias("completion_chars"),
        )
        add_to_totals(self.health, increments_df, _HOURLY_KEYS, label)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        answers_df = with_answers(stream).select(*ANSWER_COLUMNS, "requested_at")
        return {
            "answers": foreach_batch_idempotent(
                deduplicate_stream(answers_df, "request_id"), self._store, self.health
            )
        }

    def result(self) -> DataFrame:
        error_rate = try_divide("errors", col("answered") + col("errors")).alias(
            "error_rate"
        )
        return read_totals(self.health).select(
            *_HOURLY_KEYS, "requests", *_STATUS_COUNTS, error_rate, "completion_chars"
        )
