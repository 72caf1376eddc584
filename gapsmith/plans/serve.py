"""Batch-processes a log of editor requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gapsmith.operators.editor import ANSWER_COLUMNS, STOP_SEQUENCES, with_answers
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.session import checkpoint


def answer_requests(
    requests: DataFrame, output: str, stop_sequences: Sequence[str] = STOP_SEQUENCES
) -> Outcome:
    """Write one answer per request to ``<output>/answers``, and raw responses for failures to ``<output>/failed``."""
    deduplicated = requests.select(
        "request_id", "user_input", "response_json"
    ).distinct()
    answers = checkpoint(with_answers(deduplicated, stop_sequences).drop("user_input"))
    errors = answers.where(col("status") == "error").select(
        "request_id", "response_json"
    )
    failed_count = quarantine_rows(errors, f"{output}/failed")
    return write_result(answers.select(*ANSWER_COLUMNS), f"{output}/answers").noting(
        failed=failed_count
    )
