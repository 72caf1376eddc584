"""Cleans, truncates and scores saved predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.completions import (
    clean_completion,
    truncate_at_stop_sequence,
    scores,
    short_model_name,
)
from gapsmith.functions.text import extension, or_empty_string
from gapsmith.operators.cache import get_current_predictions
from gapsmith.operators.skew import broadcast_if_small


def _get_distinct_predictions(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    distinct_predictions = predictions.select(
        "prediction_id", "config_id", "predicted_code"
    ).distinct()
    return distinct_predictions.join(broadcast_if_small(configs), "config_id")


def clean_predictions(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    """Strip code fences from each distinct prediction and flag whether it ``changed``."""
    raw = col("predicted_code")
    cleaned = clean_completion(raw, col("model_name"))
    return _get_distinct_predictions(predictions, configs).select(
        "prediction_id",
        "config_id",
        cleaned.alias("cleaned_code"),
        (~cleaned.eqNullSafe(raw)).alias("changed"),
    )


def truncate_predictions(predictions: DataFrame, configs: DataFrame) -> DataFrame:
    """Truncate each distinct, non-null prediction at its configured stop sequences."""
    truncated = truncate_at_stop_sequence(col("predicted_code"), col("stop_sequences"))
    return (
        _get_distinct_predictions(
            predictions.where(isnotnull("predicted_code")), configs
        )
        .select("prediction_id", "config_id", evaluate_once(cut=truncated))
        .select(
            "prediction_id",
            "config_id",
            col("cut.kept").alias("kept_code"),
            "cut.stopped_by",
        )
    )


def score(predictions: DataFrame, dataset: DataFrame, configs: DataFrame) -> DataFrame:
    """Score one prediction per (configuration, problem) pair against the problem's ``middle``.

    Adds the problem and configuration columns, the short ``model`` name, the file extension
    ``ext``, the cleaned ``answer`` and one flag per scoring rule. Rows with an unknown configuration
    or problem, or with a null or empty ``middle``, are dropped.
    """
    return (
        predictions.join(broadcast_if_small(configs), "config_id")
        .join(dataset.where(col("middle") != ""), "problem_id")
        .withColumns(
            {
                "model": short_model_name("model_name"),
                "ext": extension(or_empty_string("import_filepath")),
                "answer": clean_completion(
                    or_empty_string("predicted_code"), col("model_name")
                ),
            }
        )
        .withColumns(scores(col("answer"), col("middle")))
    )


def score_predictions(
    predictions: DataFrame, dataset: DataFrame, configs: DataFrame
) -> DataFrame:
    """Apply ``score`` to the current prediction of each (configuration, problem) pair in a log."""
    return score(get_current_predictions(predictions), dataset, configs)
