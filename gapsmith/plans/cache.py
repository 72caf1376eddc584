"""Persistent completion cache, with import and export as JSON records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from gapsmith.functions.clock import utc_now
from gapsmith.functions.completions import parameter_key
from gapsmith.functions.text import base_name, decode_utf8
from gapsmith.operators.cache import CACHE_KEY, get_current_predictions
from gapsmith.operators.problems import problem_file_name
from gapsmith.operators.skew import broadcast_if_small
from gapsmith.plans.outcome import Outcome, write_result
from gapsmith.session import checkpoint_with_metric
from gapsmith.sources.files import list_folder
from gapsmith.sources.schemas import SCHEMAS
from gapsmith.sources.store import ChangeLog, FileFormat, get_published_path

JSON = FileFormat(
    "json", {"ignoreNullFields": False, "columnNameOfCorruptRecord": "unreadable"}
)
PREDICTION_COLUMNS = ("prediction_id", *CACHE_KEY, "predicted_code", "saved_at")
FOLDER_LEVELS = ("lang", "model", "template", "params")


class PredictionCache:
    """Cache of the current prediction per problem and configuration, tolerant of retries and late writes.

    Each load appends only new attempts, and reads resolve to the latest attempt per cache key.
    Loads can therefore overlap or arrive out of order without rewriting the cache. An attempt may
    include a layout name, and attempts requested by this pipeline also include a prompt hash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = ChangeLog(
            spark,
            folder,
            f"{SCHEMAS['predictions']}, layout_name string, prompt_hash bigint",
        )

    def upsert(self, predictions: DataFrame, label: str | None = None) -> None:
        """Merge a batch of predictions idempotently. A replayed batch is skipped if it has a ``label``."""
        layout = (
            F.col("layout_name") if "layout_name" in predictions.columns else lit("")
        )
        attempts = predictions.select(
            *PREDICTION_COLUMNS, layout.alias("layout_name")
        ).distinct()
        self.log.append(
            attempts.join(
                self.log.rows(), ["prediction_id", "layout_name"], "left_anti"
            ),
            label,
        )

    def add_answers(self, completions: DataFrame) -> None:
        """Append new completions, each with its cache key, ``layout_name`` and ``prompt_hash``."""
        key_cols = [*CACHE_KEY, "layout_name", "prompt_hash"]
        metadata_cols = xxhash64(*key_cols, utc_now()).alias(
            "prediction_id"
        ), utc_now().alias("saved_at")
        self.log.append(completions.select(*metadata_cols, *key_cols, "predicted_code"))

    def entries(self) -> DataFrame:
        """Return the current prediction for each cache key, with the ``load_no`` that added it."""
        return get_current_predictions(self.log.rows())


def _folder_levels(lang: str) -> list[Column]:
    parameters = parameter_key(
        F.col("temperature"), F.col("max_tokens"), F.col("top_p")
    )
    partition_cols = (
        lit(lang),
        base_name("model_name"),
        F.col("template_name"),
        parameters,
    )
    return [col.alias(name) for col, name in zip(partition_cols, FOLDER_LEVELS)]


def record_folder(lang: str = "ts") -> Column:
    """Return the folder for a configuration's records, such as ``ts/coder/infill_markers/0.2-512-none``."""
    return concat_ws("/", *_folder_levels(lang))


def read_records(spark: SparkSession, path: str) -> Outcome:
    """Read JSON records under ``path`` on the executors, adding ``folder`` and dropping malformed records."""
    extra_fields = ", ".join(
        f"{name} string" for name in (*FOLDER_LEVELS, "problem_name", "unreadable")
    )
    is_valid = isnull("unreadable") & isnotnull("problem_id") & isnotnull("config_id")
    content = F.col("content")
    lines = (
        list_folder(spark, path)
        .data_files()
        .lines()
        .where(content.cast("string").rlike(r"\S"))
    )
    parsed = from_json(
        decode_utf8(content), f"{SCHEMAS['predictions']}, {extra_fields}", JSON.options
    )
    records, malformed_count = checkpoint_with_metric(
        lines.select(inline(array(parsed))), count_if(~is_valid)
    )
    valid_records = records.where(is_valid).withColumn(
        "folder", concat_ws("/", *FOLDER_LEVELS)
    )
    return Outcome(valid_records.drop("unreadable"), {"unreadable": malformed_count})


def export_records(
    predictions: DataFrame, configs: DataFrame, output: str, lang: str = "ts"
) -> Outcome:
    """Write the current predictions partitioned by language, model, template and parameters, and read them back.

    Only explicitly selected columns are written, so no other ``configs`` column can leak into a record.
    """
    records = (
        get_current_predictions(predictions)
        .withColumn("saved_at", F.col("saved_at").cast("timestamp_ntz"))
        .join(broadcast_if_small(configs), "config_id")
        .select(
            *PREDICTION_COLUMNS,
            problem_file_name("problem_id").alias("problem_name"),
            *_folder_levels(lang),
        )
    )
    spark = predictions.sparkSession
    folder = f"{output}/records"
    outcome = write_result(records, folder, JSON, split_by=FOLDER_LEVELS)
    return read_records(spark, get_published_path(spark, folder)).noting(
        **outcome.figures
    )
