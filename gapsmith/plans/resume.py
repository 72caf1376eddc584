"""Resumes an evaluation from a directory of JSON prediction records, and backfills missing or unusable ones.

Records are stored in subdirectories by language, model, template and parameters, and identify their problem by its
position in the dataset. A file like ``problem_7.json`` holds one record; other JSON or text files hold one per line.
A record with an explicit ``folder`` field can be stored anywhere in the directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.clock import utc_now
from gapsmith.functions.text import base_name, has_extension, is_non_empty, decode_utf8
from gapsmith.operators.cache import CACHE_KEY
from gapsmith.operators.problems import number_problems
from gapsmith.operators.skew import broadcast_if_small
from gapsmith.plans.cache import JSON, PredictionCache, record_folder
from gapsmith.plans.evaluate import evaluate
from gapsmith.plans.outcome import Outcome, write_result
from gapsmith.plans.requests import Completer
from gapsmith.session import checkpoint
from gapsmith.sources.files import SPLIT_BYTES, list_folder
from gapsmith.sources.store import publish

TEXT_FIELD = "llm-predicted_code"

_RECORD_KEY = ["folder", "problem_name"]
_RECORD_FILE_PATTERN = r"(?:\A|/)problem_\d+\.json\z"


def _parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the key and prediction from each ``raw`` record. Truncated records keep their key if it is recoverable."""
    path, fields = col("path"), col("fields")
    schema = (
        f"folder string, problem_name string, `{TEXT_FIELD}` string, unreadable string"
    )
    parsed = evaluate_once(
        fields=from_json("raw", schema, {"columnNameOfCorruptRecord": "unreadable"})
    )

    def extract_field(name: str) -> Column:
        return coalesce(
            fields[name],
            nullif(regexp_extract("raw", rf'"{name}"\s*:\s*"([^"]*)"', 1), lit("")),
        )

    return raw_records.select("*", parsed).select(
        coalesce(
            extract_field("folder"),
            regexp_extract(path, r"((?:[^/]++/){3}[^/]++)/[^/]++\z", 1),
        ).alias("folder"),
        when(path.rlike(_RECORD_FILE_PATTERN), base_name(path))
        .otherwise(extract_field("problem_name"))
        .alias("problem_name"),
        when(fields.unreadable.isNull(), fields[TEXT_FIELD]).alias("predicted_code"),
        struct("modified_at", "path", "offset").alias("written"),
    )


def read_record_folder(
    spark: SparkSession, cache_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the ``records`` count, ``damaged`` count and ``predicted_code`` per ``folder`` and ``problem_name``.

    ``predicted_code`` is null if no record is readable. Non-empty predictions take precedence, then the newest
    file, then its last line. No other fields are parsed, so API keys in records are not propagated. Listing runs
    on the executors, which read line-delimited files in splits of ``split_bytes``.
    """
    listing = list_folder(spark, cache_dir)
    path = col("path")
    single_record_files = listing.where(path.rlike(_RECORD_FILE_PATTERN)).contents()
    jsonl_files = listing.data_files().where(
        ~path.rlike(_RECORD_FILE_PATTERN) & has_extension(path, "json", "jsonl", "txt")
    )
    lines = jsonl_files.lines(split_bytes).where(
        col("content").cast("string").rlike(r"\S")
    )
    raw_records = lines.unionByName(
        single_record_files, allowMissingColumns=True
    ).withColumn("raw", decode_utf8(col("content")))
    precedence = struct(col("predicted_code") != "", "written")
    return (
        _parse_records(raw_records)
        .groupBy(*_RECORD_KEY)
        .agg(
            count("*").alias("records"),
            count_if(isnull("predicted_code")).alias("damaged"),
            max_by("predicted_code", precedence).alias("predicted_code"),
        )
    )


def _build_summary(
    results: DataFrame, existing: DataFrame, added: DataFrame, config_folders: DataFrame
) -> DataFrame:
    def count_state(state: str) -> Column:
        return count_if(col("state") == state).alias(state)

    state = (
        when(col("origin") == "skipped", "skipped")
        .when(isnull("records"), "missing")
        .when(isnull("found"), "unreadable")
        .when(col("found") == "", "empty_answers")
        .otherwise("reused")
    )
    cached = existing.select(
        "folder", "problem_id", "records", col("predicted_code").alias("found")
    )
    metrics = (
        results.select(
            *CACHE_KEY, "origin", "is_correct", length("predicted_code").alias("chars")
        )
        .join(config_folders, "config_id")
        .join(cached, ["folder", "problem_id"], "left")
        .withColumn("state", state)
        .groupBy("config_id")
        .agg(
            *map(
                count_state,
                ("skipped", "missing", "unreadable", "empty_answers", "reused"),
            ),
            count_if("is_correct").alias("correct"),
            F.sum("chars").alias("predicted_chars"),
        )
    )
    readable_keys = (
        existing.dropna(subset=["problem_id", "predicted_code"])
        .select(*_RECORD_KEY)
        .union(added.select(*_RECORD_KEY))
    )
    saved_counts = readable_keys.groupBy("folder").agg(
        count_distinct("problem_name").alias("saved")
    )
    count_columns = [*metrics.columns[1:], "saved"]
    summary = config_folders.join(metrics, "config_id", "left").join(
        saved_counts, "folder", "left"
    )
    return summary.select("config_id", "folder", *count_columns).fillna(
        0, count_columns
    )


def resume_from_folder(
    dataset: DataFrame,
    configs: DataFrame,
    cache_dir: str,
    output: str,
    completer: Completer,
    *,
    lang: str = "ts",
    parallel_calls: int = 5,
) -> Outcome:
    """Run an evaluation, requesting only predictions that are missing, empty or corrupt in ``cache_dir``.

    New completions are written to ``<cache_dir>/resumed``, even if the completer fails, and supersede
    the empty or corrupt records on later runs. Results go to ``<output>/results``, and
    per-configuration cache statistics to ``<output>/cache_summary``.
    """
    spark = dataset.sparkSession
    problem_names = checkpoint(
        number_problems(dataset).select("problem_id", "problem_name")
    )
    config_folders = broadcast_if_small(
        configs.select("config_id", record_folder(lang).alias("folder"))
    )
    known_folders = config_folders.select(
        "folder", lit(True).alias("is_known")
    ).distinct()
    existing = (
        read_record_folder(spark, cache_dir)
        .join(problem_names, "problem_name", "left")
        .join(known_folders, "folder", "left")
    )
    existing = checkpoint(existing)
    reusable = existing.where(is_non_empty("predicted_code") & isnotnull("problem_id"))
    predictions = reusable.join(config_folders, "folder").withColumns(
        {"prediction_id": xxhash64(*CACHE_KEY, "predicted_code"), "saved_at": utc_now()}
    )
    try:
        results = evaluate(
            dataset,
            configs,
            predictions,
            output,
            completer,
            parallel_calls=parallel_calls,
        )
    finally:
        completions = (
            PredictionCache(spark, f"{output}/cache")
            .log.rows()
            .dropna(subset=["prompt_hash", "predicted_code"])
            .join(config_folders, "config_id")
            .join(problem_names, "problem_id")
            .groupBy(*_RECORD_KEY)
            .agg(
                max_by("predicted_code", struct("saved_at", -col("config_id"))).alias(
                    TEXT_FIELD
                )
            )
        )
        added = publish(
            completions.join(reusable, _RECORD_KEY, "left_anti"),
            f"{cache_dir}/resumed",
            JSON,
            split_by=["folder"],
        )
    is_unmatched = isnull("problem_id") | isnull("is_known")
    quality_metrics = existing.agg(
        zeroifnull(F.sum("damaged")).alias("unreadable_records"),
        zeroifnull(F.sum(when(is_unmatched, col("records") - col("damaged")))).alias(
            "unmatched_records"
        ),
    )
    summary = write_result(
        _build_summary(results.rows, existing, added, config_folders),
        f"{output}/cache_summary",
    )
    return summary.noting(
        requests=results.figures["requests"], **quality_metrics.first().asDict()
    )
