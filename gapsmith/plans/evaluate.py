"""Evaluates model configurations on a dataset, and writes the results and reports."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gapsmith.functions.arrays import record
from gapsmith.functions.completions import clean_completion, scores, short_model_name
from gapsmith.functions.text import is_non_empty, or_empty_string
from gapsmith.operators import accuracy
from gapsmith.operators.cache import CACHE_KEY
from gapsmith.operators.problems import load_problems
from gapsmith.operators.prompts import (
    PLAIN_PROMPTER,
    PromptBuilder,
    load_problems_with_prompts,
)
from gapsmith.operators.scores import score_predictions
from gapsmith.operators.skew import broadcast_if_small
from gapsmith.plans.cache import PredictionCache
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.plans.requests import (
    PROMPT_KEY,
    REQUEST_SETTINGS,
    Completer,
    request_missing_completions,
)
from gapsmith.session import checkpoint, run_concurrently, staged
from gapsmith.sources.csv import CSV
from gapsmith.sources.store import COMPACT_PARQUET, get_latest_partition_paths

_PROBLEM_COLUMNS = (
    "repo_url",
    "commit_hash",
    "import_filepath",
    "import_name",
    "strategy",
    "ground_truth",
)
# Each task sorts its results by model before writing. This size can be sorted without spilling.
_TASK_BYTES = 256 << 20
_MIN_TASK_BYTES = 16 << 20
# Estimated size of a result row, excluding its prompt and ground truth.
_ANSWER_BYTES = 1_000


def _build_prompts(
    dataset: DataFrame, layouts: Mapping[str, PromptBuilder]
) -> DataFrame:
    """Build one row per problem and layout, keeping a problem's rows adjacent so their shared code compresses well."""
    columns = {name: f"_prompt_{index}" for index, name in enumerate(layouts)}
    for name, column in columns.items():
        dataset = (
            layouts[name].with_prompts(dataset).withColumnRenamed("prompt", column)
        )
    prompt_structs = (
        record(layout_name=lit(name), prompt=col(column))
        for name, column in columns.items()
    )
    prompts = load_problems(dataset).select(
        "problem_id", *_PROBLEM_COLUMNS, inline(array(*prompt_structs))
    )
    return prompts.withColumns(
        {"prompt_chars": length("prompt"), "prompt_hash": xxhash64("prompt")}
    )


def _collect_latest_attempts(predictions: DataFrame, name: str) -> DataFrame:
    """Collect each problem's latest attempt per configuration, layout and prompt, highest priority first.

    Attempts with a prompt hash take priority over supplied predictions, regardless of timestamp.
    """
    latest = F.max(struct("saved_at", "prediction_id", "predicted_code")).alias("last")
    attempt = struct(
        isnotnull("prompt_hash"), "last.*", "config_id", "layout_name", "prompt_hash"
    )
    by_prompt = predictions.groupBy(*PROMPT_KEY, "config_id", "prompt_hash").agg(latest)
    return by_prompt.groupBy("problem_id").agg(
        sort_array(collect_list(attempt), asc=False).alias(name)
    )


def _best_completion(attempts: str) -> Column:
    """Return the highest-priority non-empty completion for a row's configuration, layout and prompt, or null."""

    def is_usable(attempt: Column) -> Column:
        same_run = (attempt.config_id == col("config_id")) & (
            attempt.layout_name == col("layout_name")
        )
        same_prompt = attempt.prompt_hash.isNull() | (
            attempt.prompt_hash == col("prompt_hash")
        )
        return same_run & same_prompt & is_non_empty(attempt.predicted_code)

    return get(F.filter(attempts, is_usable), 0).predicted_code


def _join_attempts(
    prompts: DataFrame, cached: DataFrame, new_completions: DataFrame, configs: int
) -> DataFrame:
    """Join prompts to their problem's attempts, sizing partitions for the later fan-out to ``configs`` configurations."""
    row_bytes = (
        col("prompt_chars").cast("long") + octet_length("ground_truth") + _ANSWER_BYTES
    )
    total_bytes = (prompts.agg(F.sum(row_bytes)).first()[0] or 0) * configs
    cores = prompts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES),
        min(cores, total_bytes // _MIN_TASK_BYTES + 1),
    )
    prompts, cached, fresh = (
        df.repartition(num_partitions, "problem_id")
        for df in (prompts, cached, new_completions)
    )
    answered = prompts.join(
        _collect_latest_attempts(fresh, "fresh").hint("merge"), "problem_id", "left"
    )
    return answered.join(cached, "problem_id", "left")


def _score_runs(answered: DataFrame, runs: DataFrame) -> DataFrame:
    """Score every run of every problem. Attempts are joined to problems before the fan-out to one row per run."""
    is_skipped = col("prompt_chars") == 0
    cached = col("cached_answer")
    text = col("predicted_code")
    return (
        answered.join(runs, "layout_name")
        .withColumn("cached_answer", _best_completion("cached"))
        .withColumn("answer", coalesce(cached, _best_completion("fresh")))
        .withColumn(
            "predicted_code",
            when(is_skipped, "").otherwise(
                clean_completion(or_empty_string("answer"), col("model_name"))
            ),
        )
        .select(
            *CACHE_KEY,
            "layout_name",
            *REQUEST_SETTINGS,
            short_model_name("model_name").alias("model"),
            *_PROBLEM_COLUMNS,
            "prompt",
            "prompt_chars",
            when(is_skipped, "skipped")
            .when(cached.isNull(), "completer")
            .otherwise("cache")
            .alias("origin"),
            text,
            (~is_skipped & scores(text, col("ground_truth"))["is_correct"]).alias(
                "is_correct"
            ),
        )
    )


def evaluate(
    dataset: DataFrame,
    configs: DataFrame,
    predictions: DataFrame | None,
    output: str,
    completer: Completer,
    *,
    layouts: PromptBuilder | Mapping[str, PromptBuilder] = PLAIN_PROMPTER,
    also_under: Sequence[str] = (),
    parallel_calls: int = 5,
    requests_per_save: int = 25_000,
    seconds_per_save: float = 20,
) -> Outcome:
    """Score every configuration on every problem, requesting completions only for cache misses.

    ``layouts`` is a single prompt builder for all configurations, or a mapping from ``template_name`` to
    builder. Each configuration runs with its own layout, if mapped, and with those listed in ``also_under``.

    Existing ``predictions``, which apply to their configuration's own layout, and new completions are
    merged into ``<output>/cache``. A new completion is reused only for the same layout and prompt, so a
    restart repeats no cached requests, and a layout or budget change requests only the affected prompts.
    Results go to ``<output>/results``, partitioned by model. Empty prompts are skipped and scored as incorrect.

    Completions are saved about every ``requests_per_save`` requests or ``seconds_per_save`` seconds,
    whichever takes longer. If the job is killed, requests made since the last save are repeated.
    """
    if isinstance(layouts, PromptBuilder):
        configs = configs.withColumn("template_name", lit(layouts.layout.name))
        layouts = {layouts.layout.name: layouts}
    if not layouts or not set(also_under) <= set(layouts):
        raise ValueError(
            "There must be a layout, and one for every name in also_under."
        )
    base_runs = broadcast_if_small(
        configs.select(
            "config_id", col("template_name").alias("layout_name"), *REQUEST_SETTINGS
        )
    )
    runs = base_runs.withColumn(
        "layout_name",
        explode(array_distinct(array("layout_name", *map(lit, also_under)))),
    )
    spark = dataset.sparkSession
    cache = PredictionCache(spark, f"{output}/cache")

    def load_cache() -> DataFrame:
        if predictions is not None:
            cache.upsert(
                predictions.drop("layout_name").join(
                    base_runs.select("config_id", "layout_name"), "config_id"
                )
            )
        return checkpoint(_collect_latest_attempts(cache.log.rows(), "cached"))

    def render_prompts() -> DataFrame:
        return staged(
            _build_prompts(dataset, layouts), "prompts", **COMPACT_PARQUET.options
        )

    cached, prompts = run_concurrently(spark, load_cache, render_prompts)
    existing_parts = cache.log.parts()
    cache_misses = (
        prompts.join(cached, "problem_id", "left")
        .join(runs, "layout_name")
        .where((col("prompt_chars") > 0) & _best_completion("cached").isNull())
    )
    request_limits = parallel_calls, requests_per_save, seconds_per_save
    request_count = request_missing_completions(
        cache_misses, prompts, base_runs, cache, completer, *request_limits
    )
    new_completions = cache.log.rows(cache.log.parts()[len(existing_parts) :])
    return write_result(
        _score_runs(
            _join_attempts(prompts, cached, new_completions, configs.count()), runs
        ),
        f"{output}/results",
        COMPACT_PARQUET,
        split_by=["model"],
        skipped=count_if(col("origin") == "skipped"),
        correct=count_if("is_correct"),
    ).noting(requests=request_count)


def compare_layouts(
    dataset: DataFrame,
    configs: DataFrame,
    predictions: DataFrame | None,
    output: str,
    completer: Completer,
    layouts: Mapping[str, PromptBuilder],
    also_under: Sequence[str],
    parallel_calls: int = 5,
) -> Outcome:
    """``evaluate`` under named ``layouts``, and write the accuracy of each run to ``<output>/layout_accuracy``.

    Configurations whose ``template_name`` has no layout are listed in ``<output>/unmapped_configs``.
    """
    unmapped = configs.where(~col("template_name").isin(*layouts)).select(
        "config_id", "model_name", "template_name"
    )
    unmapped_count = quarantine_rows(unmapped, f"{output}/unmapped_configs")
    options = {
        "layouts": layouts,
        "also_under": also_under,
        "parallel_calls": parallel_calls,
    }
    results = evaluate(dataset, configs, predictions, output, completer, **options)
    accuracy_by_run = results.rows.groupBy("config_id", "layout_name").agg(
        count("*").alias("problems"),
        avg(col("is_correct").cast("int")).alias("accuracy"),
    )
    write_result(accuracy_by_run, f"{output}/layout_accuracy")
    return results.noting(unmapped_configs=unmapped_count)


def filter_to_configured_layouts(results: DataFrame, configs: DataFrame) -> DataFrame:
    """Filter ``compare_layouts`` results to rows whose layout matches the configuration's ``template_name``."""
    config_layouts = broadcast_if_small(
        configs.select("config_id", col("template_name").alias("layout_name"))
    )
    return results.join(config_layouts, config_layouts.columns, "left_semi")


def write_prompts(
    dataset: DataFrame, output: str, prompt_builder: PromptBuilder = PLAIN_PROMPTER
) -> Outcome:
    """Write every problem's prompt to ``<output>/prompts/<layout>`` and count empty prompts."""
    prompts = load_problems_with_prompts(dataset, prompt_builder).select(
        "problem_id", "prompt", "prompt_chars"
    )
    empty_count = count_if(col("prompt_chars") == 0)
    return write_result(
        prompts,
        f"{output}/prompts/{prompt_builder.layout.name}",
        empty_prompts=empty_count,
    )


def report_accuracy(
    predictions: DataFrame, dataset: DataFrame, configs: DataFrame, output: str
) -> Outcome:
    """Write the accuracy of saved predictions by model and extension to ``<output>/accuracy``."""
    return write_result(
        accuracy.build_accuracy_matrix(
            score_predictions(predictions, dataset, configs)
        ),
        f"{output}/accuracy",
    )


def report_results(results: DataFrame, output: str) -> Outcome:
    """Write the ``report_accuracy`` report for ``evaluate`` results, counting skipped problems as incorrect."""
    return write_result(accuracy.build_accuracy_matrix(results), f"{output}/accuracy")


def export_results(
    predictions: DataFrame, dataset: DataFrame, configs: DataFrame, output: str
) -> Outcome:
    """Write CSV results to ``<output>/results_csv``, partitioned by model, and read them back for per-model totals.

    Models with no results in this run keep their existing partition.
    """
    spark = predictions.sparkSession
    output_dir = f"{output}/results_csv"
    results = score_predictions(predictions, dataset, configs).select(
        "model",
        *CACHE_KEY,
        "import_filepath",
        "strategy",
        col("middle").alias("ground_truth"),
        col("answer").alias("predicted_code"),
        "is_correct",
    )
    outcome = write_result(results, output_dir, CSV, split_by=["model"])
    totals = (
        CSV.read(spark, get_latest_partition_paths(spark, output_dir), results.schema)
        .groupBy(or_empty_string("model").alias("model"))
        .agg(
            count("*").alias("results"),
            count_if("is_correct").alias("correct"),
            F.sum(length(or_empty_string("ground_truth"))).alias("truth_chars"),
            F.sum(length(or_empty_string("predicted_code"))).alias("predicted_chars"),
        )
    )
    return Outcome(totals, outcome.figures)
