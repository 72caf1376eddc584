"""Queries that build prompts, request completions and score evaluation problems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from gapsmith.models import baselines
from gapsmith.operators import accuracy, bands, cache, problems, prompts, scores
from gapsmith.operators.cache import CACHE_KEY
from gapsmith.plans import evaluate, ingest, serve
from gapsmith.plans.cache import PredictionCache, export_records
from gapsmith.plans.requests import Completer
from gapsmith.session import work_folder
from gapsmith.sources.tables import read_table, read_tables

_SCORING_TABLES = ("predictions", "fim_problems", "model_configs")


def _read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fim_problems")


def _load_scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return scores.score_predictions(*read_tables(spark, folder, *_SCORING_TABLES))


def _load_cache_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    predictions_df, dataset_df, configs_df = read_tables(
        spark, folder, *_SCORING_TABLES
    )
    return (
        prompts.load_problems_with_prompts(dataset_df),
        configs_df,
        cache.get_current_predictions(predictions_df),
    )


def echo_completer(prompt: str, settings: Mapping[str, object]) -> str:
    """Return the last ``max_tokens`` code points of the prompt, as a stub completer for dry runs."""
    return prompt[max(len(prompt) - settings["max_tokens"], 0) :]


def echo_prefix_completer(prompt: str, settings: Mapping[str, object]) -> str:
    """Return the first ``max_tokens`` code points of the prompt, as a stub completer for layout dry runs."""
    return prompt[: max(settings["max_tokens"], 0)]


def eval_problems_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input dataset, dropping incomplete and duplicate problems."""
    output_path = work_folder(spark, "problems")
    return ingest.load_dataset(
        ingest.open_dataset(spark, f"{folder}/fim_problems.parquet", output_path),
        output_path,
    ).rows


def eval_problems_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the problems that remain after a CSV round trip, which reads empty strings as null."""
    output_path = work_folder(spark, "problems")
    return ingest.load_dataset(
        ingest.round_trip_dataset_csv(_read_dataset(spark, folder), output_path),
        output_path,
    ).rows


def problem_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive positions and file names to the loaded problems."""
    return problems.number_problems(_read_dataset(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the count, distribution and text lengths of the loaded problems, by strategy and extension."""
    return problems.profile_problems(_read_dataset(spark, folder))


def middle_length_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each middle's length, keeping it only if it is within the typical range for its strategy."""
    return bands.assign_length_bands(_read_dataset(spark, folder)).drop("band")


def approx_length_band(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of middle length per strategy."""
    return bands.estimate_length_bands(_read_dataset(spark, folder))


def prompt_budget_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each prefix and suffix to its share of the token budget."""
    return prompts.trim_to_budget(_read_dataset(spark, folder))


def infill_prompts(
    spark: SparkSession,
    folder: str,
    prompt_builder: prompts.PromptBuilder = prompts.PLAIN_PROMPTER,
) -> DataFrame:
    """Build the prompt that an evaluation sends for each problem, by default without retrieved context."""
    return evaluate.write_prompts(
        _read_dataset(spark, folder), work_folder(spark, "prompts"), prompt_builder
    ).rows


def context_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build each problem's prompt with as many retrieved chunks as fit the token budget."""
    prompts_df = prompts.load_problems_with_prompts(
        _read_dataset(spark, folder), prompts.CONTEXT_PROMPTER
    )
    return prompts_df.select("problem_id", "items_used", "prompt")


def prompt_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the context and infill parts of each prompt, for models that take them as separate inputs."""
    return prompts.build_prompt_parts(_read_dataset(spark, folder))


def prompt_budget_sweep(
    spark: SparkSession,
    folder: str,
    budgets: Sequence[int] = (256, 1024, 4096, 16384, 50000),
) -> DataFrame:
    """Report how much code and context each token budget truncates, and how many prompts it drops."""
    return prompts.sweep_budgets(_read_dataset(spark, folder), budgets)


def completion_eval_run(
    spark: SparkSession, folder: str, completer: Completer = echo_completer
) -> DataFrame:
    """Evaluate every configuration on every problem, requesting completions only on cache misses."""
    predictions_df, dataset_df, configs_df = read_tables(
        spark, folder, *_SCORING_TABLES
    )
    results = evaluate.evaluate(
        dataset_df,
        configs_df,
        predictions_df,
        work_folder(spark, "evaluation"),
        completer,
    )
    return results.rows.select(
        *CACHE_KEY,
        "model_name",
        "origin",
        "prompt_chars",
        "predicted_code",
        "is_correct",
    )


def layout_comparison_run(
    spark: SparkSession, folder: str, completer: Completer = echo_prefix_completer
) -> DataFrame:
    """Evaluate every configuration on every problem, both with its own prompt layout and with retrieved context."""
    predictions_df, dataset_df, configs_df = read_tables(
        spark, folder, *_SCORING_TABLES
    )
    output_path = work_folder(spark, "layouts")
    results = evaluate.compare_layouts(
        dataset_df,
        configs_df,
        predictions_df,
        output_path,
        completer,
        prompts.NAMED_LAYOUTS,
        also_under=["retrieved_context"],
    )
    return results.rows.select(
        *CACHE_KEY,
        "layout_name",
        "origin",
        "prompt_chars",
        "predicted_code",
        "is_correct",
    )


def evaluation_accuracy(
    spark: SparkSession, folder: str, completer: Completer = echo_completer
) -> DataFrame:
    """Evaluate every configuration on every problem and return the accuracy matrix."""
    predictions_df, dataset_df, configs_df = read_tables(
        spark, folder, *_SCORING_TABLES
    )
    output_path = work_folder(spark, "evaluation")
    results = evaluate.evaluate(
        dataset_df, configs_df, predictions_df, output_path, completer
    )
    return evaluate.report_results(results.rows, output_path).rows


def pending_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the completions that an interrupted or partial evaluation still needs to request."""
    return cache.find_pending_pairs(*_load_cache_inputs(spark, folder))


def cache_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cache coverage and the remaining evaluation cost per configuration."""
    return cache.compute_coverage(*_load_cache_inputs(spark, folder))


def prediction_cache_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the current predictions as JSON records organized by model and parameters, then read them back."""
    predictions_df, configs_df = read_tables(
        spark, folder, "predictions", "model_configs"
    )
    exported_df = export_records(
        predictions_df, configs_df, work_folder(spark, "records")
    ).rows
    return exported_df.select(*CACHE_KEY, "folder", "problem_name", "predicted_code")


def prediction_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the night, day and evening predictions as three batches and return the cache entries."""
    predictions_df = read_table(spark, folder, "predictions")
    prediction_cache = PredictionCache(spark, work_folder(spark, "cache"))
    for batch_label, start_hour in {"night": 0, "day": 8, "evening": 16}.items():
        prediction_cache.upsert(
            predictions_df.where(hour("saved_at").between(start_hour, start_hour + 7)),
            batch_label,
        )
    return prediction_cache.entries().select(
        *CACHE_KEY, "prediction_id", "predicted_code", "reusable", "attempts"
    )


def clean_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the code fences that chat models add around predictions."""
    return scores.clean_predictions(
        *read_tables(spark, folder, "predictions", "model_configs")
    )


def stop_sequence_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each prediction at its configuration's stop sequences."""
    return scores.truncate_predictions(
        *read_tables(spark, folder, "predictions", "model_configs")
    )


def prediction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each current prediction by stripped prefix match, raw prefix match and stripped exact match."""
    return _load_scored_predictions(spark, folder).select(
        *CACHE_KEY, "prediction_id", "is_correct", "is_raw_prefix", "is_exact"
    )


def model_results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each model's results as CSV and return totals computed from the written files."""
    return evaluate.export_results(
        *read_tables(spark, folder, *_SCORING_TABLES), work_folder(spark, "export")
    ).rows


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the accuracy matrix of models by file extension."""
    return evaluate.report_accuracy(
        *read_tables(spark, folder, *_SCORING_TABLES), work_folder(spark, "report")
    ).rows


def accuracy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up accuracy by model, extension and strategy, with subtotals, for all three scoring rules."""
    return accuracy.rollup(_load_scored_predictions(spark, folder))


def model_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gains and regressions for each pair of configurations, on the problems both answered."""
    return accuracy.compare_config_pairs(_load_scored_predictions(spark, folder))


def classify_problem_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Classify problems by whether all, some or none of the configurations solve them."""
    return accuracy.classify_difficulty(_load_scored_predictions(spark, folder))


def accuracy_by_length_band(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how outliers in middle length affect each configuration's accuracy."""
    return accuracy.compute_accuracy_by_length_band(
        _load_scored_predictions(spark, folder), _read_dataset(spark, folder)
    )


def weakest_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest-accuracy repositories for each configuration."""
    return accuracy.find_lowest_accuracy_repos(_load_scored_predictions(spark, folder))


def compute_accuracy_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each configuration's accuracy with a 95% bootstrap confidence interval."""
    return accuracy.compute_confidence_intervals(
        _load_scored_predictions(spark, folder)
    )


def predict_completion_success(
    spark: SparkSession, folder: str, train_cutoff: str = "2025-03-22"
) -> DataFrame:
    """Train on predictions saved before ``train_cutoff`` and estimate the success probability of later ones."""
    return baselines.predict_success(
        _load_scored_predictions(spark, folder),
        train_cutoff,
        work_folder(spark, "success"),
    )


def autocomplete_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each editor request: status, completion and display text."""
    return serve.answer_requests(
        read_table(spark, folder, "editor_requests"), work_folder(spark, "editor")
    ).rows
