"""Queries that turn the identifier-to-test mapping into a fill-in-the-middle (FIM) dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapsmith.functions.clock import parse_utc_timestamp
from gapsmith.functions.text import newline_count
from gapsmith.operators import datapoints, languages, mapping as mappings, spans, suites
from gapsmith.plans import build, ingest
from gapsmith.plans.refresh import IncrementalDataset
from gapsmith.session import ensure_min_partitions, work_folder
from gapsmith.sources.store import read_published
from gapsmith.sources.tables import read_table, read_tables

_FIM_COLUMNS = ("prefix", "middle", "suffix")


def _read_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "identifier_tests")


def _identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.get_batch_distinct_identifiers(_read_mapping(spark, folder))


def _build_span_datapoints(
    spark: SparkSession, folder: str, kind: str, seed: int
) -> DataFrame:
    cuts_df = datapoints.with_cuts(_identifiers(spark, folder), [kind], seed=seed)
    return datapoints.render_datapoints(cuts_df).select(
        "identifier_id",
        "strategy",
        "cut.candidates",
        "cut.start_byte",
        "cut.end_byte",
        *_FIM_COLUMNS,
    )


def fim_dataset_build(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Build the FIM dataset for all repositories and all five cut kinds, with tests, repository URL and commit."""
    mapping_df, repos_df = read_tables(spark, folder, "identifier_tests", "repos")
    return build.build_dataset(
        mapping_df, repos_df, work_folder(spark, "build"), seed
    ).rows


def _build_with_shared_tests(
    spark: SparkSession, folder: str, seed: int
) -> tuple[DataFrame, DataFrame]:
    (mapping_df, repos_df), output_path = read_tables(
        spark, folder, "identifier_tests", "repos"
    ), work_folder(spark, "build")
    result = build.build_dataset(
        mapping_df, repos_df, output_path, seed, shared_tests=True
    )
    return result.rows, read_published(spark, f"{output_path}/suites")


def fim_dataset_shared_tests(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Build the FIM dataset for all repositories, with each name's tests normalized into a separate table."""
    return _build_with_shared_tests(spark, folder, seed)[0]


def verification_plan(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Count the datapoints each test file verifies, to budget an evaluation that runs the tests."""
    return suites.build_verification_plan(
        *_build_with_shared_tests(spark, folder, seed)
    )


def fim_dataset_refresh(
    spark: SparkSession, folder: str, cutoff: str = "2025-03-22"
) -> DataFrame:
    """Report how each stored identifier changes when rows mapped at or after ``cutoff`` are merged."""
    mapping_df = _read_mapping(spark, folder)
    is_before_cutoff = col("mapped_at") < parse_utc_timestamp(cutoff)
    dataset = IncrementalDataset(spark, work_folder(spark, "refresh"))
    dataset.merge(mapping_df.where(is_before_cutoff), "first")
    dataset.merge(mapping_df.where(~is_before_cutoff), "second")
    return dataset.changes()


def build_and_evaluate(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Build a dataset and evaluate it with an oracle completer, per repository and kind."""
    mapping_df, repos_df = read_tables(spark, folder, "identifier_tests", "repos")
    return build.run_oracle_evaluation(
        mapping_df, repos_df, work_folder(spark, "rehearsal"), seed
    )


def map_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid mapping rows after a CSV round trip."""
    ingested = ingest.round_trip_mapping_csv(
        ensure_min_partitions(_read_mapping(spark, folder)),
        work_folder(spark, "mapping"),
    )
    return ingested.rows.where("is_valid").drop("is_valid", "mapped_at")


def repo_checkout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each checkout contains exactly one repository with a known URL and commit."""
    return ingest.check_checkouts(
        read_table(spark, folder, "repos"), work_folder(spark, "checkouts")
    ).rows


def distinct_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct, usable functions and classes in the mapping."""
    return mappings.summarize_identifiers(_read_mapping(spark, folder))


def tests_per_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """List the tests that exercise each function or class."""
    return suites.merge_suite_pages(identifier_test_pages(spark, folder))


def identifier_test_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the tests that exercise each function or class, in ordered pages of 1,000."""
    return suites.suite_pages(mappings.get_mapped_tests(_read_mapping(spark, folder)))


def map_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mapping rows dropped by each cleaning rule, per repository."""
    return mappings.compute_row_funnel(_read_mapping(spark, folder))


def approx_test_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct file, name and test counts per repository, for sizing a build."""
    return mappings.estimate_distinct_counts(_read_mapping(spark, folder))


def mapped_file_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mapped file's language and grammar, and whether it is supported."""
    return languages.get_mapped_file_languages(
        *read_tables(spark, folder, "identifier_tests", "language_bindings")
    )


def call_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract function and constructor call spans from each JavaScript or TypeScript body."""
    return spans.explode_spans(_identifiers(spark, folder), "call")


def assignment_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract variable initialization and simple assignment spans from each body."""
    return spans.explode_spans(_identifiers(spark, folder), "assignment")


def function_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the spans of nested functions and methods under 300 lines from each body."""
    return spans.explode_spans(_identifiers(spark, folder), "function")


def if_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Extract if statement spans, including else branches, from each body."""
    return spans.explode_spans(_identifiers(spark, folder), "if")


def span_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four ordered span lists for each identifier, with byte ranges and line positions."""
    return build.store_spans(
        _read_mapping(spark, folder), work_folder(spark, "spans")
    ).rows


def span_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return each span with its immediate parent span."""
    return spans.compute_span_nesting(_identifiers(spark, folder))


def strategy_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the identifiers eligible for each strategy and the malformed ones, per extension."""
    return spans.compute_yield_by_extension(_identifiers(spark, folder))


def call_fim(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Mask one call per identifier, using the rest of the file as context."""
    return _build_span_datapoints(spark, folder, "call", seed)


def assignment_fim(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Mask one assignment per identifier, using the rest of the file as context."""
    return _build_span_datapoints(spark, folder, "assignment", seed)


def if_fim(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Mask one if statement per identifier, using the rest of the file as context."""
    return _build_span_datapoints(spark, folder, "if", seed)


def function_fim(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Mask part of one nested function per identifier; ``start_byte`` is that function's start offset."""
    cuts_df = datapoints.with_cuts(_identifiers(spark, folder), ["function"], seed=seed)
    return datapoints.render_datapoints(cuts_df).select(
        "identifier_id",
        "cut.candidates",
        col("cut.span_start").alias("start_byte"),
        "strategy",
        *_FIM_COLUMNS,
    )


def random_line_fim(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Mask up to five consecutive lines per identifier, in any language."""
    identifiers_df = mappings.get_distinct_identifiers(
        _read_mapping(spark, folder)
    ).withColumn("newlines", newline_count("body"))
    cuts_df = datapoints.with_cuts(
        identifiers_df,
        ["random"],
        seed=seed,
        keep=["newlines", *datapoints.CONTEXT_COLUMNS],
    )
    return datapoints.render_datapoints(cuts_df).select(
        "identifier_id",
        "strategy",
        "newlines",
        "cut.first_line",
        "cut.end_line",
        *_FIM_COLUMNS,
    )


def weighted_strategy_fim(
    spark: SparkSession,
    folder: str,
    weights: tuple[float, ...] = (3, 2, 2, 2, 1),
    seed: int = 0,
) -> DataFrame:
    """Sample exactly one cut per identifier, with ``weights`` for the call, assignment, if, function and random kinds."""
    sampled_df = datapoints.sample_weighted_datapoints(
        _identifiers(spark, folder), weights, seed
    )
    return sampled_df.select(
        "identifier_id", "available", "draw", "kind", "strategy", *_FIM_COLUMNS
    )
