"""End-to-end report tests, from stored tables to output rows, checked against hand-calculated values."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gapsmith.operators import accuracy
from gapsmith.queries import dataset, evaluation, training
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    config_row,
    mapping_row,
    prediction_row,
    problem_row,
    repo_row,
    rows,
)


def write_tables(data_dir, **tables):
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_rows(report_df, *expected):
    assert_same_rows(
        rows(report_df),
        [dict(zip(report_df.columns, values, strict=True)) for values in expected],
    )


@pytest.fixture(scope="module")
def answered(tmp_path_factory):
    """Write tables for four problems: config 1 solves 1 and 2; config 2 solves 1 and 3 and has no prediction for 4."""
    problems = [
        problem_row(1, middle="a"),
        problem_row(2, middle="bb"),
        problem_row(
            3,
            middle="c\nc",
            import_filepath="b.js",
            repo_url="https://code.example/other.git",
        ),
        problem_row(4, middle="dddddd", repo_url=None),
    ]
    predictions = [
        prediction_row(1, 1, 1, "a"),
        prediction_row(2, 2, 1, " bb", day=2),
        prediction_row(3, 2, 1, "an earlier try"),
        prediction_row(4, 3, 1, "no"),
        prediction_row(5, 4, 1, ""),
        prediction_row(6, 1, 2, "a "),
        prediction_row(7, 2, 2, "no"),
        prediction_row(8, 3, 2, "c\nc;"),
        prediction_row(9, 99, 2, "an unknown problem"),
    ]
    configs = [config_row(1), config_row(2), config_row(3)]
    data_dir = tmp_path_factory.mktemp("answered")
    return write_tables(
        data_dir,
        fim_problems=problems,
        predictions=predictions * 2,
        model_configs=configs,
    )


def test_accuracy_rollup_subtotals_are_weighted_by_row_count(spark, answered):
    assert_rows(
        evaluation.accuracy_rollup(spark, answered).where("level < 3").drop("strategy"),
        (0, None, None, 7, 4 / 7, 3 / 7, 3 / 7),
        (1, "coder-1", None, 4, 1 / 2, 1 / 4, 1 / 2),
        (1, "coder-2", None, 3, 2 / 3, 2 / 3, 1 / 3),
        (2, "coder-1", "ts", 3, 2 / 3, 1 / 3, 2 / 3),
        (2, "coder-1", "js", 1, 0.0, 0.0, 0.0),
        (2, "coder-2", "ts", 2, 1 / 2, 1 / 2, 1 / 2),
        (2, "coder-2", "js", 1, 1.0, 1.0, 0.0),
    )


def test_head_to_head_compares_only_problems_both_models_answered(spark, answered):
    assert_rows(
        evaluation.model_head_to_head(spark, answered), (1, 2, 3, 1, 1, 1, 0, 0.0)
    )


def test_classifies_problems_as_solved_by_all_some_or_none(spark, answered):
    assert_rows(
        evaluation.classify_problem_difficulty(spark, answered),
        (1, 2, 2, [1, 2], "all", 1),
        (2, 2, 1, [1], "some", 2),
        (3, 2, 1, [2], "some", 2),
        (4, 1, 0, [], "none", 1),
    )


def test_length_bands_are_the_same_for_every_configuration(spark, answered):
    """Lengths of 1, 2, 3 and 6 give a band from 1.15 to 5.55."""
    assert_rows(
        evaluation.accuracy_by_length_band(spark, answered).drop("strategy"),
        (1, "short", 1, 1, 1.0),
        (1, "within", 2, 1, 0.5),
        (1, "long", 1, 0, 0.0),
        (2, "short", 1, 1, 1.0),
        (2, "within", 2, 1, 0.5),
    )


def test_cache_coverage_counts_empty_or_missing_predictions_as_pending_and_orphans_as_stale(
    spark, answered
):
    assert_rows(
        evaluation.cache_coverage(spark, answered).drop("prompt_tokens"),
        (1, 4, 0, 3, 1, 0, 20),
        (2, 4, 0, 3, 1, 1, 20),
        (3, 4, 0, 0, 4, 0, 80),
    )


def test_dataset_profile_computes_summary_statistics(spark, answered):
    assert_rows(
        evaluation.dataset_profile(spark, answered),
        ("call_expression", "ts", 3, 0.75, 1, 3.0, 6, 7.0, 6.0, 0),
        ("call_expression", "js", 1, 0.25, 1, 3.0, 3, 7.0, 6.0, 1),
    )


def test_lowest_accuracy_repos_are_ranked_by_accuracy_then_size_then_url(spark):
    repo_counts = {
        "few": (0, 4),
        "b": (1, 5),
        "B": (1, 5),
        "large": (2, 10),
        "fine": (5, 5),
        None: (0, 9),
    }
    scored_rows = [
        (1, url, index < correct)
        for url, (correct, total) in repo_counts.items()
        for index in range(total)
    ]
    scored_df = spark.createDataFrame(
        scored_rows, "config_id long, repo_url string, is_correct boolean"
    )
    assert_rows(
        accuracy.find_lowest_accuracy_repos(scored_df, places=3),
        (1, 1, "large", 10, 0.2),
        (1, 2, "B", 5, 0.2),
        (1, 3, "b", 5, 0.2),
    )


def test_problem_numbering_skips_filtered_and_duplicate_problems(spark, tmp_path):
    problems = [
        problem_row(30),
        problem_row(7),
        problem_row(7) | {"problem_id": 8},
        problem_row(5, middle=""),
    ]
    assert_rows(
        evaluation.problem_numbering(
            spark, write_tables(tmp_path, fim_problems=problems)
        ),
        (7, 0, "problem_0.json"),
        (30, 1, "problem_1.json"),
    )


def test_epoch_loss_report_and_best_epoch_selection(spark, tmp_path):
    """The first step is logged twice, epoch 1 ties with epoch 0 on eval loss, and training then diverges."""
    steps = [
        (0, "train", 0, 9.0),
        (0, "train", 0, 1.0),
        (0, "train", 1, 3.0),
        (0, "train", 2, None),
        (0, "eval", 0, 1.0),
        (0, "Eval", 1, 50.0),
        (1, "train", 0, math.nan),
        (1, "eval", 0, 1.0 - 1e-12),
        (2, "eval", 0, 701.0),
    ]
    columns = ("record_id", "epoch_no", "phase", "step_no", "loss")
    run_fields = {"run_id": 1, "logged_at": datetime(2025, 3, 1)}
    loss_records = [
        dict(zip(columns, (record_id, *step))) | run_fields
        for record_id, step in enumerate(steps)
    ]
    data_dir = write_tables(tmp_path, loss_steps=loss_records * 2)
    assert_rows(
        training.build_epoch_loss_report(spark, data_dir),
        (1, 0, 2, 2.0, math.e**2, 1, 1.0, math.e),
        (1, 1, 1, None, None, 1, 1.0, math.e),
        (1, 2, 0, None, None, 1, 701.0, None),
    )
    assert_rows(
        training.select_best_epoch(spark, data_dir), (1, 3, 0, 1.0, 2.0, 701.0, True)
    )


def test_funnel_attributes_dropped_mapping_rows_to_first_failed_filter(spark, tmp_path):
    mapping_rows = [
        *[mapping_row(1)] * 3,
        mapping_row(2, import_name="f1", test_name="works too"),
        mapping_row(3, body=""),
        mapping_row(4, is_valid=None, identifier_content=None),
        mapping_row(5, identifier_content=None, import_name=None),
        mapping_row(6, import_filepath=None),
        mapping_row(7, repo_id=2, is_valid=False),
    ]
    assert_rows(
        dataset.map_row_funnel(
            spark, write_tables(tmp_path, identifier_tests=mapping_rows)
        ),
        (1, 8, 2, 1, 1, 1, 3, 2, 1),
        (2, 1, 0, 1, 0, 0, 0, 0, 0),
    )


def test_checkout_validation_requires_single_repo_with_url_and_commit(spark, tmp_path):
    repos = [
        repo_row(
            1, checkout_entries=[".git", None, "app"], commit_hash=" c0ffee\r\n\n"
        ),
        repo_row(2, checkout_entries=None, repo_url=None),
        repo_row(3, checkout_entries=["app", "app"]),
        repo_row(4, repo_url="\n", commit_hash=None),
        repo_row(5, commit_hash="\r\n"),
    ]
    assert_rows(
        dataset.repo_checkout_validation(
            spark, write_tables(tmp_path, repos=repos)
        ).drop("repo_url"),
        (1, "ok", 1, "app", " c0ffee"),
        (2, "no_repo", 0, None, "c0ffee"),
        (3, "several_repos", 2, None, "c0ffee"),
        (4, "no_url", 1, "app", None),
        (5, "no_commit", 1, "app", None),
    )
