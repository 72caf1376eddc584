"""Tests for estimates, shuffling and trained models, checked against brute-force results and held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from gapsmith.models import baselines
from gapsmith.operators import accuracy, batches
from gapsmith.operators.tokens import Tokenizer
from gapsmith.plans.training import build_training_inputs
from gapsmith.queries import dataset, evaluation, training
from gapsmith.sources.store import read_published
from tests.support import assert_same_rows, rows, read_parquet_rows, make_input_df


@pytest.mark.parametrize("inputs", ["tables", "odd_tables"])
def test_approximate_quantiles_and_distinct_counts(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    lengths_by_strategy = defaultdict(list)
    valid_rows_by_repo = defaultdict(list)
    for row in read_parquet_rows(input_dir, "fim_problems"):
        if row["middle"] is not None and row["strategy"] is not None:
            lengths_by_strategy[row["strategy"]].append(len(row["middle"]))
    quantile_rows = rows(evaluation.approx_length_band(spark, input_dir))
    assert {row["strategy"]: row["problems"] for row in quantile_rows} == {
        strategy: len(lengths) for strategy, lengths in lengths_by_strategy.items()
    }
    for row in quantile_rows:
        ranked, n = (
            list(enumerate(sorted(lengths_by_strategy[row["strategy"]]), 1)),
            row["problems"],
        )
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert row[column] in {
                length
                for rank, length in ranked
                if abs(rank - quantile * n) <= 0.005 * n + 1
            }

    for row in read_parquet_rows(input_dir, "identifier_tests"):
        if row["is_valid"]:
            valid_rows_by_repo[row["repo_id"]].append(row)

    def count_distinct(records, *columns):
        return len(
            {
                values
                for record in records
                if None not in (values := tuple(record[column] for column in columns))
            }
        )

    assert {
        row["repo_id"]: tuple(row.values())[1:]
        for row in rows(dataset.approx_test_counts(spark, input_dir))
    } == {
        repo_id: (
            len(repo_rows),
            count_distinct(repo_rows, "import_filepath"),
            count_distinct(repo_rows, "import_filepath", "import_name"),
            count_distinct(repo_rows, "test_filepath", "test_name"),
        )
        for repo_id, repo_rows in valid_rows_by_repo.items()
    }


def test_confidence_intervals_match_binomial_quantiles(spark):
    cases = [(1, 0), (1, 1), (7, 7), (9, 1), (50, 20), (900, 2), (900, 450)]
    scored_df = spark.createDataFrame(
        [
            (config_id, i < correct)
            for config_id, (n, correct) in enumerate(cases)
            for i in range(n)
        ],
        "config_id long, is_correct boolean",
    )
    for row, (n, correct) in zip(
        rows(accuracy.compute_confidence_intervals(scored_df).orderBy("config_id")),
        cases,
        strict=True,
    ):
        cumulative_weights = list(
            accumulate(
                math.comb(n, k) * correct**k * (n - correct) ** (n - k)
                for k in range(n + 1)
            )
        )
        expected = [
            bisect_left(cumulative_weights, cumulative_weights[-1] * Fraction(quantile))
            / n
            for quantile in ("0.025", "0.975")
        ]
        assert [row["low"], row["high"]] == expected


def test_each_epoch_is_shuffled_independently(spark):
    ids_df = spark.range(203).selectExpr("id * 7 AS text_id")
    assignments = rows(
        batches.assign_shuffled_batches(ids_df).orderBy("epoch_no", "text_id")
    )
    positions = np.array(
        [row["batch_no"] * 8 + row["slot"] for row in assignments]
    ).reshape(3, 203)
    assert (np.sort(positions) == np.arange(203)).all() and {
        row["batches"] for row in assignments
    } == {26}
    assert np.abs(np.corrcoef([*positions, np.arange(203)]) - np.eye(4)).max() < 0.25
    assert_same_rows(
        rows(batches.assign_shuffled_batches(ids_df.repartition(3))), assignments
    )


def test_training_inputs_with_custom_tokenizer_length_and_pad_token(spark, tmp_path):
    posts = [("a", 0), ("a b c d e", 0), (None, 0), ("a", 5)]
    texts = [
        {"text_id": i, "split_name": "dev", "post_text": text, "label_id": label}
        for i, (text, label) in enumerate(posts)
    ]
    classes_df = make_input_df(
        spark, "label_classes", [{"label_id": 0, "class_name": "yes_sir"}]
    )
    word_length_tokenizer = Tokenizer(
        lambda: lambda batch: [[len(word) for word in text.split()] for text in batch],
        begin=8,
        end=9,
    )
    result = build_training_inputs(
        make_input_df(spark, "labelled_texts", texts),
        classes_df,
        word_length_tokenizer,
        str(tmp_path),
        split="dev",
        length=12,
        pad_token=7,
    )
    assert result.figures == {"rows": 2, "lost_label_tokens": 1, "rejected": 2}
    assert rows(result.rows.orderBy("text_id"))[0]["input_ids"] == [
        7,
        7,
        8,
        5,
        4,
        1,
        1,
        5,
        1,
        3,
        3,
        9,
    ]
    rejected_df = read_published(spark, f"{tmp_path}/rejected").orderBy("text_id")
    assert [row["reason"] for row in rows(rejected_df)] == ["no_text", "unknown_class"]


def test_classifier_accuracy_on_held_out_texts(spark, tables):
    texts_by_id = {
        row["text_id"]: row for row in read_parquet_rows(tables, "labelled_texts")
    }
    predictions = rows(training.predict_baseline_labels(spark, tables))
    assert len(predictions) == sum(
        row["split_name"] != "train" and row["post_text"] is not None
        for row in texts_by_id.values()
    )
    validation_rows = [
        row
        for row in predictions
        if row["split_name"] == "validation"
        and texts_by_id[row["text_id"]]["label_id"] in range(5)
    ]
    assert (
        np.mean(
            [
                row["predicted_label_id"] == texts_by_id[row["text_id"]]["label_id"]
                for row in validation_rows
            ]
        )
        >= 0.7
    )


@pytest.mark.parametrize(("training_text", "expected"), [("", "b c"), (None, None)])
def test_classifier_with_empty_vocabulary_or_training_set(
    spark, tmp_path, training_text, expected
):
    texts = [
        {
            "text_id": 1,
            "split_name": "train",
            "post_text": training_text,
            "label_id": 4,
        },
        {"text_id": 2, "split_name": "validation", "post_text": "new", "label_id": 4},
    ]
    classes_df = make_input_df(
        spark, "label_classes", [{"label_id": 4, "class_name": "b_c"}]
    )
    result = baselines.classify_texts(
        make_input_df(spark, "labelled_texts", texts), classes_df, str(tmp_path)
    )
    assert [row["predicted_label"] for row in rows(result.rows)] == [expected]
    assert result.figures["validation_accuracy"] == bool(expected)


def test_success_model_auc_on_held_out_predictions(spark, tables):
    predictions = rows(evaluation.predict_completion_success(spark, tables))
    negative_scores = sorted(
        row["probability"] for row in predictions if not row["is_correct"]
    )
    doubled_ranks = [
        bisect_left(negative_scores, row["probability"])
        + bisect_right(negative_scores, row["probability"])
        for row in predictions
        if row["is_correct"]
    ]
    assert np.mean(doubled_ranks) / 2 / len(negative_scores) >= 0.6
    untrained_predictions = rows(
        evaluation.predict_completion_success(spark, tables, "2000-01-01")
    )
    assert {row["probability"] for row in untrained_predictions} == {0.5}
