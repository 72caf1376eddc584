"""Tests for ordinal quality grading on held-out documents and for the ordinal loss."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gapsmith.llm import quality
from gapsmith.llm.numerics import sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    make_df,
    sorted_ids,
    make_random_text,
    collect_tuples,
)


def make_graded_text(doc_id):
    """Generate noisy synthetic text. Lower grades have more uppercase words with exclamation marks."""
    rng = random.Random(-doc_id - 1)
    noise_rate = (0.9, 0.45, 0.15, 0)[doc_id % 4]
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in make_random_text(doc_id, 150)
    )


RECORDS = [(doc_id, make_graded_text(doc_id)) for doc_id in range(600)] + EDGE_CASE_ROWS


def make_ratings_df(spark, records):
    return make_df(spark, records, doc_id="int64", grade="int32")


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (2, 9),
        (None, 1),
        (999, 1),
        (-1, 0),
    ]
    return quality.fit_quality(
        make_documents_df(spark, RECORDS), make_ratings_df(spark, ratings), grades=4
    )


def test_predicts_grades_for_held_out_documents(spark, model):
    results, ids = collect_by_id(
        quality.grade_documents(make_documents_df(spark, RECORDS), model, min_grade=2)
    )
    assert ids == sorted_ids(RECORDS) and np.all(np.diff(model.thresholds) > 0)
    assert (
        np.mean(
            [
                round(results[doc_id]["expected_grade"]) == doc_id % 4
                for doc_id in range(400, 600)
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [results[doc_id]["kept"] == (doc_id % 4 >= 2) for doc_id in range(400, 600)]
        )
        >= 0.98
    )
    assert all(
        0 <= row["tail_probability"] <= 1 and 0 <= row["expected_grade"] <= 3
        for row in results.values()
    )
    assert (
        results[-1]["expected_grade"]
        == results[-2]["expected_grade"]
        == results[-3]["expected_grade"]
    )


def test_drop_low_quality_matches_kept_flag(spark, model):
    documents_df = make_documents_df(spark, RECORDS)
    filtered_df = quality.drop_low_quality(documents_df, model, min_grade=3)
    assert filtered_df.columns == documents_df.columns
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(
        quality.grade_documents(documents_df, model, 3).where("kept"), "doc_id"
    )
    with pytest.raises(ValueError):
        quality.drop_low_quality(documents_df, model, min_grade=4)


def test_ordinal_loss_and_gradients_match_reference():
    grades = np.array([0, 1, 2, 3, 1])
    params = np.random.default_rng(0).normal(size=8)

    def reference_loss(x):
        thresholds = np.cumsum([x[5], *np.exp(x[6:])])
        tail_probs = [[1, *sigmoid(score - thresholds), 0] for score in x[:5]]
        return -sum(
            np.log(tail[grade] - tail[grade + 1])
            for tail, grade in zip(tail_probs, grades)
        )

    loss, score_grads, step_grads = quality.ordinal_loss(params[:5], grades, params[5:])
    numerical_grads = [
        (reference_loss(params + delta) - reference_loss(params - delta)) / 2e-6
        for delta in np.eye(8) * 1e-6
    ]
    assert [loss, *score_grads, *step_grads] == pytest.approx(
        [reference_loss(params), *numerical_grads], abs=1e-6
    )


def test_grades_are_uniform_when_sample_has_no_ratings(spark):
    documents_df = make_documents_df(spark, RECORDS[:8])
    with pytest.warns(UserWarning, match="No rated document"):
        model = quality.fit_quality(
            documents_df,
            make_ratings_df(spark, [(0, 0), (1, 0)]),
            grades=3,
            max_features=10,
        )
    assert quality.grade_documents(
        documents_df, model
    ).first().expected_grade == pytest.approx(1, abs=0.01)


def test_unmatched_ratings_do_not_count_towards_sample_size(spark):
    documents_df = make_documents_df(spark, RECORDS[:200])
    small_df, large_df = (
        spark.range(count).selectExpr("id AS doc_id", "id % 4 AS grade")
        for count in (200, 1_000_000)
    )
    expected, actual = (
        quality.fit_quality(documents_df, ratings_df, grades=4)
        for ratings_df in (small_df, large_df)
    )
    assert (
        actual.thresholds == pytest.approx(expected.thresholds, abs=0.01)
        and np.abs(actual.weights).max() > 0.1
    )


def test_expected_grade_and_tail_probability_match_reference(spark, model):
    results, _ = collect_by_id(
        quality.grade_documents(
            make_documents_df(spark, RECORDS[:40]), model, min_grade=2
        )
    )
    for doc_id, text in RECORDS[:40]:
        _, indices, values = quality._extract_features(pa.array([text]), 16)
        grade_probs = np.diff(
            [0, *sigmoid(model.thresholds - model.weights[indices] @ values), 1]
        )
        expected = grade_probs @ range(4), grade_probs[2:].sum()
        assert (
            results[doc_id]["expected_grade"],
            results[doc_id]["tail_probability"],
        ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.filterwarnings("ignore:No rated document")
def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_tuples(
            quality.grade_documents(
                empty_df,
                quality.fit_quality(empty_df, make_ratings_df(spark, []), grades=2),
            )
        )
        == []
    )
