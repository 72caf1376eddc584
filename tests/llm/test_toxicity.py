"""Tests for toxic passage detection. Made-up nonsense words stand in for insults."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from gapsmith.llm import queries, toxicity
from tests.conftest import get_test_data_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    make_df,
    sorted_ids,
    make_random_text,
    collect_tuples,
)

INSULTS = ["zorkwit", "zorkface", "quuxhead", "vexnog"]


def make_synthetic_text(doc_id):
    rng = random.Random(-doc_id - 1)
    words = make_random_text(doc_id, 150)
    if doc_id % 5 == 0:
        words[60:60] = rng.choices(INSULTS, k=3)
    return " ".join(words)


RECORDS = [
    (doc_id, make_synthetic_text(doc_id)) for doc_id in range(1_000)
] + EDGE_CASE_ROWS


def make_labels_df(spark, records):
    return make_df(spark, records, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(700)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (-1, 0),
    ]
    return toxicity.fit_toxicity(
        make_documents_df(spark, RECORDS), make_labels_df(spark, labels)
    )


def reference_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0,) * 4)
    if total <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b - 1, total),
        *reference_segments(scores, b, end),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(2_000):
        scores = rng.choices([-5, -3, -2, -1, 1, 2, 4], k=rng.randrange(16))
        prefix_sums = [0, *accumulate(scores)]
        positive_steps = [
            (pos, prefix_sums[pos], prefix_sums[pos + 1])
            for pos, score in enumerate(scores)
            if score > 0
        ]
        assert toxicity.maximal_segments(positive_steps) == reference_segments(
            scores, 0, len(scores)
        )


def test_scores_held_out_documents_and_edge_case_rows(spark, model):
    results, ids = collect_by_id(
        toxicity.score_toxicity(make_documents_df(spark, RECORDS), model)
    )
    assert (
        np.mean(
            [
                (results[doc_id]["score"] >= 0.5) == (doc_id % 5 == 0)
                for doc_id in range(700, 1_000)
            ]
        )
        >= 0.98
    )
    assert ids == sorted_ids(RECORDS)
    assert all(
        0 < results[doc_id]["score"] < 0.5 and not results[doc_id]["passages"]
        for doc_id, _ in EDGE_CASE_ROWS
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorkwit, vexnog", "quuxhead zorkly zorkface"]
    text = " ".join(
        [
            "é",
            *make_random_text(1, 3_000),
            passages[0],
            *make_random_text(2, 3_000),
            passages[1],
            *make_random_text(3, 3_000),
        ]
    )
    row = toxicity.score_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    detected = [
        text.encode()[span.start_byte : span.end_byte].decode() for span in row.passages
    ]
    # A maximal segment also includes any nearby words with a small positive score.
    assert all(
        expected in actual and len(actual) < 100
        for expected, actual in zip(passages, detected, strict=True)
    )
    assert row.score > 0.9


def test_joined_lexicon_scores_match_in_memory_lexicon(spark, monkeypatch):
    documents_df = make_documents_df(spark, RECORDS[:300])
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    in_memory_model = toxicity.fit_toxicity(documents_df, labels_df)
    monkeypatch.setattr(toxicity, "_FREQUENT_TOKENS", 2)
    join_model = toxicity.fit_toxicity(documents_df, labels_df)
    assert (
        in_memory_model.lexicon.rare is None
        and len(join_model.lexicon.frequent[0]) == 2
    )
    expected, actual = (
        collect_tuples(toxicity.score_toxicity(documents_df, m), "doc_id", "score")
        for m in (in_memory_model, join_model)
    )
    assert dict(actual) == pytest.approx(dict(expected))


def test_detects_rare_toxic_word_in_large_corpus(spark):
    """The rare word accounts for on the order of one in a million tokens in the toxic documents."""
    common_expr = "transform(sequence(1, 600), n -> (id * 7 + n * n) % 5003)"
    rare_expr = "if(id < 8 AND id % 2 = 1, 'zork', '')"
    text_expr = f"concat_ws(' ', {common_expr}, {rare_expr})"
    labelled_df = spark.range(4_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "id % 2 AS toxic"
    )
    lexicon = toxicity.fit_toxicity(
        labelled_df, labelled_df, prior=1.0, caution=1.0
    ).lexicon
    assert (
        lexicon.scan(
            spark.range(1).selectExpr("id", "'zork' AS text", "4 AS fold"), "id"
        )
        .first()
        .segments
    )


def test_query_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_test_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    results = collect_tuples(scored_df, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in results
    )
    predicted, toxic = np.array([row[2:] for row in results if row[1]]).T
    assert predicted @ toxic >= 0.9 * max(toxic.sum(), predicted.sum(), 10)


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        collect_tuples(toxicity.score_toxicity(make_documents_df(spark, []), model))
        == []
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, RECORDS[:1]), model)
        .first()
        .score
        < 0.5
    )
