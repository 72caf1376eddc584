"""Tests for the log-bilinear model: numerical correctness, counts against brute force, and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gapsmith.llm import language_model, queries
from gapsmith.llm.language_model import (
    TrainingSettings,
    fit_language_model,
    score_likelihood,
)
from gapsmith.llm.log_bilinear import SIDE, LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    collect_by_id,
    make_documents_df,
    sorted_ids,
    collect_tuples,
)
from tests.support import read_parquet_rows


def make_markov_text(doc_id):
    """Generate text that cycles through 40 words, occasionally substituting a rare word."""
    rng, start = random.Random(doc_id), doc_id % 40
    return " ".join(
        rng.choice(WORDS) if rng.random() < 0.05 else WORDS[n % 40]
        for n in range(start, start + 80)
    )


TRAINING = [
    (doc_id, make_markov_text(doc_id)) for doc_id in range(600)
] + EDGE_CASE_ROWS[:-1]
SHUFFLED = " ".join(random.Random(0).sample(make_markov_text(600).split(), 80))
RECORDS = [
    *TRAINING,
    (600, make_markov_text(600)),
    (601, SHUFFLED),
    (602, "Unseen BALA\x0bbala unseen"),
    EDGE_CASE_ROWS[-1],
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def scored(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_FREQUENT_TOKENS", 100)
        patch.setattr(language_model, "_MERGED_AT_ONCE", 3)
        model = fit_language_model(
            make_documents_df(spark, TRAINING),
            TrainingSettings(vocabulary=50, batch_tokens=64),
        )
    return collect_by_id(score_likelihood(make_documents_df(spark, RECORDS), model))


def test_counts_and_base_scores_match_brute_force(scored):
    counts = Counter(token for _, text in TRAINING for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert scored[1] == sorted_ids(RECORDS)
    for doc_id, text in (record for record in RECORDS if record[0] != -5):
        row, tokens = scored[0][doc_id], tokenize(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row["score"] < 0


def test_model_learns_word_order(scored):
    held_out = scored[0][600]
    shuffled = scored[0][601]
    assert held_out["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        held_out["score"] > held_out["base_score"] / 2
        and shuffled["score"] < shuffled["base_score"]
    )


def test_token_probabilities_sum_to_one(spark):
    """An untrained network ignores context, so a one-word text has probability P(word) * P(EOS)."""
    model = fit_language_model(
        make_documents_df(spark, [(0, "a a a b b c d d e")]),
        TrainingSettings(vocabulary=2, epochs=0),
    )
    docs_df = make_documents_df(
        spark, enumerate(["", "a", "b", "c", "d", "e", "unknown"])
    )
    eos_prob, *text_probs = (
        10**score
        for _, score in collect_tuples(
            score_likelihood(docs_df, model), "doc_id", "score"
        )
    )
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1, abs=1e-5)


@pytest.fixture
def network():
    net = LogBilinear(np.arange(100, 0, -1), context=2, dimensions=3)
    rng = np.random.default_rng(0)
    return net, rng.normal(size=len(net.initial_weights(rng)))


def test_network_is_normalised_for_random_weights(network):
    net, weights = network
    log_probs = net.log_probabilities(
        weights, np.tile([7, net.start], (100, 1)), np.arange(100)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    net, weights = network
    tokens = np.array([3, 99, 3, 50])
    rng = np.random.default_rng(1)
    contexts = net.contexts(tokens, np.arange(4))
    contrasts = net.contrasts(tokens, 2, rng)

    def loss(params):
        inputs, positions, outputs = net._parts(params)
        logits = np.einsum(
            "tpd,pd,tfcd->tfc", inputs[contexts], positions, outputs[contrasts]
        ) - np.log(2)
        return (
            np.logaddexp(0, -logits[..., 0]).sum()
            + np.logaddexp(0, logits[..., 1:]).sum()
        )

    for delta in rng.normal(size=(5, len(weights))) * 1e-6:
        central_diff = (loss(weights + delta) - loss(weights - delta)) / 2
        assert net.contrastive_gradient(
            weights, contexts, contrasts
        ) @ delta == pytest.approx(central_diff, rel=1e-4)


def test_rare_word_scores_are_normalised_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    counts = rng.integers(5, size=SIDE * SIDE)
    net = LogBilinear(np.array([9, 5, counts.sum()]), 2, 4, counts)
    weights = rng.normal(size=len(net.initial_weights(rng))) / 2
    scores, log_normalisers = net.rare_scores(
        weights, np.tile([0, 2], (len(counts), 1)), np.arange(len(counts))
    )
    assert (counts @ np.exp(scores) + 1) / (counts.sum() + 1) == pytest.approx(
        np.exp(log_normalisers[0]), rel=1e-5
    )
    tokens = np.array([2, 0, 2])
    inputs = net.contexts(tokens, np.arange(3)), net.contrasts(tokens, 2, rng)
    buckets = net.rare_contrasts(np.array([5, 700]), 2, rng)

    def loss(params):
        embeddings, positions, outputs = net._parts(params)
        hash_embeddings = (
            outputs[-2 * SIDE + buckets // SIDE] + outputs[-SIDE + buckets % SIDE]
        )
        logits = np.einsum(
            "tpd,pd,ctd->ct", embeddings[inputs[0][[0, 2]]], positions, hash_embeddings
        ) - np.log(2)
        return np.logaddexp(0, -logits[0]).sum() + np.logaddexp(0, logits[1:]).sum()

    gradient = net.contrastive_gradient(
        weights, *inputs, buckets
    ) - net.contrastive_gradient(weights, *inputs)
    delta = rng.normal(size=len(weights)) * 1e-6
    assert gradient @ delta == pytest.approx(
        (loss(weights + delta) - loss(weights - delta)) / 2, rel=1e-4
    )


def reference_score(model, counts, text):
    """Compute the log10 likelihood with a full softmax over classes, then over all words in each token's class."""
    net, total = model.network, 0.0
    (inputs, positions, outputs), rare_id = (
        net._parts(model.weights.astype(np.float64)),
        net.start - 1,
    )
    token_ids = dict(zip(model.frequent.index.tolist(), range(rare_id)))
    history = [net.start] * net.context
    vocab = {
        token: (net.class_of[n], net.shares[n], outputs[n])
        for token, n in token_ids.items()
    }
    for token in counts.keys() - token_ids.keys():
        hash_embedding = (
            outputs[-2 * SIDE + token // SIDE % SIDE] + outputs[-SIDE + token % SIDE]
        )
        vocab[token] = net.class_of[rare_id], counts[token] + 1, hash_embedding
    vocab[None] = net.class_of[rare_id], 1, 0 * outputs[0]
    for token in language_model._tokens(pa.array([text]))[0].tolist():
        predicted, token = (inputs[history[: net.context]] * positions).sum(axis=0), (
            token if token in vocab else None
        )
        class_scores = net.shares[net.start :] * np.exp(
            outputs[net.start : len(net.shares)] @ predicted
        )
        target_class = vocab[token][0]
        word_scores = {
            word: n * np.exp(vector @ predicted)
            for word, (class_id, n, vector) in vocab.items()
            if class_id == target_class
        }
        total += math.log10(
            class_scores[target_class]
            / class_scores.sum()
            * word_scores[token]
            / sum(word_scores.values())
        )
        history.insert(0, token_ids.get(token, rare_id))
    return total


def test_model_ignores_partitioning_matches_full_softmax_and_learns_rare_word_contexts(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_FREQUENT_TOKENS", 10)
    rng = random.Random(1)
    phrases = [
        f"a {rng.choice(WORDS[:20])} b {rng.choice(WORDS[-20:])}" for _ in range(6_000)
    ]
    texts = [" ".join(phrases[start : start + 20]) for start in range(0, 6_000, 20)]
    train_df = make_documents_df(spark, enumerate(texts))
    settings = TrainingSettings(vocabulary=2, batch_tokens=64)
    model, other_model = (
        fit_language_model(train_df.repartition(n_partitions), settings)
        for n_partitions in (3, 8)
    )
    assert np.array_equal(model.weights, other_model.weights)
    eval_texts = [
        f"a {WORDS[0]} b {WORDS[-1]} " * 5,
        f"a {WORDS[-1]} b {WORDS[0]} " * 5,
        f"{texts[0]} unseen a unseen",
    ]
    scored_df = score_likelihood(make_documents_df(spark, enumerate(eval_texts)), model)
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    counts = {token % 2**64: count for token, count in collect_tuples(model.counts)}
    assert scores == pytest.approx(
        [reference_score(model, counts, text) for text in eval_texts], rel=1e-4
    )
    assert scores[0] > scores[1] + 5


def test_query_excludes_held_out_documents_from_training(spark, small_tables):
    tokens_by_id = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_parquet_rows(small_tables, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    actual = collect_tuples(
        queries.likelihood_scores(spark, small_tables),
        "doc_id",
        "held_out",
        "n_known",
        "train_tokens",
    )
    expected = (
        (n, n in held_out, sum(token in counts for token in tokens), counts.total())
        for n, tokens in tokens_by_id.items()
    )
    assert actual == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert collect_tuples(score_likelihood(make_documents_df(spark, []), model)) == []
    assert collect_tuples(
        score_likelihood(make_documents_df(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0, 1)]
