"""Scores document quality with ordinal regression on hashed text features.

The model is the cumulative logit of McCullagh, "Regression models for ordinal data", 1980: all grades
share one weight vector, and P(grade >= k) = sigmoid(weights . features - threshold k).
"""

import string
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, broadcast, col, exp, xxhash64

from gapsmith.llm.batches import Columns, build_list_array, map_slices, slice_batches
from gapsmith.llm.documents import select_id_and_text
from gapsmith.llm.numerics import minimise, sigmoid
from gapsmith.llm.words import NON_SPACE, mix64, mark_duplicates, runs, split_words
from gapsmith.session import checkpoint

# Maps each byte to its class: lowercase, uppercase, digit or non-ASCII. Punctuation is left unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"u" * 128,
)


def _extract_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature index, value) arrays, sorted by text index.

    Each word contributes its hash, its shape and its repetition flags. Values are square roots of
    relative frequencies, so texts of different lengths are comparable. Text length is also a
    feature, so every text has at least one.
    """
    words = split_words(texts, NON_SPACE)
    hashes = words.hashes()
    text_indices = words.owners
    char_classes = np.frombuffer(words.raw.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = np.minimum((words.ends - words.starts) // 4, 7).astype(np.uint64)
    for offsets in (words.starts, words.ends - 2, words.ends - 1):
        shapes = (shapes << 8) | char_classes[offsets]
    repeat_flags = np.zeros(len(hashes), np.uint64)
    repeat_flags[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigram_starts, trigrams = runs(hashes, text_indices, 3)
    repeat_flags[
        trigram_starts[mark_duplicates(text_indices[trigram_starts], trigrams)]
    ] += 2
    length_buckets = np.log2(words.counts + 1).astype(np.uint64)

    def pack_keys(indices: np.ndarray, group: int, features: np.ndarray) -> np.ndarray:
        return (indices << hash_bits) | (
            mix64(features + np.uint64(group << 48)) >> (64 - hash_bits)
        ).view(np.int64)

    keys = np.concatenate(
        [
            pack_keys(text_indices, group, features)
            for group, features in enumerate((hashes, shapes, repeat_flags))
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    length_keys = pack_keys(np.arange(len(texts)), 3, length_buckets)
    insert_at = np.searchsorted(keys, length_keys)
    values = np.insert(
        np.sqrt(counts / words.counts[keys >> hash_bits]), insert_at, 1.0
    )
    keys = np.insert(keys, insert_at, length_keys)
    return (
        keys >> hash_bits,
        (keys & ((1 << hash_bits) - 1)).astype(np.int32),
        values.astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with one weight per hashed feature and ascending thresholds for grades 1 and up."""

    weights: np.ndarray
    thresholds: np.ndarray

    def merit(self, text: Column | str) -> Column:
        """Return the raw score: the weighted sum of the text's features. Null text is treated as empty."""
        weights = self.weights
        hash_bits = len(self.weights).bit_length() - 1

        @arrow_udf("double")
        def weighted_sum(texts: pa.Array) -> pa.Array:
            sums = [np.zeros(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                text_indices, feature_indices, values = _extract_features(
                    batch["text"], hash_bits
                )
                sums.append(
                    np.bincount(text_indices, weights[feature_indices] * values)
                )
            return pa.array(np.concatenate(sums))

        return weighted_sum(text)

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher, given the raw ``score``."""
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(
                f"The grade must be from 1 to {len(self.thresholds)}, not {grade}."
            )
        return 1 / (1 + exp(float(self.thresholds[grade - 1]) - score))


def _sample_rated_documents(
    documents: DataFrame,
    ratings: DataFrame,
    hash_bits: int,
    max_ratings: int,
    max_features: int,
) -> pa.Table:
    def featurize(batch: pa.RecordBatch) -> Columns:
        text_indices, feature_indices, values = _extract_features(
            batch["text"], hash_bits
        )
        features = {
            "slots": build_list_array(text_indices, len(batch), feature_indices),
            "values": build_list_array(text_indices, len(batch), values),
        }
        return {"draw": batch["draw"], "grade": batch["grade"], **features}

    matched_ratings = ratings.join(select_id_and_text(documents), "doc_id", "left_semi")
    sampled_ratings = (
        matched_ratings.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "grade")
        .limit(max_ratings)
    )
    rated_documents = select_id_and_text(documents).join(
        broadcast(sampled_ratings), "doc_id"
    )
    sample = checkpoint(
        map_slices(
            rated_documents,
            "draw long, grade int, slots array<int>, values array<float>",
            featurize,
        )
    )
    feature_counts = (
        sample.groupBy("draw")
        .agg(F.sum(array_size("slots")).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = feature_counts["draw"].to_numpy()[
        np.cumsum(feature_counts["size"].to_numpy()) > max_features
    ]
    return (
        sample.where(col("draw") < int(over_limit[0])) if len(over_limit) else sample
    ).toArrow()


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert ``steps`` (the first threshold followed by log increments) to ascending thresholds."""
    return np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))


def ordinal_loss(
    scores: np.ndarray, grades: np.ndarray, steps: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``grades`` and its gradients w.r.t. ``scores`` and threshold ``steps``."""
    cutpoints = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor))
    grad_lower = sigmoid(lower) + 1 / gap_factor - 1
    grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
    grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints)) + np.bincount(
        grades + 1, grad_upper, len(cutpoints)
    )
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(steps[1:])]
    )
    return loss, -(grad_lower + grad_upper), grad_steps


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    hash_bits: int = 16,
    l2_penalty: float = 0.3,
    max_ratings: int = 10_000,
    max_features: int = 5_000_000,
) -> QualityModel:
    """Fit the model on ``ratings``, which has a ``doc_id`` and an integer ``grade`` from 0 (worst) to ``grades - 1``.

    Training data is sampled by a hash of the id and capped at ``max_ratings`` ratings and
    ``max_features`` non-zero features (eight bytes each). ``l2_penalty`` regularizes the
    ``2 ** hash_bits`` weights. Ratings that are null, out of range or have no matching document are
    ignored; multiple ratings of one document all count. With no valid ratings, all grades are equally likely.
    """
    if grades < 2:
        raise ValueError("A rating scale needs at least two grades.")
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("int"))
        .dropna()
        .where(col("grade").between(0, grades - 1))
    )
    batches = [
        (batch["grade"].to_numpy(), batch["slots"].value_lengths().to_numpy())
        + (batch["slots"].flatten().to_numpy(), batch["values"].flatten().to_numpy())
        for batch in _sample_rated_documents(
            documents, valid_ratings, hash_bits, max_ratings, max_features
        ).to_batches(1_000)
        if len(batch)
    ]
    if not batches:
        warnings.warn(
            "No rated document is in the sample, so the quality model grades all texts alike.",
            stacklevel=2,
        )
    num_weights = 1 << hash_bits

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_weights]
        steps = params[num_weights:]
        # One featureless pseudo-observation per grade keeps the thresholds finite if a grade never occurs.
        loss, _, grad_steps = ordinal_loss(np.zeros(grades), np.arange(grades), steps)
        loss = loss + l2_penalty * (weights @ weights) / 2
        grad_weights = l2_penalty * weights
        for labels, feature_counts, feature_indices, values in batches:
            scores = np.add.reduceat(
                weights[feature_indices] * values,
                np.cumsum(feature_counts) - feature_counts,
            )
            batch_loss, grad_scores, batch_grad_steps = ordinal_loss(
                scores, labels, steps
            )
            np.add.at(
                grad_weights,
                feature_indices,
                np.repeat(grad_scores, feature_counts) * values,
            )
            loss = loss + batch_loss
            grad_steps = grad_steps + batch_grad_steps
        return loss, np.concatenate([grad_weights, grad_steps])

    fitted_params = minimise(objective, np.zeros(num_weights + grades - 1), steps=60)
    return QualityModel(
        fitted_params[:num_weights], _steps_to_thresholds(fitted_params[num_weights:])
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least ``min_probability``.
    Null text is treated as empty. Duplicate rows and rows with a null id are graded normally.
    """
    score = col("merit")
    expected_grade = sum(
        model.tail_probability(score, grade + 1)
        for grade in range(len(model.thresholds))
    )
    tail_probability = model.tail_probability(score, min_grade)
    return (
        select_id_and_text(documents)
        .select("doc_id", model.merit("text").alias("merit"))
        .select(
            "doc_id",
            expected_grade.alias("expected_grade"),
            tail_probability.alias("tail_probability"),
        )
        .withColumn("kept", col("tail_probability") >= min_probability)
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, preserving all columns. Does not shuffle."""
    return documents.where(
        model.tail_probability(model.merit("text"), min_grade) >= min_probability
    )
