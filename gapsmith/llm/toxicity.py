"""Detects toxic passages as the maximal scoring segments of a text's word log-odds.

Words are scored by log-odds under a Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' words",
2008), and all maximal segments are found in a single pass (Ruzzo and Tompa, 1999). The top segment score
of a clean text follows an extreme value distribution (Karlin and Altschul, 1990), which gives each
passage a length-adjusted p-value. This avoids flagging texts as toxic just because they are long.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    rint,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.text import or_empty_string
from gapsmith.llm.batches import (
    Columns,
    build_list_array,
    map_slices,
    to_signed,
    to_unsigned,
)
from gapsmith.llm.documents import BROADCAST_ROWS, select_id_and_text
from gapsmith.llm.numerics import minimise, sigmoid
from gapsmith.llm.sieve import build_bloom_filter
from gapsmith.llm.words import WordBatch, mark_duplicates, split_words
from gapsmith.operators.skew import broadcast_if_small
from gapsmith.session import checkpoint, checkpoint_with_metric, staged

# Prefixes of these byte lengths also count as tokens, so rare inflections share the evidence for their stem.
_STEM_BYTES = (4, 6)
_FOLDS = 4
# Tasks hold this many token scores in memory, so frequent tokens are never used as join keys.
_FREQUENT_TOKENS = 500_000
# The extreme value distribution models segment scores above this threshold. The rest have zero surprisal.
_TAIL_START = 0.5


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal scoring segment, in linear time.

    ``positive_steps`` lists each position with a positive score, and the cumulative score before and after it.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    for position, sum_before, sum_after in positive_steps:
        first, lower_idx = position, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= sum_before:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= sum_after:
                break
            first, _, sum_before, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, position, sum_before, sum_after, lower_idx))
    return [
        (first, last, sum_after - sum_before)
        for first, last, sum_before, sum_after, _ in stack
    ]


def _tokens(words: WordBatch) -> list[np.ndarray]:
    """Return the word hashes, followed by the stem hashes for each stem length."""
    return [
        words.hashes(),
        *(words.hashes(size) + np.uint64(size) for size in _STEM_BYTES),
    ]


def _distinct_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``_tokens`` hashes, deduplicated within each text, and their text indices."""
    words = split_words(texts, beyond_ascii=True)
    tokens = np.concatenate(_tokens(words))
    text_indices = np.tile(words.owners, 1 + len(_STEM_BYTES))
    is_first = ~mark_duplicates(text_indices, tokens)
    return tokens[is_first], text_indices[is_first]


def _with_rare_scores(texts: DataFrame, rare_scores: DataFrame) -> DataFrame:
    """Add a ``rare`` column listing each text's tokens found in ``rare_scores``, with their scores."""
    bloom_filter = build_bloom_filter(rare_scores, "token")

    def find_candidate_tokens(batch: pa.RecordBatch) -> Columns:
        tokens, text_indices = _distinct_tokens(batch["text"])
        candidates = bloom_filter.passing(tokens)
        return {
            "row": batch["row"].take(text_indices[candidates]),
            "token": to_signed(tokens[candidates]),
        }

    indexed = staged(texts.withColumn("row", monotonically_increasing_id()), "texts")
    matches = map_slices(indexed, "row long, token long", find_candidate_tokens).join(
        rare_scores, "token"
    )
    return indexed.join(
        matches.groupBy("row").agg(
            collect_list(struct("token", "scores")).alias("rare")
        ),
        "row",
        "left",
    )


def _build_score_table(
    tokens: pa.Array, scores: pa.ListArray
) -> tuple[pd.Index, np.ndarray]:
    """Build an index of distinct ``tokens`` and their score matrix, with a final zero row for unknown tokens."""
    unique_tokens, first_idx = np.unique(to_unsigned(tokens), return_index=True)
    return pd.Index(unique_tokens), np.pad(
        scores.flatten().to_numpy().reshape(-1, _FOLDS + 1)[first_idx], ((0, 1), (0, 0))
    )


@dataclass(frozen=True)
class Lexicon:
    """The ``scores`` of each ``token`` that indicates toxicity, and a negative default (``drift``) for the rest.

    Both have one value per held-out fold, plus a final one fitted on all labels. The ``frequent`` tokens are
    serialized with the tasks. Any remaining tokens stay in the ``rare`` DataFrame and are looked up with a join.
    """

    frequent: tuple[pd.Index, np.ndarray]
    rare: DataFrame | None
    drift: np.ndarray

    def scan(self, texts: DataFrame, keep: str) -> DataFrame:
        """Return ``n_words`` and ``segments`` for each ``text``, using the scores for its ``fold``.

        The column named by ``keep`` is passed through.
        """
        frequent = self.frequent
        drift = self.drift
        has_rare = self.rare is not None
        texts = _with_rare_scores(texts, self.rare) if has_rare else texts

        def find_segments(batch: pa.RecordBatch) -> Columns:
            words = split_words(batch["text"], beyond_ascii=True)
            folds = batch["fold"].to_numpy()[words.owners]
            tables = (
                [frequent, _build_score_table(*batch["rare"].flatten().flatten())]
                if has_rare
                else [frequent]
            )
            token_scores = (
                scores[index.get_indexer(hashes), folds]
                for hashes in _tokens(words)
                for index, scores in tables
            )
            word_scores = np.max(list(token_scores), axis=0)
            totals = np.cumsum(np.where(word_scores > 0, word_scores, drift[folds]))
            positive_idx = np.flatnonzero(word_scores > 0)
            raw_segments = []
            for idx in np.split(
                positive_idx, np.flatnonzero(np.diff(words.owners[positive_idx])) + 1
            ):
                raw_segments += maximal_segments(
                    zip(
                        idx.tolist(),
                        (totals[idx] - word_scores[idx]).tolist(),
                        totals[idx].tolist(),
                    )
                )
            first_idx, last_idx, log_odds = np.reshape(raw_segments, (-1, 3)).T
            first_idx = first_idx.astype(np.int64)
            last_idx = last_idx.astype(np.int64)
            segments = build_list_array(
                words.owners[first_idx],
                len(batch),
                {**words.byte_ranges(first_idx, last_idx), "log_odds": log_odds},
            )
            return {keep: batch[keep], "n_words": words.counts, "segments": segments}

        segment_type = "struct<start_byte: long, end_byte: long, log_odds: double>"
        return map_slices(
            texts,
            f"{keep} long, n_words long, segments array<{segment_type}>",
            find_segments,
        )


def _fit_lexicon(labelled: DataFrame, prior: float, caution: float) -> Lexicon:
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        tokens, text_indices = _distinct_tokens(batch["text"])
        codes, unique_tokens = pd.factorize(tokens)
        col_idx = (batch["toxic"].to_numpy() * _FOLDS + batch["fold"].to_numpy())[
            text_indices
        ]
        counts = np.bincount(
            col_idx * len(unique_tokens) + codes,
            minlength=len(count_cols) * len(unique_tokens),
        )
        return {
            "token": to_signed(unique_tokens),
            **dict(zip(count_cols, counts.reshape(len(count_cols), -1))),
        }

    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    schema = ", ".join(["token long", *(f"{name} int" for name in count_cols)])
    counts = staged(
        map_slices(labelled, schema, count_tokens).groupBy("token").agg(*sum_exprs),
        "word-counts",
    )

    def sum_out_of_fold(fold_counts: Sequence) -> list[tuple]:
        """Return the (clean, toxic) totals with each fold held out, followed by the totals over all folds."""
        clean = fold_counts[:_FOLDS]
        toxic = fold_counts[_FOLDS:]
        return [
            (sum(clean) - c, sum(toxic) - t) for c, t in [*zip(clean, toxic), (0, 0)]
        ]

    def score_token(
        class_counts: Sequence[Column], class_totals: Sequence[int]
    ) -> Column:
        clean, toxic = (
            count + prior * total / sum(class_totals)
            for count, total in zip(class_counts, class_totals)
        )
        lower_bound = (
            log(toxic / class_totals[1])
            - log(clean / class_totals[0])
            - caution * sqrt(1 / clean + 1 / toxic)
        )
        # Quantize to multiples of a power of two so that sums are exact and scores do not depend on batching.
        return rint(greatest(lower_bound, lit(0.0)) * 2**20) / 2**20

    totals = np.array(sum_out_of_fold(counts.agg(*sum_exprs).first())) + 1
    token_counts = sum_out_of_fold([*map(col, count_cols)])
    scored = counts.select(
        "*",
        evaluate_once(scores=array(*map(score_token, token_counts, totals.tolist()))),
    )
    toxic_tokens, n_toxic_tokens = checkpoint_with_metric(
        scored.where(array_max("scores") > 0), F.count("*")
    )
    covered_counts = (
        when(col("scores")[fold] > 0, count)
        for fold, pair in enumerate(token_counts)
        for count in pair
    )
    covered_counts = toxic_tokens.agg(
        *(zeroifnull(F.sum(count)) for count in covered_counts)
    ).first()
    log_uncovered = np.log1p(-np.reshape(covered_counts, (-1, 2)) / totals)
    drift = (
        np.round(np.minimum(log_uncovered[:, 1] - log_uncovered[:, 0], -1e-3) * 2**20)
        / 2**20
    )
    frequency = sum(token_counts[-1])
    top_tokens = (
        toxic_tokens.select("token", "scores", frequency.alias("n"))
        .orderBy(desc("n"), "token")
        .limit(_FREQUENT_TOKENS)
    )
    tokens, scores, frequencies = (
        column.combine_chunks() for column in top_tokens.toArrow().columns
    )
    rare_tokens = (
        toxic_tokens.where(frequency <= frequencies[-1].as_py())
        if n_toxic_tokens > _FREQUENT_TOKENS
        else None
    )
    return Lexicon(_build_score_table(tokens, scores), rare_tokens, drift)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution in which clean text has ``rate * exp(-decay * s)`` segments per word scoring at least s."""

    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return the surprisal (negative log p-value) of a segment score in a clean text of ``n_words`` words."""
        log_expected = log(self.rate * n_words) - self.decay * log_odds
        return (
            when(log_odds <= _TAIL_START, 0.0)
            .when(log_expected < -30, -log_expected)
            .otherwise(-log(-expm1(-exp(log_expected))))
        )

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Return ``log1p`` of the total surprisal of all segments."""
        return log1p(
            aggregate(
                segments.log_odds,
                lit(0.0),
                lambda acc, score: acc + self.surprise(score, n_words),
            )
        )


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit by the peaks-over-threshold method, with one pseudo-observation at the theoretical decay of 1."""
    peaks = F.filter(col("segments.log_odds"), lambda score: score > _TAIL_START)
    excess = aggregate(peaks, lit(0.0), lambda acc, score: acc + score - _TAIL_START)
    totals = clean_df.agg(
        F.sum("n_words"), F.sum(array_size(peaks)), F.sum(excess)
    ).first()
    n_words, n_peaks, total_excess = ((value or 0) + 1 for value in totals)
    return ExtremeValueDistribution(
        n_peaks / n_words * math.exp(n_peaks / total_excess * _TAIL_START),
        n_peaks / total_excess,
    )


def _fit_logistic_calibration(evidence_df: DataFrame) -> np.ndarray:
    """Fit a logistic regression of the labels on binned evidence and return its intercept and slope."""
    bins = evidence_df.groupBy(F.round("evidence", 2), "toxic").count().collect()
    # Two pseudo-observations (clean with no evidence, toxic with strong evidence) keep the coefficients finite.
    bin_values, labels, counts = np.array([*sorted(bins), (0.0, 0, 1), (3.0, 1, 1)]).T
    design_matrix = np.column_stack([np.ones(len(bin_values)), bin_values])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights
        loss = (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + 0.05 * weights @ weights
        )
        return (
            loss,
            (counts * (sigmoid(logits) - labels)) @ design_matrix + 0.1 * weights,
        )

    return minimise(objective, np.zeros(2))


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution for clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, prior: float = 10.0, caution: float = 2.0
) -> ToxicityModel:
    """Fit a model on all documents with a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

    Words are deduplicated per text, and texts per label. Each word is smoothed with ``prior`` pseudocounts
    at even odds, and its log-odds are reduced by ``caution`` standard errors. Every word whose log-odds
    remain positive is scored, regardless of frequency. Calibration uses out-of-fold scores. A text with
    both labels counts in both classes. Other label values and labels without a matching document are
    ignored; if no labels remain, nothing is classified as toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    labelled = staged(
        select_id_and_text(documents)
        .join(broadcast_if_small(valid_labels, BROADCAST_ROWS), "doc_id")
        .select(or_empty_string("text").alias("text"), "toxic")
        .distinct()
        .withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS))),
        "labelled",
    )
    lexicon = _fit_lexicon(labelled, prior, caution)
    segments_df = checkpoint(lexicon.scan(labelled, "toxic"))
    null_dist = _fit_extreme_value_distribution(segments_df.where("toxic = 0"))
    evidence = null_dist.evidence(col("segments"), col("n_words"))
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_calibration(
            segments_df.select(evidence.alias("evidence"), "toxic")
        ).tolist(),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and toxic ``passages``.

    Passages are all segments with a ``p_value`` of at most ``max_p_value``, in order, with their byte
    ranges. Null or empty texts have no passages and get the zero-evidence score. Duplicate rows and rows
    with a null ID are scored normally. Ties between overlapping segments go to the shortest. No shuffle
    occurs unless the lexicon is too large to serialize with a task.
    """
    segments = col("segments")
    n_words = col("n_words")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.law.surprise(segment.log_odds, n_words))
        )

    score = 1 / (
        1 + exp(-model.intercept - model.slope * model.law.evidence(segments, n_words))
    )
    passages = F.filter(
        transform(segments, with_p_value),
        lambda segment: segment.p_value <= max_p_value,
    )
    segments_df = model.lexicon.scan(
        select_id_and_text(documents).withColumn("fold", lit(_FOLDS)), "doc_id"
    )
    return segments_df.select(
        "doc_id", score.alias("score"), passages.alias("passages")
    )
