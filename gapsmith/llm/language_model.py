"""Train a log-bilinear language model on a full corpus and score documents with it.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per text.
Every known word has a trained output embedding: frequent words have a dedicated one, and rare words use
one selected by hashing their suffix and full spelling. The network adjusts each word's add-one smoothed
count over the full training corpus. The counts stay in a Spark table that is joined at scoring time.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from gapsmith.llm.batches import (
    Columns,
    build_list_array,
    map_partitions,
    map_slices,
    to_signed,
    to_unsigned,
)
from gapsmith.llm.documents import select_id_and_text
from gapsmith.llm.log_bilinear import SIDE, LogBilinear
from gapsmith.llm.words import NON_SPACE, mix64, places, split_words, hash_with_group
from gapsmith.session import ensure_min_partitions, staged

_END_TOKEN_HASH = np.uint64(1)
# Tasks keep this many token counts in memory, so frequent tokens never become skewed join keys.
_FREQUENT_TOKENS = 250_000
_MIN_SHARDS = 8
_TOKENS_PER_SHARD = 2_000_000
_TOKENS_SHUFFLED = 150_000
_VALUES_PER_ROW = 2_048
_MERGED_AT_ONCE = 32
_SLICES_COUNTED = 32
_CELLS, _ENDING_BYTES = SIDE * SIDE, 3
_PART_SCHEMA = "task long, part int, tokens long, values binary"


@dataclass(frozen=True)
class TrainingSettings:
    """Network size and training hyperparameters. The ``vocabulary`` most frequent words get dedicated embeddings."""

    vocabulary: int = 8_192
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 2
    batch_tokens: int = 4_096
    learning_rate: float = 0.1
    phases: int = 3
    epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``counts`` of all tokens, their totals, and the most ``frequent`` tokens' counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: pd.Series
    network: LogBilinear
    weights: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's token hashes and the token count per text. A hash modulo ``_CELLS`` is the word's bucket."""
    words = split_words(texts, NON_SPACE)
    text_bytes = np.frombuffer(words.lower, np.uint8)
    suffixes = np.zeros(len(words.ends), np.uint64)
    for offset in range(1, _ENDING_BYTES + 1):
        suffixes = suffixes << 8 | text_bytes.take(
            np.maximum(words.ends - offset, words.starts)
        )
    row_mask = np.uint64(_CELLS - SIDE)
    hashes = words.hashes() & ~row_mask | mix64(suffixes) & row_mask
    return np.insert(hashes, np.cumsum(words.counts), _END_TOKEN_HASH), words.counts + 1


def _to_token_ids(
    hashes: np.ndarray, ranks: np.ndarray, network: LogBilinear
) -> np.ndarray:
    """Map vocabulary tokens to their rank, and all others (including rank -1) to vocabulary size plus hash bucket."""
    rare_id = network.start - 1
    return np.where(
        (ranks < 0) | (ranks >= rare_id), rare_id + to_signed(hashes % _CELLS), ranks
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hash_arrays in batched(
            (_tokens(batch["text"])[0] for batch in batches), _SLICES_COUNTED
        ):
            tokens, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            yield {"token": to_signed(tokens), "count": counts}

    return (
        map_partitions(texts, "token long, count long", count_partition)
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_top_counts(counts: DataFrame, top_k: int) -> pd.Series:
    """Return the ``top_k`` highest counts by token, using a histogram to filter out the rest before sorting."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) >= top_k
    ]
    candidates_df = counts.where(col("count") >= int(thresholds.max(initial=0)))
    top_counts = candidates_df.orderBy(desc("count"), "token").limit(top_k).toArrow()
    return pd.Series(top_counts["count"].to_numpy(), to_unsigned(top_counts["token"]))


def _weighted_mean(
    parts_df: DataFrame, n_tasks: int, fallback: np.ndarray
) -> np.ndarray:
    """Average the arrays from ``n_tasks`` tasks by tree aggregation, weighting each by its token count."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(float)
        weights = defaultdict(int)
        for batch in batches:
            keys = zip(batch["task"].to_pylist(), batch["part"].to_pylist())
            for key, n_tokens, values in zip(
                keys, batch["tokens"].to_pylist(), batch["values"]
            ):
                sums[key] += n_tokens * np.frombuffer(
                    values.as_py(), np.float32
                ).astype(np.float64)
                weights[key] += n_tokens
        for (task, part), n_tokens in weights.items():
            mean = (sums[task, part] / n_tokens).astype(np.float32)
            yield {
                "task": [task],
                "part": [part],
                "tokens": [n_tokens],
                "values": [mean.tobytes()],
            }

    while n_tasks > 1:
        regrouped_df = parts_df.withColumns(
            {"source": col("task"), "task": floor(col("task") / _MERGED_AT_ONCE)}
        )
        regrouped_df = regrouped_df.repartition("task", "part").sortWithinPartitions(
            "source"
        )
        parts_df, n_tasks = map_partitions(
            regrouped_df, _PART_SCHEMA, merge_partition
        ), math.ceil(n_tasks / _MERGED_AT_ONCE)
    mean_bytes = b"".join(
        values for _, values in sorted(parts_df.select("part", "values").collect())
    )
    return (
        np.frombuffer(mean_bytes, np.float32).reshape(fallback.shape)
        if mean_bytes
        else fallback
    )


def _shard_texts(
    texts: DataFrame,
    vocabulary: pd.Index,
    network: LogBilinear,
    n_phases: int,
    n_shards: int,
) -> DataFrame:
    """Stage each text once as token IDs (``numbers``), assigning its ``phase`` and ``shard`` by hash (``draw``)."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        hashes, doc_lengths = _tokens(batch["text"])
        token_ids = _to_token_ids(
            hashes, vocabulary.get_indexer(hashes), network
        ).astype(_token_id_dtype(network))
        return {
            "draw": batch["draw"],
            "numbers": [
                sequence.tobytes()
                for sequence in np.split(token_ids, np.cumsum(doc_lengths)[:-1])
            ],
        }

    encoded_df = map_slices(
        texts.withColumn("draw", xxhash64("doc_id", "text")),
        "draw long, numbers binary",
        encode_batch,
    )
    bucket = pmod("draw", lit(n_phases * n_shards))
    sharded_df = encoded_df.withColumns(
        {"phase": bucket % n_phases, "shard": floor(bucket / n_phases).cast("int")}
    )
    return staged(sharded_df, "token-numbers", ["phase"])


def _token_id_dtype(network: LogBilinear) -> np.dtype:
    return np.min_scalar_type(network.start + _CELLS)


def _iter_shuffle_buffers(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Yield buffers of consecutive texts whose tokens are shuffled together, independent of Spark batch boundaries."""
    buffer, n_tokens = [], 0
    for token_ids in texts:
        if n_tokens >= _TOKENS_SHUFFLED:
            yield buffer
            buffer, n_tokens = [], 0
        buffer.append(token_ids)
        n_tokens += len(token_ids)
    yield buffer


def _train_phase(
    texts: DataFrame,
    network: LogBilinear,
    state: np.ndarray,
    settings: TrainingSettings,
    number: int,
) -> DataFrame:
    """Train each shard on its sorted texts and return its updated ``state`` (embeddings and AdaGrad accumulators)."""
    rare_id = network.start - 1
    noise_samples = settings.noise_samples

    def train_shard(shard: int, shard_texts: Iterable[np.ndarray]) -> Iterator[Columns]:
        rng = np.random.default_rng([settings.seed, number, shard])
        tokens_seen = 0
        embeddings = np.ascontiguousarray(state[:, :-1])
        squared_grad_sums = state[:, -1].copy()
        for buffer in _iter_shuffle_buffers(shard_texts):
            token_ids = np.concatenate(buffer, dtype=np.int64)
            contexts = network.contexts(
                np.minimum(token_ids, rare_id), places(np.array([*map(len, buffer)]))
            )
            n_steps = math.ceil(len(token_ids) / settings.batch_tokens)
            tokens_seen = tokens_seen + len(token_ids)
            for batch_indexes in np.array_split(
                rng.permutation(len(token_ids)), n_steps
            ):
                targets = token_ids.take(batch_indexes)
                contrasts = network.contrasts(
                    np.minimum(targets, rare_id), noise_samples, rng
                )
                rare_contrasts = network.rare_contrasts(
                    targets[targets >= rare_id] - rare_id, noise_samples, rng
                )
                gradient = network.contrastive_gradient(
                    embeddings.ravel(),
                    contexts.take(batch_indexes, axis=0),
                    contrasts,
                    rare_contrasts,
                )
                gradient = gradient.reshape(embeddings.shape)
                squared_grad_sums += (
                    np.einsum("vd,vd->v", gradient, gradient) / settings.dimensions
                )
                embeddings -= (
                    gradient
                    * (settings.learning_rate / np.sqrt(squared_grad_sums))[:, None]
                )
        shard_state = np.column_stack([embeddings, squared_grad_sums]).ravel()
        for offset in range(0, len(shard_state), _VALUES_PER_ROW):
            values = shard_state[offset : offset + _VALUES_PER_ROW].tobytes()
            yield {
                "task": [shard],
                "part": [offset],
                "tokens": [tokens_seen],
                "values": [values],
            }

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["numbers"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from train_shard(
                shard,
                (
                    np.frombuffer(encoded_text.as_buffer(), _token_id_dtype(network))
                    for _, encoded_text in shard_rows
                ),
            )

    return map_partitions(texts, _PART_SCHEMA, train_partition)


def _count_rare_buckets(counts: DataFrame, vocab_counts: pd.Series) -> np.ndarray:
    """Sum add-one smoothed counts per hash bucket, excluding the words with dedicated embeddings (``vocab_counts``)."""
    bucket = pmod("token", lit(_CELLS)).alias("cell")
    bucket_sums = (
        counts.groupBy(bucket).agg(F.sum(col("count") + 1).alias("sum")).toArrow()
    )
    vocab_sums = np.bincount(
        to_signed(vocab_counts.index.to_numpy() % _CELLS), vocab_counts + 1, _CELLS
    )
    return (
        np.bincount(
            bucket_sums["cell"].to_numpy(), bucket_sums["sum"].to_numpy(), _CELLS
        )
        - vocab_sums
    )


def fit_language_model(
    documents_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Count all tokens in ``documents_df`` and train on all of them with noise-contrastive estimation.

    Each epoch is split into phases, and the shards' weights are averaged after each phase (McDonald, Hall
    and Mann, "Distributed training strategies for the structured perceptron", 2010). A large corpus gets one
    extra phase each time its size doubles. Texts are sharded and sorted by hash, so the model is independent
    of the cluster and the input partitioning. Null text is treated as empty, and rows are not deduplicated.
    If the input is empty, every token is unknown and has probability 1.
    """
    texts = ensure_min_partitions(select_id_and_text(documents_df))
    counts = staged(_count_tokens(texts), "token-counts")
    total_tokens, distinct_tokens = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent_counts = _get_top_counts(
        counts, max(_FREQUENT_TOKENS, settings.vocabulary)
    )
    vocab_counts = frequent_counts.iloc[: settings.vocabulary]
    class_counts = np.append(vocab_counts, total_tokens - vocab_counts.sum() + 1)
    network = LogBilinear(
        class_counts,
        settings.context,
        settings.dimensions,
        _count_rare_buckets(counts, vocab_counts),
    )
    embeddings = network.initial_weights(np.random.default_rng(settings.seed)).reshape(
        -1, settings.dimensions
    )
    state = np.pad(embeddings, ((0, 0), (0, 1)), constant_values=1)
    n_phases = max(settings.phases, (total_tokens // _TOKENS_PER_SHARD).bit_length())
    n_shards = max(_MIN_SHARDS, math.ceil(total_tokens / n_phases / _TOKENS_PER_SHARD))
    sharded_df = _shard_texts(texts, vocab_counts.index, network, n_phases, n_shards)
    for phase_number in range(settings.epochs * n_phases):
        phase_df = sharded_df.where(
            col("phase") == phase_number % n_phases
        ).repartitionById(n_shards, "shard")
        shard_states_df = _train_phase(
            phase_df.sortWithinPartitions("shard", "draw"),
            network,
            state,
            settings,
            phase_number,
        )
        state = _weighted_mean(shard_states_df, n_shards, state)
    return LanguageModel(
        counts,
        total_tokens,
        distinct_tokens,
        frequent_counts,
        network,
        state[:, :-1].ravel(),
    )


def score_likelihood(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and log10 probability under two models.

    ``score`` and ``perplexity`` come from the trained model, and ``base_score`` from an add-one smoothed
    unigram baseline. Both treat all unknown tokens as a single event. Null or empty text consists of just
    the end token. Duplicate rows and rows with a null ID are scored like any other.
    """
    frequent_counts = model.frequent
    network = model.network
    weights = model.weights
    rare_id = network.start - 1
    frequent_log_counts = np.log10(np.append(frequent_counts, 0) + 1)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        hashes, doc_lengths = _tokens(batch["text"])
        ranks = frequent_counts.index.get_indexer(hashes)
        doc_indexes = np.repeat(np.arange(len(batch)), doc_lengths)
        token_ids = _to_token_ids(hashes, ranks, network)
        class_ids = np.minimum(token_ids, rare_id)
        rare_indexes = np.flatnonzero(token_ids >= rare_id)
        contexts = network.contexts(class_ids, places(doc_lengths))
        rare_scores = np.zeros(len(class_ids))
        log_probs = network.log_probabilities(weights, contexts, class_ids)
        rare_scores[rare_indexes], log_normalizers = network.rare_scores(
            weights,
            contexts.take(rare_indexes, axis=0),
            token_ids[rare_indexes] - rare_id,
        )
        log_probs[rare_indexes] -= log_normalizers
        log_probs = log_probs / math.log(10)
        rare_scores = rare_scores / math.log(10)
        log_counts = frequent_log_counts.take(ranks)
        # Defer the remaining tokens to the join, which determines whether they are known and so have a count and embedding.
        lookup_indexes = np.flatnonzero(ranks < 0)
        group_ids, _ = pd.factorize(
            hash_with_group(doc_indexes[lookup_indexes], hashes[lookup_indexes])
        )
        first_indexes = lookup_indexes[
            np.flatnonzero(np.diff(np.maximum.accumulate(group_ids), prepend=-1))
        ]
        pending_lookups = {
            "token": to_signed(hashes[first_indexes]),
            "times": np.bincount(group_ids),
        }
        pending_lookups["fit"], rare_scores[lookup_indexes] = (
            np.bincount(group_ids, rare_scores[lookup_indexes]).astype(np.float32),
            0,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": doc_lengths,
            "n_known": np.bincount(doc_indexes[ranks >= 0], minlength=len(batch)),
            "n_rare": np.bincount(
                doc_indexes[class_ids == rare_id], minlength=len(batch)
            ),
            "base_score": np.bincount(doc_indexes, log_counts),
            "score": np.bincount(
                doc_indexes,
                log_probs + rare_scores + np.where(class_ids == rare_id, log_counts, 0),
            ),
            "others": build_list_array(
                doc_indexes[first_indexes], len(batch), pending_lookups
            ),
        }

    schema = (
        "doc_id long, n_tokens long, n_known long, n_rare long, base_score double, score double, "
        "others array<struct<token: long, times: long, fit: float>>"
    )
    partial_scores_df = map_slices(
        ensure_min_partitions(select_id_and_text(documents_df)), schema, score_batch
    )
    partial_scores_df = staged(
        partial_scores_df.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )
    lookup_scores_df = (
        partial_scores_df.select("row", inline("others"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.sum("times").alias("found"),
            F.sum(col("times") * log10(col("count") + 1)).alias("log_counts"),
            F.sum("fit").alias("fits"),
        )
    )
    total_mass = model.train_tokens + model.distinct_tokens + 1
    rare_mass = total_mass - int(frequent_counts.iloc[:rare_id].sum()) - rare_id
    n_tokens = col("n_tokens")
    log_counts = zeroifnull("log_counts")
    rare_scores = zeroifnull("fits")
    return (
        partial_scores_df.join(lookup_scores_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
            (col("base_score") + log_counts - n_tokens * math.log10(total_mass)).alias(
                "base_score"
            ),
            (
                col("score")
                + log_counts
                + rare_scores
                - col("n_rare") * math.log10(rare_mass)
            ).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -col("score") / n_tokens))
    )
