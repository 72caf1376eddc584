"""Generate near-duplicate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the corpus by a different rotation of the MinHash signatures, so documents with a long
common prefix are adjacent. Documents that share the first four min-hashes form a region (an LSH bucket).
The sort is range-partitioned, which spreads even the largest region across many tasks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from gapsmith.llm.batches import (
    Columns,
    build_list_array,
    map_partitions,
    map_slices,
    to_signed,
)
from gapsmith.llm.shingles import SimilarityThreshold
from gapsmith.llm.words import sizes_to_offsets, mix64
from gapsmith.session import checkpoint

# A signature is a list of bands, each packing four 16-bit min-hashes. Each tree sorts by three bands.
_REGION_DEPTH = 4
_LABEL_COLUMNS = ("region", "branch", "twig")


def tree_count(resemblance: SimilarityThreshold, miss_probability: float) -> int:
    """Return the number of trees needed so a pair at the threshold shares no region with at most ``miss_probability``."""
    tree_miss_prob = 1 - (resemblance.percent / 100) ** _REGION_DEPTH
    return max(
        math.ceil(math.log(miss_probability, tree_miss_prob)) if tree_miss_prob else 0,
        len(_LABEL_COLUMNS),
    )


def compute_minhash_signatures(
    texts: DataFrame, resemblance: SimilarityThreshold, n_trees: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""
    multipliers = (
        mix64(np.arange(1, n_trees * _REGION_DEPTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def minhash_batch(batch: pa.RecordBatch) -> Columns:
        shingles = resemblance.sets(batch["text"])
        nonempty = np.flatnonzero(shingles.sizes)
        starts = sizes_to_offsets(shingles.sizes)[nonempty]
        hashes32 = shingles.hashes.astype(np.uint32)
        minhashes = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        digests = np.column_stack(
            [
                np.add.reduceat(hashes, starts)
                for hashes in (shingles.hashes, mix64(shingles.hashes))
            ]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.sizes,
            "digest": build_list_array(
                np.repeat(nonempty, 2), len(batch), to_signed(digests.ravel())
            ),
            "signature": build_list_array(
                np.repeat(nonempty, n_trees),
                len(batch),
                to_signed(minhashes.astype(np.uint16).ravel()),
            ),
        }

    return map_slices(
        texts,
        "doc_id long, n_shingles long, digest array<long>, signature array<long>",
        minhash_batch,
    )


def _common_prefix_lengths(rows: np.ndarray, max_offset: int) -> list[np.ndarray]:
    """Return each row's common min-hash prefix length with the rows 1 to ``max_offset`` positions ahead."""
    minhashes = np.ascontiguousarray(rows[:, 1 : 1 + len(_LABEL_COLUMNS)], ">i8").view(
        ">u2"
    )
    matches_next = (minhashes[1:] == minhashes[:-1]) & (rows[1:, :1] == rows[:-1, :1])
    lengths = [np.logical_and.accumulate(matches_next, axis=1).sum(axis=1)]
    for offset in range(1, max_offset):
        lengths.append(np.minimum(lengths[-1][:-1], lengths[0][offset:]))
    return lengths


def _walk(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityThreshold, leaf_size: int
) -> Iterator[Columns]:
    """Yield a sorted partition's candidate pairs, and its overflow rows as (doc_id, region) pairs of depth 0."""

    def encode_overflow(rows: np.ndarray) -> Columns:
        return {
            "a": rows[:, -2],
            "b": rows[:, 1] + rows[:, 0],
            "depth": np.zeros(len(rows), np.int64),
        }

    rows, first_region = np.zeros((0, len(_LABEL_COLUMNS) + 3), np.int64), None
    for batch in batches:
        rows = np.vstack(
            [
                rows[-leaf_size:],
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        first_region = rows[0, :2] if first_region is None else first_region
        *neighbor_prefix_lens, overflow_prefix_lens = _common_prefix_lengths(
            rows, leaf_size
        )
        depths = np.full(len(rows), _REGION_DEPTH)
        for offset in range(leaf_size + 1):
            depth_slice = depths[offset : offset + len(overflow_prefix_lens)]
            np.maximum(depth_slice, overflow_prefix_lens + 1, out=depth_slice)
        ids, sizes = rows[:, -2], rows[:, -1]
        for offset, prefix_lens in enumerate(neighbor_prefix_lens, 1):
            idx = np.flatnonzero(
                prefix_lens
                >= (_REGION_DEPTH if offset == 1 else depths[: len(prefix_lens)])
            )
            idx = idx[
                resemblance.links(
                    np.minimum(sizes[idx], sizes[idx + offset]),
                    sizes[idx],
                    sizes[idx + offset],
                )
            ]
            pair_ids = np.sort([ids[idx], ids[idx + offset]], axis=0)
            yield {"a": pair_ids[0], "b": pair_ids[1], "depth": prefix_lens[idx]}
        yield encode_overflow(
            rows[(depths > _REGION_DEPTH) | (rows[:, :2] == first_region).all(axis=1)]
        )
    yield encode_overflow(rows[(rows[:, :2] == rows[-1:, :2]).all(axis=1)])


def find_candidate_pairs(
    signatures: DataFrame,
    resemblance: SimilarityThreshold,
    n_trees: int,
    leaf_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``, ``affinity``) and overflow rows (``doc_id``, ``region``).

    For each document, descend each tree until at most ``leaf_size`` documents share the prefix. Those
    documents and its two neighbors in the region are candidates, unless their set sizes rule out a match.
    Small regions are therefore covered exhaustively. A larger region, or one that may cross a partition
    boundary, is reported as overflow because it may contain matches that are not among the candidates.
    """
    tree = col("tree")
    sort_keys = [
        col("signature")[(tree + i) % n_trees].alias(name)
        for i, name in enumerate(_LABEL_COLUMNS)
    ]
    forest = (
        signatures.withColumn("tree", explode(sequence(lit(0), lit(n_trees - 1))))
        .select("tree", *sort_keys, "doc_id", "n_shingles")
        .orderBy("tree", *_LABEL_COLUMNS, "doc_id")
    )
    scan_partition = partial(_walk, resemblance=resemblance, leaf_size=leaf_size)
    scanned = checkpoint(
        map_partitions(forest, "a long, b long, depth int", scan_partition)
    )
    pairs = (
        scanned.where("depth > 0 AND a != b")
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("affinity"))
    )
    return pairs, scanned.where("depth = 0").select(
        col("a").alias("doc_id"), col("b").alias("region")
    )
