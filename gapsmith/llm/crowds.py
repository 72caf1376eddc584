"""Exact similarity search within dense document clusters that neighbour comparisons alone cannot resolve.

A prefix filter (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007) builds a posting list
of candidate documents for each rare shingle. Overlapping lists form a pool. Each pool is compared either list
by list or as a whole, whichever shuffles fewer bytes, using matrix products over size-bounded tiles. Each tile
returns only a spanning forest of the links it finds.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gapsmith.llm.batches import Columns, map_slices, to_signed, to_unsigned
from gapsmith.llm.components import connected_components, find_local_roots
from gapsmith.llm.shingles import SimilarityThreshold
from gapsmith.llm.words import places, hash_with_group
from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint

# Shingle order affects speed but not results. Ranking this many of the most frequent keeps the search fast.
_MAX_COMMON_SHINGLES = 1_000_000
_BLOCK_BYTES = 1 << 20
_BYTES_PER_DOCUMENT = 2_000
_MATRIX_COLUMNS = 4_096
_GROUP_KEYS = ("pool", "is_list", "group")


def _find_common_shingles(
    members: DataFrame, resemblance: SimilarityThreshold
) -> np.ndarray:
    """Return the shingles with the highest document frequency within their cluster, most frequent last."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = resemblance.sets(batch["text"])
        shingles, counts = np.unique(
            hash_with_group(
                batch["crowd"].to_numpy()[shingle_sets.owners], shingle_sets.hashes
            ),
            return_counts=True,
        )
        return {"shingle": to_signed(shingles), "holders": counts}

    counts = map_slices(members, "shingle long, holders long", count_shingles).groupBy(
        "shingle"
    )
    shared_shingles = counts.agg(F.sum("holders").alias("holders")).where("holders > 1")
    return to_unsigned(
        shared_shingles.orderBy(desc("holders"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()["shingle"]
    )[::-1]


def _build_posting_lists(
    members: DataFrame, resemblance: SimilarityThreshold
) -> DataFrame:
    """Return each ``doc_id`` in each distinct posting list (``group``), with one representative ``holder`` per list.

    Every similar pair appears together in some list. With shingles ordered from rare to common, the first one
    that two similar sets share is in the long prefix of both and in the short prefix of the smaller, and enough
    shingles follow it in both to meet the threshold.
    """
    common_shingles = pd.Index(_find_common_shingles(members, resemblance))
    percent = resemblance.percent

    def extract_prefixes(batch: pa.RecordBatch) -> Columns:
        doc_indices, hashes, sizes = resemblance.sets(batch["text"])
        shingles = hash_with_group(batch["crowd"].to_numpy()[doc_indices], hashes)
        shingles = shingles[
            np.lexsort((shingles, common_shingles.get_indexer(shingles), doc_indices))
        ]
        suffix_lengths = sizes[doc_indices] - places(sizes)
        in_long_prefix = 100 * suffix_lengths >= percent * sizes[doc_indices]
        in_short_prefix = (100 + percent) * suffix_lengths >= 2 * percent * sizes[
            doc_indices
        ]
        id_columns = {
            name: batch[name].take(doc_indices[in_long_prefix])
            for name in ("doc_id", "component")
        }
        shingle_columns = {
            "shingle": to_signed(shingles),
            "in_short": in_short_prefix,
            "size": sizes[doc_indices],
            "from_here": suffix_lengths,
        }
        return {
            **id_columns,
            **{
                name: values[in_long_prefix] for name, values in shingle_columns.items()
            },
        }

    schema = "doc_id long, component long, shingle long, in_short boolean, size long, from_here long"
    prefixes = checkpoint(map_slices(members, schema, extract_prefixes))
    may_link = bool_or("in_short") & (F.min("component") != F.max("component"))
    # Shingles with identical posting lists, such as those around one changed word, share one group.
    group_id = xxhash64(F.sum(xxhash64("doc_id").cast("decimal(38, 0)"))).alias("group")
    min_aggs = F.min("doc_id").alias("holder"), F.min("size").alias("smallest")
    shingles = prefixes.groupBy("shingle").agg(
        group_id, *min_aggs, may_link.alias("may_link")
    )
    postings = lookup_join(
        prefixes,
        shingles.where("may_link").drop("may_link"),
        ["shingle"],
        ["doc_id"],
        "inner",
    )
    can_meet_threshold = (100 + percent) * col("from_here") >= percent * (
        col("size") + col("smallest")
    )
    return checkpoint(
        postings.where(can_meet_threshold)
        .select("doc_id", "group", "holder")
        .distinct()
    )


def _plan_blocks(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Plan the block layout of each pool, either whole or per posting list, whichever shuffles fewer bytes."""
    doc_bytes = octet_length("text") + _BYTES_PER_DOCUMENT
    inner_bytes = when(F.max("size") > _BLOCK_BYTES, F.max("size")).otherwise(0)
    outer_bytes = when(count("*") > 1, F.sum("size") - inner_bytes).otherwise(0)
    inner_blocks = ceil(inner_bytes / _BLOCK_BYTES)
    outer_blocks = ceil(outer_bytes / _BLOCK_BYTES)
    layouts = checkpoint(
        groups.join(
            members.select("doc_id", "component", doc_bytes.alias("size")), "doc_id"
        )
        .groupBy(*_GROUP_KEYS, "component")
        .agg(F.sum("size").alias("size"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.max(struct("size", "component")).component.alias("largest"),
            inner_blocks.alias("inner_blocks"),
            outer_blocks.alias("outer_blocks"),
            (
                1.0 * inner_bytes * outer_blocks
                + 1.0 * outer_bytes * (inner_blocks + outer_blocks)
            ).alias("traffic"),
        )
        .where("outer_blocks > 0")
    )
    bytes_saved = F.sum(when(col("is_list"), -col("traffic")).otherwise(col("traffic")))
    strategies = layouts.groupBy("pool").agg((bytes_saved > 0).alias("is_list"))
    return lookup_join(
        layouts.drop("traffic"), strategies, ["pool", "is_list"], ["group"], "inner"
    )


def _assign_tiles(members: DataFrame, resemblance: SimilarityThreshold) -> DataFrame:
    """Replicate each document to every tile (pair of blocks) it belongs to, in each of its comparison groups.

    If a group's largest component exceeds one block, it gets dedicated blocks with negative ids, which are not
    compared with each other. A huge group of duplicates with a few outliers therefore costs only one pass.
    """
    posting_lists = _build_posting_lists(members, resemblance)
    pools = connected_components(posting_lists.select("doc_id", "holder")).toDF(
        "doc_id", "pool"
    )
    pool_groups = pools.withColumns({"is_list": lit(False), "group": col("pool")})
    groups = checkpoint(
        pool_groups.union(
            posting_lists.join(pools, "doc_id").select(
                "doc_id", "pool", lit(True), "group"
            )
        )
    )
    is_inner = (col("component") == col("largest")) & (col("inner_blocks") > 0)
    doc_hash = xxhash64("doc_id", "text")
    block = when(is_inner, -1 - pmod(doc_hash, "inner_blocks")).otherwise(
        pmod(doc_hash, "outer_blocks")
    )
    partner_blocks = sequence(
        when(is_inner, 0).otherwise(-col("inner_blocks")), col("outer_blocks") - 1
    )
    return (
        lookup_join(
            groups, _plan_blocks(groups, members), _GROUP_KEYS, ["doc_id"], "inner"
        )
        .join(members, "doc_id")
        .select(
            *_GROUP_KEYS,
            "component",
            "text",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "block": least("block", "partner"),
                "partner": greatest("block", "partner"),
            }
        )
    )


def _find_tile_links(tile: pa.Table, resemblance: SimilarityThreshold) -> pa.Table:
    doc_indices, hashes, sizes = resemblance.sets(tile["text"].combine_chunks())
    is_shared = pd.Index(hashes).duplicated(keep=False)
    doc_indices, (columns, shingles) = doc_indices[is_shared], pd.factorize(
        hashes[is_shared]
    )
    intersection_sizes = np.zeros((len(tile), len(tile)), np.int64)
    for start in range(0, len(shingles), _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(tile), min(_MATRIX_COLUMNS, len(shingles) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence[doc_indices[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    components, local_ids = np.unique(tile["component"].to_numpy(), return_inverse=True)
    left, right = np.nonzero(
        resemblance.links(intersection_sizes, sizes[:, None], sizes)
        & (local_ids[:, None] < local_ids)
    )
    roots = find_local_roots(len(components), local_ids[left], local_ids[right])
    is_merged = roots != np.arange(len(components))
    return pa.table({"a": components[is_merged], "b": components[roots[is_merged]]})


def find_dense_cluster_links(
    members: DataFrame, resemblance: SimilarityThreshold
) -> DataFrame:
    """Return pairs of components that transitively connect all similar documents within each dense cluster.

    ``members`` has each document's ``doc_id``, ``text``, ``crowd`` (cluster id) and current ``component``.
    The cost is quadratic only in documents that share a prefix shingle but remain in different components.
    """

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, resemblance)

    return (
        _assign_tiles(members, resemblance)
        .groupBy(*_GROUP_KEYS, "block", "partner")
        .applyInArrow(find_links, "a long, b long")
    )
