"""Cluster near-duplicate documents and keep one document per cluster.

Identical shingle sets are deduplicated first. An LSH forest generates candidate pairs from the rest, and
every match is verified on the full sets. Text is shuffled only for documents that have candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, greatest

from gapsmith.llm.batches import Columns, map_slices
from gapsmith.llm.components import connected_components, with_component
from gapsmith.llm.crowds import find_dense_cluster_links
from gapsmith.llm.documents import (
    BROADCAST_ROWS,
    wrap_documents,
    select_id_and_text,
    unwrap_documents,
)
from gapsmith.llm.lsh_forest import (
    find_candidate_pairs,
    compute_minhash_signatures,
    tree_count,
)
from gapsmith.llm.shingles import SimilarityThreshold
from gapsmith.llm.words import mark_duplicates
from gapsmith.operators.skew import broadcast_if_small, lookup_join
from gapsmith.session import checkpoint, checkpoint_with_metric, staged

# Number of top candidates to verify per component in each round. Most remaining pairs then become redundant.
_WAVES = (2, 32)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityThreshold
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Columns:
        left = resemblance.sets(batch["left"])
        right = resemblance.sets(batch["right"])
        row_ids = np.concatenate([left.owners, right.owners])
        overlap = np.bincount(
            row_ids[
                mark_duplicates(row_ids, np.concatenate([left.hashes, right.hashes]))
            ],
            minlength=len(batch),
        )
        is_match = resemblance.links(overlap, left.sizes, right.sizes)
        return {"a": batch["a"].filter(is_match), "b": batch["b"].filter(is_match)}

    text_pairs = pairs.join(texts.toDF("a", "left"), "a").join(
        texts.toDF("b", "right"), "b"
    )
    return map_slices(text_pairs, "a long, b long", verify_batch)


def _link_candidates(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Verify the top candidates and return their components, plus unverified pairs that could still merge two."""
    components = pairs.select("a", "b").limit(0).toDF("node", "component")
    pending = pairs.withColumns({"of_a": col("a"), "of_b": col("b")})
    rank = F.row_number().over(
        Window.partitionBy(greatest("of_a", "of_b")).orderBy(desc("affinity"), "a", "b")
    )
    for top_k in _WAVES:
        top_pairs = checkpoint(
            pending.withColumn("rank", rank)
            .where(col("rank") <= top_k)
            .select("a", "b")
        )
        components = connected_components(
            components.union(_verify_pairs(top_pairs, texts, resemblance))
        )
        unverified = pending.select("a", "b", "affinity").join(
            top_pairs, ["a", "b"], "left_anti"
        )
        labeled = with_component(
            with_component(unverified, components, "a", "of_a"), components, "b", "of_b"
        )
        pending, n_pending = checkpoint_with_metric(
            labeled.where("of_a != of_b"), count("*")
        )
        if not n_pending:
            break
    return components, pending.select("a", "b")


def _link_unresolved_regions(overflow: DataFrame, components: DataFrame) -> DataFrame:
    """Return edges connecting the documents of each overflow region that still spans multiple components."""
    is_split = F.min("component") != F.max("component")
    regions = (
        with_component(overflow, components, "doc_id", "component")
        .groupBy("region")
        .agg(F.min("doc_id").alias("first"), is_split.alias("is_split"))
        .where("is_split")
        .drop("is_split")
    )
    return lookup_join(overflow, regions, ["region"], ["doc_id"], "inner").select(
        "doc_id", "first"
    )


def group_near_duplicates(
    documents: DataFrame,
    resemblance: SimilarityThreshold = SimilarityThreshold(),
    miss_probability: float = 1e-6,
    leaf_size: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its cluster) and ``kept``.

    There are no false positives. A pair exactly at the threshold is missed with ``miss_probability``, and more
    similar pairs far less often, regardless of cluster size; ``leaf_size`` affects only performance. Text that
    is null or has no words never matches. Rows that share an ID form one node, which can match on any of their
    texts. A row with a null ID has no component and is kept.
    """
    n_trees = tree_count(resemblance, miss_probability)
    signatures = staged(
        compute_minhash_signatures(select_id_and_text(documents), resemblance, n_trees),
        "signatures",
    )
    valid = signatures.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    by_digest = valid.groupBy("digest", "n_shingles", "signature")
    distinct = staged(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "sets",
    )
    canonical = distinct.where("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    exact_edges = lookup_join(
        valid.select("doc_id", "digest"), canonical, ["digest"], ["doc_id"], "inner"
    ).drop("digest")

    pairs, overflow = find_candidate_pairs(distinct, resemblance, n_trees, leaf_size)
    pairs = checkpoint(pairs)
    candidate_ids = pairs.select(explode(array("a", "b")).alias("doc_id")).union(
        overflow.select("doc_id")
    )
    candidate_ids = broadcast_if_small(
        checkpoint(candidate_ids.distinct()), BROADCAST_ROWS
    )
    texts = staged(
        select_id_and_text(documents)
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct(),
        "candidates",
    )
    components, unverified = _link_candidates(pairs, texts, resemblance)

    dense_clusters = connected_components(
        unverified.union(_link_unresolved_regions(overflow, components))
    ).toDF("doc_id", "crowd")
    members = with_component(dense_clusters, components, "doc_id", "component").join(
        texts, "doc_id"
    )
    members, n_members = checkpoint_with_metric(members, count("*"))
    edges = exact_edges.union(components)
    clusters = connected_components(
        edges.union(find_dense_cluster_links(members, resemblance))
        if n_members
        else edges
    )
    labeled = with_component(
        signatures.select("doc_id", "n_shingles"), clusters, "doc_id", "component_id"
    )
    return labeled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    If several kept rows share an ID, keep only the one whose text sorts first.
    """
    duplicates = checkpoint(
        group_near_duplicates(documents, resemblance)
        .groupBy("doc_id", "kept")
        .count()
        .where(col("doc_id").isNotNull() & (~col("kept") | (col("count") > 1)))
    )
    duplicates = broadcast_if_small(duplicates, BROADCAST_ROWS)
    wrapped = wrap_documents(documents, "doc_id")
    deduped = wrapped.join(duplicates, "doc_id", "left_anti")
    if not duplicates.where("kept").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("document.text")
        )
        duplicate_id_rows = wrapped.join(
            duplicates.where("kept"), "doc_id", "left_semi"
        )
        deduped = deduped.union(
            duplicate_id_rows.withColumn("place", row_number)
            .where("place = 1")
            .drop("place")
        )
    return unwrap_documents(deduped)
