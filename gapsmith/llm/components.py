"""Connected components of an edge list, computed by repeatedly contracting size-bounded partitions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, pmod, xxhash64

from gapsmith.llm.batches import to_signed
from gapsmith.llm.words import mix64
from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint, checkpoint_with_metric


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the ``(left, right)`` edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = 500_000, level: int = 0
) -> DataFrame:
    """Label each ``node`` of an integer edge list with its ``component``, the smallest node it can reach.

    Edges are hashed into partitions of about ``links_per_task``, so no node or component has to fit in
    one task. Each partition contracts its local components to random roots. Roots that share a node form
    the edges of the next level, which has a constant fraction fewer nodes. The last level is a single partition.
    """
    edges, num_edges = checkpoint_with_metric(
        edges.toDF("a", "b").where("a != b").distinct(), count("*")
    )
    num_partitions = max(math.ceil(num_edges / links_per_task), 1)

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        ranks = (
            endpoints
            if num_partitions == 1
            else to_signed(mix64(mix64(endpoints.view(np.uint64)) + np.uint64(level)))
        )
        ranks, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = find_local_roots(len(ranks), *local_ids.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices][roots],
                "rank": ranks[roots],
            }
        )

    partitioned = edges.withColumn(
        "part", pmod(xxhash64("a", "b", lit(level)), lit(num_partitions))
    )
    local_roots = checkpoint(
        partitioned.groupBy("part").applyInArrow(
            contract_partition, "node long, root long, rank long"
        )
    )
    if num_partitions == 1:
        return local_roots.select("node", col("root").alias("component"))
    leaders = checkpoint(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("leader"))
    )
    contracted_edges = lookup_join(local_roots, leaders, ["node"], ["root"]).select(
        "root", "leader"
    )
    leader_components = connected_components(
        contracted_edges, links_per_task, level + 1
    ).toDF("leader", "top")
    labeled = lookup_join(leaders, leader_components, ["leader"], ["node"]).select(
        "node", coalesce("top", "leader").alias("top")
    )
    component_ids = labeled.groupBy("top").agg(F.min("node").alias("component"))
    return checkpoint(
        lookup_join(labeled, component_ids, ["top"], ["node"]).select(
            "node", "component"
        )
    )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``. An isolated node is its own component."""
    return df.join(components.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
