"""Call and inheritance graphs for Java classes, resolved by name within each package."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from gapsmith.operators.java import CLASS_KEY, METHOD_KEY, PACKAGE_KEY
from gapsmith.operators.skew import (
    lookup_join,
    salted_join,
    tiled_join,
    with_group_size,
)
from gapsmith.session import checkpoint, checkpoint_with_metric, staged, work_folder
from gapsmith.sources.store import ChangeLog

METHOD_NAME_KEY = (*PACKAGE_KEY, "method_name")


def map_methods_to_tests(methods: DataFrame) -> DataFrame:
    """Pair each non-test method with every test in the same package that calls it, matching by name."""
    methods = checkpoint(methods)
    test_key = [f"test_{name}" for name in METHOD_KEY]
    test_calls = (
        methods.where("is_test")
        .withColumnsRenamed(
            {**dict(zip(METHOD_KEY, test_key)), "method_name": "test_name"}
        )
        .withColumn("method_name", explode("invocations"))
        .groupBy(*test_key, "test_name", *METHOD_NAME_KEY)
        .agg(count("*").cast("int").alias("calls"))
    )
    non_test_methods = methods.where(~col("is_test")).select(
        *METHOD_KEY, *METHOD_NAME_KEY
    )
    pairs = tiled_join(
        test_calls, non_test_methods, METHOD_NAME_KEY, test_key, METHOD_KEY
    )
    return pairs.select(*test_key, *METHOD_KEY, "test_name", "method_name", "calls")


def _find_shortest_distances(
    calls: list[dict], sources: list[dict]
) -> list[tuple[str, int]]:
    """Return the shortest call distance to each name reachable from ``sources``, which carry initial distances."""
    callees = defaultdict(list)
    for call in calls:
        callees[call["method_name"]].append(call["callee"])
    distances = {}
    queue = sorted((source["distance"], source["method_name"]) for source in sources)
    while queue:
        distance, name = heapq.heappop(queue)
        if name not in distances:
            distances[name] = distance
            for callee in callees[name]:
                heapq.heappush(queue, (distance + 1, callee))
    return list(distances.items())


def _build_call_blocks(methods: DataFrame, calls_per_block: int) -> DataFrame:
    """Hash-partition each package's caller-callee name pairs by file into blocks of distinct ``calls``."""
    calls = methods.select(
        "file_id",
        *METHOD_NAME_KEY,
        explode(array_distinct("invocations")).alias("callee"),
    )
    block_id = pmod(xxhash64("file_id"), ceil(col("size") / calls_per_block))
    return (
        with_group_size(calls, PACKAGE_KEY, ["file_id"], "size")
        .groupBy(*PACKAGE_KEY, block_id.alias("block"))
        .agg(collect_set(struct("method_name", "callee")).alias("calls"))
    )


def _compute_name_distances(directly_tested: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the shortest call distance from a test to each method name, starting from ``directly_tested``.

    Each iteration fully traverses every block with pending updates and propagates only the names whose
    distance decreased. The iteration count depends on how often a path crosses blocks, not on its length.
    """

    @arrow_udf("array<struct<method_name: string, distance: int>>")
    def search_blocks(calls: pa.Array, sources: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"method_name": pa.string(), "distance": pa.int32()})
        )
        return pa.array(
            [
                _find_shortest_distances(block_calls.as_py(), block_sources.as_py())
                for block_calls, block_sources in zip(calls, sources)
            ],
            result_type,
        )

    def get_min_distances(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(*METHOD_NAME_KEY).agg(F.min("distance").alias(output_column))

    spark = directly_tested.sparkSession
    block_key = [*PACKAGE_KEY, "block"]
    callers = blocks.select(
        *block_key, explode(array_distinct("calls.method_name")).alias("method_name")
    )
    updates = directly_tested.withColumns(
        {"distance": lit(1), "found_in": lit(-1).cast("long")}
    )
    change_log = ChangeLog(spark, work_folder(spark, "distances"), updates.schema)
    while True:
        change_log.append(updates)
        frontier, active_block_count = checkpoint_with_metric(
            callers.join(
                change_log.rows(change_log.parts()[-1:]), list(METHOD_NAME_KEY)
            )
            .where(col("block") != col("found_in"))
            .groupBy(*block_key)
            .agg(collect_list(struct("method_name", "distance")).alias("entries")),
            count("*"),
        )
        if not active_block_count:
            return get_min_distances(change_log.rows(), "distance")
        updates = (
            lookup_join(blocks, frontier, block_key, block_key, "inner")
            .select(*block_key, inline(search_blocks("calls", "entries")))
            .groupBy(*METHOD_NAME_KEY)
            .agg(
                F.min("distance").alias("distance"),
                min_by("block", "distance").alias("found_in"),
            )
            .join(
                get_min_distances(change_log.rows(), "known"),
                list(METHOD_NAME_KEY),
                "left",
            )
            .where(isnull("known") | (col("distance") < col("known")))
            .drop("known")
        )


def compute_test_distances(
    methods: DataFrame, calls_per_block: int = 100_000
) -> DataFrame:
    """Compute each method's shortest call distance from a test, or null if it is unreachable.

    A call resolves to all methods with that name, so the graph has one node per name. Each package is
    partitioned into blocks of about ``calls_per_block`` calls, and no task holds more than one block.
    """
    methods = checkpoint(methods)
    directly_tested = (
        methods.where("is_test")
        .select(*PACKAGE_KEY, explode("invocations").alias("method_name"))
        .distinct()
    )
    blocks = staged(
        _build_call_blocks(methods.where(~col("is_test")), calls_per_block), "calls"
    )
    distance = when(col("is_test"), 0).otherwise(col("distance")).alias("distance")
    method_distances = salted_join(
        methods,
        _compute_name_distances(directly_tested, blocks),
        METHOD_NAME_KEY,
        METHOD_KEY,
    )
    return method_distances.select(*METHOD_KEY, "method_name", distance)


def _ancestor_chain_columns(
    ancestor_id: Column, depth: Column, method_count: Column, root_name: Column
) -> list[Column]:
    """Build the columns of a chain ending at ``ancestor_id``; ``root_name`` is set once it reaches a root class."""
    return [
        ancestor_id.alias("top"),
        depth.alias("depth"),
        method_count.alias("inherited_methods"),
        root_name.alias("root_name"),
    ]


def _resolve_direct_parents(classes: DataFrame) -> DataFrame:
    class_id = struct(*CLASS_KEY).alias("class_id")
    candidates = classes.groupBy(
        *PACKAGE_KEY, col("class_name").alias("parent_name")
    ).agg(F.min(struct(class_id, "methods")).alias("parent"))
    parent = col("parent")
    return salted_join(
        classes, candidates, [*PACKAGE_KEY, "parent_name"], CLASS_KEY
    ).select(
        class_id,
        "class_name",
        *_ancestor_chain_columns(
            parent.class_id,
            parent.isNotNull().cast("int"),
            coalesce(parent.methods, lit(0)),
            when(parent.isNull(), col("class_name")),
        ),
    )


def resolve_class_hierarchy(classes: DataFrame) -> DataFrame:
    """Resolve each class's root, inheritance ``depth`` and number of inherited methods.

    Uses pointer jumping: each iteration joins every unresolved chain to the chain of its furthest
    known ancestor, doubling its length, so depth d takes about log2(d) iterations. If an iteration
    resolves no chains, the remaining ones lead into cycles.
    """
    unresolved_metric = count_if(isnull("root_name"))
    chains, unresolved_count = checkpoint_with_metric(
        _resolve_direct_parents(checkpoint(classes)), unresolved_metric
    )
    while unresolved_count:
        ancestor_chains = chains.select(
            col("class_id").alias("top"), struct(*chains.columns).alias("above")
        )
        ancestor = col("above")
        extended = salted_join(
            chains.where(isnull("root_name")), ancestor_chains, ["top"], ["class_id"]
        ).select(
            "class_id",
            "class_name",
            *_ancestor_chain_columns(
                ancestor.top,
                col("depth") + ancestor.depth,
                col("inherited_methods") + ancestor.inherited_methods,
                ancestor.root_name,
            ),
        )
        previous_count = unresolved_count
        chains, unresolved_count = checkpoint_with_metric(
            chains.where(isnotnull("root_name")).union(extended), unresolved_metric
        )
        if unresolved_count == previous_count:
            break
    has_root = isnotnull("root_name")
    hierarchy_columns = (
        when(has_root, col(name)).alias(name)
        for name in ("depth", "root_name", "inherited_methods")
    )
    return chains.select("class_id.*", "class_name", *hierarchy_columns)
