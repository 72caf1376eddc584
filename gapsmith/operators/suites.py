"""Build test suites: the sorted, distinct tests that exercise each imported name.

One helper may be exercised by millions of tests, so suites are split into numbered, fixed-size pages.
Pages can be stored, joined and read without a whole suite having to fit in one task. ``merge_suite_pages``
combines them for callers that need a single array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gapsmith.operators.mapping import NAME_KEY, TEST_KEY
from gapsmith.operators.numbering import with_positions
from gapsmith.operators.skew import salted_join
from gapsmith.session import checkpoint_with_metric, staged

PAGE_SIZE = 1_000
# Broadcast up to this many skewed name hashes (tens of megabytes); use a shuffle join above that.
_MAX_BROADCAST_NAMES = 1_000_000


def _sorted_tests() -> Column:
    return sort_array(collect_set(struct(*TEST_KEY))).alias("tests")


def _build_single_pages(pairs: DataFrame) -> DataFrame:
    suites = (
        pairs.groupBy(*NAME_KEY)
        .agg(_sorted_tests())
        .withColumn("test_count", size("tests").cast("long"))
    )
    return suites.select(
        *NAME_KEY,
        lit(0).alias("page_no"),
        lit(1).alias("page_count"),
        "test_count",
        "tests",
    )


def _paginate_by_range(pairs: DataFrame, page_size: int) -> DataFrame:
    page_no = floor(col("position") / page_size).cast("int").alias("page_no")
    page_count = ceil(col("group_rows") / page_size).cast("int").alias("page_count")
    numbered_pairs = with_positions(staged(pairs, "crowded-suites"), TEST_KEY, NAME_KEY)
    test_count = col("group_rows").alias("test_count")
    return numbered_pairs.groupBy(*NAME_KEY, page_no, page_count, test_count).agg(
        _sorted_tests()
    )


def suite_pages(pairs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Deduplicate name-test ``pairs`` and return up to ``page_size`` ``tests`` per name and zero-based ``page_no``.

    Tests are sorted by path and name, nulls first, and only a suite's last page may be partial. Each page
    also has the ``page_count`` and ``test_count`` of its suite. Tests of names that may need more than
    one page are range-partitioned across tasks; all other names use a single aggregation.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one test.")
    pairs, name_hash = pairs.select(*NAME_KEY, *TEST_KEY), xxhash64(*NAME_KEY)
    counts = pairs.groupBy(name_hash.alias("crowded")).count()
    hot_keys, key_count = checkpoint_with_metric(
        counts.where(col("count") > page_size).drop("count"), count("*")
    )
    if not key_count:
        return _build_single_pages(pairs)
    hot_keys = broadcast(hot_keys) if key_count <= _MAX_BROADCAST_NAMES else hot_keys
    unskewed, skewed = (
        pairs.join(hot_keys, name_hash == col("crowded"), how)
        for how in ("anti", "semi")
    )
    return _build_single_pages(unskewed).union(
        _paginate_by_range(skewed.distinct(), page_size)
    )


def merge_suite_pages(pages: DataFrame) -> DataFrame:
    """Return all ``tests`` for each name as a single array, along with the ``test_count``.

    Only multi-page suites are shuffled. Their pages are concatenated in order without re-sorting the tests.
    """
    sorted_pages = array_sort(
        collect_list(struct("page_no", "tests")), lambda a, b: a.page_no - b.page_no
    )
    is_single_page = col("page_count") == 1
    merged = (
        pages.where(~is_single_page)
        .groupBy(*NAME_KEY, "test_count")
        .agg(flatten(sorted_pages.tests).alias("tests"))
    )
    return (
        pages.where(is_single_page)
        .select(*NAME_KEY, "tests", "test_count")
        .unionByName(merged)
    )


def with_tests(datapoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the full ``tests`` array to ``datapoints``, merging only the suites they reference."""
    referenced_pages = pages.join(
        datapoints.select(*NAME_KEY).distinct(), list(NAME_KEY), "semi"
    )
    joined = salted_join(
        datapoints,
        merge_suite_pages(referenced_pages),
        NAME_KEY,
        ["identifier_id"],
        will_grow=True,
    )
    return joined.select(*datapoints.columns, "tests")


def build_verification_plan(datapoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Count distinct ``tests``, and the ``names`` and ``datapoints`` they verify, per repository and test file.

    Verifying completions by execution costs one run of the file per datapoint. Datapoints are pre-aggregated
    by name before the join to suites, so the work is linear in both inputs even when many share a name.
    Each name has exactly one first page, so only the later pages of large suites need a salted join.
    """
    file_key = ["repo_id", "test_filepath"]
    counts = datapoints.groupBy(*NAME_KEY).agg(count("*").alias("datapoints"))
    is_first_page = col("page_no") == 0
    later_pages = salted_join(
        pages.where(~is_first_page), counts, NAME_KEY, ["page_no"], "inner"
    )
    pairs = (
        pages.where(is_first_page)
        .join(counts, list(NAME_KEY))
        .unionByName(later_pages)
        .select("*", inline("tests"))
    )
    test_counts = (
        pairs.select("repo_id", *TEST_KEY)
        .distinct()
        .groupBy(*file_key)
        .agg(count("*").alias("tests"))
    )
    return (
        pairs.select(*NAME_KEY, "test_filepath", "datapoints")
        .distinct()
        .unionByName(test_counts, allowMissingColumns=True)
        .groupBy(*file_key)
        .agg(F.sum("tests"), count("datapoints"), F.sum("datapoints"))
        .toDF(*file_key, "tests", "names", "datapoints")
    )
