"""Tests that skew handling preserves results and that physical plans scale to large inputs."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from gapsmith.operators import skew, suites
from gapsmith.operators.mapping import get_mapped_tests
from gapsmith.operators.numbering import with_positions
from gapsmith.plans import build
from gapsmith.queries import corpus, dataset, evaluation
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    mapping_row,
    repo_row,
    rows,
    make_input_df,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df, column):
    """Count the exchanges that include ``column``. A plan that has already run would list each exchange twice."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def two_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    return spark.range(2000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id % 50, 0)) AS key"
    )


def test_lookup_join_respects_broadcast_threshold(spark, skewed, request):
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS value")
    expected = rows(skewed.join(lookup_df, "key", "left"))
    broadcast_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    request.getfixturevalue("no_broadcasts")
    shuffled_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"])
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert_same_rows(rows(broadcast_df), expected)
    assert_same_rows(rows(shuffled_df), expected)
    assert (
        shuffled_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_salted_join_merges_partial_rows_in_one_shuffle(spark, skewed, no_broadcasts):
    df = skewed.selectExpr("*", "hex(id) AS wide", "-id AS slim")
    lookup_df = spark.range(30).selectExpr("id AS key")
    partial_df = (
        df.drop("slim")
        .union(df.drop("slim"))
        .unionByName(df.drop("wide"), allowMissingColumns=True)
    )
    joined_df = skew.salted_join(
        partial_df, lookup_df, ["key"], ["id"], "inner", in_parts=True
    )
    assert count_shuffles(joined_df, "wide") == 1
    assert_same_rows(rows(joined_df), rows(df.join(lookup_df, "key")))


@pytest.mark.parametrize("shared_tests", [False, True])
def test_build_shuffles_file_contents_once(
    spark, tmp_path, monkeypatch, no_broadcasts, shared_tests
):
    written_dfs = []

    def spy_on(write):
        return lambda df, *args: written_dfs.append(df) or write(df, *args)

    for name in ("staged", "write_result"):
        monkeypatch.setattr(build, name, spy_on(getattr(build, name)))
    mapping_df = make_input_df(
        spark, "identifier_tests", [mapping_row(1), mapping_row(2)]
    )
    build.build_dataset(
        mapping_df,
        make_input_df(spark, "repos", [repo_row(1)]),
        str(tmp_path),
        shared_tests=shared_tests,
    )
    assert sum(count_shuffles(df, "file_prefix") for df in written_dfs) == 1


@pytest.mark.parametrize("shared_tests", [False, True])
def test_build_sort_partitions_scale_with_code_size(
    spark, tmp_path, monkeypatch, two_partitions, shared_tests
):
    plans = {}

    def spy_on(write):
        def wrapper(df, path, *args):
            plans[path.rpartition("/")[2]] = get_executed_plan(df)
            return write(df, path, *args)

        return wrapper

    for name in ("staged", "write_result"):
        monkeypatch.setattr(build, name, spy_on(getattr(build, name)))
    # 10 MB of code in 150 MB of highly compressible files.
    text_columns = {
        "identifier_body_content": lit("{ run(); /*" + "x" * 5_000 + "*/ }"),
        "file_prefix_to_identifier": repeat(lit("\n"), 70_000),
    }
    mapping_df = (
        make_input_df(spark, "identifier_tests", [mapping_row(i) for i in range(2_000)])
        .repartition(8)
        .withColumns(text_columns)
    )
    repos_df = make_input_df(spark, "repos", [repo_row(1)])
    assert (
        build.build_dataset(
            mapping_df, repos_df, str(tmp_path), shared_tests=shared_tests
        ).figures["rows"]
        == 4_000
    )
    for step in ("cuts", "dataset"):
        assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plans[step]) == ["3"]
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("dataset/*/part-*")
    ]
    assert len(row_counts) == 3 and max(row_counts) < 2_000


def test_token_sort_partitions_scale_with_input_size(spark, tmp_path, two_partitions):
    # Synthetic bodies, padded with comments of random hex digits to produce about 20 MB of files.
    rng = random.Random(1)
    folder = tmp_path / "odd name 100%" / "identifier_tests.parquet"
    folder.mkdir(parents=True)
    for i in range(100):
        record = mapping_row(i, f"{{ run(); /*{rng.randbytes(50_000).hex()}*/ }}")
        pq.write_table(
            make_arrow_table("identifier_tests", [record]),
            folder / f"{i}.parquet",
            compression="none",
        )
    calls_df = dataset.call_spans(spark, str(folder.parent))
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(calls_df)
    ) == ["3"]
    assert [call["span_text"] for call in rows(calls_df)] == ["run()"] * 100


def test_size_buckets_split_only_hot_keys(skewed):
    sized_df = skewed.withColumn("size", lit(3))
    bucketed_df = skew.with_size_buckets(sized_df, ["key"], ["id"], "size", 300)
    assert_same_rows(rows(bucketed_df.drop("bundle")), rows(sized_df))
    buckets = rows(bucketed_df.groupBy("key", "bundle").count())
    assert Counter(bucket["key"] for bucket in buckets) == {
        0: 10,
        None: 1,
        **dict.fromkeys(range(1, 50), 1),
    }
    assert max(bucket["count"] for bucket in buckets) < 150


def test_small_suites_are_deduplicated_and_aggregated_in_one_shuffle(spark):
    names = [None, "", "a"]
    records = [
        mapping_row(i, import_name=f"f{i % 2_000}", test_name=names[i % 3])
        for i in range(18_000)
    ]
    pages_df = suites.suite_pages(
        get_mapped_tests(make_input_df(spark, "identifier_tests", records))
    )
    assert get_executed_plan(pages_df).count("- Exchange ") == 1
    actual = [
        (page["test_count"], [test["test_name"] for test in page["tests"]])
        for page in rows(pages_df)
    ]
    assert actual == [(3, names)] * 2_000


def test_tiled_join_and_group_size_match_plain_join_and_count(skewed, no_broadcasts):
    right_df = skewed.where("id BETWEEN 980 AND 1020").withColumnRenamed(
        "id", "other_id"
    )
    assert_same_rows(
        rows(skew.tiled_join(skewed, right_df, ["key"], ["id"], ["other_id"])),
        rows(skewed.join(right_df, "key")),
    )
    expected_df = skewed.join(skewed.groupBy("key").count(), "key")
    assert_same_rows(
        rows(skew.with_group_size(skewed, ["key"], ["id"], "count")), rows(expected_df)
    )


def test_positions_are_consecutive_within_each_group(skewed):
    numbered_df = with_positions(
        skewed.dropna().selectExpr("key", "-id AS id"), ["id"], ["key"]
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    groups = {}
    for row in rows(numbered_df.orderBy("id")):
        groups.setdefault(row["key"], []).append((row["position"], row["group_rows"]))
    assert len(groups) == 50
    assert all(
        group == [(i, len(group)) for i in range(len(group))]
        for group in groups.values()
    )


@pytest.mark.parametrize(
    ("query", "exchanges"),
    [
        (corpus.java_invocations, 1),
        (corpus.java_methods, 1),
        (corpus.file_capture_positions, 2),
        (dataset.call_spans, 1),
        (dataset.span_tree, 1),
        (dataset.weighted_strategy_fim, 1),
    ],
)
def test_tokens_and_spans_are_never_shuffled(spark, small_tables, query, exchanges):
    plan = get_executed_plan(query(spark, small_tables))
    assert len(re.findall(r"- Exchange ", plan)) == exchanges
    # The only generator allowed before the shuffle computes each row's fingerprint and adds no rows.
    assert not re.search(
        r"Generate (?!inline\(array\(struct\(fingerprint,)",
        plan[plan.index("- Exchange ") :],
    )


def test_java_analysis_uses_no_python_udfs(spark, small_tables):
    assert "Python" not in get_executed_plan(
        corpus.java_invocations(spark, small_tables)
    )


def test_scoring_prunes_prefix_columns_and_ranks_before_shuffle(spark, small_tables):
    plan = get_executed_plan(evaluation.weakest_repos(spark, small_tables))
    assert "prefix#" not in plan and "context_items" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
