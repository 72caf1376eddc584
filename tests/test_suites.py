"""Tests for paginated test suites, keyed by identifier name, and the datasets that reference them."""

import gzip
import json
import random
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sequence, spark_partition_id

from gapsmith.operators import suites
from gapsmith.operators.mapping import NAME_KEY, TEST_KEY, get_mapped_tests
from gapsmith.plans.build import build_dataset
from gapsmith.queries import dataset as queries
from gapsmith.sources.store import read_published
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    mapping_row,
    repo_row,
    rows,
    make_input_df,
)


def sort_tests(tests):
    return sorted(
        tests, key=lambda test: [(text is not None, text or "") for text in test]
    )


@pytest.mark.parametrize("page_size", [1, 7, 1000])
def test_paginated_and_merged_suites_match_python_sort(spark, page_size):
    rng = random.Random(2)
    texts = [None, "", "a", "B", "é", "\uffff", "🙂"]
    records = [
        mapping_row(
            i,
            import_name=name,
            test_filepath=rng.choice(texts),
            test_name=rng.choice(texts),
        )
        for i, name in enumerate(["hot"] * 200 + ["warm"] * 8 + ["cold"] * 3)
    ]
    records += [mapping_row(999, import_name="repeated")] * 20
    expected = defaultdict(set)
    for record in records:
        expected[record["import_name"]].add(tuple(record[name] for name in TEST_KEY))
    pages_df = suites.suite_pages(
        get_mapped_tests(make_input_df(spark, "identifier_tests", records)), page_size
    )

    def get_tests(row):
        return [tuple(test.values()) for test in row["tests"]]

    actual = sorted(
        (*tuple(row.values())[2:6], get_tests(row)) for row in rows(pages_df)
    )
    assert actual == [
        (
            name,
            start // page_size,
            -(-len(tests) // page_size),
            len(tests),
            sort_tests(tests)[start : start + page_size],
        )
        for name, tests in sorted(expected.items())
        for start in range(0, len(tests), page_size)
    ]
    merged = sorted(
        (row["import_name"], get_tests(row), row["test_count"])
        for row in rows(suites.merge_suite_pages(pages_df))
    )
    assert merged == [
        (name, sort_tests(tests), len(tests))
        for name, tests in sorted(expected.items())
    ]


def test_hot_key_with_million_tests_is_sorted_across_partitions(spark):
    pairs_df = spark.range(1_000_000).selectExpr(
        "1L AS repo_id",
        "'a.ts' AS import_filepath",
        "'helper' AS import_name",
        "'a.test.ts' AS test_filepath",
        "lpad(id * 7919 % 1000000, 6, '0') AS test_name",
    )
    test_numbers = col("tests.test_name").cast("array<int>")
    matches_expected = test_numbers == sequence(
        col("page_no") * 1000, col("page_no") * 1000 + 999
    )
    pages = rows(
        suites.suite_pages(pairs_df).select(
            "page_no", matches_expected.alias("is_right"), spark_partition_id()
        )
    )
    assert sorted(page["page_no"] for page in pages) == list(range(1000)) and all(
        page["is_right"] for page in pages
    )
    assert len({page["SPARK_PARTITION_ID()"] for page in pages}) >= 4


def make_same_name_mappings(spark, count):
    """Return mapping and repo DataFrames for ``count`` identifiers that share a name, plus one with another name.

    Each same-name identifier has a distinct body and maps to its own test in one of two test files.
    """
    records = [
        mapping_row(
            i,
            f"{{ run({i:04}); }}",
            import_name="f",
            test_filepath=f"{i % 2}.ts",
            test_name=f"case {i:04}",
        )
        for i in range(count)
    ]
    records += [
        mapping_row(-1, test_filepath="0.ts", test_name="case 0000"),
        mapping_row(-1, test_filepath=None),
    ]
    return make_input_df(spark, "identifier_tests", records), make_input_df(
        spark, "repos", [repo_row(1)]
    )


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shared")
    return (
        build_dataset(
            *make_same_name_mappings(spark, 100), str(output_dir), shared_tests=True
        ).rows,
        output_dir,
    )


def test_shared_tests_resolve_to_default_dataset(spark, shared, tmp_path):
    dataset_df, output_dir = shared
    assert "tests" not in dataset_df.columns and set(NAME_KEY) <= set(
        dataset_df.columns
    )
    resolved_df = suites.with_tests(
        dataset_df, read_published(spark, f"{output_dir}/suites")
    )
    assert_same_rows(
        rows(resolved_df),
        rows(build_dataset(*make_same_name_mappings(spark, 100), str(tmp_path)).rows),
    )


def test_shared_tests_dataset_grows_linearly_with_same_name_identifiers(
    spark, shared, tmp_path
):
    def get_csv_bytes(output_dir):
        decompressed_bytes = sum(
            len(gzip.decompress(file.read_bytes()))
            for file in Path(output_dir).glob("*_csv/*/*.csv.gz")
        )
        return decompressed_bytes + sum(
            file.stat().st_size for file in Path(output_dir).glob("*_csv/*/*.csv")
        )

    assert (
        build_dataset(
            *make_same_name_mappings(spark, 1600), str(tmp_path), shared_tests=True
        ).figures["rows"]
        == 3202
    )
    assert read_published(spark, f"{tmp_path}/suites").count() == 3
    assert 12 < get_csv_bytes(tmp_path) / get_csv_bytes(shared[1]) < 17


def test_verification_plan_matches_hand_computed_counts(spark, shared):
    dataset_df, output_dir = shared
    plan_df = suites.build_verification_plan(
        dataset_df, read_published(spark, f"{output_dir}/suites")
    )
    # Every identifier has two datapoints, and both names share the first test of 0.ts.
    expected = {(1, "0.ts", 50, 2, 202), (1, "1.ts", 50, 1, 200), (1, None, 1, 1, 2)}
    assert {tuple(row.values()) for row in rows(plan_df)} == expected


def test_verification_plan_salts_only_later_pages_and_counts_names_once(
    spark, shared, monkeypatch
):
    salted_dfs, original_join = [], suites.salted_join
    monkeypatch.setattr(
        suites,
        "salted_join",
        lambda df, *args: salted_dfs.append(df) or original_join(df, *args),
    )
    plan_df = suites.build_verification_plan(
        shared[0],
        suites.suite_pages(
            get_mapped_tests(make_same_name_mappings(spark, 100)[0]), 30
        ),
    )
    expected = {(1, "0.ts", 50, 2, 202), (1, "1.ts", 50, 1, 200), (1, None, 1, 1, 2)}
    assert {tuple(row.values()) for row in rows(plan_df)} == expected
    assert sorted(page["page_no"] for df in salted_dfs for page in rows(df)) == [
        1,
        2,
        3,
    ]


def test_shared_tests_dataset_is_compressed(shared):
    footers = [pq.read_metadata(path) for path in shared[1].glob("dataset/*/part-*")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert {path.suffix for path in shared[1].glob("dataset_csv/*/part-*")} == {".gz"}


def test_suites_csv_export_is_gzipped_and_complete(spark, shared):
    files = list(shared[1].glob("suites_csv/*/part-*"))
    assert {file.suffix for file in files} == {".gz"}
    pages_df = pd.concat(map(pd.read_csv, files))
    expected = {
        page["import_name"]: page["tests"]
        for page in rows(read_published(spark, f"{shared[1]}/suites"))
    }
    assert (
        dict(zip(pages_df["import_name"], map(json.loads, pages_df["tests"])))
        == expected
    )


def test_identifiers_from_same_source_file_compress_together(spark, tmp_path):
    # Synthetic files: eight functions after a random hex comment, which only compresses well against a copy of itself.
    rng, records = random.Random(5), []
    definitions = [f"function f{i}() {{ run(); }}" for i in range(8)]
    for file_no in range(10):
        comment = f"// {rng.randbytes(10_000).hex()}\n"
        records += [
            mapping_row(
                8 * file_no + i,
                header=f"function f{i}() ",
                import_filepath=f"{file_no}.ts",
                file_prefix_to_identifier=comment + "".join(definitions[:i]),
                file_suffix_to_identifier="".join(definitions[i + 1 :]),
            )
            for i in range(8)
        ]
    inputs = make_input_df(
        spark, "identifier_tests", rng.sample(records, 80)
    ), make_input_df(spark, "repos", [repo_row(1)])
    assert (
        build_dataset(*inputs, str(tmp_path), shared_tests=True).figures["rows"] == 160
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("dataset/*/part-*"))
        < 2 * 10 * 10_000
    )


def test_verification_plan_writes_fewer_bytes_than_datapoint_code(
    spark, tmp_path, monkeypatch
):
    prefix = "".join(
        f"import {{ part{i} }} from './parts/part{i}';\n" for i in range(1_000)
    )
    mapping_records = [
        mapping_row(i, file_prefix_to_identifier=prefix) for i in range(20)
    ]
    for name, records in {
        "identifier_tests": mapping_records,
        "repos": [repo_row(1)],
    }.items():
        pq.write_table(make_arrow_table(name, records), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(queries, "work_folder", lambda *_: str(tmp_path / "out"))
    assert queries.verification_plan(spark, str(tmp_path)).collect() == [
        (1, "a.test.ts", 1, 20, 40)
    ]
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.glob("out/**/part-*"))
        < 40 * len(prefix) / 2
    )
