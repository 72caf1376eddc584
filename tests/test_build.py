"""Tests for dataset builds, incremental refresh and oracle evaluation."""

from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pandas as pd
import pytest

from gapsmith.operators.suites import with_tests
from gapsmith.plans import build, ingest
from gapsmith.plans.refresh import IncrementalDataset
from gapsmith.sources.csv import CSV
from gapsmith.sources.store import (
    list_committed_parts,
    get_published_path,
    read_published,
)
from tests.support import assert_same_rows, mapping_row, repo_row, rows, make_input_df

MAPPING = [
    *(mapping_row(i, "{ " + "x" * i + '("é,"); }') for i in range(1, 26)),
    mapping_row(
        30,
        "{\r\n a = 1\n if (a) {}\n function g() {}\n}",
        repo_id=2,
        import_name="g",
        test_name="b",
    ),
    mapping_row(
        29,
        "{\r\n a = 1\n if (a) {}\n function g() {}\n}",
        repo_id=2,
        import_name="g",
        test_name=None,
    ),
    mapping_row(31, "{ cut(", repo_id=2),
    mapping_row(
        32,
        repo_id=2,
        file_prefix_to_identifier="p" * 130_000,
        file_suffix_to_identifier="s" * 90_000,
    ),
    mapping_row(40, is_valid=None),
    mapping_row(41, identifier_content=None),
    mapping_row(42, import_name=None),
    mapping_row(43, repo_id=3),
    mapping_row(44, repo_id=9),
]
REPOS = [repo_row(1), repo_row(2), repo_row(3, checkout_entries=["a", "b"])]
CUT_COLUMNS = (
    "identifier_id",
    "kind",
    "strategy",
    "prefix",
    "middle",
    "suffix",
    "tests",
)


@pytest.fixture(scope="module")
def inputs(spark):
    return make_input_df(spark, "identifier_tests", MAPPING), make_input_df(
        spark, "repos", REPOS
    )


@pytest.fixture(scope="module")
def built(inputs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("build"))
    return build.build_dataset(*inputs, output_dir), output_dir


def quantile(sorted_values, q):
    position = Fraction(q) * (len(sorted_values) - 1)
    lower = sorted_values[int(position)]
    upper = sorted_values[min(int(position) + 1, len(sorted_values) - 1)]
    return lower + (upper - lower) * (position % 1)


def test_dataset_contains_all_datapoints_with_tests_and_repo_metadata(built):
    result, _ = built
    records = rows(result.rows)
    assert Counter(row["kind"] for row in records) == {
        "random": 28,
        "call": 26,
        "assignment": 1,
        "if": 1,
        "function": 1,
    }
    (row,) = (row for row in records if row["kind"] == "if")
    assert (row["identifier_id"], row["middle"], row["commit_hash"]) == (
        29,
        "if (a) {}",
        "c0ffee",
    )
    assert row["repo_url"] == "https://code.example/2.git"
    assert [test["test_name"] for test in row["tests"]] == [None, "b"]
    assert result.figures == {
        "rows": 57,
        "rejected_rows": 5,
        "identifiers": 28,
        "broken": 1,
    }


def test_middle_length_is_null_for_outliers_per_repo_and_kind(built):
    records = rows(built[0].rows)
    lengths_by_group = defaultdict(list)
    for row in records:
        lengths_by_group[row["repo_id"], row["kind"]].append(len(row["middle"]))
    for row in records:
        lengths = sorted(lengths_by_group[row["repo_id"], row["kind"]])
        length = len(row["middle"])
        in_range = quantile(lengths, "0.05") <= length <= quantile(lengths, "0.95")
        assert row["middle_length"] == (length if in_range else None)
    assert any(row["middle_length"] is None for row in records)


def test_rejected_rows_have_reasons(spark, built):
    rejected = {
        row["map_id"]: row["reason"]
        for row in rows(read_published(spark, f"{built[1]}/rejected_rows"))
    }
    assert rejected == {
        40: "invalid",
        41: "incomplete",
        42: "unnamed",
        43: "several_repos",
        44: "unknown_repo",
    }


def test_csv_export_can_be_loaded_for_evaluation(spark, built, tmp_path):
    result, output_dir = built
    loaded_df = ingest.open_dataset(
        spark,
        get_published_path(spark, f"{output_dir}/dataset_csv"),
        str(tmp_path),
        csv=True,
    )
    columns = ("import_name", "strategy", "prefix", "middle", "suffix")
    expected = [
        {column: row[column] or None for column in columns} for row in rows(result.rows)
    ]
    assert_same_rows(rows(loaded_df.select(*columns)), expected)


def test_build_from_csv_matches_dataframe_build_and_drops_outliers(
    inputs, built, tmp_path
):
    mapping_df, repos_df = inputs
    CSV.write(mapping_df.union(mapping_df), str(tmp_path / "mapping"))
    result = build.build_dataset(
        str(tmp_path / "mapping"), repos_df, str(tmp_path / "out"), drop_outliers=True
    )
    assert_same_rows(
        rows(result.rows), rows(built[0].rows.where("middle_length IS NOT NULL"))
    )


def test_oracle_evaluation_reconciles_row_counts_and_skips_completed_stages(
    spark, inputs, built
):
    _, output_dir = built
    report = rows(build.run_oracle_evaluation(*inputs, output_dir))
    counts = {(row["repo_id"], row["kind"]): tuple(row.values())[2:] for row in report}
    assert counts[1, "call"] == (25, 0, 0, 25)
    assert counts[1, "random"] == (25, 25, 0, 0)
    assert counts[2, "call"] == (1, 0, 1, 0)
    assert all(total == sum(subtotals) for total, *subtotals in counts.values())
    assert_same_rows(rows(build.run_oracle_evaluation(*inputs, output_dir)), report)
    assert [
        len(list_committed_parts(spark, f"{output_dir}/{stage}"))
        for stage in ("dataset", "results")
    ] == [1, 1]


def test_incremental_refresh_matches_full_build(spark, built, tmp_path):
    late_ids = {1, 29}
    first_batch_df = make_input_df(
        spark,
        "identifier_tests",
        [
            row
            for row in MAPPING
            if row["map_id"] not in late_ids and row["map_id"] < 43
        ],
    )
    second_batch_df = make_input_df(
        spark,
        "identifier_tests",
        [row for row in MAPPING if row["map_id"] in {*late_ids, 2}],
    )
    dataset = IncrementalDataset(spark, str(tmp_path))
    dataset.merge(first_batch_df, "first")
    dataset.merge(second_batch_df, "second")
    dataset.merge(second_batch_df, "second")
    changes = {
        row["identifier_id"]: tuple(row.values())[4:] for row in rows(dataset.changes())
    }
    assert len(changes) == 28
    assert (changes[1], changes[2], changes[29]) == (
        ("inserted", 2, 1),
        ("unchanged", 2, 1),
        ("updated", 4, 2),
    )
    dataset.merge(second_batch_df, "under-another-label")
    assert_same_rows(
        rows(dataset.datapoints().select(*CUT_COLUMNS)),
        rows(built[0].rows.select(*CUT_COLUMNS)),
    )
    joined_df = with_tests(dataset.datapoints(shared_tests=True), dataset.suite_pages())
    assert_same_rows(rows(joined_df), rows(dataset.datapoints()))


def test_write_spans_stores_spans_and_counts_malformed_code(inputs, tmp_path):
    result = build.store_spans(inputs[0], str(tmp_path))
    assert result.figures == {"rows": 30, "broken": 1}
    assert rows(result.rows.where("identifier_id = 31")) == [
        {
            "identifier_id": 31,
            "calls": [],
            "assignments": [],
            "functions": [],
            "ifs": [],
        }
    ]


def test_csv_export_is_compressed_and_preserves_prefixes(built):
    result, output_dir = built
    files = list(Path(output_dir).glob("dataset_csv/*/part-*"))
    prefixes = pd.concat(
        pd.read_csv(file, dtype=str, keep_default_na=False) for file in files
    )["prefix"]
    assert sorted(prefixes) == sorted(row["prefix"] for row in rows(result.rows))
    assert sum(file.stat().st_size for file in files) < sum(map(len, prefixes)) / 4
