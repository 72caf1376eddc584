"""Tests that fill-in-the-middle cuts are valid for their strategy and sampled with the specified probabilities."""

import math
from collections import Counter

import pytest

from gapsmith.operators import datapoints, mapping
from gapsmith.queries import dataset
from tests.support import (
    assert_same_rows,
    mapping_row,
    rows,
    read_parquet_rows,
    make_input_df,
)

COPIES = 1500
FUNCTION = "function é(a) {\n  --𝒳²;\n\n  b() }"
BODY = "{ '🙂';\r\n  x = c(d());\n  if (e) {}\n  " + FUNCTION + "\n1\n2\n3\n}"
BEFORE, AFTER = "// ü\nfunction f() ", "\nend"


def make_identifiers_df(spark, records):
    return mapping.get_distinct_identifiers(
        make_input_df(spark, "identifier_tests", records)
    )


def make_mapping_copies(body, count=COPIES, first_id=0):
    return [
        mapping_row(
            first_id + i,
            body,
            file_prefix_to_identifier="// ü\n",
            file_suffix_to_identifier=AFTER,
        )
        for i in range(count)
    ]


def assert_share(count, total, probability):
    assert abs(count - total * probability) <= 4.5 * math.sqrt(
        total * probability * (1 - probability)
    )


@pytest.fixture(scope="module")
def cuts(spark):
    datapoint_rows = rows(
        datapoints.render_datapoints(
            datapoints.with_cuts(make_identifiers_df(spark, make_mapping_copies(BODY)))
        )
    )
    return {
        kind: [row for row in datapoint_rows if row["kind"] == kind]
        for kind in datapoints.KINDS
    }


@pytest.mark.parametrize("kind", ["call", "assignment", "if", "function"])
def test_prefix_middle_and_suffix_reconstruct_file(cuts, kind):
    assert len(cuts[kind]) == COPIES
    assert {row["prefix"] + row["middle"] + row["suffix"] for row in cuts[kind]} == {
        BEFORE + BODY + AFTER
    }


def test_spans_are_sampled_uniformly(cuts):
    span_counts = Counter(row["middle"] for row in cuts["call"])
    assert set(span_counts) == {"c(d())", "d()", "b()"}
    for count in span_counts.values():
        assert_share(count, COPIES, 1 / 3)


def test_function_cuts(cuts):
    function_start = len(BEFORE) + BODY.index(FUNCTION)
    length = len(FUNCTION)
    spans_by_strategy = {
        name: []
        for name in ("function_prefixed", "function_prefix_line", "random_span")
    }
    for row in cuts["function"]:
        offset = len(row["prefix"]) - function_start
        spans_by_strategy[row["strategy"].removeprefix("function_block-")].append(
            (offset, offset + len(row["middle"]))
        )
    for spans, probability in zip(spans_by_strategy.values(), (0.3, 0.4, 0.3)):
        assert_share(len(spans), COPIES, probability)
    assert set(spans_by_strategy["function_prefixed"]) == {
        (i, length) for i in range(length) if FUNCTION[i].isalnum()
    }
    assert set(spans_by_strategy["function_prefix_line"]) == {
        (FUNCTION.index(c), length) for c in "f𝒳b"
    }
    assert {
        bound for span in spans_by_strategy["random_span"] for bound in span
    } == set(range(length - 1))


def test_line_cuts(cuts):
    lines, n = BODY.split("\n"), BODY.count("\n")
    valid_ranges = {
        tuple(sorted((i, j)))
        for i in range(2, n)
        for j in range(max(3, i - 5), min(n, i + 5))
    }
    assert {
        (row["cut"]["first_line"], row["cut"]["end_line"]) for row in cuts["random"]
    } == valid_ranges
    for row in cuts["random"]:
        start = row["cut"]["first_line"]
        end = row["cut"]["end_line"]
        assert row["prefix"] == BEFORE + "\n".join(lines[:start])
        assert row["middle"] == "\n".join(lines[start:end])
        assert row["suffix"] == "\n".join(lines[end:]) + AFTER


def test_short_bodies_produce_empty_segments_unless_lossless(spark):
    identifiers_df = make_identifiers_df(
        spark,
        make_mapping_copies("{\n\n\n}", 1) + make_mapping_copies(BODY, 40, first_id=1),
    )
    lossy, lossless = (
        rows(
            datapoints.render_datapoints(
                datapoints.with_cuts(identifiers_df, ["random"], lossless=flag)
            ).orderBy("identifier_id")
        )
        for flag in (False, True)
    )
    assert [lossy[0][column] for column in ("prefix", "middle", "suffix")] == [
        BEFORE,
        "",
        AFTER,
    ]
    assert lossy[0]["cut"]["end_line"] is None
    reconstructed = [row["prefix"] + row["middle"] + row["suffix"] for row in lossless]
    assert reconstructed == [BEFORE + "{\n\n\n}" + AFTER] + [BEFORE + BODY + AFTER] * 40


def test_sampling_depends_only_on_seed_and_content(spark):
    def sample_datapoints(records, seed):
        return rows(
            datapoints.render_datapoints(
                datapoints.with_cuts(make_identifiers_df(spark, records), seed=seed)
            )
        )

    records = make_mapping_copies(BODY, 30)
    baseline = sample_datapoints(records, 5)
    assert_same_rows(sample_datapoints(records[::-1] * 2, 5), baseline)
    assert sorted(row["prefix"] for row in sample_datapoints(records, 6)) != sorted(
        row["prefix"] for row in baseline
    )


def test_weight_of_missing_kind_goes_to_next_available_kind(spark):
    sampled = rows(
        datapoints.sample_weighted_datapoints(
            make_identifiers_df(spark, make_mapping_copies("{ if (a) b() }")),
            (3, 2, 2, 2, 1),
        )
    )
    assert len(sampled) == COPIES
    for row in sampled:
        assert row["available"] == ["call", "if", "random"]
        assert row["kind"] == (
            "call" if row["draw"] <= 0.3 else "if" if row["draw"] <= 0.7 else "random"
        )
    assert_share(sum(row["kind"] == "if" for row in sampled), COPIES, 0.4)


@pytest.mark.parametrize(
    "weights",
    [(1, 1), (0,) * 5, (1, 1, 1, 1, -1), (1, 1, 1, 1, math.nan), (1, 1, 1, 1, "1")],
)
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        datapoints.normalize_cumulative_weights(weights)


@pytest.mark.parametrize(
    "query",
    [dataset.call_fim, dataset.assignment_fim, dataset.if_fim, dataset.function_fim],
)
def test_fim_queries_round_trip_file_contents(spark, small_tables, query):
    columns = (
        "file_prefix_to_identifier",
        "identifier_header_content",
        "identifier_body_content",
        "file_suffix_to_identifier",
    )
    contents_by_id = {
        row["map_id"]: "".join(row[column] or "" for column in columns)
        for row in read_parquet_rows(small_tables, "identifier_tests")
    }
    actual = rows(query(spark, small_tables))
    assert len({row["identifier_id"] for row in actual}) == len(actual) > 0
    assert all(
        row["prefix"] + row["middle"] + row["suffix"]
        == contents_by_id[row["identifier_id"]]
        for row in actual
    )
