"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from gapsmith.llm import crowds, near_duplicates, queries
from gapsmith.llm.components import connected_components
from gapsmith.llm.shingles import SimilarityThreshold
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    make_random_text,
    collect_tuples,
)
from tests.support import read_parquet_rows


def make_variant(words, n_edits, rng):
    variant = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        variant[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(variant)


def make_mixed_corpus():
    """Generate exact duplicates, near-threshold variants, overlapping windows, templated pages and short texts."""
    rng = random.Random(5)
    base = make_random_text(1, 120)
    window_source = make_random_text(2, 400)
    template = make_random_text(3, 100)
    texts = [
        *[" ".join(make_random_text(4, 50))] * 40,
        *(make_variant(base, rng.choice([1, 2, 2, 2, 3, 4]), rng) for _ in range(250)),
        *(" ".join(window_source[start : start + 100]) for start in range(0, 300, 6)),
        *(
            " ".join(template + make_random_text(100 + i, rng.randrange(6, 40)))
            for i in range(100)
        ),
        *(
            "a b",
            "A\tB\n",
            "b a",
            "a",
            "a b c",
            "a b c a b c a b",
            "a b c a b c a b c",
            "É é",
            "é é",
            "a\xa0b",
        ),
    ]
    rng.shuffle(texts)
    return [(doc_id * 7, text) for doc_id, text in enumerate(texts)]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(records, resemblance):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(resemblance.words, len(words)))
                )
            )
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in records]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= resemblance.percent * (len(left) + len(right) - overlap)
    ]
    groups = reference_connected_components(dict(shingle_sets), edges)
    return sorted(
        (
            (doc_id, len(shingles), groups[doc_id], groups[doc_id] == doc_id)
            for doc_id, shingles in shingle_sets
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    "resemblance", [SimilarityThreshold(), SimilarityThreshold(3, 85)]
)
def test_groups_match_brute_force(spark, resemblance):
    records = make_mixed_corpus() + EDGE_CASE_ROWS
    groups_df = near_duplicates.group_near_duplicates(
        make_documents_df(spark, records), resemblance
    )
    assert collect_tuples(groups_df) == brute_force_deduplicate(records, resemblance)


def test_exact_search_alone_matches_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(crowds, "_MATRIX_COLUMNS", 50)
    records = make_mixed_corpus()
    resemblance = SimilarityThreshold(3, 85)
    candidates_df = make_documents_df(spark, records).selectExpr(
        "doc_id", "text", "0L AS crowd", "doc_id AS component"
    )
    groups = reference_connected_components(
        dict(records),
        collect_tuples(crowds.find_dense_cluster_links(candidates_df, resemblance)),
    )
    assert groups == {
        doc_id: group
        for doc_id, _, group, _ in brute_force_deduplicate(records, resemblance)
    }


def make_template_pages(n_pages, n_values):
    """Generate pages from a 200-word, ten-slot template. Every tenth page changes at most three slots of the previous one."""
    rng = random.Random(n_pages)
    words = make_random_text(7, 200)
    pages = []
    for doc_id in range(n_pages):
        for position in range(10, 70 if doc_id % 10 == 9 else 200, 20):
            words[position] = f"value{rng.randrange(n_values)}"
        pages.append((doc_id, " ".join(words)))
    return pages


def make_candidate_group_df(spark, records):
    return make_documents_df(spark, records).selectExpr(
        "doc_id", "text", "0L AS crowd", "doc_id AS component"
    )


def test_template_pages_compared_by_posting_list_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_BLOCK_BYTES", 60_000)
    records = make_template_pages(400, 30)
    resemblance = SimilarityThreshold(3, 85)
    groups = reference_connected_components(
        dict(records),
        collect_tuples(
            crowds.find_dense_cluster_links(
                make_candidate_group_df(spark, records), resemblance
            )
        ),
    )
    assert groups == {
        doc_id: group
        for doc_id, _, group, _ in brute_force_deduplicate(records, resemblance)
    }


def test_shuffled_row_count_scales_linearly_with_template_pages(spark):
    candidate_dfs = (
        make_candidate_group_df(spark, make_template_pages(n_pages, 100))
        for n_pages in (4000, 8000)
    )
    small_count, large_count = (
        crowds._assign_tiles(df, SimilarityThreshold(3, 85)).count()
        for df in candidate_dfs
    )
    assert large_count < 2.1 * small_count < 2.1 * 8 * 4000


def test_query_matches_brute_force(spark, small_tables):
    records = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_tables, "documents")
    ]
    assert collect_tuples(
        queries.near_duplicate_groups(spark, small_tables)
    ) == brute_force_deduplicate(records, SimilarityThreshold(3, 85))


def test_connected_components_of_chains_and_stars_spanning_many_tasks(spark):
    nodes = random.Random(1).sample(range(-5_000, 5_000), 900)
    edges = [
        *itertools.pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[401:700]),
    ]
    edges += zip(nodes[700::2], nodes[701::2])
    components_df = connected_components(
        make_df(spark, edges * 2, a="int64", b="int64"), links_per_task=150
    )
    assert dict(collect_tuples(components_df)) == reference_connected_components(
        nodes, edges
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(make_random_text(1, 100))
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, ""),
            (5, ""),
            (None, text),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, collect_tuples(deduplicated_df, "doc_id")) == (
        docs_df.columns,
        [(2,), (4,), (5,), (None,)],
    )


def test_handles_empty_input(spark):
    assert (
        collect_tuples(
            near_duplicates.drop_near_duplicates(make_documents_df(spark, []))
        )
        == []
    )
