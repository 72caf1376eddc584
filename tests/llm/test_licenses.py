"""Tests for license phrase and notice detection, and for the containment join against an all-pairs comparison."""

import random
import re
from itertools import pairwise

import pytest

from gapsmith.llm import licenses, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    make_df,
    sorted_ids,
    make_random_text,
    collect_tuples,
)
from tests.support import read_parquet_rows

WRAPPED_LICENSE = "Permission is hereby granted, free of charge, to any\r\n * one obtaining a copy of this software"
RECORDS = [
    (1, f"/* é\n *\n * {WRAPPED_LICENSE}\n */\n\nint main;"),
    (
        2,
        "Under CC BY-NC, the MIT_License or cc\n\nby; not the émit license, an Apache licensee or cc",
    ),
    (3, "by all rights\n\nreserved"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(
        licenses.scan_licenses(
            make_documents_df(spark, RECORDS), licenses.standard_templates(spark)
        )
    )


def test_locates_reworded_and_line_wrapped_notice(scanned):
    (notice,) = scanned[0][1]["notices"]
    assert (notice["label"], notice["containment"]) == ("mit", 13 / 15)
    assert (
        RECORDS[0][1].encode()[notice["start_byte"] : notice["end_byte"]].decode()
        == WRAPPED_LICENSE
    )


def test_phrases_match_only_whole_consecutive_words(scanned):
    row = scanned[0][2]
    assert [tuple(match.values()) for match in row["places"]] == [
        (1, "cc-by"),
        (5, "mit"),
        (8, "cc-by"),
    ]
    assert (row["n_words"], [notice["label"] for notice in row["notices"]]) == (
        19,
        ["cc-by-nc"],
    )


def test_edge_case_rows_have_no_license(scanned):
    rows_by_id, ids = scanned
    assert ids == sorted_ids(RECORDS) and [
        rows_by_id[doc_id]["n_words"] for doc_id in (-1, -2, -7)
    ] == [0, 0, 250_000]
    assert all(
        rows_by_id[doc_id]["places"] == rows_by_id[doc_id]["notices"] == []
        for doc_id, _ in RECORDS[2:]
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def make_token_sets(count, vocab_size):
        weights = [1 / (token + 1) for token in range(vocab_size)]
        return {
            set_id: set(rng.choices(range(vocab_size), weights, k=rng.randrange(4, 40)))
            for set_id in range(count)
        }

    def make_tokens_df(id_col, token_sets):
        records = [
            (set_id, token) for set_id, tokens in token_sets.items() for token in tokens
        ]
        return make_df(spark, records, **{id_col: "int64", "token": "int64"})

    blocks = make_token_sets(300, 40)
    templates = make_token_sets(40, 45)
    expected = [
        (block, template, len(block_tokens & template_tokens) / len(template_tokens))
        for block, block_tokens in blocks.items()
        for template, template_tokens in templates.items()
        if 100 * len(block_tokens & template_tokens) >= percent * len(template_tokens)
    ]
    joined_df = licenses.containment_join(
        make_tokens_df("block", blocks), make_tokens_df("template", templates), percent
    )
    assert collect_tuples(joined_df) == sorted(expected, key=repr) != []


def test_matches_long_templates_and_rejects_scattered_words_or_missing_keywords(spark):
    terms = "\n\n".join(" ".join(make_random_text(seed, 90)) for seed in range(3))
    filler = " ".join(make_random_text(9, 3_000))
    mozilla_notice = dict(licenses.NOTICES)["mpl"]
    sun_notice = mozilla_notice.replace("Mozilla", "Sun")
    texts = [
        f"{filler} {terms} {filler}",
        f"all rights {filler} rights reserved",
        sun_notice,
        mozilla_notice,
    ]
    custom_template_df = make_df(
        spark,
        [("terms", terms, None)],
        label="string",
        text="string",
        key_words="string",
    )
    templates_df = licenses.standard_templates(spark).union(custom_template_df)
    rows_by_id, _ = collect_by_id(
        licenses.scan_licenses(make_documents_df(spark, enumerate(texts)), templates_df)
    )
    start = len(filler) + 1
    expected = [
        [(start, start + len(terms), "terms", 1)],
        [],
        [],
        [(0, len(mozilla_notice), "mpl", 1)],
    ]
    assert [
        [tuple(notice.values()) for notice in rows_by_id[doc_id]["notices"]]
        for doc_id in range(4)
    ] == expected


def test_notices_match_brute_force_sliding_window(spark):
    rng, expected = random.Random(4), {}
    texts, templates = (
        [rng.choices("abcde", k=rng.randint(2, max_words)) for _ in range(40)]
        for max_words in (150, 14)
    )
    for doc_id, text in enumerate(texts):
        for label, template in enumerate(templates):
            bigrams, windows = set(pairwise(template)), (
                text[i : i + 2 * len(template)] for i in range(len(text))
            )
            if 100 * (
                max_overlap := max(
                    len(bigrams & set(pairwise(window))) for window in windows
                )
            ) >= 80 * len(bigrams):
                expected[doc_id, str(label)] = max_overlap / len(bigrams)
    templates_df = make_df(
        spark,
        [(str(n), " ".join(words)) for n, words in enumerate(templates)],
        label="string",
        text="string",
    )
    scanned_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(map(" ".join, texts))), templates_df
    )
    max_containment_df = (
        scanned_df.selectExpr("doc_id", "inline(notices)")
        .groupBy("doc_id", "label")
        .max("containment")
    )
    assert {
        row[:2]: row[2] for row in collect_tuples(max_containment_df)
    } == expected and 100 < len(expected) < 1_000


def test_query_matches_naive_phrase_search(spark, tables):
    rows_by_id, _ = collect_by_id(queries.license_labels(spark, tables))
    for document in read_parquet_rows(tables, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            document["text"].encode().lower().decode(),
        )
        ngrams = (
            (i, " ".join(words[i : i + size]))
            for size in (2, 4)
            for i in range(len(words) - size + 1)
        )
        matches = {
            i: licenses.PHRASES[ngram]
            for i, ngram in ngrams
            if ngram in licenses.PHRASES
        }
        row = rows_by_id[document["doc_id"]]
        labels = sorted(set(matches.values()))
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(labels),
        )
        assert tuple(row.values())[1:6] == expected and set(labels) <= set(
            row["labels"].split(",")
        )
        assert ("all-rights-reserved" in row["labels"]) == (
            "all rights reserved" in " ".join(words)
        )


def test_handles_empty_input_and_invalid_templates(spark):
    templates_df = make_df(
        spark,
        [("a", None), (None, "cc by"), ("b", "cc")],
        label="string",
        text="string",
    )
    scanned_df = licenses.scan_licenses(
        make_documents_df(spark, RECORDS[1:2]), templates_df, phrases={}
    )
    assert collect_tuples(scanned_df, "places", "notices") == [([], [])]
    assert (
        collect_tuples(
            licenses.scan_licenses(
                make_documents_df(spark, []), licenses.standard_templates(spark)
            )
        )
        == []
    )
