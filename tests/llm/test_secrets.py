"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from gapsmith.llm.queries import secret_spans
from gapsmith.llm.secrets import (
    CLASSES,
    DEFAULT_ALLOW_LIST,
    AllowList,
    CharacterClass,
    Rule,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sorted_ids,
    make_random_text,
    uses_python_udf,
)
from tests.support import read_parquet_rows

BASE64 = string.ascii_letters + string.digits + "+/"
ALPHABETS = {
    "entropy_hex": "0123456789abcdef",
    "entropy_upper": string.ascii_uppercase + string.digits,
    "entropy_lower": string.ascii_lowercase + string.digits,
    "entropy_base64": BASE64,
}
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def entropy_spans(text):
    """Find high-entropy spans by scoring every window from scratch, without an allow list."""
    spans = []
    for class_index, char_class in enumerate(CLASSES):
        for run in re.finditer(f"[{char_class.members}]+", text):
            if any(
                re.fullmatch(f"[{earlier_class.members}]+", run[0])
                for earlier_class in CLASSES[:class_index]
            ):
                continue
            starts = range(run.start(), run.end() - char_class.window + 1)
            entropies = {
                start: entropy(text[start : start + char_class.window])
                for start in starts
            }
            covered = {
                start + i
                for start in starts
                if entropies[start] >= char_class.min_bits
                for i in range(char_class.window)
            }
            mask = "".join("x" if pos in covered else " " for pos in range(len(text)))
            for start, end in (match.span() for match in re.finditer("x+", mask)):
                spans.append(
                    (
                        char_class.kind,
                        start,
                        end,
                        max(
                            entropies[pos]
                            for pos in range(start, end - char_class.window + 1)
                        ),
                    )
                )
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts, **options):
    results, _ = collect_by_id(
        scan_secrets(make_documents_df(spark, enumerate(texts)), **options)
    )
    return [
        [tuple(finding.values()) for finding in results[doc_id]["findings"]]
        for doc_id in range(len(texts))
    ]


def make_fuzz_text(rng):
    """Generate a mix of keywords, variable-length keys and low-entropy runs, often with no separator."""

    def make_fragment():
        key = "".join(
            rng.choices(
                rng.choice([*ALPHABETS.values(), "ab01"]),
                k=rng.choice([3, 11, 12, 15, 16, 40]),
            )
        )
        prefix = rng.choice(
            [
                "token=",
                "Api_Key' :  \"",
                "SECRET:",
                "paſswd=",
                "toKen=",
                "AKIA",
                "0" * 30,
                "",
            ]
        )
        return rng.choice([prefix, prefix + key, key]) + rng.choice(
            ["", "", " ", "\n", "🙂", "é", "."]
        )

    return "".join(make_fragment() for _ in range(rng.randrange(12)))


def test_rule_and_entropy_spans_match_brute_force(spark):
    texts = [make_fuzz_text(random.Random(seed)) for seed in range(400)] + [
        "token=secret: abcdefghijklmnop"
    ]
    for text, findings in zip(
        texts, collect_findings(spark, texts, allowed=AllowList())
    ):
        expected = entropy_spans(text)
        assert [span[:3] for span in findings if span[3] is None] == rule_spans(text)
        assert [span[:3] for span in findings if span[3]] == [
            span[:3] for span in expected
        ]
        assert [span[3] for span in findings if span[3]] == pytest.approx(
            [span[3] for span in expected]
        )


def test_detects_random_keys_with_matching_character_class(spark):
    rng = random.Random(1)
    keys = [
        (kind, "".join(rng.choices(alphabet, k=40)))
        for kind, alphabet in ALPHABETS.items()
        for _ in range(200)
    ]
    findings = collect_findings(spark, [f"use {key} here" for _, key in keys], rules=())
    hits = Counter(
        kind
        for (kind, _), spans in zip(keys, findings)
        if kind in [span[0] for span in spans]
    )
    assert min(hits[kind] for kind in ALPHABETS) >= 196


def test_locates_key_within_low_entropy_text(spark):
    key = "q7Zp2Kx9Vb4Nw8Rt1Ym6Hc3Jd5Lf0GsA"
    ((span,),) = collect_findings(spark, ["z" * 500 + key + "z" * 500])
    assert span[0] == "entropy_base64" and 490 < span[1] <= 500 and 532 <= span[2] < 542


def test_allow_list_suppresses_entropy_findings_but_not_rule_matches(spark):
    key = "q7Zp2Kx9Vb4Nw8Rt1Ym6Hc3Jd5Lf0GsA"
    digest = "9c1185a5c5e9fc54612808977ee8f548b2258d31"
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java2/WidgetFactory_v10/Blitz",
        "3f2b8c1e-9d47-4a60-b5e2-7c1d0f9a8b36",
        f"sha512-{key}",
        BASE64,
        f"{key}EXAMPLEKEY",
        " ".join(make_random_text(1, 500)),
    ]
    assert not any(collect_findings(spark, benign_texts))
    assert (
        sum(map(bool, collect_findings(spark, benign_texts, allowed=AllowList()))) >= 5
    )
    allow_list = DEFAULT_ALLOW_LIST._replace(values=[key, digest])
    assert collect_findings(spark, [key, digest], allowed=allow_list) == [
        [],
        [("hex", 0, 40, None)],
    ]


def test_distinguishes_alphabetic_keys_from_identifiers(spark):
    rng = random.Random(3)
    keys = [
        "key_" + "".join(rng.choices(string.ascii_letters, k=40)) for _ in range(200)
    ]
    identifiers = [
        "getUserByIdOrNameInDbWithQuickFallback",
        "parseHtmlToPdfWithCssRulesAndSvgJobs",
        "XMLHttpRequestToJSONViaURLQueryBuilder",
        "lib/XMLHttp/JSONParser/URLLoader/DBPool/IOQueue",
    ]
    findings = collect_findings(spark, keys + identifiers)
    assert sum(map(bool, findings[:200])) >= 180 and not any(findings[200:])


def test_placeholder_word_does_not_suppress_key_later_in_path(spark):
    path = "org/example/hooks/q7Zp2Kx9Vb4Nw8Rt1Ym6Hc3Jd5Lf0GsA"
    ((span,),) = collect_findings(spark, [path])
    assert span[1] <= path.index("q7") and span[2] == len(path)


def test_custom_rules_and_character_classes(spark):
    options = {
        "rules": [Rule("pin", r"pin (\d+)", 1, 4)],
        "classes": [CharacterClass("digits", "0-9", 4, 2.0)],
    }
    findings = collect_findings(
        spark, ["pin 12, pin 1123455"], allowed=AllowList(), **options
    )
    assert findings == [[("pin", 8, 19, None), ("digits", 13, 18, 2.0)]]
    with pytest.raises(ValueError):
        CharacterClass("wide", "a-z", 65, 4.0)


def test_handles_edge_case_rows_and_long_runs(spark):
    blob = "".join(random.Random(2).choices(BASE64, k=300_000))
    records = [
        *EDGE_CASE_ROWS,
        (1, blob),
        (2, "0123456789abcdef " * 20_000),
        (3, "token" + " " * 500_000),
    ]
    scanned_df = scan_secrets(make_documents_df(spark, records))
    results, ids = collect_by_id(scanned_df)
    assert ids == sorted_ids(records) and not uses_python_udf(scanned_df)
    assert all(
        row["findings"] == [] for doc_id, row in results.items() if doc_id not in (1, 2)
    )
    assert (
        sum(
            span["end"] - span["start"]
            for span in results[1]["findings"]
            if "base64" in span["kind"]
        )
        > 299_990
    )
    assert [span["start"] for span in results[2]["findings"]] == list(
        range(0, 340_000, 17)
    )
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_rules(spark, tables):
    results, _ = collect_by_id(secret_spans(spark, tables))
    documents = read_parquet_rows(tables, "documents")
    assert len(results) == len(documents) and any(
        "entropy" in row["spans"] for row in results.values()
    )
    for document in documents:
        row, expected = results[document["doc_id"]], rule_spans(document["text"] or "")
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert all(
            row[f"n_{kind}"] == [span[0] for span in expected].count(kind)
            for kind in REFERENCE_RULES
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span and "entropy" not in span
        ] == serialized_spans
