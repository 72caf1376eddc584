"""Tests for token patterns that match inside brackets, checked against a brute-force reference matcher."""

import random
from collections import defaultdict

import pytest

from gapsmith.operators.captures import COMMON_CAPTURES, capture, parse_pattern_elements
from gapsmith.plans.corpus import search_patterns
from gapsmith.queries import corpus
from gapsmith.sources.store import read_published
from tests.support import language_bindings, rows, source_files, make_input_df

CLOSING_BRACKETS = dict(zip("([{", ")]}"))


def find_gap_ends(tokens, start):
    """Yield every index ``end`` for which ``tokens[start:end]`` has balanced brackets."""
    yield start
    bracket_stack = []
    for pos in range(start, len(tokens)):
        text = tokens[pos]["token_text"]
        if text in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[text])
        elif text in CLOSING_BRACKETS.values() and (
            not bracket_stack or bracket_stack.pop() != text
        ):
            return
        if not bracket_stack:
            yield pos + 1


def enumerate_matches(elements, tokens, pos):
    """Yield the captures of every possible match of ``elements`` starting at token index ``pos``."""
    if not elements:
        yield []
        return
    element, _, name = elements[0].partition("@")
    is_match = pos < len(tokens) and element in (
        tokens[pos]["token_text"],
        f"<{tokens[pos]['kind']}>",
    )
    for end in find_gap_ends(tokens, pos) if element == "..." else [pos + 1] * is_match:
        head_captures = (
            [(name, tokens[pos]["start_byte"], tokens[end - 1]["end_byte"])]
            if name and end > pos
            else []
        )
        yield from (
            head_captures + tail_captures
            for tail_captures in enumerate_matches(elements[1:], tokens, end)
        )


def reference_captures(token_rows, keys, patterns):
    tokens_by_file = defaultdict(list)
    for token in sorted(token_rows, key=lambda token: token["start_byte"]):
        if token["kind"] != "comment":
            tokens_by_file[tuple(token[key] for key in keys)].append(token)
    return {
        (*key, *captured)
        for key, tokens in tokens_by_file.items()
        for pattern in patterns
        for start in range(len(tokens))
        for match in enumerate_matches(pattern.split(), tokens, start)
        for captured in match
    }


def test_parses_elements_containing_spaces_and_at_signs():
    pattern = """... @@sign "a b@c"@text @"\\d" r#"e"# /f/g '@' 1.5e-3 ' ..."""
    tokens = ["@", '"a b@c"', '@"\\d"', 'r#"e"#', "/f/g", "'@'", "1.5e-3", "'"]
    assert parse_pattern_elements(pattern) == list(
        zip(tokens, ["sign", "text", *[None] * 6])
    )


@pytest.mark.parametrize(
    ("pattern", "reason"),
    [
        ("", "captures nothing"),
        ("f ( ... )", "captures nothing"),
        ("<name>@a", "names no kind"),
        ("<word>@", "one name after it"),
        ("a@b@c", "one name after it"),
        ("@a", "one element before"),
        ('"open@a', "no closed literal"),
        ("a@b => c", "more than one token"),
        ("f(@a", "more than one token"),
    ],
)
def test_malformed_pattern_raises_with_reason(pattern, reason):
    with pytest.raises(ValueError, match=reason):
        parse_pattern_elements(pattern)


def test_nested_captures_match_brute_force_reference(spark, small_tables):
    tokens = rows(corpus.source_tokens(spark, small_tables))
    keys = ["source_table", "file_id"]
    actual = [
        tuple(row.values())[:5]
        for row in rows(corpus.nested_pattern_captures(spark, small_tables))
    ]
    assert len(actual) > 100 and sorted(actual) == sorted(
        reference_captures(tokens, keys, COMMON_CAPTURES)
    )


def test_every_stored_pattern_is_matched_or_rejected(spark, tmp_path):
    records = [
        ("open", None, ["f", "(", "<word>"]),
        ("shift", None, ["<word>", ">>", "<word>"]),
        ("text", None, ['"x y\'"']),
        ("several", "java", ["b.c", "(...)"]),
        ("spread", None, ["...", "<word>"]),
        ("note", None, [";", "// to do"]),
        *((f"name {i}", None, [f"v{i}", "="]) for i in range(10_001)),
        *[
            ("a", "Java", ["f"]),
            ("b", None, []),
            ("c", None, None),
            ("d", None, ["f", None]),
            ("e", None, [" "]),
        ],
    ]
    patterns_df = make_input_df(
        spark,
        "syntax_patterns",
        [dict(zip(("pattern_name", "lang", "elements"), row)) for row in records],
    )
    files_df = source_files(
        spark, [("a.java", 'f(a >> b.c("x y\'"), int... d); // to do\nv10000 = g(')]
    )
    result = search_patterns(
        files_df, language_bindings(spark), patterns_df, str(tmp_path)
    )
    assert {row["pattern_name"]: row["texts"] for row in rows(result.rows)} == {
        "open": ["f(a"],
        "shift": ["a >> b"],
        "text": ['"x y\'"'],
        "several": ['b.c("x y\'")'],
        "spread": ["... d"],
        "note": ["; // to do"],
        "name 10000": ["v10000 ="],
    }
    rejected = rows(
        read_published(spark, f"{tmp_path}/rejected_patterns").orderBy("pattern_name")
    )
    assert [row["reason"] for row in rejected] == [
        "unsupported_language",
        *["no_elements"] * 2,
        *["blank_element"] * 2,
    ]
