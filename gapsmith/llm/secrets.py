"""Detects credentials in text with regex rules and entropy checks, using only built-in SQL functions.

Rules match known formats. For other secrets, every long run of key-like characters is a candidate, and a
sliding window scans each part of it that belongs to a single character class. The Shannon entropy of a
window of n characters is ``log2(n) - sum(c * log2(c)) / n`` over the character counts c. Each step updates
two counts, and so two terms of that sum, so a candidate takes linear time regardless of window size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    array_size,
    char,
    col,
    concat,
    exists,
    flatten,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from gapsmith.functions.arrays import let, evaluate_once, record, running_totals
from gapsmith.functions.text import or_empty_string
from gapsmith.llm.documents import select_id_and_text

_FINDINGS_SCHEMA = "array<struct<start: int, rank: int, end: int, bits: double>>"
# Entropy terms are fixed-point integers with this many units per bit, so rounding errors do not accumulate.
_FIXED_POINT_SCALE = 2**40
# Counts are stored in a string with one character per ASCII code, each encoded as an offset from this character.
_ZERO = "0"


class Rule(NamedTuple):
    """A known credential format. A ``pattern`` match needs at least ``min_chars`` characters in ``value_group``."""

    kind: str
    pattern: str
    value_group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``members`` in regex ``[...]`` syntax. ``window`` in a row are flagged if entropy reaches ``min_bits``."""

    kind: str
    members: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not (self.members.isascii() and 2 <= self.window <= 64):
            raise ValueError(
                f"{self.kind} needs ASCII members and a window of 2 to 64 characters."
            )


class AllowList(NamedTuple):
    """Strings exempt from entropy checks: exact ``values``, and any string containing a match of ``patterns``."""

    patterns: Sequence[str] = ()
    values: Sequence[str] = ()

    def allows(self, text: Column) -> Column:
        return text.isin(*self.values) | text.rlike(
            "|".join(f"(?:{pattern})" for pattern in self.patterns) or "(?!)"
        )


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}+"),
    Rule("hex", "[0-9a-f]{16,}+"),
)
# Ordered from narrowest to widest. About 98% of uniformly random windows reach their threshold.
CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.0),
    CharacterClass("entropy_upper", "A-Z0-9", 20, 3.4),
    CharacterClass("entropy_lower", "a-z0-9", 24, 3.6),
    CharacterClass("entropy_base64", r"a-zA-Z0-9+/_\-", 24, 3.9),
)
# Matches a lowercase letter after two uppercase letters, or a lone lowercase consonant after an uppercase one.
# A camelCase identifier has fewer than four matches, while forty random letters have about six.
_IRREGULAR_CAMEL_CASE = (
    r"(?:(?<=[A-Z]{2})[a-z]|(?<=[B-DF-HJ-NP-TV-XZ])[b-df-hj-np-tv-xz](?![a-z]))"
)
_WORDS = rf"(?!(?>[A-Za-z]*?{_IRREGULAR_CAMEL_CASE}){{4}})[A-Za-z]++"
DEFAULT_ALLOW_LIST = AllowList(
    patterns=(
        rf"\A(?:(?:{_WORDS}\d{{0,4}}+|\d*+)(?:[-_/+]++|\z))++\z",  # words, identifiers, paths and numbers
        r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",  # UUIDs
        r"\Asha(?:1|256|384|512)-",  # package integrity hashes
        r"(?i:example|placeholder|changeme)(?!\w{0,16}+/)",  # placeholder values, except in directory names
        r"(?i:abcdefgh|12345678|qwertyui)",  # alphabet, digit and keyboard sequences
    )
)


def _scan_matches(
    text: Column, pattern: str, detector: Callable[[Column], Column]
) -> Column:
    """Run ``detector`` on each match and return its findings. Offsets in ``text`` are computed only if any exist."""

    def shift_offsets(findings: Column, offset: Column) -> Column:
        return transform(
            findings,
            lambda f: f.withField("start", f.start + offset).withField(
                "end", f.end + offset
            ),
        )

    def resolve_offsets(matches: Column, match_findings: Column) -> Column:
        previous_matches = array_prepend(matches, "")
        strides = zip_with(
            previous_matches,
            split(text, pattern),
            lambda match, gap: length(match) + length(gap),
        )
        offsets = F.slice(let(strides, running_totals), 2, array_size(matches))
        has_findings = exists(match_findings, lambda findings: array_size(findings) > 0)
        return flatten(
            when(
                has_findings, zip_with(match_findings, offsets, shift_offsets)
            ).otherwise(match_findings)
        )

    def apply_detector(matches: Column) -> Column:
        return let(
            transform(matches, lambda match: detector(match)),
            partial(resolve_offsets, matches),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), apply_detector)


def _suppress_findings_if(condition: Column, findings: Column) -> Column:
    return when(condition, array()).otherwise(findings)


def _find_by_rule(text: Column, rule: Rule, rank: int) -> Column:
    def check_match(match: Column) -> Column:
        value = (
            regexp_extract(match, rule.pattern, rule.value_group)
            if rule.value_group
            else match
        )
        finding = record(
            start=lit(0),
            rank=lit(rank),
            end=length(match),
            bits=lit(None).cast("double"),
        )
        return _suppress_findings_if(length(value) < rule.min_chars, array(finding))

    return _scan_matches(text, rule.pattern, check_match)


def _find_high_entropy_spans(
    run: Column, char_class: CharacterClass, rank: int
) -> Column:
    """Merge overlapping or adjacent high-entropy windows of ``run`` into spans, each with its maximum entropy."""
    window_size = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window_size + 1)
    ]
    term_deltas = lit([current - previous for previous, current in pairwise(terms)])
    max_weight = math.floor(
        (math.log2(window_size) - char_class.min_bits)
        * window_size
        * _FIXED_POINT_SCALE
    )

    def update_count(histogram: Column, code: Column, delta: int) -> Column:
        count = F.ascii(substring(histogram.counts, code, 1))
        return record(
            counts=overlay(histogram.counts, char(count + delta), code),
            weight=histogram.weight
            + delta * term_deltas[count - ord(_ZERO) + min(delta, 0)],
        )

    def update_spans(state: Column, end: Column, histogram: Column) -> Column:
        is_high_entropy = (end >= window_size) & (histogram.weight <= max_weight)
        can_merge = state.last.end >= end - window_size
        merged_span = record(
            start=state.last.start,
            end=end,
            weight=least(state.last.weight, histogram.weight),
        )
        new_span = record(start=end - window_size, end=end, weight=histogram.weight)
        return record(
            tally=histogram,
            last=when(~is_high_entropy, state.last)
            .when(can_merge, merged_span)
            .otherwise(new_span),
            earlier=when(
                is_high_entropy & ~can_merge, array_append(state.earlier, state.last)
            ).otherwise(state.earlier),
        )

    def to_finding(span: Column) -> Column:
        entropy = math.log2(window_size) - span.weight / float(
            window_size * _FIXED_POINT_SCALE
        )
        return record(start=span.start, rank=lit(rank), end=span.end, bits=entropy)

    def finish(state: Column) -> Column:
        return transform(
            F.filter(
                array_append(state.earlier, state.last), lambda span: span.end > 0
            ),
            to_finding,
        )

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, end: Column) -> Column:
            without_first = update_count(state.tally, codes[end - 1], -1)
            histogram = let(
                without_first,
                lambda remaining: update_count(
                    remaining, codes[end - 1 + window_size], 1
                ),
            )
            return let(histogram, partial(update_spans, state, end))

        initial_histogram = record(
            counts=lit(chr(ord(_ZERO) + window_size).ljust(127, _ZERO)),
            weight=lit(terms[window_size]),
        )
        sentinel_span = record(
            start=lit(-1), end=lit(-1), weight=lit(terms[window_size])
        )
        initial_state = record(
            tally=initial_histogram, last=sentinel_span, earlier=array(sentinel_span)
        )
        return aggregate(
            sequence(lit(1), length(run)), initial_state, advance_window, finish
        )

    # Left-pad the run with ASCII code 1 so that filling the first window needs no special case.
    return let(
        concat(array_repeat(lit(1), window_size), transform(split(run, ""), F.ascii)),
        scan_windows,
    )


def _find_by_entropy(
    text: Column, classes: Sequence[CharacterClass], allowed: AllowList, first_rank: int
) -> Column:
    def scan_class(candidate: Column, index: int) -> Column:
        char_class = classes[index]
        narrower_classes = AllowList([rf"\A[{c.members}]*+\z" for c in classes[:index]])

        def check_run(run: Column) -> Column:
            return _suppress_findings_if(
                narrower_classes.allows(run) | allowed.allows(run),
                _find_high_entropy_spans(run, char_class, first_rank + index),
            )

        return _scan_matches(
            candidate, f"[{char_class.members}]{{{char_class.window},}}+", check_run
        )

    def check_candidate(candidate: Column) -> Column:
        return _suppress_findings_if(
            allowed.allows(candidate),
            concat(*(scan_class(candidate, i) for i in range(len(classes)))),
        )

    charset = "".join(c.members for c in reversed(classes))
    return _scan_matches(
        text, f"[{charset}]{{{min(c.window for c in classes)},}}+", check_candidate
    )


def secret_findings(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: AllowList = DEFAULT_ALLOW_LIST,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``bits`` of each secret in ``text``, but not its value.

    Offsets are zero-based code point positions with exclusive ends. Findings are sorted by start, then in
    the order of ``rules`` and ``classes``. ``bits`` is the maximum window entropy, or null for a rule match.

    Matches of one rule are leftmost and non-overlapping; different kinds may overlap. A run is scored only
    against the first of ``classes`` that contains all its characters. ``allowed`` applies to each candidate
    and each run within it, but never suppresses a rule match. Null text is treated as empty.
    """
    text, kinds = or_empty_string(text), lit(
        [detector.kind for detector in (*rules, *classes)]
    )
    findings = [
        array().cast(_FINDINGS_SCHEMA),
        *(_find_by_rule(text, rule, rank) for rank, rule in enumerate(rules)),
    ]
    if classes:
        findings.append(_find_by_entropy(text, classes, allowed, len(rules)))
    sorted_findings = sort_array(concat(*findings))
    return transform(
        sorted_findings,
        lambda f: record(kind=kinds[f.rank], start=f.start, end=f.end, bits=f.bits),
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: AllowList = DEFAULT_ALLOW_LIST,
) -> DataFrame:
    """Apply ``secret_findings`` to each row's full text and return ``doc_id`` and ``findings``. Does not shuffle.

    Null or empty text yields an empty array. Duplicate rows and rows with a null id are scanned
    normally, other columns are ignored, and empty input returns no rows.
    """
    return select_id_and_text(documents).select(
        "doc_id",
        evaluate_once(findings=secret_findings(col("text"), rules, classes, allowed)),
    )
