"""Strategies for choosing which part of a file body to mask.

A cut is a small struct of byte offsets into the body: the prefix ends at ``prefix_end``, the middle
runs from ``start_byte`` to ``end_byte``, and the suffix starts at ``suffix_start``. The strings are
materialized as late as possible, so each file is shuffled once rather than once per cut.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    when,
)

from gapsmith.functions import text
from gapsmith.functions.arrays import let, record
from gapsmith.functions.hashing import integer_below

Draw = Callable[[str], Column]

# Minimum number of LFs required for a line cut, and maximum number of lines to mask.
MIN_NEWLINES, MAX_HIDDEN_LINES = 4, 5

# Probabilities of masking a function from a word or from a line onward; otherwise a random span is masked.
FROM_WORD_SHARE, FROM_LINE_SHARE = 0.3, 0.4


def _make_cut(strategy: str, start: Column, end: Column, **overrides: Column) -> Column:
    null_int = lit(None).cast("int")
    fields = {
        "start_byte": start,
        "end_byte": end,
        "prefix_end": start,
        "suffix_start": end,
    }
    fields |= dict.fromkeys(
        ("candidates", "span_start", "first_line", "end_line"), null_int
    )
    return record(strategy=lit(strategy), **(fields | overrides))


def _cut_random_span(
    spans: Column, draw: Draw, cut_fn: Callable[[Column], Column]
) -> Column:
    sampled_span = spans[integer_below(draw("span"), array_size(spans))]
    return when(array_size(spans) > 0, let(sampled_span, cut_fn))


def span_cut(spans: Column, strategy: str, draw: Draw) -> Column:
    """Mask one whole span, sampled uniformly. Return null if there are no spans."""
    return _cut_random_span(
        spans,
        draw,
        lambda span: _make_cut(
            strategy, span.start_byte, span.end_byte, candidates=array_size(spans)
        ),
    )


def function_cut(spans: Column, body: Column, draw: Draw) -> Column:
    """Mask part of one function: from a word to its end, from a line to its end, or a random span."""

    def sample_cut(span: Column, code: Column) -> Column:
        def to_byte_offset(position: Column) -> Column:
            return span.start_byte + octet_length(left(code, position))

        def build_cut(variant: str, start: Column, end: Column) -> Column:
            overrides = {"candidates": array_size(spans), "span_start": span.start_byte}
            return _make_cut(f"function_block-{variant}", start, end, **overrides)

        word_pos = text.alphanumeric_before(
            code, integer_below(draw("word"), length(code))
        )
        line_end = text.nth_newline(code, integer_below(draw("line"), span.n_lines) + 1)
        line_pos = text.alphanumeric_after(code, line_end)
        bounds = [
            integer_below(draw(side), length(code) - 1)
            for side in ("one end", "other end")
        ]
        variant_draw = draw("variant")
        return (
            when(
                variant_draw < FROM_WORD_SHARE,
                build_cut("function_prefixed", to_byte_offset(word_pos), span.end_byte),
            )
            .when(
                variant_draw < FROM_WORD_SHARE + FROM_LINE_SHARE,
                build_cut(
                    "function_prefix_line", to_byte_offset(line_pos), span.end_byte
                ),
            )
            .otherwise(
                build_cut(
                    "random_span",
                    to_byte_offset(least(*bounds)),
                    to_byte_offset(greatest(*bounds)),
                )
            )
        )

    def cut_span(span: Column) -> Column:
        code = text.byte_slice(body.cast("binary"), span.start_byte, span.end_byte)
        return let(code, lambda bound_code: sample_cut(span, bound_code))

    return _cut_random_span(spans, draw, cut_span)


def line_cut(body: Column, draw: Draw, lossless: bool = False) -> Column:
    """Mask up to five consecutive lines, in any language.

    The LF at each of the two boundaries is dropped, and a body with too few lines yields an empty prefix,
    middle and suffix. With ``lossless``, the LFs are preserved and such a body becomes the suffix.
    """

    def sample_line_range(n_newlines: Column) -> Column:
        anchor_line = 2 + integer_below(draw("line"), n_newlines - 2)
        lower_bound = greatest(anchor_line - MAX_HIDDEN_LINES, lit(3))
        upper_bound = least(anchor_line + MAX_HIDDEN_LINES, n_newlines)
        other_line = lower_bound + integer_below(
            draw("other line"), upper_bound - lower_bound
        )
        return when(
            n_newlines >= MIN_NEWLINES, sort_array(array(anchor_line, other_line))
        )

    def cut_line_range(line_range: Column) -> Column:
        start, end = (
            octet_length(text.first_lines(body, line_range[i])) + 1 for i in (0, 1)
        )
        dropped_bytes, zero = int(not lossless), lit(0)
        cut = _make_cut(
            "random",
            start,
            greatest(end - dropped_bytes, start),
            prefix_end=start - dropped_bytes,
            suffix_start=end,
            first_line=line_range[0],
            end_line=line_range[1],
        )
        empty_cut = _make_cut(
            "random", zero, zero, suffix_start=octet_length(body) * dropped_bytes
        )
        return when(line_range.isNotNull(), cut).otherwise(empty_cut)

    return let(let(text.newline_count(body), sample_line_range), cut_line_range)


def extract_middle(cut: Column, body: Column) -> Column:
    """Return the text masked by a cut."""
    return text.byte_slice(body.cast("binary"), cut.start_byte, cut.end_byte)


def extract_prefix(cut: Column, body: Column) -> Column:
    """Return the part of the body before a cut."""
    return text.byte_slice(body.cast("binary"), lit(0), cut.prefix_end)


def extract_suffix(cut: Column, body: Column) -> Column:
    """Return the part of the body after a cut."""
    return text.byte_slice(body.cast("binary"), cut.suffix_start, octet_length(body))
