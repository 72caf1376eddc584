"""Extract call, assignment, function and if-statement spans from identifier bodies.

Offsets are UTF-8 bytes from the start of the body. Only JavaScript and TypeScript bodies have
spans, and bodies that fail to parse have none.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    flatten,
    greatest,
    inline,
    last,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from gapsmith.functions.arrays import let, evaluate_once, or_empty, record
from gapsmith.functions.cuts import MIN_NEWLINES
from gapsmith.functions.text import byte_slice, extension, newline_count
from gapsmith.operators.mapping import deduplicate_by_fingerprint
from gapsmith.syntax import script

FUNCTION_LINE_LIMIT = 300

# Maps each span kind to its array column.
SPAN_LISTS = {
    "call": "calls",
    "assignment": "assignments",
    "function": "functions",
    "if": "ifs",
}

# The shard is a short hash of the fingerprint, which co-locates duplicates and is a cheap sort key.
_KEYS = ("shard", "identifier_id")


def _body_bytes() -> Column:
    return col("body").cast("binary")


@cache
def _body_spans(kind: str) -> Column:
    header_bytes = col("header_bytes")

    def rebase_to_body(
        spans: Column,
        offset_fields: Sequence[str] = (),
        flag_fields: Sequence[str] = (),
    ) -> Column:
        return transform(
            F.filter(spans, lambda span: span.start_byte >= header_bytes),
            lambda span: record(
                **{
                    name: span[name] - header_bytes
                    for name in ("start_byte", "end_byte", *offset_fields)
                },
                **{name: span[name] for name in flag_fields},
            ),
        )

    def extract_short_functions(body: Column) -> Column:
        def with_line_count(span: Column) -> Column:
            text = byte_slice(body, span.start_byte, span.end_byte)
            return span.withField("n_lines", newline_count(text) + 1)

        spans = transform(rebase_to_body(script.function_spans()), with_line_count)
        return F.filter(spans, lambda span: span.n_lines < FUNCTION_LINE_LIMIT)

    if kind == "call":
        return rebase_to_body(script.call_spans(), ["paren_byte"])
    if kind == "assignment":
        return rebase_to_body(
            script.assignment_spans(), ["equals_byte"], ["is_declarator"]
        )
    if kind == "if":
        return rebase_to_body(script.if_spans(), flag_fields=["has_else"])
    return let(_body_bytes(), extract_short_functions)


def with_spans(
    identifiers: DataFrame,
    kinds: Sequence[str] = tuple(SPAN_LISTS),
    keep: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Return each identifier's ``body``, a ``broken`` flag for parse failures, and a span array per kind.

    The header is parsed with the body to distinguish a class body from a block. A single shuffle
    deduplicates ``identifiers`` and is reused by all later steps; ``partitions`` optionally sets its partition count.
    """
    outlined = script.with_outline(
        identifiers.withColumns(
            {"shard": xxhash64("fingerprint"), "header_bytes": octet_length("header")}
        ),
        _KEYS,
        when(col("body") != "", concat("header", "body")),
        "import_filepath",
        keep=["fingerprint", "body", "header_bytes", *keep],
        merge=lambda df: deduplicate_by_fingerprint(df, "shard"),
        partitions=partitions,
    )
    span_arrays = {SPAN_LISTS[kind]: or_empty(_body_spans(kind)) for kind in kinds}
    is_broken = col("outline").isNull().alias("broken")
    return outlined.select(
        *_KEYS, "fingerprint", "body", *keep, is_broken, evaluate_once(**span_arrays)
    )


def explode_spans(identifiers: DataFrame, kind: str) -> DataFrame:
    """Return one row per span of the given kind, with its ``span_text``."""

    def with_span_text(body: Column) -> Column:
        return transform(
            SPAN_LISTS[kind],
            lambda span: span.withField(
                "span_text", byte_slice(body, span.start_byte, span.end_byte)
            ),
        )

    spans = with_spans(identifiers, [kind])
    return spans.select("identifier_id", inline(let(_body_bytes(), with_span_text)))


def _span_endpoints() -> Column:
    """Return both endpoints of every span, each with its ``offset`` and the span it belongs to."""

    def get_endpoints_for_kind(body: Column, kind: str) -> Column:
        def to_endpoints(span: Column) -> Column:
            start, end = span.start_byte, span.end_byte
            char_count = length(byte_slice(body, start, end))
            span_fields = {"kind": lit(kind), "start_byte": start, "end_byte": end}
            return array(
                record(offset=start, **span_fields, chars=char_count),
                record(offset=end, **span_fields, chars=lit(0)),
            )

        return flatten(transform(SPAN_LISTS[kind], to_endpoints))

    return let(
        _body_bytes(),
        lambda body: concat(
            *(get_endpoints_for_kind(body, kind) for kind in SPAN_LISTS)
        ),
    )


def _locate_span_endpoints(spans: DataFrame) -> DataFrame:
    """Return one row per span endpoint, plus one for the start of the body, with its ``row`` and ``col``.

    Endpoints are sorted, only the text between consecutive endpoints is scanned, and a window accumulates
    the results. Each body is therefore scanned once, regardless of its span count.
    """

    def compute_line_stats(segment: Column, endpoint: Column) -> Column:
        last_line_bytes = octet_length(substring_index(segment, "\n", -1))
        line_start = when(
            segment.contains("\n"), endpoint.offset - last_line_bytes
        ).otherwise(0)
        return record(
            end=endpoint, newlines=newline_count(segment), line_start=line_start
        )

    def with_line_stats(body: Column) -> Column:
        def scan_segment(end: Column, index: Column) -> Column:
            previous = col("ends")[greatest(index - 1, lit(0))]
            return let(
                byte_slice(body, previous.offset, end.offset),
                lambda segment: compute_line_stats(segment, end),
            )

        return transform("ends", scan_segment)

    zero = lit(0)
    body_start = record(
        offset=zero, kind=lit(""), start_byte=zero, end_byte=zero, chars=zero
    )
    cumulative_window = Window.partitionBy(*_KEYS).orderBy("offset")
    return (
        spans.select(
            "*",
            evaluate_once(ends=sort_array(array_append(_span_endpoints(), body_start))),
        )
        .select(*_KEYS, "broken", inline(let(_body_bytes(), with_line_stats)))
        .select("*", "end.*")
        .withColumns(
            {
                "row": F.sum("newlines").over(cumulative_window).cast("int"),
                "col": col("offset") - F.max("line_start").over(cumulative_window),
            }
        )
    )


def build_span_lists(identifiers: DataFrame) -> DataFrame:
    """Return each identifier's ``broken`` flag and four sorted arrays of byte ranges with row and column positions.

    Calls and assignments are sorted longest first; functions and if statements are in source order.
    """
    spans = (
        _locate_span_endpoints(with_spans(identifiers))
        .groupBy(*_KEYS, "broken", "kind", "start_byte", "end_byte")
        .agg(
            F.max("chars").alias("chars"),
            *(min_by(name, "offset").alias(f"start_{name}") for name in ("row", "col")),
            *(max_by(name, "offset").alias(f"end_{name}") for name in ("row", "col")),
        )
    )

    def collect_sorted_spans(kind: str) -> Column:
        rank = -col("chars") if kind in ("call", "assignment") else lit(0)
        span = struct(
            "start_byte", "end_byte", "start_row", "start_col", "end_row", "end_col"
        )
        ranked_spans = collect_list(
            when(col("kind") == kind, record(rank=rank, span=span))
        )
        return sort_array(ranked_spans).span.alias(SPAN_LISTS[kind])

    return (
        spans.groupBy(*_KEYS, "broken")
        .agg(*map(collect_sorted_spans, SPAN_LISTS))
        .drop("shard")
    )


def compute_span_nesting(identifiers: DataFrame) -> DataFrame:
    """Return each span with its nesting ``depth``, its parent and its number of ``children``.

    This avoids pairwise span comparisons. A running count of open spans gives the depth, and the
    parent is the most recently opened span one level up.
    """
    is_start = col("offset") == col("start_byte")
    source_order_window = (
        Window.partitionBy(*_KEYS)
        .orderBy("offset", "opens", desc("start_byte"), desc("end_byte"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_span_count = F.sum(when(col("opens"), 1).otherwise(-1)).over(
        source_order_window
    )

    # A span's start row shares a level with its siblings. Its end row goes one level deeper and sorts before its children.
    level = col("still_open") + when(col("opens"), -1).otherwise(1)
    level_window = Window.partitionBy(*_KEYS, "level").orderBy("start_byte", "opens")
    parent_span = when(~col("opens"), struct("kind", "start_byte", "end_byte"))
    parent_window = Window.partitionBy(*_KEYS, "level", "head.start_byte")
    return (
        with_spans(identifiers)
        .select(*_KEYS, inline(_span_endpoints()))
        .withColumn("opens", is_start)
        .withColumn("still_open", open_span_count)
        .withColumn("level", level.cast("int"))
        .withColumn("head", last(parent_span, ignorenulls=True).over(level_window))
        .withColumn("members", F.count("*").over(parent_window).cast("int"))
        .groupBy(*_KEYS, "kind", "start_byte", "end_byte")
        .agg(
            F.min("level").alias("depth"),
            min_by("head.kind", "level").alias("parent_kind"),
            min_by("head.start_byte", "level").alias("parent_start"),
            min_by("head.end_byte", "level").alias("parent_end"),
            (max_by("members", "level") - 1).alias("children"),
        )
        .drop("shard")
    )


def compute_yield_by_extension(identifiers: DataFrame) -> DataFrame:
    """Count, per file extension, the identifiers that fail to parse and those eligible for each cut strategy."""
    eligible_counts = {
        f"with_{kind}": count_if(array_size(SPAN_LISTS[kind]) > 0)
        for kind in ("call", "assignment", "if", "function")
    }
    return (
        with_spans(identifiers, keep=["import_filepath"])
        .groupBy(extension("import_filepath").alias("ext"))
        .agg(
            F.count("*").alias("identifiers"),
            count_if("broken").alias("broken"),
            *(count.alias(name) for name, count in eligible_counts.items()),
            count_if(newline_count("body") >= MIN_NEWLINES).alias("with_lines"),
            sum(eligible_counts.values(), F.count("*")).alias("datapoints"),
        )
    )
