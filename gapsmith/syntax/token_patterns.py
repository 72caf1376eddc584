"""Match a table of token patterns against token rows, including tokens nested in brackets.

A pattern is a list of elements: exact token text, a token kind such as ``<word>``, or the gap ``...``,
a wildcard for any token sequence with balanced brackets. Gaps split a pattern into fixed-length *segments*.

The number of possible matches can grow polynomially with file length, so they are never enumerated. Instead:

1. Window functions assign a *scope* to the position before each token. A gap can span two positions
   if and only if they have the same scope.
2. A single join on each segment's most selective element finds its occurrences for any number of patterns.
3. One window per gap prunes occurrences with no matching predecessor, and another prunes those with
   no matching successor (Yannakakis, "Algorithms for acyclic database schemes", 1981).

Every remaining occurrence is part of a complete match. All windows are partitioned by file.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    sequence,
    shiftleft,
    signum,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gapsmith.functions.arrays import indexes_where, record
from gapsmith.operators.skew import lookup_join
from gapsmith.syntax.lexemes import END_OF_FILE

GAP = "..."
KINDS = ("<word>", "<literal>", "<comment>")
# A null ``lang`` matches all languages. A pattern ignores comment tokens unless ``sees_comments`` is true.
PATTERN_SCHEMA = """pattern_name string, lang string, sees_comments boolean,
    elements array<struct<token: string, capture: string>>"""

_OPENERS, _CLOSERS = "([{", ")]}"
# Anchor for empty segments, which match before every token.
_ANYWHERE = "<anywhere>"


def _split_into_segments(patterns: DataFrame) -> DataFrame:
    """Return one row per segment with its expected token hashes (``wanted``) and its own and adjacent captures."""
    elements, bounds, segment_no, segment = map(
        col, ("elements", "bounds", "segment_no", "own")
    )

    def rank_selectivity(element: Column, index: Column) -> Column:
        is_kind = element.token.isin(*KINDS)
        rank = (
            when(element.token == "<word>", 0)
            .when(is_kind, 2)
            .otherwise(length(element.token))
        )
        return record(rank=rank, at=index, token=element.token)

    gap_indexes = indexes_where(elements, lambda element: element.token == GAP)
    anchor = array_max(transform(segment, rank_selectivity))
    return (
        patterns.withColumn(
            "bounds", concat(array(lit(-1)), gap_indexes, array(array_size(elements)))
        )
        .withColumn("segment_no", explode(sequence(lit(0), array_size(bounds) - 2)))
        .withColumn(
            "own",
            F.slice(
                elements,
                bounds[segment_no] + 2,
                bounds[segment_no + 1] - bounds[segment_no] - 1,
            ),
        )
        .select(
            xxhash64(coalesce(anchor.token, lit(_ANYWHERE))).alias("anchor"),
            "sees_comments",
            zeroifnull(anchor.at).alias("anchor_at"),
            xxhash64(to_json(struct(*patterns.columns))).alias("pattern"),
            "pattern_name",
            when(isnotnull("lang"), xxhash64("lang")).alias("pattern_lang"),
            "segment_no",
            (segment_no == array_size(bounds) - 2).alias("is_last"),
            transform(segment.token, lambda token: xxhash64(token)).alias("wanted"),
            segment.capture.alias("captures"),
            get(elements, bounds[segment_no]).capture.alias("capture_before"),
            get(elements, bounds[segment_no + 1]).capture.alias("capture_after"),
        )
    )


def _with_scopes(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``token`` as a struct of hashes, offsets and the ``scope`` of the position before it.

    A scope combines the innermost open bracket with the running count of mismatched closing brackets.
    A gap cannot contain a mismatched bracket, so each mismatch resets all scopes.
    """

    def build_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*keys, *extra_keys).orderBy("start_byte")

    text, bracket, prev_bracket, opener = map(
        col, ("token_text", "bracket", "previous", "opener")
    )
    is_punctuation = col("kind") == "sign"
    preceding = (Window.unboundedPreceding, -1)
    opening = when(prev_bracket > 0, record(bracket=prev_bracket, at=col("start_byte")))
    is_mismatched = (bracket < 0) & (opener.bracket != -bracket)
    scope = shiftleft(coalesce(opener.at, col("depth") - 1), 32) + col("mismatches")
    start = col("start_byte").alias("start")
    end = col("end_byte").alias("end")
    token = struct("text", "kind", start, end, scope.alias("scope"))
    bracket_code = instr(lit(_OPENERS), text) - instr(lit(_CLOSERS), text)
    return (
        tokens.select(
            *keys,
            xxhash64("lang").alias("lang"),
            *("start_byte", "end_byte"),
            when(col("kind") != END_OF_FILE, xxhash64(text)).alias("text"),
            xxhash64(concat(lit("<"), "kind", lit(">"))).alias("kind"),
            when(is_punctuation, bracket_code).otherwise(0).alias("bracket"),
        )
        .withColumns(
            {
                "depth": zeroifnull(
                    F.sum(signum(bracket).cast("int")).over(
                        build_window().rowsBetween(*preceding)
                    )
                ),
                "previous": lag(bracket).over(build_window()),
            }
        )
        .withColumn(
            "opener",
            last(opening, True).over(
                build_window("depth").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "mismatches",
            count_if(is_mismatched).over(build_window().rowsBetween(*preceding)),
        )
        .select(*keys, "lang", "start_byte", token.alias("token"))
    )


class Matcher:
    """Match ``patterns``, a DataFrame with schema ``PATTERN_SCHEMA``, against files identified by ``keys``.

    Tokens are compared by 64-bit hash. Query plan size depends on the longest pattern, not the number of patterns.
    """

    def __init__(self, patterns: DataFrame, keys: Sequence[str]):
        self.segments = _split_into_segments(patterns)
        self.keys = [*keys, "sees_comments"]
        is_single_token = (
            (col("segment_no") == 0) & col("is_last") & (array_size("wanted") == 1)
        )
        self.needs = self.segments.agg(
            zeroifnull(F.max("segment_no")).alias("gaps"),
            zeroifnull(F.max("anchor_at")).alias("behind"),
            zeroifnull(F.max(array_size("wanted") - col("anchor_at"))).alias("ahead"),
            zeroifnull(F.max(array_size("wanted"))).alias("width"),
            bool_or(array_size("wanted") == 0).alias("anywhere"),
            collect_set("sees_comments").alias("views"),
            bool_and(when(col("sees_comments"), is_single_token)).alias(
                "comments_alone"
            ),
        ).first()

    def _in_views(self, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign tokens and segments to views with and without comments, keyed by ``sees_comments``.

        Single-token patterns do not need adjacent tokens. If only those patterns include comments, code tokens
        are not duplicated: the comment view holds only comments, and those patterns are matched in both views.
        """
        sees_comments = col("sees_comments")
        is_comment = col("kind") == "comment"
        if self.needs.comments_alone:
            views = explode(array_distinct(array(sees_comments, lit(False))))
            return tokens.withColumn(
                "sees_comments", is_comment
            ), self.segments.withColumn("sees_comments", views)
        view_tokens = tokens.withColumn(
            "sees_comments", explode(lit(self.needs.views or [False]))
        )
        return view_tokens.where(sees_comments | ~is_comment), self.segments

    def _occurrences(self, tokens: DataFrame) -> DataFrame:
        """Find segment occurrences with their ``first`` and ``last`` tokens and those ``before`` and ``after``."""
        stats = self.needs
        token = col("token")
        expected = col("wanted")
        context = col("nearby")
        view_tokens, segments = self._in_views(tokens)
        window = Window.partitionBy(*self.keys).orderBy("start_byte")
        context_cols = [
            lead(token, i).over(window) if i else token
            for i in range(-stats.behind - 1, stats.ahead + 1)
        ]
        anchors = array(
            token.text, token.kind, *[xxhash64(lit(_ANYWHERE))] * bool(stats.anywhere)
        )
        probe_df = _with_scopes(view_tokens, self.keys).withColumn(
            "nearby", array(*context_cols)
        )
        probe_df = probe_df.withColumn("anchor", explode(anchors))

        def get_token(index: Column | int) -> Column:
            return get(context, stats.behind + 1 - col("anchor_at") + index)

        def matches_token(i: int) -> Column:
            return (array_size(expected) <= i) | get(expected, i).isin(
                get_token(i).text, get_token(i).kind
            )

        def build_capture(i: int) -> Column:
            return record(
                capture_name=get("captures", i),
                start=get_token(i).start,
                end=get_token(i).end,
            )

        matches_language = isnull("pattern_lang") | (col("pattern_lang") == col("lang"))
        offsets = {
            "before": -1,
            "first": 0,
            "last": array_size(expected) - 1,
            "after": array_size(expected),
        }
        return (
            lookup_join(
                probe_df, segments, ["anchor", "sees_comments"], self.keys, "inner"
            )
            .where(
                reduce(and_, map(matches_token, range(stats.width)), matches_language)
            )
            .select(
                *self.keys,
                *(
                    "pattern",
                    "pattern_name",
                    "segment_no",
                    "is_last",
                    "capture_before",
                    "capture_after",
                ),
                *(
                    get_token(index).dropFields("text", "kind").alias(name)
                    for name, index in offsets.items()
                ),
                array(*map(build_capture, range(max(stats.width, 1)))).alias(
                    "captured"
                ),
            )
        )

    def _across(self, gap: int) -> WindowSpec:
        """Return a window grouping same-scope occurrences on either side of the gap before segment ``gap``."""
        scope = when(col("segment_no") < gap, col("after.scope")).otherwise(
            col("first.scope")
        )
        return Window.partitionBy(*self.keys, "pattern", scope)

    def _reached(self, tokens: DataFrame, only_ends: bool = False) -> DataFrame:
        """Return occurrences reachable through all preceding segments, with the earliest path's ``match_start``.

        If ``only_ends`` is set, drop each non-final segment as soon as the next one has been checked against it.
        """
        segment_no = col("segment_no")
        start = col("first.start")
        df = self._occurrences(tokens).withColumn("match_start", start)
        for gap in range(1, self.needs.gaps + 1):
            predecessor = when(
                segment_no == gap - 1, struct("after.start", "match_start")
            )
            df = (
                df.withColumn(
                    "way",
                    when(segment_no == gap, F.min(predecessor).over(self._across(gap))),
                )
                .where((segment_no != gap) | (col("way.start") <= start))
                .withColumn("match_start", coalesce("way.match_start", "match_start"))
            )
            if only_ends:
                df = df.where((segment_no >= gap) | col("is_last"))
        return df.drop("way")

    def matches(self, tokens: DataFrame) -> DataFrame:
        """Return the ``pattern_name``, ``start_byte`` and ``end_byte`` of one match per pattern and end position.

        This covers all matches if every gap is directly enclosed in brackets, as in ``( ... )``.
        """
        final_segments = self._reached(tokens, only_ends=True).where("is_last")
        span_cols = col("match_start").alias("start_byte"), col("last.end").alias(
            "end_byte"
        )
        return final_segments.select(*self.keys, "pattern_name", *span_cols)

    def captures(self, tokens: DataFrame) -> DataFrame:
        """Return the ``capture_name``, ``start_byte`` and ``end_byte`` of all captures. May contain duplicates."""
        df = self._reached(tokens)
        segment_no = col("segment_no")
        null = lit(None)
        for gap in range(self.needs.gaps, 0, -1):
            latest_start = F.max(when(segment_no == gap, col("first.start"))).over(
                self._across(gap)
            )
            can_complete = (
                (segment_no != gap - 1)
                | col("is_last")
                | (col("after.start") <= col("latest"))
            )
            df = df.withColumn("latest", latest_start).where(can_complete)

        def build_bounds(
            name: Column, gap: Column, scope: Column, start: Column, end: Column
        ) -> Column:
            return record(
                capture_name=name,
                gap=gap,
                place=scope.cast("long"),
                start=start,
                end=end,
            )

        # A gap capture pairs every start with every later end in its scope. Each token capture has its own scope.
        token_bounds = transform(
            "captured",
            lambda c: build_bounds(c.capture_name, lit(0), c.start, c.start, c.end),
        )
        gap_bounds = array(
            build_bounds(
                col("capture_before"),
                segment_no,
                col("first.scope"),
                null,
                col("before.end"),
            ),
            build_bounds(
                col("capture_after"),
                segment_no + 1,
                col("after.scope"),
                col("after.start"),
                null,
            ),
        )
        return (
            df.select(*self.keys, "pattern", inline(concat(token_bounds, gap_bounds)))
            .where(isnotnull("capture_name"))
            .groupBy(*self.keys, "pattern", "capture_name", "gap", "place")
            .agg(
                collect_list("start").alias("starts"), collect_list("end").alias("ends")
            )
            .select(
                *self.keys,
                "capture_name",
                explode("starts").alias("start_byte"),
                "ends",
            )
            .select(
                *self.keys,
                "capture_name",
                "start_byte",
                explode("ends").alias("end_byte"),
            )
            .where(col("start_byte") < col("end_byte"))
        )
