"""Column expressions that label the tokens of an outline and match patterns against it.

Labelling is a finite-state cascade (Abney, "Partial parsing via finite-state cascades", 1996): a
fixed list of steps, each of which relabels tokens based on their neighbours. No step adds or
removes a token, so a token's index in a shape always maps back to a byte offset. Only the marks
between tokens, such as line break marks, are inserted and removed.

Patterns are tried at every token, so they run fastest when they start with a token or a token
set and place any lookbehind after it.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    concat_ws,
    element_at,
    format_string,
    greatest,
    length,
    lit,
    ltrim,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from gapsmith.functions.arrays import indexes_where, let, record, running_totals
from gapsmith.functions.text import count_occurrences, replace_literals
from gapsmith.syntax.notation import DEPTH_DIGITS, OPENERS, Notation
from gapsmith.syntax.outline import byte_range

Step = Callable[[Column], Column]


def _apply_steps(shape: Column, steps: Sequence[Step]) -> Column:
    return reduce(lambda acc, step: step(acc), steps, shape)


def _split_before(shape: Column, symbols: str) -> Column:
    return split(
        ltrim(replace_literals(shape, {symbol: f" {symbol}" for symbol in symbols})),
        " ",
    )


class Grammar(Notation):
    """Extends ``Notation`` with Spark expressions that apply its patterns."""

    def _rewrite(self, target: str, replacement: str, after: str) -> Step:
        prefix_group, backreference = (
            (f"({self.regex(after)})", "$1") if after else ("", "")
        )
        pattern = prefix_group + self.regex(target)
        return lambda shape: regexp_replace(shape, pattern, backreference + replacement)

    def label(self, name: str, token: str, *, after: str = "") -> Step:
        """Return a step that relabels each single ``token`` following a match of ``after``, or inserts a mark there."""
        return self._rewrite(token, rf"\{self.symbols(name)}", after)

    def drop(self, mark: str, *, after: str = "") -> Step:
        """Return a step that removes each ``mark`` following a match of ``after``."""
        return self._rewrite(mark, "", after)

    def without_marks(self, shape: Column) -> Column:
        """Remove all marks from ``shape``, leaving only its tokens. Can also be used as a step."""
        return replace_literals(shape, dict.fromkeys(self.symbols("MARK"), ""))

    def label_all(self, name: str, group_name: str, pattern: str) -> Step:
        """Return a step that relabels every token in each match of ``pattern``.

        Groups become ``group_name`` and other tokens become ``name``. Marks inside a match are removed.
        """
        relabel_steps = [
            self.without_marks,
            self.label(name, "[^ GROUP DEPTH]"),
            self.label(group_name, "GROUP"),
        ]

        def relabel_segment(segment: Column, index: Column) -> Column:
            return when(index % 2 == 1, _apply_steps(segment, relabel_steps)).otherwise(
                segment
            )

        def step(shape: Column) -> Column:
            segments = split(regexp_replace(shape, self.regex(pattern), " $0 "), " ")
            return array_join(transform(segments, relabel_segment), "")

        return step

    def with_depths(self, *steps: Step) -> Step:
        """Return a step that applies ``steps`` with each ``<`` and ``>`` temporarily followed by its nesting depth.

        Regular expressions cannot track nesting. With explicit depths, the bracket that closes a
        ``<`` is simply the next ``>`` of the same depth.
        """
        opener = self.symbols("'<'")
        closer = self.symbols("'>'")

        def add_depths(segments: Column) -> Column:
            def join_with_depths(depths: Column) -> Column:
                def append_depth(segment: Column, index: Column) -> Column:
                    depth = greatest(depths[index], depths[index + 1]).cast("string")
                    digits = when(
                        depths[index] != depths[index + 1],
                        translate(depth, "-0123456789", DEPTH_DIGITS),
                    )
                    return concat_ws("", segment, digits)

                return array_join(transform(segments, append_depth), "")

            deltas = transform(
                segments,
                lambda s: s.endswith(opener).cast("int")
                - s.endswith(closer).cast("int"),
            )
            return let(let(deltas, running_totals), join_with_depths)

        def step(shape: Column) -> Column:
            segments = split(
                replace_literals(shape, {opener: f"{opener} ", closer: f"{closer} "}),
                " ",
            )
            return regexp_replace(
                _apply_steps(let(segments, add_depths), steps),
                self.regex("DEPTH++"),
                "",
            )

        return step

    def labelled(
        self,
        shapes: Column,
        *,
        top: str,
        first: Sequence[Step],
        inside: Mapping[str, Sequence[Step]],
        last: Sequence[Step],
    ) -> Column:
        """Label the shapes of a document's layers, outermost first, and concatenate them.

        Each layer goes through the ``first`` steps, then the per-group steps, then the ``last`` steps.
        A group's steps are looked up in ``inside`` by the label it received in the parent layer. The
        document itself is treated as a group labelled ``top``.
        """

        def label_group(group: Column, group_label: Column) -> Column:
            cases = when(~self.is_one_of(group_label, " ".join(inside)), group)
            for labels, steps in inside.items():
                cases = cases.when(
                    self.is_one_of(group_label, labels), _apply_steps(group, steps)
                )
            return cases

        def label_layer(acc: Column, shape: Column) -> Column:
            group_labels = split(
                regexp_replace(element_at(acc, -1), self.regex("[^ GROUP]+"), ""), ""
            )
            groups = _split_before(shape, self.spell(OPENERS))
            layer = array_join(zip_with(groups, group_labels, label_group), "")
            return array_append(acc, _apply_steps(layer, last))

        preprocessed = split(_apply_steps(array_join(shapes, "\t"), first), "\t")
        labelled_layers = aggregate(
            preprocessed, array(lit(self.symbols(top))), label_layer
        )
        return substr(array_join(labelled_layers, ""), lit(2))

    def is_one_of(self, symbol: Column, members: str) -> Column:
        """Return whether ``symbol`` is among the listed tokens, labels and sets."""
        return lit(self.symbols(members)).contains(symbol)

    def positions(self, shape: Column, members: str) -> Column:
        """Return the indexes of the listed tokens, labels or sets in ``shape``."""
        return indexes_where(
            split(shape, ""), lambda symbol: self.is_one_of(symbol, members)
        )

    def matches(self, shape: Column, pattern: Column | str) -> Column:
        """Return a struct of ``first`` (start index) and ``shape`` for each token at which ``pattern`` matches.

        Spark does not report match positions, so each match is inserted into the shape where it occurs
        and its position is computed from the cumulative length of the segments between matches. If
        ``pattern`` is a column, it must hold a pattern already compiled by ``regex``.
        """

        def locate_matches(segments: Column) -> Column:
            lengths = transform(
                segments, lambda segment: length(substring_index(segment, " ", 1))
            )
            match_count = array_size(segments) - 1
            return zip_with(
                F.slice(let(lengths, running_totals), 2, match_count),
                F.slice(segments, 1, match_count),
                lambda start, segment: record(
                    first=start, shape=substring_index(segment, " ", -1)
                ),
            )

        lookahead = (
            f"(?=({self.regex(pattern)}))"
            if isinstance(pattern, str)
            else format_string("(?=(%s))", pattern)
        )
        return let(
            split(self.without_marks(regexp_replace(shape, lookahead, " $1\t")), "\t"),
            locate_matches,
        )

    def ranges(self, outline: Column, pattern: Column | str) -> Column:
        """Return the byte range of each non-empty match of ``pattern``."""
        return transform(
            F.filter(
                self.matches(outline.shape, pattern), lambda match: match.shape != ""
            ),
            lambda match: byte_range(
                outline, match.first, match.first + length(match.shape)
            ),
        )

    def records(
        self,
        outline: Column,
        context: str,
        parts: Mapping[str, str],
        build_record: Callable[[Mapping[str, Column]], Column],
    ) -> Column:
        """Return ``build_record(ranges)`` for each match of the consecutive named ``parts`` where ``context`` holds.

        Each part's range has ``start_byte`` and ``end_byte``, and is empty if the part is absent.
        """
        pattern = " ".join([context, *(f"( {part} )" for part in parts.values())])
        capture_regex = "".join(f"({self.regex(part)})" for part in parts.values())
        group_refs = [f"${number}" for number in range(1, len(parts) + 1)]
        replacement = " ".join(
            "".join(group_refs[:count]) for count in range(len(parts) + 1)
        )

        def build_from_bounds(bounds: Column) -> Column:
            return build_record(
                {
                    name: byte_range(outline, bounds[i], bounds[i + 1])
                    for i, name in enumerate(parts)
                }
            )

        def parse_match(match: Column) -> Column:
            prefixes = regexp_replace(match.shape, rf"\A{capture_regex}\z", replacement)
            bounds = transform(
                split(prefixes, " "), lambda prefix: match.first + length(prefix)
            )
            return let(bounds, build_from_bounds)

        return transform(self.matches(outline.shape, pattern), parse_match)

    def pairing(self, shape: Column, opener: str, closers: str) -> Column:
        """Pair each closer with the nearest unmatched ``opener``, such as ``else`` with ``if``.

        Returns a struct with the ``length`` of the shape up to the first unmatched closer, and whether
        the outermost opener is ``closed`` within that length.
        """

        def update_state(state: Column, segment: Column) -> Column:
            has_closer = state.length > 0
            open_count = state.open - has_closer.cast("int")
            next_state = record(
                open=open_count + count_occurrences(segment, self.symbols(opener)),
                length=state.length + length(segment),
                closed=state.closed | (has_closer & (open_count == 0)),
            )
            return when(open_count >= 0, next_state).otherwise(state)

        initial_state = record(open=lit(0), length=lit(0), closed=lit(False))
        return aggregate(
            _split_before(shape, self.symbols(closers)), initial_state, update_state
        )
