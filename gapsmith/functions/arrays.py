"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_size,
    coalesce,
    element_at,
    flatten,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used repeatedly or in nested loops."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def evaluate_once(**columns: Column) -> Column:
    """Select expensive columns so that they are evaluated once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It does not inline through a generator, so a single-row generator acts as a pushdown barrier.
    """
    return inline(array(record(**columns)))


def indexes_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 0-based indexes of the items that satisfy ``predicate``."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item), index))
    )


def running_totals(numbers: Column, block: int = 64) -> Column:
    """Return the prefix sums of ``numbers``, starting with 0. ``numbers`` should be cheap to evaluate.

    Appending to an array copies it, so the totals are accumulated one block at a time.
    """

    def append_total(totals: Column, number: Column) -> Column:
        return array_append(totals, element_at(totals, -1) + number)

    def append_block(blocks: Column, start: Column) -> Column:
        carry = F.slice(element_at(blocks, -1), -1, 1)
        totals = aggregate(F.slice(numbers, start + 1, block), carry, append_total)
        return array_append(blocks, F.slice(totals, 2, block))

    block_starts = sequence(lit(0), array_size(numbers), lit(block))
    return flatten(aggregate(block_starts, array(array(lit(0))), append_block))


def or_empty(items: Column) -> Column:
    """Return ``items``, or an empty array if it is null."""
    return coalesce(items, array())
