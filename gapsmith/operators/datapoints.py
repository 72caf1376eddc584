"""Splits identifiers into fill-in-the-middle datapoints.

Sampling depends only on the seed and the identifier's fingerprint, so an identifier gets the same
cuts in a full build, a refresh and a streaming job.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import accumulate
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    length,
    lit,
    map_from_arrays,
    transform,
)

from gapsmith.functions import cuts
from gapsmith.functions.arrays import evaluate_once, record
from gapsmith.functions.hashing import uniform
from gapsmith.operators.spans import SPAN_LISTS, with_spans

DEFAULT_SEED = 0
KINDS = ("call", "assignment", "if", "function", "random")

# The text surrounding a body, which ``render_datapoints`` needs in addition to the body itself.
CONTEXT_COLUMNS = ("file_prefix", "header", "file_suffix")

# Strategy names for the kinds that mask an entire span.
SPAN_STRATEGIES = {
    "call": "call_expression",
    "assignment": "assignment_statement",
    "if": "if_condition",
}


@cache
def _build_cut(kind: str, seed: int, lossless: bool) -> Column:
    def sample_uniform(salt: str) -> Column:
        return uniform("fingerprint", seed, f"{kind} {salt}")

    body = col("body")
    if kind == "random":
        cut = cuts.line_cut(body, sample_uniform, lossless)
    elif kind == "function":
        cut = cuts.function_cut(col(SPAN_LISTS[kind]), body, sample_uniform)
    else:
        cut = cuts.span_cut(
            col(SPAN_LISTS[kind]), SPAN_STRATEGIES[kind], sample_uniform
        )
    return record(kind=lit(kind), cut=cut)


def with_cuts(
    identifiers: DataFrame,
    kinds: Sequence[str] = KINDS,
    *,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = CONTEXT_COLUMNS,
    lossless: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Return each identifier with its body, a ``broken`` flag for the body and its valid ``cuts``.

    ``keep`` lists the additional columns to pass through the span analysis. If ``partitions`` is not
    given, the partition count is derived from the size of the input files.
    """
    span_kinds = [kind for kind in kinds if kind in SPAN_LISTS]
    if span_kinds:
        df = with_spans(identifiers, span_kinds, keep, partitions)
    else:
        df = identifiers.withColumn("broken", lit(False))
    candidates = array(*(_build_cut(kind, seed, lossless) for kind in kinds))
    valid_cuts = F.filter(candidates, lambda candidate: candidate.cut.isNotNull())
    return df.select(
        "identifier_id",
        "body",
        "fingerprint",
        *keep,
        "broken",
        evaluate_once(cuts=valid_cuts),
    )


def middle_lengths() -> Column:
    """Return the ``kind`` and ``middle_length`` (in code points) of each entry in ``cuts``."""
    return transform(
        "cuts",
        lambda entry: record(
            kind=entry.kind,
            middle_length=length(cuts.extract_middle(entry.cut, col("body"))),
        ),
    )


def render_datapoints(identifiers_with_cuts: DataFrame) -> DataFrame:
    """Return one row per cut, with its ``kind``, ``strategy``, ``prefix``, ``middle`` and ``suffix``."""
    cut, body = col("cut"), col("body")
    return (
        identifiers_with_cuts.select("*", inline("cuts"))
        .withColumns(
            {
                "strategy": cut.strategy,
                "prefix": concat(
                    "file_prefix", "header", cuts.extract_prefix(cut, body)
                ),
                "middle": cuts.extract_middle(cut, body),
                "suffix": concat(cuts.extract_suffix(cut, body), "file_suffix"),
            }
        )
        .drop("cuts", "broken", "body", *CONTEXT_COLUMNS)
    )


def normalize_cumulative_weights(weights: Sequence[float]) -> list[float]:
    """Convert one weight per kind into cumulative probabilities; the last is exactly 1."""
    all_valid = all(
        isinstance(weight, Real) and 0 <= weight < math.inf for weight in weights
    )
    if len(weights) != len(KINDS) or not all_valid or not any(weights):
        raise ValueError(
            f"Expected one non-negative weight for each of {KINDS}, with a positive sum."
        )
    running_totals = list(accumulate(weights))
    return [total / running_totals[-1] for total in running_totals]


def sample_weighted_datapoints(
    identifiers: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one datapoint per identifier by weight; a kind with no valid cut falls back to the next kind."""
    cumulative_weights = map_from_arrays(
        lit(list(KINDS)), lit(normalize_cumulative_weights(weights))
    )
    eligible_cuts = F.filter(
        "cuts", lambda entry: cumulative_weights[entry.kind] >= col("draw")
    )
    return render_datapoints(
        with_cuts(identifiers, seed=seed)
        .withColumns(
            {
                "available": col("cuts.kind"),
                "draw": uniform("fingerprint", seed, "kind"),
            }
        )
        .withColumn("cuts", F.slice(eligible_cuts, 1, 1))
    )
