"""Expressions to clean, truncate and score model completions, and to format model names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    btrim,
    call_function,
    coalesce,
    concat_ws,
    instr,
    left,
    lit,
    regexp_replace,
    transform,
    when,
)

from gapsmith.functions.arrays import let, record
from gapsmith.functions.text import strip

# Models that wrap their completions in Markdown code fences.
CHAT_MODELS = ("gpt-4o",)


def short_model_name(model_name: Column | str) -> Column:
    """Strip the ``accounts/<owner>/models/`` prefix from a model name."""
    return regexp_replace(model_name, r"\Aaccounts/[^/]*/models/", "")


def parameter_key(temperature: Column, max_tokens: Column, top_p: Column) -> Column:
    """Format the sampling parameters as a key, such as ``0.0-128-0.95`` or ``0.2-512-none``."""

    def format_decimal(number: Column) -> Column:
        return call_function("format_number", number, lit("0.0" + "#" * 339))

    return concat_ws(
        "-",
        format_decimal(temperature),
        max_tokens,
        coalesce(format_decimal(top_p), lit("none")),
    )


def clean_completion(completion: Column, model_name: Column) -> Column:
    """Strip the code fence and one leading LF from chat model completions; leave others unchanged."""
    after_fence = btrim(regexp_replace(completion, r"\A[^\n]*+\n?", ""), lit("`"))
    unfenced = when(completion.startswith("```"), after_fence).otherwise(completion)
    return when(
        model_name.isin(*CHAT_MODELS), regexp_replace(unfenced, r"\A\n", "")
    ).otherwise(completion)


def truncate_at_stop_sequence(text: Column, stop_sequences: Column) -> Column:
    """Return a struct of the text before the earliest stop sequence (``kept``) and that sequence (``stopped_by``)."""

    def find_match(sequence: Column, rank: Column) -> Column:
        match = record(at=instr(text, sequence), rank=rank, sequence=sequence)
        return when((sequence != "") & text.contains(sequence), match)

    def truncate(first_match: Column) -> Column:
        return record(
            kept=coalesce(left(text, first_match.at - 1), text),
            stopped_by=first_match.sequence,
        )

    return let(array_min(transform(stop_sequences, find_match)), truncate)


def scores(completion: Column, ground_truth: Column) -> dict[str, Column]:
    """Score a completion by stripped prefix match, raw prefix match and stripped exact match."""
    return {
        "is_correct": strip(completion).startswith(strip(ground_truth)),
        "is_raw_prefix": completion.startswith(ground_truth),
        "is_exact": strip(completion) == strip(ground_truth),
    }


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round ``numerator / denominator`` half to even to two decimals, using exact integer arithmetic."""
    hundredths = call_function("div", numerator * 100, denominator)
    excess = (numerator * 100 % denominator) * 2 - denominator
    round_up = (excess > 0) | ((excess == 0) & (hundredths % 2 == 1))
    return (hundredths + round_up.cast("int")) / 100
