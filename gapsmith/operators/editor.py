"""Builds answers to editor autocomplete requests from completion service replies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from gapsmith.functions.arrays import let, evaluate_once
from gapsmith.functions.completions import truncate_at_stop_sequence
from gapsmith.functions.text import is_non_empty

# Editor completions are truncated at a blank line or at one of the model's special tokens.
STOP_SEQUENCES = ("\n\n", "\n\r\n", "<BLANKLINE>", "<|eos_token|>")

ANSWER_COLUMNS = ("request_id", "status", "completion", "shown_text")

# Choices stay raw JSON so later ones cannot affect parsing. The variant allows checking that the text is a string.
REPLY_SCHEMA = "struct<choices: array<string>>"
CHOICE_SCHEMA = "struct<text: variant>"


def parse_reply_text(reply: Column) -> Column:
    """Return the text of the first choice, or null if ``reply`` is not exactly one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the reply
    is wrapped in an object ending with its checksum, which is only parsed if there is no trailing content.
    """
    checksum = xxhash64(reply)
    wrapped = concat(
        lit('{"reply": '),
        reply,
        lit(', "checksum": '),
        checksum.cast("string"),
        lit("}"),
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def to_string_or_null(variant: Column) -> Column:
        return when(schema_of_variant(variant) == "STRING", variant.cast("string"))

    def extract_first_choice_text(parsed: Column) -> Column:
        is_object = get_json_object(reply, "$.choices[0].text").isNotNull()
        text = let(
            from_json(get(parsed.reply.choices, 0), CHOICE_SCHEMA).text,
            to_string_or_null,
        )
        return when((parsed.checksum == checksum) & is_object, text)

    return let(
        from_json(wrapped, f"reply {REPLY_SCHEMA}, checksum bigint", strict_options),
        extract_first_choice_text,
    )


def with_answers(
    requests: DataFrame, stop_sequences: Sequence[str] = STOP_SEQUENCES
) -> DataFrame:
    """Add the ``status`` (``ok``, ``empty`` or ``error``), ``completion`` and ``shown_text`` columns."""
    has_input = is_non_empty("user_input")
    reply_text = when(has_input, parse_reply_text(col("response_json")))
    stop_array = lit(list(stop_sequences)).cast("array<string>")
    completion = let(
        reply_text, lambda text: truncate_at_stop_sequence(text, stop_array).kept
    )
    return requests.select("*", evaluate_once(completion=completion)).withColumns(
        {
            "status": when(~has_input, "empty")
            .when(isnull("completion"), "error")
            .otherwise("ok"),
            "shown_text": concat("user_input", "completion"),
        }
    )
