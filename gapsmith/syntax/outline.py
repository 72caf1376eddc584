"""Converts masked code into an outline: its tokens, grouped by bracket depth.

Whole documents are shuffled once, by their first key. Tokens are exploded after that, so the window
that computes their offsets and depths and the aggregations that regroup them need no further
exchange, and no group is ever larger than one document.
"""

import re
import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    flatten,
    least,
    length,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from gapsmith.functions.arrays import record
from gapsmith.functions.text import or_empty_string, replace_literals
from gapsmith.session import estimate_partitions, estimate_input_bytes
from gapsmith.syntax.notation import CLOSERS, LINE_END, OPENERS, TEXT_START, Notation

# Word characters are letters, digits, _, $ and all non-ASCII. The JVM tests a class without ranges in one lookup.
_NON_WORD_CHARACTERS = set(
    string.punctuation + " \r\n" + OPENERS + CLOSERS + TEXT_START + LINE_END
) - set("_$")
WORD_CHARACTER = f"[^{re.escape(''.join(sorted(_NON_WORD_CHARACTERS)))}]"

_OTHER_TOKENS = (
    r'[(){}\[\],;]|"+|\.(?![.\d])',
    r"[-=]>|\.\.\.|\?\.(?!\d)|\+\+|--|::|[=!]==|(?:\*\*|<<|&&|\|\||\?\?)=?|[-+*/%&|^<=!:]=|>=(?!>)",
    r"0[xXbBoO]\w*|(?:\d[\d_]*(?:\.[\d_]*)?|\.\d+)(?:[eE][-+]\d)?\w*",
    f"{WORD_CHARACTER}+|[^ ]",
)
_SPACES = "\t\n\v\f\r\xa0\N{BYTE ORDER MARK}"
_WIDE_SPACE = r"[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A task can sort the tokens from this much compressed input without spilling.
_INPUT_BYTES_PER_TASK = 8 << 20


def normalize_whitespace(code: Column, keep: str = "") -> Column:
    """Replace whitespace characters other than those in ``keep`` with ASCII spaces, preserving byte offsets."""
    is_ascii = length(code) == octet_length(code)
    normalized = when(is_ascii, code).otherwise(
        regexp_replace(code, _WIDE_SPACE, "   ")
    )
    return replace_literals(
        normalized,
        {space: " " * len(space.encode()) for space in _SPACES if space not in keep},
    )


def _build_token_pattern(notation: Notation) -> str:
    word = f"[{string.ascii_letters}_$#]{WORD_CHARACTER}*"
    alternatives = [
        rf"{word}(?:\.{word})*+" if notation.dotted_names else word,
        *_OTHER_TOKENS,
    ]
    if notation.leaf_marks:
        stop_chars = re.escape(OPENERS + CLOSERS + notation.leaf_marks)
        alternatives.insert(
            1,
            f"[{re.escape(OPENERS)}](?:(?>[^{stop_chars}]+)(?=[{re.escape(CLOSERS)}]))?",
        )
    return f"(?:{'|'.join(alternatives)}){LINE_END}? *"


@cache
def _token_columns(notation: Notation) -> list[Column]:
    """Build each token's ``symbol``, depth change (``step``), trailing ``gap`` and byte ``width`` including the gap."""

    def classify(character: str) -> str:
        if re.match(r'[\d".]', character):
            return notation.symbols("LITERAL")
        return notation.symbols(
            "WORD" if re.match(r"[\w$#\x80]", character) else "OPERATOR"
        )

    def to_array(values: Sequence[str]) -> Column:
        return split(lit(" ".join(values)), " ")

    token = rtrim("col.text")
    width = octet_length("col.text")
    if notation.line_mark:
        ends_line = token.endswith(LINE_END)
        token = substring_index(token, LINE_END, 1)
    first_char_code = least(F.ascii("col.text"), lit(0x80))
    characters = [chr(code) for code in range(0x81)]
    multibyte = [text for text in notation.token_symbols if len(text.encode()) > 1]
    single_byte_symbols = to_array(
        [notation.token_symbols.get(c, classify(c)) for c in characters]
    )
    is_opener = first_char_code.isin(*map(ord, OPENERS))
    symbol = (
        when(
            is_opener | (octet_length(token) == 1), single_byte_symbols[first_char_code]
        )
        .when(
            token.isin(multibyte),
            map_from_arrays(to_array(multibyte), to_array(notation.spell(multibyte)))[
                token
            ],
        )
        .otherwise(to_array([classify(c) for c in characters])[first_char_code])
    )
    if notation.line_mark:
        symbol = concat(symbol, when(ends_line, notation.line_mark).otherwise(""))
    depth_delta = (
        when(is_opener, 1)
        .when(first_char_code.isin(*map(ord, CLOSERS)), -1)
        .otherwise(0)
    )
    gap = width - octet_length(token)
    return [
        symbol.alias("symbol"),
        depth_delta.alias("step"),
        width.alias("width"),
        gap.alias("gap"),
    ]


def estimate_token_partitions(documents_df: DataFrame) -> int:
    """Estimate the number of partitions needed to sort the tokens of ``documents_df``, based on input file size."""
    return estimate_partitions(
        documents_df.sparkSession,
        estimate_input_bytes(documents_df),
        _INPUT_BYTES_PER_TASK,
    )


def tokens(
    documents_df: DataFrame,
    keys: Sequence[str],
    code: Column,
    notation: Notation,
    keep: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Explode single-line ``code`` into one row per token, with ``symbol``, ``depth``, ``end_byte`` and ``next_byte``.

    An opening bracket has the depth of its contents, and a closing bracket that of the surrounding
    code. The ``keep`` columns are stored on each document's first token to avoid joining them back.
    ``partitions`` defaults to ``estimate_token_partitions``; each partition sorts all of its tokens.
    """
    texts = regexp_extract_all(
        concat(lit(TEXT_START), or_empty_string(code)),
        lit(_build_token_pattern(notation)),
        0,
    )
    document = array(struct(*keys, *keep))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_byte = (F.sum("width").over(running_window) - len(TEXT_START)).cast("int")
    return (
        documents_df.repartition(
            partitions or estimate_token_partitions(documents_df), keys[0]
        )
        .select(
            *keys,
            posexplode(arrays_zip(texts.alias("text"), document.alias("document"))),
        )
        .select(*keys, "pos", "col.document", *_token_columns(notation))
        .select(
            "*",
            next_byte.alias("next_byte"),
            F.sum("step").over(running_window).alias("depth"),
        )
        .withColumn("end_byte", col("next_byte") - col("gap"))
    )


def with_layers(
    documents_df: DataFrame,
    keys: Sequence[str],
    code: Column,
    notation: Notation,
    keep: Sequence[str],
    depth: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per document with its unique ``keys``, the ``keep`` columns and its ``layers``.

    There is one layer per bracket depth, outermost first, holding the shape and offsets of its tokens.
    A layer lists its groups in order, each starting with its opening bracket, while a closing bracket
    represents a whole group of the next layer. Layers deeper than ``depth`` keep only their brackets.
    """
    sorted_tokens = sort_array(collect_list(struct("next_byte", "end_byte", "symbol")))
    layer = record(
        depth=col("depth"),
        shape=array_join("members.symbol", ""),
        end_bytes=col("members.end_byte"),
        next_bytes=col("members.next_byte"),
    )
    tokens_df = tokens(documents_df, keys, code, notation, keep, partitions)
    if depth is not None:
        tokens_df = tokens_df.where((col("depth") <= depth) | (col("step") != 0))
    return (
        tokens_df.groupBy(*keys, "depth")
        .agg(sorted_tokens.alias("members"), collect_list("document").alias("document"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(layer)).alias("layers"),
            flatten(collect_list("document"))[0].alias("document"),
        )
        .select(*keys, *(f"document.{name}" for name in keep), "layers")
    )


def _is_balanced(layers: Column, notation: Notation) -> Column:
    """Return whether every bracket is closed by one of the same kind and no closer precedes its opener."""
    shape = array_join(layers.shape, "")
    openers = notation.spell(OPENERS)
    closers = notation.spell(CLOSERS)
    opener_seq = regexp_replace(shape, f"[^{re.escape(openers)}]+", "")
    closer_seq = regexp_replace(shape, f"[^{re.escape(closers)}]+", "")
    return shape.startswith(notation.spell(TEXT_START)) & (
        opener_seq == translate(closer_seq, closers, openers)
    )


def build_outline(
    layers: Column, notation: Notation, labelled_shape: Column | None = None
) -> Column:
    """Concatenate the layers into one ``shape`` with per-token byte offsets, or return null for malformed code.

    Each token starts at the ``next_byte`` of the previous token in its layer, so a group's range spans
    from its opening bracket to its closing bracket.
    """
    outline = record(
        shape=(
            array_join(layers.shape, "") if labelled_shape is None else labelled_shape
        ),
        start_bytes=concat(array(lit(0)), flatten(layers.next_bytes)),
        end_bytes=flatten(layers.end_bytes),
    )
    return when(_is_balanced(layers, notation), outline)


def byte_range(outline: Column, start: Column, end: Column) -> Column:
    """Return the byte range covering the tokens from index ``start`` (inclusive) to ``end`` (exclusive)."""
    return record(
        start_byte=outline.start_bytes[start], end_byte=outline.end_bytes[end - 1]
    )
