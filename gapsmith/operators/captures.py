"""Extract named captures from code using token patterns that can match bracket contents and specific literals.

Pattern elements are separated by spaces and match consecutive tokens, ignoring comments:

* ``<word>`` and ``<literal>`` match one token of that kind;
* ``...`` matches zero or more tokens with balanced brackets;
* anything else matches one token with exactly that text, such as ``if``, ``(`` or ``"GET"``.

Append ``@name`` to an element to capture its match. For example, ``<word>@callee ( ... "GET" ... )``
captures the functions called with that string as a direct argument.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, inline, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.functions.arrays import let
from gapsmith.functions.text import range_text
from gapsmith.operators.source_code import FILE_KEY, SourceCode
from gapsmith.syntax.token_patterns import GAP, PATTERN_SCHEMA, Matcher

COMMON_CAPTURES = (
    "<word>@callee ( ... <literal>@text_argument ... )",
    "if ( ...@guard ) { ... throw ... }",
    "import { ... <word>@imported ... } from <literal>@module",
    '<word>@blanked = ""',
)

# Double-quoted strings may contain spaces.
_ELEMENT_RE = re.compile(r'[\w@$]*"(?:[^"\\]|\\.)*"\S*|\S+')
_CAPTURE_RE = re.compile(r"(.+)@(\w+)")
_SINGLE_TOKEN_RE = re.compile(r"""(?x) [\w$]+ | [^"] | \.?\d(?:[eEpP][-+]|[\w.'])*
    | [\w@$\#]* (["'`]) .* \1 \#* | /.+/[a-z]* | %[a-zA-Z]?[(\[{<].*[)\]}>][a-z]*""")


def _get_token_error(token: str) -> str | None:
    if token in ("<word>", "<literal>", GAP) or _SINGLE_TOKEN_RE.fullmatch(token):
        return None
    if re.fullmatch(r"<\w+>", token):
        return "names no kind of token; there are <word> and <literal>"
    if re.search("[\"'`]", token):
        return "is no closed literal"
    if "@" in token:
        return "needs one element before its @ and one name after it"
    return "is more than one token; put spaces between words and between signs"


def parse_pattern_elements(pattern: str) -> list[tuple[str, str | None]]:
    """Parse ``pattern`` into (token, capture name) pairs. Raise ``ValueError`` if it is invalid or has no captures."""
    elements = []
    for element in _ELEMENT_RE.findall(pattern):
        token, name = (
            match.groups()
            if (match := _CAPTURE_RE.fullmatch(element))
            else (element, None)
        )
        if error := _get_token_error(token):
            raise ValueError(
                f"In the pattern {pattern!r}, the element {element} {error}."
            )
        elements.append((token, name))
    if not any(name for _, name in elements):
        raise ValueError(
            f"The pattern {pattern!r} captures nothing; put @name behind an element."
        )
    # Drop uncaptured leading and trailing gaps, since they can always match zero tokens.
    while (GAP, None) in (elements[0], elements[-1]):
        elements.pop(0 if elements[0] == (GAP, None) else -1)
    return elements


def capture(code: SourceCode, patterns: Sequence[str]) -> DataFrame:
    """Return one row per file, ``capture_name`` and distinct range captured by any full pattern match.

    Matches may nest and overlap, and files may be incomplete. A range spans its first through last
    token, so an empty gap produces no row. ``capture_text`` is the text between the range's byte offsets.
    """
    files = code.readable()
    capture_range = struct("capture_name", "start_byte", "end_byte")
    records = [
        {"sees_comments": False, "elements": parse_pattern_elements(pattern)}
        for pattern in dict.fromkeys(patterns)
    ]
    schema = StructType.fromDDL(PATTERN_SCHEMA)
    patterns_df = files.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

    def add_capture_text(content: Column) -> Column:
        return transform(
            "ranges",
            lambda span: span.withField("capture_text", range_text(content, span)),
        )

    return (
        Matcher(patterns_df, FILE_KEY)
        .captures(code.tokens_by_file())
        .groupBy(*FILE_KEY)
        .agg(collect_set(capture_range).alias("ranges"))
        .transform(code.with_files)
        .select(*code.keys, inline(let(col("file_bytes"), add_capture_text)))
    )
