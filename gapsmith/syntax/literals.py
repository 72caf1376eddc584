"""Separates source code from its comments and literals.

A text is split into pieces. Each piece holds a ``code`` segment, the ``text`` of the comment or
literal that follows it, a placeholder character for that text (``stand_in``), and the flags
``is_comment`` and ``closed``. An unterminated comment or literal extends to the end of the text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from gapsmith.functions.arrays import record
from gapsmith.functions.text import or_empty_string
from gapsmith.syntax.nested_literals import SCANNERS
from gapsmith.syntax.script_literals import (
    BLANK,
    LINE_BREAK,
    LITERAL,
    Piece,
    flatten_pieces,
    split_script,
)

_PIECES_TYPE = pa.list_(
    pa.struct(
        {
            "code": pa.string(),
            "text": pa.string(),
            "stand_in": pa.string(),
            "is_comment": pa.bool_(),
            "closed": pa.bool_(),
        }
    )
)
# Flush pieces to Arrow after this many characters. As Python objects they take up to 100x the size of the text.
_SLICE_CHARS = 1 << 17


@dataclass(frozen=True)
class LexicalRules:
    """Regular expressions for a language's comments and literals, and for their opening delimiters.

    ``first_characters`` lists the characters they can start with, so that other text is skipped quickly.
    """

    first_characters: str
    comment: str
    literal: str
    comment_start: str = r"/[/*]"
    literal_start: str = "[\"']"


def _quoted_literal_pattern(quote: str) -> str:
    return rf"{quote}(?:[^{quote}\\\r\n]++|\\\r\n|\\.)*+{quote}"


_REST_OF_LINE = r"[^\r\n]*+"
_C_COMMENT = rf"//{_REST_OF_LINE}|/\*.*?\*/"
_C_LITERAL = _quoted_literal_pattern('"') + "|" + _quoted_literal_pattern("'")
_TEXT_BLOCK = r'"""(?:[^"\\]++|\\.|"(?!""))*+"""'
_ENCODING_PREFIX = r"(?<![\w$])(?:u8|[uUL])"
_RAW_STRING_START = rf'(?:{_ENCODING_PREFIX}|(?<![\w$]))R"'
# Matches what may precede an opening quote in C++. An apostrophe between two digits is a digit separator.
_BEFORE_QUOTE = (
    rf"(?:{_ENCODING_PREFIX}|(?<=\bcase|\belse)|(?!(?<=\p{{XDigit}})'\p{{XDigit}}))"
)

# Languages without nested comments or literals, which Spark's built-in regex functions can split.
LEXICAL_RULES = {
    "java": LexicalRules("/\"'", _C_COMMENT, f'{_TEXT_BLOCK}|(?!""")(?:{_C_LITERAL})'),
    "go": LexicalRules(
        "/\"'`", _C_COMMENT, f"`[^`]*+`|{_C_LITERAL}", literal_start="[\"'`]"
    ),
    "cpp": LexicalRules(
        first_characters="/\"'RuUL",
        comment=_C_COMMENT,
        literal=rf'{_RAW_STRING_START}(?<fence>[^\s()]*+)\(.*?\)\k<fence>"|{_BEFORE_QUOTE}(?:{_C_LITERAL})',
        literal_start=f"{_RAW_STRING_START}|{_BEFORE_QUOTE}[\"']",
    ),
}


def pieces(text: Column, language: str) -> Column:
    """Split ``text`` into pieces. ``language`` must be a key of ``LEXICAL_RULES``."""
    rules = LEXICAL_RULES[language]
    closed_regex = f"{rules.comment}|{rules.literal}"
    unclosed_regex = f"(?:{rules.comment_start}|{rules.literal_start}).*+"
    non_code_regex = (
        f"(?s)(?=[{rules.first_characters}])(?:{closed_regex}|{unclosed_regex})"
    )

    def build_piece(code: Column, non_code: Column) -> Column:
        non_code = or_empty_string(non_code)
        is_comment = non_code.rlike(rf"\A(?:{rules.comment_start})")
        whitespace = when(non_code.contains("\n"), LINE_BREAK).otherwise(BLANK)
        return record(
            code=code,
            text=non_code,
            stand_in=when(is_comment, whitespace).otherwise(LITERAL),
            is_comment=is_comment,
            closed=non_code.rlike(rf"(?s)\A(?>{closed_regex})?\z"),
        )

    return zip_with(
        split(text, non_code_regex),
        regexp_extract_all(text, lit(non_code_regex), 0),
        build_piece,
    )


def scan_in_slices(
    split_fn: Callable[..., list[Piece]], texts: pa.Array, dialects: pa.Array
) -> Iterator[pa.Array]:
    """Apply ``split_fn`` to each text and its dialect, yielding slices whose size is independent of the batch size."""
    buffer, buffered_chars = [], 0
    for text, dialect in zip(texts, dialects.to_pylist()):
        code = text.as_py()
        buffer.append(None if code is None else split_fn(code, dialect))
        buffered_chars += len(code or "")
        if buffered_chars >= _SLICE_CHARS:
            yield pa.array(buffer, _PIECES_TYPE)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.array(buffer, _PIECES_TYPE)


def _scan_pieces(
    split_fn: Callable[..., list[Piece]], text: Column, dialect: Column
) -> Column:
    @arrow_udf(from_arrow_type(_PIECES_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, dialects in batches:
            yield from scan_in_slices(split_fn, texts, dialects)

    return scan(text, dialect)


def split_script_pieces(text: Column, allow_jsx: Column) -> Column:
    """Split JavaScript or TypeScript source into pieces, recognizing JSX where ``allow_jsx`` is true."""
    return _scan_pieces(split_script, text, allow_jsx)


def split_by_language(
    text: Column, language: Column, languages: Sequence[str], flat: bool = False
) -> Column:
    """Split each text into pieces according to its row's ``language``, which must be one of ``languages``.

    With ``flat``, a template is a single literal and JSX is code, so all text is code, a comment or a literal.
    """
    regex_languages = [name for name in languages if name in LEXICAL_RULES]

    def split_source(code: str, language_name: str) -> list[Piece]:
        if language_name in SCANNERS:
            return SCANNERS[language_name].split(code)
        script_pieces = split_script(code, language_name != "typescript")
        return flatten_pieces(script_pieces) if flat else script_pieces

    return coalesce(
        _scan_pieces(
            split_source, when(~language.isin(regex_languages), text), language
        ),
        *(when(language == name, pieces(text, name)) for name in regex_languages),
    )


def mask_comments_and_literals(text_pieces: Column) -> Column:
    """Replace comments and literals with placeholders, preserving all byte offsets.

    Comments become whitespace. An unterminated comment or literal becomes a mismatched bracket pair,
    which flags the code as malformed.
    """

    def mask_piece(piece: Column) -> Column:
        pad_char = when(piece.stand_in == LITERAL, LITERAL).otherwise(BLANK)
        placeholder = lpad(piece.stand_in, octet_length(piece.text), pad_char)
        return concat(piece.code, when(piece.closed, placeholder).otherwise("(]"))

    return array_join(transform(text_pieces, mask_piece), "")


def extract_comments(text_pieces: Column) -> Column:
    """Return the text of each comment, in source order."""
    return F.filter(text_pieces, lambda piece: piece.is_comment).text
