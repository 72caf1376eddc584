"""String expressions. Positions are 0-based and measured in code points unless named as byte offsets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    create_map,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substr,
    substring,
    substring_index,
    trim,
    try_validate_utf8,
    when,
)

# Unicode whitespace plus the four information separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def or_empty_string(text: Column | str) -> Column:
    """Return ``text``, or an empty string if it is null."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that ``text`` is neither null nor empty. Whitespace counts as non-empty."""
    return or_empty_string(text) != ""


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a literal lookup map from a small mapping of strings."""
    return create_map(*(lit(text) for entry in entries.items() for text in entry))


def extension(path: Column | str) -> Column:
    """Return the text after the last dot in the full path, or the full path if it has no dot."""
    return substring_index(path, ".", -1)


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash."""
    return substring_index(path, "/", -1)


def has_extension(path: Column | str, *extensions: str) -> Column:
    """Check whether ``path`` ends with a dot and one of ``extensions`` (case-sensitive)."""
    return rlike(path, lit(rf"\.(?:{'|'.join(extensions)})\z"))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements to ``text`` in order. This is much cheaper than a regular expression."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII ``character`` in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def newline_count(text: Column | str) -> Column:
    """Count the LF characters in ``text``."""
    return count_occurrences(text, "\n")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Strip ``text`` and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def byte_slice(content: Column, start_byte: Column, end_byte: Column) -> Column:
    """Return the text between two byte offsets of the binary ``content``, in time linear in the slice length."""
    return substring(content, start_byte + 1, end_byte - start_byte).cast("string")


def range_text(content: Column, byte_range: Column) -> Column:
    """Apply ``byte_slice`` using a struct with ``start_byte`` and ``end_byte`` fields."""
    return byte_slice(content, byte_range.start_byte, byte_range.end_byte)


def alphanumeric_before(text: Column, position: Column) -> Column:
    """Return the index of the nearest alphanumeric character at or before ``position``, or 0 if there is none."""
    matched_prefix = regexp_extract(
        left(text, position + 1), r"(?s)\A.*[\p{L}\p{N}]", 0
    )
    return greatest(length(matched_prefix) - 1, lit(0))


def alphanumeric_after(text: Column, position: Column) -> Column:
    """Return the index of the nearest alphanumeric character at or after ``position``, or the last index if none."""
    skipped = regexp_extract(substr(text, position + 1), r"\A[^\p{L}\p{N}]*+", 0)
    return least(position + length(skipped), length(text) - 1)


def first_lines(text: Column, count: Column) -> Column:
    """Return the first ``count`` lines without the trailing LF, or the whole text if it has fewer lines."""
    return call_function("substring_index", text, lit("\n"), count)


def nth_newline(text: Column, n: Column) -> Column:
    """Return the position of the n-th LF (``n`` is 1-based), or 0 if the text has fewer."""
    return when(newline_count(text) >= n, length(first_lines(text, n))).otherwise(0)
