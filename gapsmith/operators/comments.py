"""Removes comments from source files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    inline,
    regexp_replace,
    transform,
    when,
)

from gapsmith.functions.arrays import let, record
from gapsmith.functions.text import extension, has_extension, string_map, decode_utf8
from gapsmith.operators.languages import (
    SUPPORTED_LANGUAGES,
    file_status,
    validate_languages,
)
from gapsmith.operators.source_code import SourceCode
from gapsmith.syntax import literals

# Default extension-to-language mapping for comment removal.
STRIPPED_LANGUAGES = {
    "js": "javascript",
    "jsx": "javascriptreact",
    "ts": "typescript",
    "tsx": "typescriptreact",
    "java": "java",
    "go": "go",
    "rs": "rust",
    "py": "python",
}


def _skip_reason(languages: Mapping[str, str]) -> Column:
    status = file_status(col("file_bytes"))
    return when(status.isin("missing", "undecodable"), status).when(
        ~has_extension("file_path", *languages), "other_language"
    )


def skipped_files(
    files: DataFrame, languages: Mapping[str, str] = STRIPPED_LANGUAGES
) -> DataFrame:
    """Return the files that ``remove_comments`` skips, each with its ``reason``."""
    skip_reasons = files.select(
        "file_id", "repo_id", "file_path", _skip_reason(languages).alias("reason")
    )
    return skip_reasons.where(col("reason").isNotNull())


def _clean_text_columns(language: Column, languages: Sequence[str]) -> Column:
    """Build the ``clean_text`` and ``comments_removed`` columns for a file in one of ``languages``."""

    def is_removable_comment(segment: Column) -> Column:
        return segment.is_comment & ~(
            segment.text.startswith("/*") & (language == "rust")
        )

    def strip_comment(segment: Column) -> Column:
        return when(is_removable_comment(segment), segment.code).otherwise(
            concat(segment.code, segment.text)
        )

    def clean_segments(segments: Column) -> Column:
        text = regexp_replace(
            array_join(transform(segments, strip_comment), ""), r"\n{3,}", "\n\n"
        )
        return array(
            record(
                clean_text=text,
                comments_removed=array_size(F.filter(segments, is_removable_comment)),
            )
        )

    return inline(
        let(
            literals.split_by_language(
                decode_utf8(col("file_bytes")), language, languages
            ),
            clean_segments,
        )
    )


def remove_comments(
    files: DataFrame, languages: Mapping[str, str] = STRIPPED_LANGUAGES
) -> DataFrame:
    """Remove comments from each readable file and collapse consecutive blank lines into one.

    ``languages`` maps extensions to any of the supported languages. Rust block comments and Python
    docstrings are preserved.
    """
    clean_columns = _clean_text_columns(
        string_map(languages)[extension("file_path")],
        validate_languages(languages.values()),
    )
    return files.where(_skip_reason(languages).isNull()).select(
        "file_id", "file_path", clean_columns
    )


def remove_comments_all_languages(source_code: SourceCode) -> DataFrame:
    """Like ``remove_comments``, but for all supported languages, using each file's ``lang`` from the bindings.

    Nested block comments count as a single comment. Preprocessor directives and attributes are preserved.
    """
    return source_code.readable().select(
        *source_code.keys,
        "file_path",
        "lang",
        _clean_text_columns(col("lang"), SUPPORTED_LANGUAGES)
    )
