"""Jobs that process whole source files, given as a DataFrame or a folder with one subfolder per repository.

Language ``bindings`` are a DataFrame, or the path to a JSON object that maps each language to its file extensions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from gapsmith.operators import captures, comments, java, search
from gapsmith.operators.languages import build_file_inventory
from gapsmith.operators.source_code import SourceCode
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.session import checkpoint
from gapsmith.sources.deliveries import read_bindings_json, read_source_folder


def _resolve_source_files(files: DataFrame | str) -> DataFrame:
    return (
        read_source_folder(SparkSession.active(), files)
        if isinstance(files, str)
        else files
    )


def _resolve_bindings(bindings: DataFrame | str) -> DataFrame:
    return (
        read_bindings_json(SparkSession.active(), bindings)
        if isinstance(bindings, str)
        else bindings
    )


def _write_skipped_files(code: SourceCode, output: str, outcome: Outcome) -> Outcome:
    return outcome.noting(
        skipped_files=quarantine_rows(code.skipped(), f"{output}/skipped_files")
    )


def scan_files(files: DataFrame | str, bindings: DataFrame | str) -> DataFrame:
    """Return each file's language, size and status."""
    return build_file_inventory(
        _resolve_source_files(files), _resolve_bindings(bindings)
    )


def extract_java_classes(files: DataFrame | str, output: str) -> Outcome:
    """Write a record per top-level class to ``<output>/classes``, and list ``<output>/unsound_files``."""
    records = checkpoint(java.extract_class_records(_resolve_source_files(files)))
    invalid_files = records.where(isnotnull("flaw")).select(
        "file_id", "repo_id", "file_path", col("flaw").alias("reason")
    )
    invalid_count = quarantine_rows(invalid_files, f"{output}/unsound_files")
    classes = records.where(isnull("flaw")).drop("flaw")
    return write_result(classes, f"{output}/classes").noting(
        unsound_files=invalid_count
    )


def strip_comments(
    files: DataFrame | str,
    output: str,
    languages: Mapping[str, str] = comments.STRIPPED_LANGUAGES,
) -> Outcome:
    """Write a comment-free copy to ``<output>/clean_files``, and list ``<output>/skipped_files``."""
    files = _resolve_source_files(files)
    skipped_count = quarantine_rows(
        comments.skipped_files(files, languages), f"{output}/skipped_files"
    )
    cleaned_files = comments.remove_comments(files, languages)
    removed_count = zeroifnull(F.sum("comments_removed"))
    return write_result(
        cleaned_files, f"{output}/clean_files", comments_removed=removed_count
    ).noting(skipped_files=skipped_count)


def strip_all_comments(
    files: DataFrame | str, bindings: DataFrame | str, output: str
) -> Outcome:
    """Like ``strip_comments``, but for all fifteen supported languages, as assigned by ``bindings``."""
    code = SourceCode(_resolve_source_files(files), _resolve_bindings(bindings))
    removed_count = zeroifnull(F.sum("comments_removed"))
    outcome = write_result(
        comments.remove_comments_all_languages(code),
        f"{output}/clean_files",
        comments_removed=removed_count,
    )
    return _write_skipped_files(code, output, outcome)


def index_tokens(
    files: DataFrame | str, bindings: DataFrame | str, output: str
) -> Outcome:
    """Write every token of the corpus to ``<output>/tokens``, and list ``<output>/skipped_files``."""
    code = SourceCode(_resolve_source_files(files), _resolve_bindings(bindings))
    return _write_skipped_files(
        code, output, write_result(code.tokens(), f"{output}/tokens")
    )


def capture_patterns(
    files: DataFrame | str,
    bindings: DataFrame | str,
    patterns: Sequence[str],
    output: str,
) -> Outcome:
    """Write what ``patterns`` capture to ``<output>/captures``, and list ``<output>/skipped_files``.

    ``gapsmith.operators.captures`` describes the patterns. A malformed one is an error, and nothing is written.
    """
    code = SourceCode(_resolve_source_files(files), _resolve_bindings(bindings))
    return _write_skipped_files(
        code,
        output,
        write_result(captures.capture(code, patterns), f"{output}/captures"),
    )


def search_patterns(
    files: DataFrame | str, bindings: DataFrame | str, patterns: DataFrame, output: str
) -> Outcome:
    """Write the matches of a ``syntax_patterns`` table to ``<output>/matches``.

    Excluded patterns and files are listed with a reason in ``<output>/rejected_patterns`` and ``<output>/skipped_files``.
    """
    corpus = _resolve_source_files(files), _resolve_bindings(bindings)
    rejected_count = quarantine_rows(
        search.get_rejected_patterns(patterns), f"{output}/rejected_patterns"
    )
    outcome = write_result(
        search.search_stored_patterns(*corpus, patterns), f"{output}/matches"
    )
    return _write_skipped_files(SourceCode(*corpus), output, outcome).noting(
        rejected_patterns=rejected_count
    )
