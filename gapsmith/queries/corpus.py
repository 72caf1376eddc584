"""Queries over a corpus of whole source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gapsmith.operators import java, java_graph, languages, script_files
from gapsmith.operators.captures import COMMON_CAPTURES
from gapsmith.operators.search import COMMON_PATTERNS, SyntaxPattern, search
from gapsmith.operators.source_code import SourceCode
from gapsmith.plans import corpus
from gapsmith.session import ensure_min_partitions, work_folder
from gapsmith.sources.tables import read_table, read_tables


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def _read_corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the union of both file tables, tagged with ``source_table``, and the language bindings."""
    source_df, polyglot_df = (
        ensure_min_partitions(read_table(spark, folder, name)).withColumn(
            "source_table", lit(name)
        )
        for name in ("source_files", "polyglot_files")
    )
    return source_df.union(polyglot_df), read_table(spark, folder, "language_bindings")


def extension_language_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table from file extension to language."""
    return languages.resolve_extension_languages(
        read_table(spark, folder, "language_bindings")
    )


def source_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's language and size, and whether it is readable."""
    return corpus.scan_files(
        *read_tables(spark, folder, "source_files", "language_bindings")
    )


def source_comment_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Strip comments from JavaScript, TypeScript, Java, Go, Rust and Python files."""
    return corpus.strip_comments(
        ensure_min_partitions(_read_files(spark, folder)),
        work_folder(spark, "comments"),
    ).rows


def all_language_comment_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Strip comments from the full corpus in all 15 supported languages."""
    return corpus.strip_all_comments(
        *_read_corpus(spark, folder), work_folder(spark, "comments")
    ).rows


def source_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the full corpus into comments, literals, numbers, words and symbols, with byte ranges."""
    return SourceCode(*_read_corpus(spark, folder)).tokens()


def nested_pattern_captures(
    spark: SparkSession, folder: str, patterns: Sequence[str] = COMMON_CAPTURES
) -> DataFrame:
    """Extract pattern captures from the full corpus, such as the string arguments of function calls."""
    return corpus.capture_patterns(
        *_read_corpus(spark, folder), patterns, work_folder(spark, "captures")
    ).rows


def file_function_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract named JavaScript and TypeScript functions and methods, with their parameters and bodies."""
    return script_files.function_blocks(
        ensure_min_partitions(_read_files(spark, folder))
    )


def file_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract calls, assignments, if statements and functions from each JavaScript or TypeScript file, by kind."""
    return script_files.captures(ensure_min_partitions(_read_files(spark, folder)))


def file_capture_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the byte range, line and column of each JavaScript or TypeScript capture, including markers."""
    return script_files.capture_positions(
        ensure_min_partitions(_read_files(spark, folder))
    )


def file_trigger_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offsets of the parentheses and equals signs that trigger editor completions."""
    return script_files.trigger_points(
        ensure_min_partitions(_read_files(spark, folder))
    )


def syntax_pattern_search(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[SyntaxPattern] = COMMON_PATTERNS,
) -> DataFrame:
    """Find token pattern matches in all supported languages, by file and pattern name."""
    files_df, bindings_df = read_tables(
        spark, folder, "source_files", "language_bindings"
    )
    return search(ensure_min_partitions(files_df), bindings_df, patterns)


def stored_pattern_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches for the ``syntax_patterns`` table in the full corpus, by file and pattern name."""
    patterns_df = read_table(spark, folder, "syntax_patterns")
    return corpus.search_patterns(
        *_read_corpus(spark, folder), patterns_df, work_folder(spark, "search")
    ).rows


def java_class_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one nested record per top-level Java class, with fields, methods, imports and file text."""
    return corpus.extract_java_classes(
        _read_files(spark, folder), work_folder(spark, "java")
    ).rows


def java_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract top-level Java classes with their headers and source text."""
    return java.classes(_read_files(spark, folder))


def java_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the field declarations of each top-level class."""
    return java.extract_fields(_read_files(spark, folder))


def java_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the methods and constructors of each top-level class, with signatures and a test flag."""
    return java.methods(_read_files(spark, folder))


def java_invocations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the method invocations in each Java method."""
    return java.extract_invocations(_read_files(spark, folder))


def java_declarations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the package and import declarations of each well-formed Java file."""
    return java.extract_declarations(_read_files(spark, folder))


def java_comment_free_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well-formed Java file with every occurrence of its comment text removed."""
    return java.extract_comment_free_bodies(_read_files(spark, folder))


def java_all_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all Java methods, regardless of enclosing type or nesting depth."""
    return java.extract_all_methods(_read_files(spark, folder))


def java_method_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the names of the non-empty methods in each well-formed Java file."""
    return java.extract_method_names(_read_files(spark, folder))


def java_test_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count Java classes, methods and tests per repository, to help select repositories to mine."""
    return java.build_repo_inventory(_read_files(spark, folder))


def java_test_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map Java methods to the tests in the same package that call them by name."""
    return java_graph.map_methods_to_tests(
        java.extract_method_calls(_read_files(spark, folder))
    )


def java_test_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the call graph distance from the nearest test to each Java method."""
    return java_graph.compute_test_distances(
        java.extract_method_calls(_read_files(spark, folder))
    )


def java_class_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each Java class's root ancestor, inheritance depth and the methods its ancestors declare."""
    return java_graph.resolve_class_hierarchy(
        java.extract_class_parents(_read_files(spark, folder))
    )
