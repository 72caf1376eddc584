"""Detects each file's language and checks whether the file is readable."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    max_by,
    octet_length,
    raise_error,
    when,
)

from gapsmith.functions.text import (
    base_name,
    extension,
    newline_count,
    string_map,
    decode_utf8,
)
from gapsmith.operators.skew import lookup_join

# Languages supported for syntax search and comment removal.
SUPPORTED_LANGUAGES = (
    "python",
    "typescript",
    "typescriptreact",
    "javascript",
    "javascriptreact",
    "go",
    "rust",
    "ruby",
    "swift",
    "matlab",
    "java",
    "cpp",
    "csharp",
    "php",
    "scala",
)

# Maps each language to the grammar name used by parser toolkits.
GRAMMAR_NAMES = {
    **{language: language for language in SUPPORTED_LANGUAGES if language != "csharp"},
    "typescriptreact": "tsx",
    "javascriptreact": "javascript",
    "cobol": "cobol",
}


def validate_languages(languages: Iterable[str]) -> list[str]:
    """Return the sorted, deduplicated ``languages``; raise ``ValueError`` if any is unsupported."""
    names = sorted(set(languages))
    unsupported = [name for name in names if name not in SUPPORTED_LANGUAGES]
    if unsupported:
        raise ValueError(f"Unsupported languages: {', '.join(unsupported)}")
    return names


def resolve_extension_languages(bindings: DataFrame) -> DataFrame:
    """Map each extension to the language with the highest ``entry_no``; ``claims`` counts its bindings."""
    return (
        bindings.select(
            "entry_no", "lang", explode(array_distinct("file_extensions")).alias("ext")
        )
        .where(col("ext").isNotNull())
        .groupBy("ext")
        .agg(
            max_by("lang", "entry_no").alias("lang"),
            count("*").cast("int").alias("claims"),
        )
    )


def with_language(
    df: DataFrame,
    path_column: str,
    bindings: DataFrame,
    *,
    by_base_name: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add ``ext`` and ``lang`` columns derived from ``path_column``. ``df`` must have a ``repo_id`` column.

    ``by_base_name`` ignores directories, so that ``src/Makefile`` is also recognized. An unknown
    extension yields a null language, or fails the job if ``strict`` is set.
    """
    with_ext = df.withColumn(
        "ext", extension(base_name(path_column) if by_base_name else path_column)
    )
    languages = resolve_extension_languages(bindings).drop("claims")
    joined = lookup_join(with_ext, languages, ["ext"], ["repo_id", path_column])
    if not strict:
        return joined
    unknown_extension_error = raise_error(
        concat(lit("No language is bound to the extension "), "ext")
    )
    return joined.withColumn("lang", coalesce("lang", unknown_extension_error))


def get_mapped_file_languages(mapping: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return the language, grammar and ``supported`` flag of each file with a valid mapping."""
    files = (
        mapping.where(col("is_valid") & col("import_filepath").isNotNull())
        .select("repo_id", "import_filepath")
        .distinct()
    )
    return with_language(files, "import_filepath", bindings).select(
        "repo_id",
        "import_filepath",
        "ext",
        "lang",
        coalesce(col("lang").isin(*SUPPORTED_LANGUAGES), lit(False)).alias("supported"),
        string_map(GRAMMAR_NAMES)[col("lang")].alias("grammar"),
    )


def file_status(content: Column) -> Column:
    """Classify file content as ``missing``, ``empty``, ``undecodable`` or ``ok``."""
    return (
        when(content.isNull(), "missing")
        .when(octet_length(content) == 0, "empty")
        .when(decode_utf8(content).isNull(), "undecodable")
        .otherwise("ok")
    )


def build_file_inventory(files: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return each file's language, status and size. Content statistics are computed before any join."""
    content = col("file_bytes")
    text = when(col("status") == "ok", content.cast("string"))
    file_stats = files.withColumn("status", file_status(content)).select(
        "file_id",
        "repo_id",
        "file_path",
        "status",
        octet_length(content).cast("bigint").alias("n_bytes"),
        length(text).cast("bigint").alias("n_chars"),
        (newline_count(text) + 1).cast("bigint").alias("n_lines"),
    )
    return with_language(file_stats, "file_path", bindings).select(
        "file_id", "repo_id", "ext", "lang", "status", "n_bytes", "n_chars", "n_lines"
    )
