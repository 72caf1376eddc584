"""Extracts distinct identifiers and their tests from the raw identifier-to-test mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.hashing import fingerprint
from gapsmith.functions.text import newline_count, or_empty_string
from gapsmith.operators.skew import is_first_in_batch, with_group_size
from gapsmith.session import checkpoint

NAME_KEY = ("repo_id", "import_filepath", "import_name")
TEST_KEY = ("test_filepath", "test_name")
FILE_PARTS = ("file_prefix", "header", "body", "file_suffix")


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _is_complete() -> Column:
    return _all_not_null(
        "identifier_content", "identifier_header_content", "identifier_body_content"
    )


def _is_named() -> Column:
    return _all_not_null("import_filepath", "import_name")


def is_usable() -> Column:
    """Return true for a valid mapping row that has a definition, a path and a name."""
    return col("is_valid") & _is_complete() & _is_named()


def rejection_reason() -> Column:
    """Return ``invalid``, ``incomplete`` or ``unnamed``, whichever applies first, or null for a usable row."""
    return (
        when(~col("is_valid").eqNullSafe(True), "invalid")
        .when(~_is_complete(), "incomplete")
        .when(~_is_named(), "unnamed")
    )


def get_unusable_rows(mapping: DataFrame) -> DataFrame:
    """Return the keys and rejection ``reason`` of each unusable row."""
    reasons = mapping.select(
        "map_id", *NAME_KEY, *TEST_KEY, rejection_reason().alias("reason")
    )
    return reasons.where(col("reason").isNotNull())


def with_fingerprint(mapping: DataFrame) -> DataFrame:
    """Add the ``FILE_PARTS`` columns and a ``fingerprint`` shared by all rows of the same identifier."""
    return mapping.withColumns(
        {
            "file_prefix": or_empty_string("file_prefix_to_identifier"),
            "header": col("identifier_header_content"),
            "body": col("identifier_body_content"),
            "file_suffix": or_empty_string("file_suffix_to_identifier"),
        }
    ).withColumn(
        "fingerprint", fingerprint(*NAME_KEY, "identifier_content", *FILE_PARTS)
    )


def extract_identifiers(mapping: DataFrame) -> DataFrame:
    """Extract the identifier from each usable row, using ``map_id`` as its ``identifier_id``."""
    df = with_fingerprint(mapping.where(is_usable())).withColumnRenamed(
        "map_id", "identifier_id"
    )
    return df.select(
        evaluate_once(fingerprint=col("fingerprint")),
        "identifier_id",
        *NAME_KEY,
        *FILE_PARTS,
    )


def deduplicate_by_fingerprint(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate rows by ``partition_cols`` and ``fingerprint``, keeping the smallest ``identifier_id``."""
    keys = [*partition_cols, "fingerprint"]
    first_values = (
        first(name).alias(name)
        for name in df.columns
        if name not in (*keys, "identifier_id")
    )
    return df.groupBy(*keys).agg(
        F.min("identifier_id").alias("identifier_id"), *first_values
    )


def get_distinct_identifiers(mapping: DataFrame) -> DataFrame:
    """Return the distinct functions and classes in the usable rows, keyed by their smallest ``map_id``.

    Rows are grouped by fingerprint, so partial aggregation merges duplicates before the shuffle,
    and only the text columns used downstream are shuffled.
    """
    return deduplicate_by_fingerprint(extract_identifiers(mapping))


def get_batch_distinct_identifiers(mapping: DataFrame) -> DataFrame:
    """Deduplicate identifiers within each batch only, avoiding the shuffle in ``get_distinct_identifiers``.

    This is the cheapest input for span analysis, whose own shuffle removes the remaining duplicates.
    """
    return extract_identifiers(mapping).where(
        is_first_in_batch("fingerprint", "identifier_id")
    )


def summarize_identifiers(mapping: DataFrame) -> DataFrame:
    """Count each identifier's ``body_lines``, ``mappings`` and ``namesakes`` (identifiers with its ``NAME_KEY``)."""
    summary = (
        with_fingerprint(mapping.where(is_usable()))
        .groupBy(
            "fingerprint", *NAME_KEY, (newline_count("body") + 1).alias("body_lines")
        )
        .agg(
            F.min("map_id").alias("identifier_id"),
            count_distinct("map_id").alias("mappings"),
        )
        .select("identifier_id", *NAME_KEY, "body_lines", "mappings")
    )
    with_name_counts = with_group_size(
        checkpoint(summary), NAME_KEY, ["identifier_id"], "namesakes"
    )
    return with_name_counts.select(*summary.columns, "namesakes")


def get_mapped_tests(mapping: DataFrame) -> DataFrame:
    """Return the name key and test key of each usable row."""
    return mapping.where(is_usable()).select(*NAME_KEY, *TEST_KEY)


def compute_row_funnel(mapping: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule and the remaining identifiers per repository."""
    reason = coalesce(rejection_reason(), lit("usable")).alias("reason")
    usable_fingerprint = when(is_usable(), col("fingerprint")).alias("identity")
    is_empty = (is_usable() & (col("body") == "")).alias("is_empty")

    def count_rows_with_reason(name: str) -> Column:
        return F.sum(when(col("reason") == name, col("rows")).otherwise(0)).alias(name)

    return (
        with_fingerprint(mapping)
        .groupBy("repo_id", reason, usable_fingerprint, is_empty)
        .agg(count("*").alias("delivered"), count_distinct("map_id").alias("rows"))
        .groupBy("repo_id")
        .agg(
            F.sum("delivered").alias("delivered"),
            (F.sum("delivered") - F.sum("rows")).alias("repeats"),
            *map(
                count_rows_with_reason, ("invalid", "incomplete", "unnamed", "usable")
            ),
            count("identity").alias("identifiers"),
            count_if("is_empty").alias("empty_bodies"),
        )
    )


def estimate_distinct_counts(mapping: DataFrame) -> DataFrame:
    """Count valid rows and estimate the number of distinct files, names and tests per repository.

    Theta sketches are exact up to 16,384 values and accurate to about 1% above that. Their size
    grows with cardinality, so the many small repositories shuffle very little data.
    """

    def approx_distinct(*columns: str) -> Column:
        key_hash = when(_all_not_null(*columns), xxhash64(*columns))
        return theta_sketch_estimate(theta_sketch_agg(key_hash, 14))

    return (
        mapping.where("is_valid")
        .groupBy("repo_id")
        .agg(
            count("*").alias("valid_rows"),
            approx_distinct("import_filepath").alias("files"),
            approx_distinct("import_filepath", "import_name").alias("names"),
            approx_distinct(*TEST_KEY).alias("tests"),
        )
    )
