"""Loads and profiles a problem dataset for evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    length,
    min_by,
)

from gapsmith.functions.hashing import fingerprint
from gapsmith.functions.text import extension, or_empty_string
from gapsmith.operators.numbering import with_positions
from gapsmith.session import checkpoint_with_metric
from gapsmith.sources.schemas import PROBLEM_COLUMNS
from gapsmith.sources.tables import require_columns


def is_complete() -> Column:
    """Return true for a row that has a prefix, a suffix, a strategy and a non-empty ``middle``."""
    has_required_fields = (
        isnotnull("prefix") & isnotnull("suffix") & isnotnull("strategy")
    )
    return has_required_fields & isnotnull("middle") & (col("middle") != "")


def load_problems(
    dataset: DataFrame,
    derived_cols: Mapping[str, Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the complete, deduplicated problems, with ``middle`` renamed to ``ground_truth``.

    Deduplication keeps the row with the smallest id and stores the number of occurrences in
    ``copies``. The ``within`` columns are part of the deduplication key. Only columns used downstream
    are shuffled, and ``derived_cols`` are computed first, so lengths can be shuffled instead of full text.
    """
    require_columns(dataset, ["problem_id", *PROBLEM_COLUMNS])
    complete_df = dataset.where(is_complete()).withColumns(dict(derived_cols or {}))
    value_cols = [name for name in complete_df.columns if name != "problem_id"]
    return (
        complete_df.groupBy(fingerprint(*within, *PROBLEM_COLUMNS).alias("_content"))
        .agg(
            F.min("problem_id").alias("problem_id"),
            *(min_by(name, "problem_id").alias(name) for name in value_cols),
            count("*").alias("copies"),
        )
        .drop("_content")
        .withColumnRenamed("middle", "ground_truth")
    )


def problem_file_name(problem_index: Column | str) -> Column:
    """Return the file name for a problem's prediction."""
    return format_string("problem_%s.json", problem_index)


def number_problems(dataset: DataFrame) -> DataFrame:
    """Assign each loaded problem a consecutive 0-based index, ordered by id, and a file name."""
    return with_positions(
        load_problems(dataset).select("problem_id"), ["problem_id"]
    ).select(
        "problem_id",
        col("position").alias("problem_index"),
        problem_file_name("position").alias("problem_name"),
    )


def profile_problems(dataset: DataFrame) -> DataFrame:
    """Compute problem counts, repository counts and length statistics per strategy and file extension."""
    derived_cols = {
        "ext": extension(or_empty_string("import_filepath")),
        "truth_chars": length("middle"),
        "prefix_chars": length("prefix"),
        "suffix_chars": length("suffix"),
        "has_lines": col("middle").contains("\n"),
    }
    metrics = {
        "repos": count_distinct("repo_url"),
        "mean_truth_chars": avg("truth_chars"),
        "max_truth_chars": F.max("truth_chars"),
        "mean_prefix_chars": avg("prefix_chars"),
        "mean_suffix_chars": avg("suffix_chars"),
        "multi_line": count_if("has_lines"),
    }
    group_stats, total = checkpoint_with_metric(
        load_problems(dataset, derived_cols)
        .groupBy("strategy", "ext")
        .agg(
            count("*").alias("problems"),
            *(expr.alias(name) for name, expr in metrics.items()),
        ),
        F.sum("problems"),
    )
    return group_stats.select(
        "strategy",
        "ext",
        "problems",
        (col("problems") / total).alias("share"),
        *metrics,
    )
