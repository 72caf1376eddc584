"""Jobs that ingest mappings, checkouts and datasets, and report rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from gapsmith.operators.problems import load_problems
from gapsmith.operators.repos import validate_checkouts
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.sources.csv import (
    GZIPPED_CSV,
    serialize_nested_columns,
    with_file_size_limit,
)
from gapsmith.sources.deliveries import (
    read_mapping_csv,
    read_problems_csv,
    read_problems_table,
)
from gapsmith.sources.schemas import PROBLEM_COLUMNS
from gapsmith.sources.store import get_published_path
from gapsmith.sources.tables import require_columns


def ingest_mapping(
    spark: SparkSession,
    csv_path: str,
    output: str,
    *,
    repo_id: int | None = None,
    expected_records: int | None = None,
    null_texts: Sequence[str] = (),
) -> Outcome:
    """Read a mapping from CSV files, quarantining malformed records in ``<output>/malformed``.

    Raises ``ValueError`` if ``expected_records`` is given and differs from the total record count.
    """
    valid, malformed = read_mapping_csv(spark, csv_path, repo_id, null_texts)
    metrics = {
        "rows": valid.count(),
        "malformed": quarantine_rows(malformed, f"{output}/malformed"),
    }
    if expected_records not in (None, sum(metrics.values())):
        raise ValueError(
            f"Expected {expected_records} records in {csv_path}, but read {metrics}."
        )
    return Outcome(valid, metrics)


def round_trip_mapping_csv(mapping: DataFrame, output: str) -> Outcome:
    """Write a mapping to ``<output>/mapping_csv`` as gzipped CSV and re-ingest it to verify the record count."""
    spark = mapping.sparkSession
    output_dir = f"{output}/mapping_csv"
    row_count = write_result(
        mapping, output_dir, with_file_size_limit(mapping, GZIPPED_CSV)
    ).figures["rows"]
    return ingest_mapping(
        spark, get_published_path(spark, output_dir), output, expected_records=row_count
    )


def check_checkouts(repos: DataFrame, output: str) -> Outcome:
    """Add a validation status to each checkout, and quarantine failures in ``<output>/rejected_checkouts``."""
    checkouts = validate_checkouts(repos)
    rejected_count = quarantine_rows(
        checkouts.where(col("status") != "ok"), f"{output}/rejected_checkouts"
    )
    return Outcome(checkouts, {"rejected_checkouts": rejected_count})


def open_dataset(
    spark: SparkSession, path: str, output: str, *, csv: bool = False
) -> DataFrame:
    """Read a Parquet or CSV dataset, either supplied externally or published by a build.

    Malformed CSV records are quarantined in ``<output>/malformed``.
    """
    path = get_published_path(spark, path) or path
    if not csv:
        return read_problems_table(spark, path)
    valid, malformed = read_problems_csv(spark, path)
    quarantine_rows(malformed, f"{output}/malformed")
    return valid


def round_trip_dataset_csv(dataset: DataFrame, output: str) -> DataFrame:
    """Write a dataset to ``<output>/dataset_csv`` as gzipped CSV, and open it from there."""
    spark = dataset.sparkSession
    output_dir = f"{output}/dataset_csv"
    serialized = serialize_nested_columns(dataset)
    write_result(serialized, output_dir, with_file_size_limit(serialized, GZIPPED_CSV))
    return open_dataset(spark, get_published_path(spark, output_dir), output, csv=True)


def load_dataset(dataset: DataFrame, output: str) -> Outcome:
    """Write complete, deduplicated problems to ``<output>/problems``, and report the number of dropped rows."""
    columns = ["problem_id", *PROBLEM_COLUMNS]
    problems = load_problems(require_columns(dataset, columns).select(columns))
    outcome = write_result(
        problems, f"{output}/problems", complete=zeroifnull(F.sum("copies"))
    )
    input_count = dataset.count()
    return outcome.noting(
        read=input_count, dropped=input_count - outcome.figures["rows"]
    )
