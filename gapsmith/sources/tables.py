"""Readers for Parquet input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gapsmith.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` as the input table ``name``, validating required columns.

    Applying the declared schema alone would read a missing column as null, and a wrong path as unusable rows.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(
        spark.read.parquet(path),
        (column for column in df.columns if column not in OPTIONAL_COLUMNS),
    )
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables from one folder."""
    return [read_table(spark, folder, name) for name in names]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df
