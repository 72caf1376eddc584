"""Readers for inputs produced by external tools: CSV files, JSON files or a folder of checkouts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.hashing import fingerprint
from gapsmith.functions.text import decode_utf8
from gapsmith.session import checkpoint
from gapsmith.sources.csv import CsvRecords, read_csv
from gapsmith.sources.files import list_folder
from gapsmith.sources.schemas import MAPPING_COLUMNS, PROBLEM_COLUMNS, SCHEMAS
from gapsmith.sources.tables import require_columns

# Maps the column names written by external mapping and evaluation tools to the internal names.
COLUMN_ALIASES = {
    "import filepath": "import_filepath",
    "import name": "import_name",
    "test filepath": "test_filepath",
    "test name": "test_name",
    "valid": "is_valid",
    "identifier-content": "identifier_content",
    "identifier-header-content": "identifier_header_content",
    "identifier-body-content": "identifier_body_content",
    "file-prefix-to-identifier": "file_prefix_to_identifier",
    "file-suffix-to-identifier": "file_suffix_to_identifier",
    "commit": "commit_hash",
    "llm-predicted_code": "predicted_code",
}

# Fields read from a saved prediction. Any API key in the file is excluded.
_PREDICTION_FILE_SCHEMA = """
    repo_url string, commit string, `import filepath` string, `import name` string, prefix string,
    ground_truth string, suffix string, strategy string, `llm-predicted_code` string,
    kwargs struct<model: string, temperature: double, max_tokens: int, top_p: double>, unreadable string"""


def with_content_id(
    df: DataFrame, id_column: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Add ``id_column`` as a deterministic hash of ``hash_columns``, unless it already exists."""
    return (
        df
        if id_column in df.columns
        else df.withColumn(id_column, xxhash64(fingerprint(*hash_columns)))
    )


def read_mapping_csv(
    spark: SparkSession,
    path: str,
    repo_id: int | None = None,
    null_values: Sequence[str] = (),
) -> CsvRecords:
    """Read an identifier-to-test mapping. Single-repository files need no id columns if ``repo_id`` is given."""
    required = MAPPING_COLUMNS if repo_id is not None else ("repo_id", *MAPPING_COLUMNS)
    df, malformed = read_csv(
        spark,
        path,
        SCHEMAS["identifier_tests"],
        required=required,
        aliases=COLUMN_ALIASES,
        null_texts=null_values,
    )
    if repo_id is not None:
        df = df.withColumn("repo_id", lit(repo_id).cast("bigint"))
    return CsvRecords(
        with_content_id(df, "map_id", ("repo_id", *MAPPING_COLUMNS)), malformed
    )


def read_problems_csv(
    spark: SparkSession, path: str, null_values: Sequence[str] = ()
) -> CsvRecords:
    """Read a fill-in-the-middle dataset from CSV files."""
    df, malformed = read_csv(
        spark,
        path,
        SCHEMAS["fim_problems"],
        required=PROBLEM_COLUMNS,
        aliases=COLUMN_ALIASES,
        null_texts=null_values,
    )
    return CsvRecords(with_content_id(df, "problem_id", PROBLEM_COLUMNS), malformed)


def read_problems_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a fill-in-the-middle dataset from Parquet. Missing columns raise instead of being read as null."""
    df = require_columns(spark.read.parquet(path), PROBLEM_COLUMNS)
    return with_content_id(df, "problem_id", PROBLEM_COLUMNS)


class SavedPredictions(NamedTuple):
    """A ``predictions`` table, with counts of the files skipped as unreadable or unmatched."""

    rows: DataFrame
    unreadable: int
    unmatched: int


def read_prediction_files(
    spark: SparkSession, folder: str, dataset: DataFrame, configs: DataFrame
) -> SavedPredictions:
    """Read a prediction cache with one JSON file per problem and model.

    Each file contains its problem and model settings. It counts as unmatched unless the problem
    is in ``dataset`` and the settings are in ``configs``.
    """
    options = {"columnNameOfCorruptRecord": "unreadable"}
    record = col("record")
    files_df = (
        list_folder(spark, folder)
        .where(col("path").endswith(".json"))
        .contents()
        .select(
            "*",
            evaluate_once(
                record=from_json(
                    decode_utf8(col("content")), _PREDICTION_FILE_SCHEMA, options
                )
            ),
        )
        .select(
            "path",
            "modified_at",
            "record.*",
            (record.isNull() | record.unreadable.isNotNull()).alias("is_broken"),
        )
        .withColumnsRenamed({**COLUMN_ALIASES, "ground_truth": "middle"})
    )
    content_hash = fingerprint(*PROBLEM_COLUMNS).alias("content")
    settings = struct(
        col("model_name").alias("model"), "temperature", "max_tokens", "top_p"
    )
    joined_df = checkpoint(
        files_df.select(
            xxhash64("path", "modified_at").alias("file_id"),
            col("modified_at").alias("saved_at"),
            *(content_hash, "kwargs", "predicted_code", "is_broken"),
        )
        .join(
            dataset.groupBy(content_hash).agg(F.min("problem_id").alias("problem_id")),
            "content",
            "left",
        )
        .join(configs.select("config_id", settings.alias("kwargs")), "kwargs", "left")
    )
    is_corrupt = col("is_broken")
    is_matched = isnotnull("problem_id") & isnotnull("config_id")
    valid_df = joined_df.where(~is_corrupt & is_matched).withColumn(
        "prediction_id", xxhash64("file_id", "config_id")
    )
    counts = joined_df.agg(
        count_if(is_corrupt), count_if(~is_corrupt & ~is_matched)
    ).first()
    return SavedPredictions(
        valid_df.select(StructType.fromDDL(SCHEMAS["predictions"]).names), *counts
    )


def read_bindings_json(spark: SparkSession, path: str) -> DataFrame:
    """Read language bindings from a JSON object that maps each language to its file extensions."""
    bindings = from_json("value", "map<string, array<string>>", {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(bindings).alias("entry_no", "lang", "file_extensions"))
        .withColumn("entry_no", col("entry_no").cast("bigint") + 1)
    )


def read_source_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read whole files into a ``source_files`` table, treating each subfolder of ``folder`` as a repository.

    Ids are hashes of the paths. Every file produces a row, with null ``file_bytes`` if it is unreadable.
    """
    files_df = list_folder(spark, folder).contents()
    relative_path = col("path")
    return files_df.select(
        xxhash64(relative_path).alias("file_id"),
        xxhash64(regexp_extract(relative_path, r"\A([^/]*)/", 1)).alias("repo_id"),
        regexp_replace(relative_path, r"\A[^/]*/", "").alias("file_path"),
        col("content").alias("file_bytes"),
    )
