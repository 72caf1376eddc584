"""CSV I/O for source code, preserving quotes, backslashes, newlines and leading or trailing whitespace."""

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructType

from gapsmith.session import staged
from gapsmith.sources.store import FileFormat
from gapsmith.sources.tables import require_columns

# Multiline CSV is not splittable, so a single task has to read each file.
_FILE_RECORDS, _FILE_BYTES = 1 << 14, 128 << 20
_MIN_RECORDS_PER_FILE = 16

# An explicit line separator prevents CR and LF inside quoted fields from being normalized.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "quoteAll": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": False,
        "maxRecordsPerFile": _FILE_RECORDS,
    },
)
# For records that each repeat a whole source file. Spark, pandas and DuckDB read ``.csv.gz`` natively.
GZIPPED_CSV = FileFormat(
    "csv", {**CSV.options, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
)

# The default pandas NA strings, for callers that need pandas-compatible null handling.
PANDAS_NULLS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CORRUPT_RECORD_COLUMN = "malformed_record"


class CsvRecords(NamedTuple):
    """The parsed ``rows`` that match the schema, and the raw text of the ``malformed`` records."""

    rows: DataFrame
    malformed: DataFrame


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON strings so they can be written to CSV."""
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns(
        {name: to_json(name, {"ignoreNullFields": "false"}) for name in nested_columns}
    )


def with_file_size_limit(
    df: DataFrame, file_format: FileFormat, max_file_bytes: int = _FILE_BYTES
) -> FileFormat:
    """Return ``file_format`` with ``maxRecordsPerFile`` set to keep each file's field data within ``max_file_bytes``.

    Writers fill files with consecutive rows, so one pass over ``df`` gives the file sizes for every power-of-two limit.
    The limit is never below 16 records, even if those exceed ``max_file_bytes``.
    """

    def get_file_index(records_per_file: Column) -> Column:
        return call_function("div", col("row"), records_per_file).alias("number")

    row_bytes = sum(
        zeroifnull(octet_length(df[i].cast("string"))) for i in range(len(df.columns))
    )
    candidate_limits = [
        _MIN_RECORDS_PER_FILE << shift
        for shift in range((_FILE_RECORDS // _MIN_RECORDS_PER_FILE).bit_length())
    ]
    valid_limits_df = (
        df.select(monotonically_increasing_id().alias("row"), row_bytes.alias("size"))
        .groupBy(get_file_index(lit(_MIN_RECORDS_PER_FILE)))
        .agg(F.min("row").alias("row"), F.sum("size").alias("size"))
        .withColumn("records", explode(lit(candidate_limits)))
        .groupBy("records", get_file_index(col("records")))
        .agg(F.sum("size").alias("size"))
        .groupBy("records")
        .agg(F.max("size").alias("largest"))
        .where(col("largest") <= max_file_bytes)
    )
    max_records = max(
        (row.records for row in valid_limits_df.collect()),
        default=_MIN_RECORDS_PER_FILE,
    )
    return FileFormat(
        file_format.name, {**file_format.options, "maxRecordsPerFile": max_records}
    )


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator of the first file."""
    header_row = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).first()
    if header_row is None:
        raise ValueError(f"No CSV header was found in {path}")
    column_names = next(
        csv.reader([header_row.value.removeprefix("\N{BYTE ORDER MARK}")])
    )
    return column_names, "\r\n" if header_row.value.endswith("\r") else "\n"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    required: Sequence[str],
    aliases: Mapping[str, str],
    null_texts: Sequence[str] = (),
) -> CsvRecords:
    """Read the ``schema`` columns present in the CSV files, matching by name or alias in any order.

    All files must have the same header, including the ``required`` columns. Only empty fields and
    ``null_texts`` are read as null. Multiline CSV is not splittable, so the files are parsed once
    and staged as Parquet, letting downstream stages run at full parallelism.
    """
    header, line_sep = _read_header(spark, path)
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    column_names = [aliases.get(raw_name, raw_name) for raw_name in header]
    file_schema = StructType()
    for raw_name, name in zip(header, column_names):
        is_atomic = isinstance(column_types.get(name), AtomicType)
        file_schema.add(raw_name, column_types[name] if is_atomic else StringType())
    options = {
        **CSV.options,
        "lineSep": line_sep,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    records_df = FileFormat("csv", options).read(
        spark, [path], file_schema.add(_CORRUPT_RECORD_COLUMN, "string")
    )
    staging_columns = [
        name if name in column_types else f"unknown_{i}"
        for i, name in enumerate(column_names)
    ]
    records_df = staged(
        require_columns(
            records_df.toDF(*staging_columns, _CORRUPT_RECORD_COLUMN), required
        ),
        "csv",
    )

    def parse_column(name: str) -> Column:
        if not isinstance(column_types[name], AtomicType):
            return from_json(name, column_types[name]).alias(name)
        if null_texts and column_types[name] == StringType():
            return when(~col(name).isin(*null_texts), col(name)).alias(name)
        return col(name)

    is_valid = col(_CORRUPT_RECORD_COLUMN).isNull()
    valid_df = records_df.where(is_valid).select(
        *(parse_column(name) for name in column_types if name in column_names)
    )
    return CsvRecords(
        valid_df, records_df.where(~is_valid).select(_CORRUPT_RECORD_COLUMN)
    )
