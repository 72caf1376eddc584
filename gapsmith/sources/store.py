"""Crash-safe output folders with atomic writes.

Every write goes to a new, numbered part folder, which becomes visible only once Spark has committed it
and written its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a reader sees either the state
before a write or the state after it. Concurrent writers to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, url_encode
from pyspark.sql.types import StructType

from gapsmith.sources.buckets import (
    SMALL_PAGE_OPTIONS,
    assign_buckets,
    build_bucket_filter,
)


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format, with the options that its reader and writer share."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        writer = (
            df.write.format(self.name)
            .options(**self.options)
            .partitionBy(*partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType | str | None
    ) -> DataFrame:
        return spark.read.load(
            paths, self.name, schema, recursiveFileLookup=True, **self.options
        )


PARQUET = FileFormat("parquet")
BUCKETED_PARQUET = FileFormat("parquet", SMALL_PAGE_OPTIONS)
# For tables with long, repeated strings, where zstd roughly halves the size on disk.
COMPACT_PARQUET = FileFormat("parquet", {"compression": "zstd"})


class Part(NamedTuple):
    number: int
    label: str
    path: str


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host that Spark would use for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, on any Hadoop-compatible file system."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(status.getPath().toString() for status in statuses or ())


def list_committed_parts(spark: SparkSession, folder: str) -> list[Part]:
    """Return the committed parts of an output folder, oldest first."""
    parts = []
    for marker in list_paths(spark, f"{folder}/[0-9]*.*.*/_SUCCESS"):
        path = marker.rpartition("/")[0]
        number, label, _attempt = path.rpartition("/")[2].split(".")
        parts.append(Part(int(number), label, path))
    return sorted(parts)


def _next_part(parts: list[Part], folder: str, label: str) -> Part:
    if not re.fullmatch(r"[\w-]+", label, re.ASCII):
        raise ValueError(
            f"A label may hold only letters, digits, - and _; got {label!r}."
        )
    number = parts[-1].number + 1 if parts else 0
    return Part(number, label, f"{folder}/{number:06d}.{label}.{uuid.uuid4().hex[:12]}")


def publish(
    df: DataFrame,
    folder: str,
    file_format: FileFormat = PARQUET,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version of a result, and return a DataFrame that reads it back.

    The output is partitioned by the ``split_by`` columns. They are also kept in the data files,
    since not every string round-trips through a partition folder name.
    """
    spark = df.sparkSession
    part = _next_part(list_committed_parts(spark, folder), folder, "version")
    partition_columns = {f"by_{name}": url_encode(name) for name in split_by}
    file_format.write(
        df.withColumns(partition_columns), part.path, list(partition_columns)
    )
    return file_format.read(spark, [part.path], df.schema)


def get_published_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version, or None if there is none."""
    parts = list_committed_parts(spark, folder)
    return parts[-1].path if parts else None


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published version of a Parquet result."""
    path = get_published_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return PARQUET.read(spark, [path], None)


def get_latest_partition_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the path of each partition in the latest version that contains it.

    Reading these paths acts like a dynamic partition overwrite: republishing some partitions
    leaves the others unchanged.
    """
    latest_paths = {}
    for part in list_committed_parts(spark, folder):
        for path in list_paths(spark, f"{part.path}/by_*"):
            latest_paths[path.rpartition("/")[2]] = path
    return list(latest_paths.values())


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table built from incremental loads; each load writes only its own changes."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def parts(self) -> list[Part]:
        return list_committed_parts(self.spark, self.folder)

    def has(self, label: str) -> bool:
        """Return whether a load with this ``label`` has been committed."""
        return bool(list_paths(self.spark, f"{self.folder}/[0-9]*.{label}.*/_SUCCESS"))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` as a new load. Does nothing if ``label`` is given and already committed."""
        if label is None or not self.has(label):
            self._write(df, _next_part(self.parts(), self.folder, label or "load"))

    def _write(self, df: DataFrame, part: Part) -> None:
        PARQUET.write(df.withColumn("load_no", lit(part.number)), part.path)

    def rows(self, parts: list[Part] | None = None) -> DataFrame:
        """Return the rows of all loads, or of the given ``parts``, each with its ``load_no``."""
        return self._read(parts, "load_no int")

    def _read(self, parts: list[Part] | None, extra_columns_ddl: str) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        paths = [part.path for part in (self.parts() if parts is None else parts)]
        df = PARQUET.read(
            self.spark,
            paths,
            StructType([*schema, *StructType.fromDDL(extra_columns_ddl)]),
        )
        return df if paths else df.where(lit(False))


@dataclass(frozen=True)
class KeyedLog(ChangeLog):
    """A ``ChangeLog`` whose loads are upserts on ``keys``, with last-write-wins semantics.

    After ``max_parts`` loads the current rows are compacted into a snapshot. Parts before the latest
    snapshot are never read again, and may be expired.
    """

    keys: Sequence[str]
    max_parts: int = 100

    def parts(self) -> list[Part]:
        parts = super().parts()
        return parts[
            max(
                (i for i, part in enumerate(parts) if part.label == "snapshot"),
                default=0,
            ) :
        ]

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have unique keys. Does nothing if ``label`` is already committed."""
        parts = self.parts()
        if len(parts) >= self.max_parts and not self.has(label):
            self._write(self.current(), _next_part(parts, self.folder, "snapshot"))
        self.append(df, label)

    def _write(self, df: DataFrame, part: Part) -> None:
        BUCKETED_PARQUET.write(
            assign_buckets(df.withColumn("load_no", lit(part.number)), self.keys),
            part.path,
        )

    def look_up(self, keys_df: DataFrame, parts: list[Part] | None = None) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, optionally searching only ``parts``.

        Only the buckets containing those keys are read.
        """
        pruned_df = (
            self._read(parts, "load_no int, bucket int")
            .where(build_bucket_filter(keys_df, self.keys))
            .drop("bucket")
        )
        return self.current(
            pruned_df.join(
                keys_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        )

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the latest load and the rows they replaced."""
        *earlier_parts, latest_part = self.parts()
        latest_df = self.rows([latest_part]).drop("load_no")
        return latest_df, self.look_up(latest_df, earlier_parts)

    def current(self, df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, from the whole log or from the subset ``df``."""
        df = self.rows() if df is None else df
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "load_no")
        ]
        return df.groupBy(*self.keys).agg(
            *(max_by(name, "load_no").alias(name) for name in value_columns)
        )
