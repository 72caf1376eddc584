"""Lists files on the executors, and reads them whole or line by line.

Spark's file sources skip empty files and names that start with a dot or an underscore, both common
in checkouts, and they collect the full file listing on the driver. These functions use Arrow's
file systems instead, listing one directory level at a time.
"""

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from gapsmith.session import checkpoint_with_metric, get_shuffle_partitions
from gapsmith.sources.store import list_paths

_FILE_METADATA_FIELDS = {"path": pa.string(), "modified_at": pa.timestamp("us")}
_ENTRY_SCHEMA = pa.schema(
    {**_FILE_METADATA_FIELDS, "is_folder": pa.bool_(), "size": pa.int64()}
)
_LINE_SCHEMA = pa.schema(
    {**_FILE_METADATA_FIELDS, "offset": pa.int64(), "content": pa.binary()}
)
_BATCH_BYTES = 16 << 20
_READ_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI (see ``qualify_path``)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _list_entries(file_system: fs.FileSystem, root: str, folder: str) -> Iterator[dict]:
    """Yield the entries of a folder.

    A path that cannot be listed is reported as a file: either it is one, or reading it will fail later.
    """
    try:
        entries = file_system.get_file_info(fs.FileSelector(f"{root}/{folder}"))
    except OSError:
        yield {
            "path": folder,
            "is_folder": False,
            "size": None if folder else file_system.get_file_info(root).size,
        }
        return
    for entry in entries:
        is_folder = entry.type == fs.FileType.Directory
        modified_at = entry.mtime_ns and entry.mtime_ns // 1000
        if not (
            is_folder
            and file_system.type_name == "local"
            and os.path.islink(entry.path)
        ):
            path = f"{folder}/{entry.base_name}".removeprefix("/")
            yield {
                "path": path,
                "is_folder": is_folder,
                "modified_at": modified_at,
                "size": entry.size,
            }


def _open_regular_file(file_system: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a regular file. Pipes and devices raise ``OSError``, since opening them could block indefinitely."""
    path = path.removesuffix("/")
    if file_system.type_name == "local" and not os.path.isfile(path):
        raise OSError(f"{path} is not a regular file")
    return file_system.open_input_file(path)


def _content(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with _open_regular_file(file_system, path) as stream:
            return stream.read()
    except OSError:
        return None


def _read_line_blocks(stream: pa.NativeFile, give_up_at: int) -> Iterator[list[bytes]]:
    """Yield the rest of ``stream`` as lists of lines, keeping line terminators.

    Yields nothing if reading reaches offset ``give_up_at`` without finding a line terminator.
    """
    partial_line, is_first_line = [], True
    while block := stream.read(_READ_BYTES):
        last_line_end = max(block.rfind(b"\n"), block.rfind(b"\r")) + 1
        if last_line_end:
            yield b"".join([*partial_line, block[:last_line_end]]).splitlines(
                keepends=True
            )
            partial_line, is_first_line = [], False
        elif is_first_line and stream.tell() >= give_up_at:
            return
        partial_line.append(block[last_line_end:])
    yield [b"".join(partial_line)]


def read_lines_in_range(
    stream: pa.NativeFile, start: int, end: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield blocks of ``(offset, line)`` pairs for the lines that start in the byte range ``[start, end)``.

    The last line is read in full even if it extends past ``end``, so adjacent ranges cover each line exactly
    once. Lines end in LF, CR or CRLF. Empty lines and a byte order mark at the start of the file are dropped.
    """
    # Start one byte early. The line containing that byte belongs to the previous range.
    position = max(start - 1, 0)
    stream.seek(position)
    for lines in _read_line_blocks(
        stream, give_up_at=end if start else stream.size() + 1
    ):
        *offsets, position = accumulate(map(len, lines), initial=position)
        if offsets[0] == 0:
            lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
        yield [
            (offset, text)
            for offset, line in zip(offsets, lines)
            if start <= offset < end and (text := line.rstrip(b"\r\n"))
        ]
        if position >= end:
            return


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_list_entries(file_system, root, folder)), _ENTRY_SCHEMA
                )

    folders_df = spark.range(1).select(lit("").alias("path"))
    folder_count = 1
    level_dfs = []
    while folder_count:
        entries_df = folders_df.repartition(
            min(folder_count, get_shuffle_partitions(spark))
        )
        entries_df = entries_df.mapInArrow(
            list_children, from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
        )
        entries_df, folder_count = checkpoint_with_metric(
            entries_df, count_if("is_folder")
        )
        level_dfs.append(entries_df.where(~col("is_folder")).drop("is_folder"))
        folders_df = entries_df.where("is_folder")
    return reduce(lambda acc, df: acc.union(df), level_dfs)


@dataclass(frozen=True)
class Listing:
    """The ``files`` under the URI ``address``, as a table of relative ``path``, ``modified_at`` and ``size``."""

    address: str
    files: DataFrame

    def where(self, condition: Column) -> "Listing":
        return Listing(self.address, self.files.where(condition))

    def data_files(self) -> "Listing":
        """Exclude hidden and metadata paths: those with a component starting with ``.`` or ``_``.

        Partition folders such as ``_key=value`` are kept.
        """
        return self.where(~col("path").rlike(r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))"))

    def contents(self) -> DataFrame:
        """Return each file's ``path``, ``modified_at`` and ``content``, which is null if the file is unreadable."""
        uri = self.address

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_file_system(uri)
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, path in enumerate(batch["path"].to_pylist(), 1):
                    contents.append(_content(file_system, f"{root}/{path}"))
                    buffered_bytes += len(contents[-1] or b"")
                    if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        files_df = self.files.drop("size").repartition(
            get_shuffle_partitions(self.files.sparkSession), "path"
        )
        return files_df.mapInArrow(
            read_contents, "path string, modified_at timestamp_ntz, content binary"
        )

    def lines(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Return each non-empty line's ``offset`` and ``content``, with its file's ``path`` and ``modified_at``.

        Files are divided into splits of ``split_bytes`` and distributed across tasks, so neither one huge file
        nor millions of small ones cause a bottleneck. An unreadable file fails the job.
        """
        uri, start = self.address, col("start")

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_file_system(uri)
            for split in (row for batch in batches for row in batch.to_pylist()):
                with _open_regular_file(
                    file_system, f"{root}/{split['path']}"
                ) as stream:
                    for line_block in filter(
                        None, read_lines_in_range(stream, split["start"], split["end"])
                    ):
                        file_metadata = (
                            pa.repeat(split[name], len(line_block))
                            for name in ("path", "modified_at")
                        )
                        yield pa.record_batch(
                            [*file_metadata, *zip(*line_block)], schema=_LINE_SCHEMA
                        )

        return (
            self.files.where(col("size") > 0)
            .withColumn(
                "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
            )
            .withColumn("end", least(start + split_bytes, "size"))
            .repartition(
                get_shuffle_partitions(self.files.sparkSession), "path", "start"
            )
            .mapInArrow(
                read_splits, from_arrow_schema(_LINE_SCHEMA, prefer_timestamp_ntz=True)
            )
        )


def list_folder(spark: SparkSession, folder: str) -> Listing:
    """List all files under ``folder`` and materialize the result. Symlinks to folders are not followed."""
    uris = list_paths(spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder))
    if not uris:
        raise FileNotFoundError(f"There is no folder {folder}")
    return Listing(uris[0], _list_files(spark, uris[0]))
