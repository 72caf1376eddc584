"""Tests for reading line-delimited files by byte range, with file listing done on the executors."""

import codecs
import json
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gapsmith.plans.resume import TEXT_FIELD, read_record_folder
from gapsmith.sources import files
from gapsmith.sources.files import read_lines_in_range, list_folder
from tests.support import rows


def reference_lines(content):
    lines = [(match.start(), match[0]) for match in re.finditer(b"[^\r\n]+", content)]
    return [
        (offset, text)
        for offset, line in lines
        if (text := line if offset else line.removeprefix(codecs.BOM_UTF8))
    ]


def write(folder, contents):
    for age, (path, content) in enumerate(reversed(contents.items())):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        os.utime(folder / path, (0, 1_000_000 - age))


def record(number, text):
    return json.dumps({"problem_name": f"problem_{number}.json", TEXT_FIELD: text})


@pytest.mark.parametrize("read_bytes", [1, 3, 64])
def test_splits_read_each_line_exactly_once(monkeypatch, read_bytes):
    monkeypatch.setattr(files, "_READ_BYTES", read_bytes)
    rng = random.Random(4)
    for _ in range(1500):
        fragments = [
            b"a",
            b"long line",
            "é".encode(),
            codecs.BOM_UTF8,
            b"\n",
            b"\r\n",
            b"\r",
            b"\x0c\x85",
        ]
        content, size = b"".join(
            rng.choices(fragments, k=rng.randrange(14))
        ), rng.randint(1, 20)
        splits = (
            read_lines_in_range(pa.BufferReader(content), pos, pos + size)
            for pos in range(0, len(content), size)
        )
        assert [
            line for split in splits for block in split for line in block
        ] == reference_lines(content)


def test_split_inside_long_line_does_not_read_to_end_of_line(monkeypatch):
    monkeypatch.setattr(files, "_READ_BYTES", 10)
    stream = pa.BufferReader(b"x" * 10_000)
    assert not list(read_lines_in_range(stream, 100, 200)) and stream.tell() < 220


def test_lines_match_spark_text_reader_and_large_file_is_partitioned(spark, tmp_path):
    large = "".join(f"line {number} é\r\n" for number in range(5000))
    hidden = dict.fromkeys(["_SUCCESS", "_temporary/0/a.txt", "a/.b.txt.crc"], "hidden")
    write(
        tmp_path,
        {
            "a b+c/large.txt": large,
            "_key=1/b.txt": "\ufeffone\rtwo\n\nthree",
            "empty.txt": "",
            **hidden,
        },
    )
    lines_df = list_folder(spark, str(tmp_path)).data_files().lines(split_bytes=1000)
    expected_df = spark.read.text(str(tmp_path), recursiveFileLookup=True).where(
        "value != ''"
    )
    assert sorted(row["content"].decode() for row in rows(lines_df)) == sorted(
        row["value"] for row in rows(expected_df)
    )
    assert (
        lines_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_reads_latest_text_without_listing_files_on_driver(spark, tmp_path):
    folder = "ts/coder/infill/0.2-20-none"
    # Files are ordered oldest first. The truncated and undecodable records are synthetic.
    contents = {
        "old.jsonl": "\n".join(
            [
                record(0, "zebra"),
                record(1, "kept"),
                record(2, "z"),
                " ",
                record(2, "last line"),
            ]
        ),
        "problem_0.json": record(0, "yak"),
        "new.txt": "\r\n".join(
            [record(0, "ant"), record(1, ""), record(3, "cut off")[:-2], record(4, "")]
        ),
        "problem_1.json": b"\xff",
        **{
            f"problem_{number}.json": record(number, "single")
            for number in range(10, 60)
        },
    }
    write(tmp_path / folder, contents)
    expected = {
        0: (3, 0, "ant"),
        1: (3, 1, "kept"),
        2: (2, 0, "last line"),
        3: (1, 1, None),
        4: (1, 0, ""),
    }
    expected |= dict.fromkeys(range(10, 60), (1, 0, "single"))
    records_df = read_record_folder(spark, str(tmp_path), split_bytes=25)
    assert records_df.inputFiles() == []
    assert {tuple(row.values()) for row in rows(records_df)} == {
        (folder, f"problem_{number}.json", *values)
        for number, values in expected.items()
    }
