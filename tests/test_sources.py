"""Tests for source readers, output folders and the shared checkpoint folder."""

import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, raise_error, when

from gapsmith.operators.languages import resolve_extension_languages
from gapsmith.plans import ingest
from gapsmith.plans.corpus import extract_java_classes, scan_files
from gapsmith.session import get_checkpoint_folder, work_folder
from gapsmith.sources.csv import CSV, PANDAS_NULLS, with_file_size_limit
from gapsmith.sources.deliveries import (
    COLUMN_ALIASES,
    read_bindings_json,
    read_source_folder,
)
from gapsmith.sources.schemas import MAPPING_COLUMNS
from gapsmith.sources.store import ChangeLog, KeyedLog, publish, read_published
from tests.support import mapping_row, problem_row, rows, make_input_df


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    folder = str(tmp_path)
    publish(spark.range(3), folder)
    with pytest.raises(Exception, match="stop"):
        publish(make_failing_df(spark), folder)
    assert read_published(spark, folder).count() == 3
    publish(spark.range(5), folder)
    assert read_published(spark, folder).count() == 5


def test_change_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.rows().count() == 0
    log.append(spark.range(3), "a")
    log.append(spark.range(3), "a")
    with pytest.raises(Exception, match="stop"):
        log.append(make_failing_df(spark), "b")
    assert log.rows().count() == 3 and not log.has("b")
    log.append(spark.range(2), "b")
    assert (log.rows().count(), log.rows().agg(F.max("load_no")).first()[0]) == (5, 1)


def test_snapshots_preserve_upserts(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), "id bigint, value int", ["id"], max_parts=2)
    for load_no in (0, 1, 2, 3, 0):
        log.upsert(
            spark.range(load_no, 4).withColumn("value", lit(load_no * 10)),
            f"2025-03-0{load_no}",
        )
    assert [part.label for part in log.parts()] == ["snapshot", "2025-03-03"]
    assert [row["value"] for row in rows(log.current().orderBy("id"))] == [
        0,
        10,
        20,
        30,
    ]


def test_checkpoint_dir_holds_work_folders_and_is_required_on_cluster(spark):
    assert work_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingests_single_repo_mapping_from_pandas_csv(spark, tmp_path, line_end):
    records = [
        mapping_row(1, '{\r\n "a", \\ \n}', test_name="NA"),
        mapping_row(2, is_valid=False),
    ]
    pandas_df = pd.DataFrame(records, columns=MAPPING_COLUMNS[::-1]).rename(
        columns={v: k for k, v in COLUMN_ALIASES.items()}
    )
    path = tmp_path / "map.csv"
    # The last record is synthetic and deliberately malformed.
    path.write_bytes(
        (pandas_df.to_csv(lineterminator=line_end) + f"too,short{line_end}").encode()
    )

    def run_ingest(**options):
        return ingest.ingest_mapping(
            spark, str(path), str(tmp_path / "out"), repo_id=7, **options
        )

    result = run_ingest(expected_records=3)
    assert result.figures == {"rows": 2, "malformed": 1}
    actual = rows(result.rows.orderBy("import_name").select(*MAPPING_COLUMNS))
    assert actual == [
        {name: record.get(name) for name in MAPPING_COLUMNS} for record in records
    ]
    assert (
        run_ingest(null_texts=PANDAS_NULLS).rows.where("test_name IS NULL").count() == 1
    )
    with pytest.raises(ValueError, match="Expected 4 records"):
        run_ingest(expected_records=4)


def test_missing_column_raises(spark, tmp_path):
    incomplete_df = make_input_df(spark, "fim_problems", [problem_row(1)]).drop(
        "suffix", "context_items"
    )
    incomplete_df.write.parquet(str(tmp_path / "table"))
    incomplete_df.write.csv(str(tmp_path / "csv"), header=True)
    for name in ("table", "csv"):
        with pytest.raises(ValueError, match="missing: suffix"):
            ingest.open_dataset(
                spark, str(tmp_path / name), str(tmp_path / "out"), csv=name == "csv"
            )


def test_load_dataset_reports_row_counts(spark, tmp_path):
    records = [
        problem_row(1),
        {**problem_row(1), "problem_id": 2},
        problem_row(3, middle=""),
        problem_row(4),
    ]
    metrics = ingest.load_dataset(
        make_input_df(spark, "fim_problems", records), str(tmp_path)
    ).figures
    assert metrics == {"read": 4, "complete": 3, "dropped": 2, "rows": 2}


def test_read_bindings_json_preserves_order(spark, tmp_path):
    (tmp_path / "bindings.json").write_text(
        '{"zeta": ["a", "b"],\n "alpha": ["b"], "none": []}'
    )
    actual = rows(
        resolve_extension_languages(
            read_bindings_json(spark, str(tmp_path / "bindings.json"))
        ).orderBy("ext")
    )
    assert [tuple(row.values()) for row in actual] == [
        ("a", "zeta", 1),
        ("b", "alpha", 2),
    ]


def test_scan_files_reports_language_status_and_size(spark, tmp_path):
    (tmp_path / "corpus/app/my src").mkdir(parents=True)
    (tmp_path / "corpus/app/my src/a.go").write_bytes("é\n".encode())
    (tmp_path / "corpus/app/b.bin").write_bytes(b"\xff")
    (tmp_path / "bindings.json").write_text('{"go": ["go"]}')
    actual = rows(
        scan_files(str(tmp_path / "corpus"), str(tmp_path / "bindings.json")).orderBy(
            "ext"
        )
    )
    expected = [
        ("bin", None, "undecodable", 1, None, None),
        ("go", "go", "ok", 3, 2, 2),
    ]
    assert [tuple(row.values())[2:] for row in actual] == expected


def test_read_source_folder_includes_hidden_empty_and_special_files(spark, tmp_path):
    checkout = tmp_path / "corpus [1]/app"
    contents = {
        **dict.fromkeys(
            ["a.ts", "__tests__/a.test.ts", "_app.tsx", "__init__.py", ".eslintrc.js"],
            b"a",
        ),
        **{"_gen/B.java": b"class B {}", "Empty.java": b""},
    }
    for path, content in contents.items():
        (checkout / path).parent.mkdir(parents=True, exist_ok=True)
        (checkout / path).write_bytes(content)
    os.mkfifo(checkout / "Pipe.java")
    (checkout / "loop").symlink_to(checkout)
    files_df = read_source_folder(spark, str(checkout.parent))
    assert {row["file_path"]: row["file_bytes"] for row in rows(files_df)} == {
        **contents,
        "Pipe.java": None,
    }
    statuses = [
        row["status"]
        for row in rows(
            scan_files(files_df, make_input_df(spark, "language_bindings", []))
        )
    ]
    assert sorted(statuses) == ["empty", "missing", *["ok"] * 6]
    assert [
        row["class_name"]
        for row in rows(extract_java_classes(files_df, str(tmp_path)).rows)
    ] == ["B"]
    invalid_df = read_published(spark, f"{tmp_path}/unsound_files")
    assert rows(invalid_df.select("file_path", "reason")) == [
        {"file_path": "Pipe.java", "reason": "missing"}
    ]


def test_csv_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    template_df = make_input_df(
        spark, "identifier_tests", [mapping_row(0, '{\r\n a("b,");\n}')]
    ).drop("map_id")
    mapping_df = (
        spark.range(40_000, numPartitions=1)
        .toDF("map_id")
        .crossJoin(broadcast(template_df))
    )
    assert ingest.round_trip_mapping_csv(mapping_df, str(tmp_path)).figures == {
        "rows": 40_000,
        "malformed": 0,
    }
    part_dfs = [pd.read_csv(path) for path in tmp_path.glob("mapping_csv/*/part-*")]
    assert max(map(len, part_dfs)) < 20_000
    assert sorted(pd.concat(part_dfs)["map_id"]) == list(range(40_000))


def test_csv_file_size_limit_holds_for_skewed_record_sizes(spark, tmp_path):
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "id", "repeat('x', if(id > 1700, 1000, 1)) AS text"
    )
    assert (
        publish(df, str(tmp_path), with_file_size_limit(df, CSV, 100_000)).count()
        == 2_000
    )
    assert (
        50_000
        < max(path.stat().st_size for path in tmp_path.glob("*/part-*"))
        <= 100_000
    )
