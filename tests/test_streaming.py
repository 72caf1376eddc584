"""Tests that streaming jobs recover from a mid-batch crash without losing or duplicating rows."""

import pytest
from pyspark.errors import StreamingQueryException

from gapsmith.operators import datapoints, mapping
from gapsmith.sources.store import ChangeLog
from gapsmith.sources.tables import read_table, read_tables
from gapsmith.streaming.editor import ServiceHealth
from gapsmith.streaming.job import replay_log, replay_folder
from gapsmith.streaming.losses import LossMonitor
from gapsmith.streaming.mappings import DatapointBuild, PairIngest
from gapsmith.streaming.predictions import AccuracyLeaderboard, CompletionProgress
from tests.support import (
    assert_same_rows,
    config_row,
    rows,
    run_reference_sql,
    make_input_df,
)


@pytest.fixture
def resumed(spark, odd_tables, monkeypatch):
    """Return a runner that crashes a job just after the first write of its second batch, then restarts it."""
    original_append = ChangeLog.append

    def append_then_crash(log, changes, label=None):
        original_append(log, changes, label)
        if label == "batch-1" and not crashes:
            crashes.append(label)
            raise OSError("crash")

    crashes = []
    monkeypatch.setattr(ChangeLog, "append", append_then_crash)

    def run_with_restart(job, log_name):
        stream = replay_log(read_table(spark, odd_tables, log_name), log_name)
        with pytest.raises(StreamingQueryException, match="crash"):
            job.catch_up(stream)
        return rows(job.catch_up(stream))

    return run_with_restart


def test_pair_ingest_recovers_from_crash(spark, odd_tables, resumed, tmp_path):
    assert_same_rows(
        resumed(PairIngest(spark, str(tmp_path)), "identifier_tests"),
        run_reference_sql(odd_tables, "stream_map_ingest"),
    )
    expected_rejected_df = mapping.get_unusable_rows(
        read_table(spark, odd_tables, "identifier_tests")
    )
    assert_same_rows(
        rows(spark.read.parquet(f"{tmp_path}/rejected")), rows(expected_rejected_df)
    )


def test_streaming_datapoints_match_batch_build(spark, odd_tables, resumed, tmp_path):
    job = DatapointBuild(spark, str(tmp_path), seed=4)
    summary = resumed(job, "identifier_tests")
    identifiers_df = mapping.get_distinct_identifiers(
        read_table(spark, odd_tables, "identifier_tests")
    )
    columns = ("fingerprint", "kind", "strategy", "prefix", "middle", "suffix")
    expected = rows(
        datapoints.render_datapoints(
            datapoints.with_cuts(identifiers_df, seed=4)
        ).select(*columns)
    )
    assert_same_rows(rows(job.dataset.rows().select(*columns)), expected)
    assert sum(row["datapoints"] for row in summary) == len(expected)
    assert sum(row["middle_chars"] for row in summary) == sum(
        len(row["middle"]) for row in expected
    )


def test_accuracy_leaderboard_recovers_from_crash(spark, odd_tables, resumed, tmp_path):
    job = AccuracyLeaderboard(
        spark,
        str(tmp_path),
        *read_tables(spark, odd_tables, "fim_problems", "model_configs"),
    )
    assert_same_rows(
        resumed(job, "predictions"), run_reference_sql(odd_tables, "stream_accuracy")
    )


def test_completion_progress_recovers_from_crash(spark, odd_tables, resumed, tmp_path):
    actual = resumed(CompletionProgress(spark, str(tmp_path)), "predictions")
    assert_same_rows(
        actual, run_reference_sql(odd_tables, "stream_completion_progress")
    )


def test_replays_multi_file_log_in_place(spark, odd_tables, tmp_path):
    read_table(spark, odd_tables, "predictions").repartition(4).write.parquet(
        f"{tmp_path}/log"
    )
    stream = replay_folder(spark, f"{tmp_path}/log", "predictions")
    actual = rows(CompletionProgress(spark, f"{tmp_path}/out").catch_up(stream))
    assert_same_rows(
        actual, run_reference_sql(odd_tables, "stream_completion_progress")
    )


def test_service_health_recovers_from_crash(spark, odd_tables, resumed, tmp_path):
    job = ServiceHealth(spark, str(tmp_path))
    assert_same_rows(
        resumed(job, "editor_requests"),
        run_reference_sql(odd_tables, "stream_autocomplete_health"),
    )
    assert_same_rows(
        rows(job.answers.rows().drop("load_no")),
        run_reference_sql(odd_tables, "autocomplete_serve"),
    )


def test_loss_monitor_recovers_from_crash(spark, odd_tables, resumed, tmp_path):
    assert_same_rows(
        resumed(LossMonitor(spark, str(tmp_path)), "loss_steps"),
        run_reference_sql(odd_tables, "stream_loss_monitor"),
    )


def measure_bytes_read(spark, action):
    """Return the number of bytes Spark reads from files during ``action``."""

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Temporarily disable vectored reads, which the filesystem statistics do not count.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    bytes_before = get_total_bytes_read()
    action()
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    return get_total_bytes_read() - bytes_before


def get_parquet_bytes(folder):
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_single_prediction_upsert_avoids_full_scan_of_scores(spark, tmp_path):
    columns = "xxhash64(id) AS problem_id", "'a.ts' AS import_filepath", "'x' AS middle"
    problems_df = spark.range(600_000).selectExpr(*columns)
    predictions_df = problems_df.selectExpr(
        "problem_id", "1L AS config_id", "'x' AS predicted_code"
    )
    job = AccuracyLeaderboard(
        spark,
        str(tmp_path),
        problems_df,
        make_input_df(spark, "model_configs", [config_row(1)]),
    )
    job._store(predictions_df, "batch-0")
    retry_df = predictions_df.limit(1).replace("x", "wrong")
    assert (
        measure_bytes_read(spark, lambda: job._store(retry_df, "batch-1"))
        < get_parquet_bytes(tmp_path / "scores") / 4
    )
    assert rows(job.result().select("scored", "correct")) == [
        {"scored": 600_000, "correct": 599_999}
    ]


def test_single_step_upsert_avoids_full_scan_of_run(spark, tmp_path):
    def make_steps_df(start, end, loss):
        constant_columns = "1L AS run_id", "0 AS epoch_no", "'train' AS phase"
        return spark.range(start, end).selectExpr(
            *constant_columns, "int(id) AS step_no", f"double({loss}) AS loss"
        )

    job = LossMonitor(spark, str(tmp_path))
    job._store(make_steps_df(0, 600_000, "if(id = 7, double('NaN'), id)"), "batch-0")
    assert job.result().first().diverged
    assert (
        measure_bytes_read(spark, lambda: job._store(make_steps_df(7, 8, 1), "batch-1"))
        < get_parquet_bytes(tmp_path / "steps") / 4
    )
    assert tuple(job.result().first()) == (1, 600_000, 0, 599_999, 599_989.5, False)
