"""Tests for the evaluation job, its prediction cache and its exports."""

import json
import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from gapsmith.functions.prompts import INFILL_MARKERS, Budget
from gapsmith.operators.cache import get_current_predictions, find_pending_pairs
from gapsmith.operators.prompts import (
    NAMED_LAYOUTS,
    PromptBuilder,
    load_problems_with_prompts,
)
from gapsmith.plans import evaluate
from gapsmith.plans.cache import PredictionCache, export_records, read_records
from gapsmith.plans.requests import CompleterError
from gapsmith.plans.resume import resume_from_folder
from gapsmith.sources.deliveries import COLUMN_ALIASES, read_prediction_files
from gapsmith.sources.store import get_published_path, read_published
from tests.support import (
    assert_same_rows,
    config_row,
    prediction_row,
    problem_row,
    rows,
    make_input_df,
)

# Fake credential used to verify that API keys never leak into outputs.
SERVICE_KEY = "not-a-real-key-123"


@pytest.fixture
def inputs(spark):
    problems = [
        *map(problem_row, range(12)),
        problem_row(12, prefix="p" * 130_000, suffix="s" * 90_000),
    ]
    problems = [
        {**row, "import_filepath": f"{row['problem_id']}.ts"} for row in problems
    ]
    configs_df = make_input_df(
        spark, "model_configs", [config_row(1), config_row(2, model_name="gpt-4o")]
    )
    future_dated_row = {**prediction_row(2, 1, 1, ""), "saved_at": datetime(2999, 1, 1)}
    cache_df = make_input_df(
        spark, "predictions", [prediction_row(1, 0, 1, "cached"), future_dated_row]
    )
    return (
        make_input_df(spark, "fim_problems", problems),
        configs_df.withColumn("api_key", lit(SERVICE_KEY)),
        cache_df,
    )


def make_recording_completer(log_path, fail_on=None):
    """Return a completer that answers correctly and appends each call's start and end times to ``log_path``."""

    def complete(prompt, settings):
        start, problem_id = time.monotonic(), int(prompt.split("#")[1].split(".")[0])
        if problem_id == fail_on:
            raise ConnectionError("service down")
        time.sleep(0.02)
        with open(log_path, "a") as log_file:
            print(
                problem_id,
                settings["model_name"],
                start,
                time.monotonic(),
                file=log_file,
            )
        return (
            f"```ts\ncall{problem_id}()```"
            if settings["model_name"] == "gpt-4o"
            else f" call{problem_id}();"
        )

    return complete


def read_logged_calls(log_path):
    return [line.split() for line in log_path.read_text().splitlines()]


def test_requests_only_cache_misses_with_bounded_concurrency(inputs, tmp_path):
    log_path = tmp_path / "calls"
    result = evaluate.evaluate(
        *inputs,
        str(tmp_path / "out"),
        make_recording_completer(log_path),
        parallel_calls=2,
    )
    assert result.figures == {"rows": 26, "skipped": 2, "correct": 23, "requests": 23}
    intervals = [
        (float(start), float(end)) for *_, start, end in read_logged_calls(log_path)
    ]
    assert len(intervals) == 23
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )
    assert SERVICE_KEY not in repr(rows(result.rows))
    assert sorted(path.name for path in tmp_path.glob("out/results/*/by_*")) == [
        "by_model=coder-1",
        "by_model=gpt-4o",
    ]


def test_failure_aborts_job_and_restart_skips_completed_requests(inputs, tmp_path):
    log_path = tmp_path / "calls"
    output_dir = str(tmp_path / "out")
    with pytest.raises(CompleterError, match="service down"):
        evaluate.evaluate(
            *inputs,
            output_dir,
            make_recording_completer(log_path, fail_on=7),
            requests_per_save=12,
        )
    saved_count = len(read_logged_calls(log_path))
    assert saved_count > 0 and not (tmp_path / "out/results").exists()
    result = evaluate.evaluate(
        *inputs, output_dir, make_recording_completer(log_path), requests_per_save=12
    )
    assert (result.figures["requests"], result.figures["correct"]) == (
        23 - saved_count,
        23,
    )
    assert (
        len({tuple(call[:2]) for call in read_logged_calls(log_path)})
        == len(read_logged_calls(log_path))
        == 23
    )


def test_stops_sending_requests_after_failure(spark, tmp_path):
    problems = [problem_row(i, import_filepath=f"{i}.ts") for i in range(1000)]
    inputs = (
        make_input_df(spark, "fim_problems", problems),
        make_input_df(spark, "model_configs", [config_row(1)]),
        None,
    )
    log_path = tmp_path / "calls"
    failure_marker = tmp_path / "failed"
    completer = make_recording_completer(log_path)

    def fail_once(prompt, settings):
        if (
            not failure_marker.exists()
            and log_path.exists()
            and len(log_path.read_text().splitlines()) >= 20
        ):
            failure_marker.write_text(str(time.monotonic()))
            raise ConnectionError("service down")
        return completer(prompt, settings)

    with pytest.raises(CompleterError):
        evaluate.evaluate(*inputs, str(tmp_path / "out"), fail_once)
    assert (
        sum(
            float(start) > float(failure_marker.read_text())
            for *_, start, _ in read_logged_calls(log_path)
        )
        <= 5
    )
    assert PredictionCache(spark, f"{tmp_path}/out/cache").log.rows().count() == len(
        read_logged_calls(log_path)
    )


def test_layout_or_budget_change_invalidates_cache(inputs, tmp_path):
    problems_df, configs_df, cache_df = inputs

    def count_requests(prompt_builder, predictions_df=None):
        args = (
            problems_df.where("problem_id < 10"),
            configs_df,
            predictions_df,
            str(tmp_path),
            lambda prompt, _: prompt,
        )
        result = evaluate.evaluate(*args, layouts=prompt_builder)
        assert result.rows.where("predicted_code NOT IN (prompt, 'cached')").isEmpty()
        return result.figures["requests"]

    bare_layout = replace(
        INFILL_MARKERS,
        name="bare",
        context_part=lambda repo, items, path: path,
        infill_part=concat,
    )
    assert [
        count_requests(PromptBuilder(), cache_df),
        count_requests(PromptBuilder()),
    ] == [19, 0]
    assert [
        count_requests(PromptBuilder(bare_layout, Budget(4))),
        count_requests(PromptBuilder(bare_layout), cache_df),
    ] == [20, 19]


def test_each_config_uses_its_own_layout(spark, tmp_path):
    templates = ["infill_markers", "retrieved_context", "Infill_Markers"]
    configs_df = make_input_df(
        spark,
        "model_configs",
        [config_row(i, template_name=name) for i, name in enumerate(templates)],
    )
    cache_df = make_input_df(
        spark, "predictions", [prediction_row(i, 0, i, "call0()") for i in range(3)]
    )
    inputs = (
        make_input_df(spark, "fim_problems", [problem_row(0)]),
        configs_df,
        cache_df,
        str(tmp_path),
        lambda prompt, _: "fresh",
    )
    result = evaluate.compare_layouts(*inputs, NAMED_LAYOUTS, ["retrieved_context"])
    assert sorted(
        map(tuple, result.rows.select("config_id", "layout_name", "origin").collect())
    ) == [
        (0, "infill_markers", "cache"),
        (0, "retrieved_context", "completer"),
        (1, "retrieved_context", "cache"),
        (2, "retrieved_context", "completer"),
    ]
    assert [
        row.config_id
        for row in read_published(spark, f"{tmp_path}/unmapped_configs").collect()
    ] == [2]
    accuracy_rows = sorted(
        read_published(spark, f"{tmp_path}/layout_accuracy").collect()
    )
    assert [row.accuracy for row in accuracy_rows] == [1, 0, 1, 0]
    assert (
        evaluate.compare_layouts(*inputs, NAMED_LAYOUTS, ["retrieved_context"]).figures[
            "requests"
        ]
        == 0
    )


def test_handles_large_number_of_configs(spark, inputs, tmp_path):
    problems_df = inputs[0].where("problem_id < 2")
    cache_df = inputs[2]
    configs_df = make_input_df(
        spark, "model_configs", [config_row(i) for i in range(1001)]
    )
    assert (
        find_pending_pairs(
            load_problems_with_prompts(problems_df),
            configs_df,
            get_current_predictions(cache_df),
        ).count()
        == 2001
    )
    metrics = evaluate.evaluate(
        problems_df, configs_df, cache_df, str(tmp_path), lambda prompt, _: "call1()"
    ).figures
    assert metrics == {"rows": 2002, "skipped": 0, "correct": 1001, "requests": 2001}


def test_cache_folder_is_reused_and_repaired(spark, inputs, tmp_path):
    problems_df = inputs[0].where("problem_id BETWEEN 2 AND 8")
    configs_df = inputs[1].where("config_id = 1")
    cache_dir = tmp_path / "cache/ts/coder-1/infill_markers/0.2-20-none"
    cache_dir.mkdir(parents=True)

    def make_json_record(text, **fields):
        return json.dumps(
            {**fields, "kwargs": {"api_key": SERVICE_KEY}, "llm-predicted_code": text}
        )

    # Synthetic records; the third and fourth files and the last JSONL line are deliberately corrupted.
    file_contents = [
        make_json_record("call2()").replace(", ", ",\n"),
        make_json_record(""),
        make_json_record("call4()")[:-4],
        "",
    ]
    for problem_id, content in [
        *enumerate(file_contents),
        (70, make_json_record("no such problem")),
    ]:
        (cache_dir / f"problem_{problem_id}.json").write_text(content)
    lines = [
        make_json_record(" ", problem_name="problem_4.json"),
        make_json_record("cut", problem_name="problem_5.json")[:-3],
    ]
    (cache_dir / "more.jsonl").write_text("\n".join(lines))

    def resume(output_name):
        result = resume_from_folder(
            problems_df,
            configs_df,
            f"{tmp_path}/cache",
            f"{tmp_path}/{output_name}",
            lambda *_: "new",
        )
        return tuple(result.rows.first())[2:], result.figures

    expected_metrics = {"rows": 1, "unreadable_records": 3, "unmatched_records": 1}
    assert resume("out") == (
        (0, 1, 3, 1, 2, 1, 7 + 1 + 5 * 3, 7),
        {**expected_metrics, "requests": 5},
    )
    assert resume("again") == (
        (0, 0, 0, 0, 7, 1, 7 + 1 + 5 * 3, 7),
        {**expected_metrics, "requests": 0},
    )
    assert not any(
        SERVICE_KEY in file.read_text()
        for file in tmp_path.glob("cache/resumed/**/*.json")
    )


def test_writes_prompts_with_custom_layout_and_budget(inputs, tmp_path):
    layout = replace(
        INFILL_MARKERS,
        name="suffix_first",
        context_part=lambda repo, items, path: lit(""),
        infill_part=lambda prefix, suffix: concat(suffix, lit("|"), prefix),
    )
    result = evaluate.write_prompts(
        inputs[0], str(tmp_path), PromptBuilder(layout, Budget(5))
    )
    assert {row["prompt"] for row in rows(result.rows)} == {" after|before ", ""}
    assert (
        result.figures["empty_prompts"] == 1
        and (tmp_path / "prompts/suffix_first").is_dir()
    )


def test_cache_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path):
    records = [
        prediction_row(9, 1, 1, "old"),
        prediction_row(2, 1, 1, "tie", day=2),
        prediction_row(3, 1, 1, None, day=2),
    ]
    for name, batches in {
        "whole": [records],
        "overlapping": [records[2:], records[:1], records, records],
    }.items():
        cache = PredictionCache(spark, str(tmp_path / name))
        for batch in batches:
            cache.upsert(make_input_df(spark, "predictions", batch))
        expected = {
            "prediction_id": 3,
            "predicted_code": None,
            "reusable": False,
            "attempts": 3,
        }
        assert rows(cache.entries().select(*expected)) == [expected]
        assert cache.log.rows().count() == 3


def test_export_omits_api_key_and_read_skips_corrupt_records(spark, inputs, tmp_path):
    _, configs_df, cache_df = inputs
    export_records(
        cache_df, configs_df.withColumn("top_p", lit(0.00001)), str(tmp_path)
    )
    path = Path(get_published_path(spark, f"{tmp_path}/records").removeprefix("file:"))
    assert not any(SERVICE_KEY in file.read_text() for file in path.rglob("*.json"))
    # Synthetic record, deliberately corrupted.
    (path / "cut.json").write_text(
        '{"problem_id": 5, "config_id": 1, "predicted_code": "cut'
    )
    result = read_records(spark, str(path))
    assert result.figures == {"unreadable": 1}
    assert [row["folder"] for row in rows(result.rows)] == [
        "ts/coder-1/infill_markers/0.2-20-0.00001"
    ] * 2


def test_reuses_cache_with_one_file_per_problem(spark, inputs, tmp_path):
    problems_df, configs_df, _ = inputs
    aliases = {
        **{name: alias for alias, name in COLUMN_ALIASES.items()},
        "middle": "ground_truth",
    }
    cached_row = {
        **problem_row(3, import_filepath="3.ts"),
        "predicted_code": "from a file",
    }
    settings = {
        "api_key": SERVICE_KEY,
        "model": "gpt-4o",
        "temperature": 0.2,
        "max_tokens": 20,
    }
    record = {
        **{aliases.get(name, name): value for name, value in cached_row.items()},
        "kwargs": settings,
    }
    (tmp_path / "old/ts").mkdir(parents=True)
    (tmp_path / "old/ts/problem_0.json").write_text(json.dumps(record, indent=4))
    # Deliberately truncated copy of the synthetic record.
    (tmp_path / "old/ts/problem_1.json").write_text(json.dumps(record, indent=4)[:-9])
    (tmp_path / "old/ts/problem_2.json").write_text("")
    (tmp_path / "old/ts/problem_3.json").write_text(
        json.dumps({**record, "prefix": "another problem"})
    )
    cache_df, unreadable_count, unmatched_count = read_prediction_files(
        spark, str(tmp_path / "old"), problems_df, configs_df
    )
    assert (unreadable_count, unmatched_count) == (2, 1)
    assert [
        abs(row["saved_at"].replace(tzinfo=UTC).timestamp() - time.time()) < 600
        for row in rows(cache_df)
    ] == [True]
    results_df = evaluate.evaluate(
        problems_df,
        configs_df,
        cache_df,
        str(tmp_path / "out"),
        lambda prompt, settings: "fresh",
    ).rows
    assert rows(
        results_df.where("origin = 'cache'").select(
            "import_name", "config_id", "predicted_code"
        )
    ) == [{"import_name": "f3", "config_id": 2, "predicted_code": "from a file"}]


def test_exporting_one_model_preserves_results_of_other_models(spark, inputs, tmp_path):
    problems_df, configs_df, _ = inputs
    initial_df = make_input_df(
        spark,
        "predictions",
        [prediction_row(1, 0, 1, "no"), prediction_row(2, 0, 2, "no")],
    )
    evaluate.export_results(initial_df, problems_df, configs_df, str(tmp_path))
    updates_df = make_input_df(
        spark, "predictions", [prediction_row(3, 0, 2, "call0()")]
    )
    totals_df = evaluate.export_results(
        updates_df, problems_df, configs_df, str(tmp_path)
    ).rows.select("model", "results", "correct")
    expected = [
        {"model": "coder-1", "results": 1, "correct": 0},
        {"model": "gpt-4o", "results": 1, "correct": 1},
    ]
    assert_same_rows(rows(totals_df), expected)


def test_result_files_are_size_bounded_and_clustered_by_problem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(evaluate, "_TASK_BYTES", 50_000)
    problems_df = make_input_df(
        spark,
        "fim_problems",
        [problem_row(i, prefix=f"line {i}\n" * 200) for i in range(100)],
    )
    inputs = (
        problems_df,
        make_input_df(spark, "model_configs", [config_row(1)]),
        None,
        str(tmp_path),
        lambda prompt, _: "fresh",
    )
    assert (
        evaluate.compare_layouts(*inputs, NAMED_LAYOUTS, ["retrieved_context"]).figures[
            "requests"
        ]
        == 200
    )
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.glob("results/*/*/part-*")
    ]
    assert sum(len(file["prompt"]) for file in files) == 200
    for file in files:
        assert file["problem_id"][::2] == file["problem_id"][1::2]
        assert sum(map(len, file["prompt"])) < 100_000


@pytest.mark.parametrize(("seconds_per_save", "saves"), [(3_600, 3), (0, 7)])
def test_request_batches_are_saved_together_only_within_save_interval(
    spark, tmp_path, seconds_per_save, saves
):
    problems_df = make_input_df(
        spark, "fim_problems", list(map(problem_row, range(70)))
    )
    inputs = (
        problems_df,
        make_input_df(spark, "model_configs", [config_row(1)]),
        None,
        str(tmp_path),
        lambda prompt, _: "fresh",
    )
    evaluate.evaluate(*inputs, requests_per_save=10, seconds_per_save=seconds_per_save)
    cache_log = PredictionCache(spark, f"{tmp_path}/cache").log
    assert len(cache_log.parts()) == saves
    assert sorted(row["problem_id"] for row in rows(cache_log.rows())) == list(
        range(70)
    )
