"""End-to-end CLI tests, from a CSV mapping to an accuracy report."""

import json

import pandas as pd
import pytest

from gapsmith.cli import main
from gapsmith.sources.schemas import MAPPING_COLUMNS
from gapsmith.sources.store import read_published
from tests.support import config_row, mapping_row, problem_row, rows
from tests.test_worked_reports import write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_runs_query_by_name(run, small_tables, tmp_path):
    assert (
        run(
            f"query --name training.best_epoch --tables {small_tables} --output {tmp_path}"
        )["rows"]
        > 0
    )


def test_rejects_table_with_missing_columns(run, small_tables, tmp_path):
    with pytest.raises(ValueError, match="missing: request_id"):
        run(f"answer --requests {small_tables}/repos.parquet --output {tmp_path}")


def test_build_then_evaluate(spark, run, small_tables, tmp_path):
    pd.DataFrame(
        [mapping_row(1), mapping_row(2, "{ a = 1 }")], columns=MAPPING_COLUMNS
    ).to_csv(tmp_path / "map.csv")
    build_metrics = run(
        f"build-repo --mapping {tmp_path}/map.csv --url https://code.example/a --commit c0ffee --output {tmp_path}"
    )
    assert build_metrics["rows"] == 4
    eval_metrics = run(
        f"evaluate --dataset {tmp_path}/dataset --configs {small_tables}/model_configs.parquet"
        f" --completer gapsmith.queries.evaluation:echo_completer --output {tmp_path}"
    )
    assert eval_metrics["rows"] == eval_metrics["requests"] == 16
    assert {
        row.ts for row in read_published(spark, f"{tmp_path}/accuracy").collect()
    } == {0.0}


def test_evaluate_compares_layouts_and_reports_unmapped_configs(spark, run, tmp_path):
    write_tables(
        tmp_path,
        fim_problems=[problem_row(1)],
        model_configs=[config_row(1), config_row(2, template_name="other")],
    )
    metrics = run(
        f"evaluate --dataset {tmp_path}/fim_problems.parquet --configs {tmp_path}/model_configs.parquet"
        " --layouts gapsmith.operators.prompts:NAMED_LAYOUTS --also-under retrieved_context"
        f" --completer gapsmith.queries.evaluation:echo_completer --output {tmp_path}"
    )

    def read_output(table_name, *columns):
        return {
            tuple(row.values())
            for row in rows(
                read_published(spark, f"{tmp_path}/{table_name}").select(*columns)
            )
        }

    assert (metrics["rows"], metrics["unmapped_configs"]) == (3, 1)
    assert read_output("unmapped_configs", "config_id", "template_name") == {
        (2, "other")
    }
    expected_runs = {
        (1, "infill_markers"),
        (1, "retrieved_context"),
        (2, "retrieved_context"),
    }
    assert read_output("layout_accuracy", "config_id", "layout_name") == expected_runs
    assert len(read_output("accuracy", "model")) == 1


def test_processes_checkouts_in_additional_languages(spark, run, tmp_path):
    (tmp_path / "corpus/app").mkdir(parents=True)
    input_files = {
        "corpus/app/a.rb": "get('/a') # note",
        "corpus/app/b.txt": "prose",
        "bindings.json": '{"ruby": ["rb"]}',
        "good.txt": "get ( <literal>@route ... )\n\n",
        "bad.txt": "<name>@a",
    }
    for path, text in input_files.items():
        (tmp_path / path).write_text(text)
    corpus_args = f"--files {tmp_path}/corpus --checkouts --bindings {tmp_path}/bindings.json --output {tmp_path}"
    assert run(f"strip-comments {corpus_args}") == {
        "rows": 1,
        "comments_removed": 1,
        "skipped_files": 1,
    }
    assert run(f"tokens {corpus_args}") == {"rows": 5, "skipped_files": 1}
    assert run(f"capture {corpus_args} --patterns {tmp_path}/good.txt") == {
        "rows": 1,
        "skipped_files": 1,
    }
    with pytest.raises(ValueError, match="<name>@a names no kind of token"):
        run(f"capture {corpus_args} --patterns {tmp_path}/bad.txt")
    assert read_published(spark, f"{tmp_path}/captures").first().capture_text == "'/a'"
