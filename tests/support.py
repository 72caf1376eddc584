"""Helpers for building small test tables and comparing results."""

import math
import random
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsmith.operators.languages import SUPPORTED_LANGUAGES
from gapsmith.queries import sql
from gapsmith.sources.schemas import SCHEMAS


def make_arrow_table(table_name, records):
    """Build an Arrow table from ``records`` with the schema of ``table_name``. Missing columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), StructType.fromDDL(SCHEMAS[table_name])
    )


def rows(df):
    return df.toArrow().to_pylist()


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, query_name):
    connection = duckdb.connect()
    for view in filter(sql.build_statement(query_name).__contains__, SCHEMAS):
        connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
    result = connection.execute(sql.build_statement(query_name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, values)) for values in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return repr(
            [value for _, value in sorted(row.items()) if not isinstance(value, float)]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in actual_row.items():
            if isinstance(value, float) and expected_row[column] is not None:
                assert math.isclose(value, expected_row[column], rel_tol=1e-9), (
                    column,
                    actual_row,
                    expected_row,
                )
            else:
                assert value == expected_row[column], (column, actual_row, expected_row)


def mapping_row(map_id, body="{ run(); }", header="function f() ", **overrides):
    """Build a valid mapping row. Each ``map_id`` gets a distinct identifier unless overridden."""
    return {
        "map_id": map_id,
        "repo_id": 1,
        "import_filepath": "src/a.ts",
        "import_name": f"f{map_id}",
        "test_filepath": "a.test.ts",
        "test_name": "works",
        "is_valid": True,
        "identifier_content": header + body,
        "identifier_header_content": header,
        "identifier_body_content": body,
        "mapped_at": datetime(2025, 3, 1),
        **overrides,
    }


def repo_row(repo_id, **overrides):
    url = f"https://code.example/{repo_id}.git\n"
    return {
        "repo_id": repo_id,
        "repo_url": url,
        "commit_hash": "c0ffee\n",
        "checkout_entries": ["app"],
        **overrides,
    }


def problem_row(problem_id, **overrides):
    return {
        "problem_id": problem_id,
        "repo_url": "https://code.example/app.git",
        "commit_hash": "c0ffee",
        "import_filepath": "a.ts",
        "import_name": f"f{problem_id}",
        "prefix": "before ",
        "middle": f"call{problem_id}()",
        "suffix": " after",
        "strategy": "call_expression",
        **overrides,
    }


def config_row(config_id, **overrides):
    model_name = f"accounts/team/models/coder-{config_id}"
    defaults = {"template_name": "infill_markers", "temperature": 0.2, "max_tokens": 20}
    return {"config_id": config_id, "model_name": model_name, **defaults, **overrides}


def prediction_row(prediction_id, problem_id, config_id, text, day=1):
    join_keys = {"problem_id": problem_id, "config_id": config_id}
    return {
        "prediction_id": prediction_id,
        **join_keys,
        "predicted_code": text,
        "saved_at": datetime(2025, 3, day),
    }


def source_files(spark, files, repo_id=1):
    """Build a ``source_files`` DataFrame from (path, text or bytes) pairs, with file IDs starting at 0."""
    records = [
        {
            "file_id": i,
            "repo_id": repo_id,
            "file_path": path,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for i, (path, content) in enumerate(files)
    ]
    return make_input_df(spark, "source_files", records)


def language_bindings(spark):
    """Build bindings for all supported languages and an unsupported one, using each name as its file extension."""
    languages = enumerate([*SUPPORTED_LANGUAGES, "prose"])
    return make_input_df(
        spark,
        "language_bindings",
        [
            {"entry_no": i, "lang": lang, "file_extensions": [lang]}
            for i, lang in languages
        ],
    )


def make_balanced_texts(words, count):
    """Generate ``count`` texts of random ``words`` and balanced brackets."""
    rng = random.Random(3)

    def generate_text(depth):
        groups = (
            [
                f"{pair[0]}{generate_text(depth - 1)}{pair[1]}"
                for pair in ("()", "()", "[]", "{}")
            ]
            if depth
            else []
        )
        return " ".join(rng.choices(words + groups * 3, k=rng.randrange(9)))

    return [generate_text(2) for _ in range(count)]
