"""Small synthetic input tables covering nulls, duplicates, ties and edge-case strings."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table, config_row

BOM = "\N{BYTE ORDER MARK}"
NO_BREAK = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a",
    "a ",
    "A",
    'say "hi", \\',
    "\\n",
    '""',
    "x\r\ny\rz\n",
    "#c",
    f"{BOM}b",
    "é🙂樫",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\ta\n\n",
]
PATHS = [
    None,
    "",
    "a.ts",
    "b.js",
    "c.tsx",
    "d.JS",
    "ts",
    "v1.2/run",
    "Makefile",
    "e.",
    "f.cs",
    "g.cob",
]
ANSWERS = [
    None,
    "",
    " ",
    "f(x)",
    f"{NO_BREAK}f(x);\x1c",
    f"{ZERO_WIDTH}f(x)",
    "```",
    "```ts\nf(x)```",
    "\n\nf(x)",
    "```\n\nf(x)\n``` ",
    "g()\n\nh()",
    "🙂END f(x)\nEN",
]
REPLIES = [
    None,
    "",
    "null",
    "[]",
    "time out",
    '{"choices": [{"text": "cut',
    '{"error": {}}',
    '{"choices": []}',
    '{"choices": [{"text": 7}]}',
    '{"choices": [{"text": {"a": "b"}}]}',
    '{"choices": {"text": "x"}}',
    '{"choices": [null, {"text": "x"}]}',
    '{"choices": [{"text": "x"}, 5]}',
    '{"choices": ["x"]}',
    '[{"choices": [{"text": "x"}]}]',
    '{"choices": [{"text": "x"}]} more',
    '{"choices": [{"text": "x"}]}}',
    "{'choices': [{'text': 'x'}]}",
    ' {"id": [1], "choices": [{"text": ""}]}\n',
    *(
        json.dumps({"choices": [{"text": text}]})
        for text in ("🙂\n\r\nb\n\n", "a<|eos_token|>", "<blankline>\\")
    ),
]


def _generate_records(rng, count, id_column, copies=False, **column_values):
    records = [
        {
            id_column: i * 3 - 20,
            **{column: rng.choice(values) for column, values in column_values.items()},
        }
        for i in range(count)
    ]
    if copies:
        records += rng.choices(records, k=count // 5) + records[:1] * (count // 2)
    rng.shuffle(records)
    return records


def make_edge_case_records():
    rng = random.Random(7)
    timestamps = [
        datetime(2025, 3, 21, 22) + timedelta(hours=hours)
        for hours in (0, 1, 2, 14, 40)
    ]
    bodies = [None, "", "{ f(g(é)); }", "{\n if (a) b = 1\n c()\n\n\n}", "{ cut("]
    context_item = {"filename": "x.ts", "retrieved_chunk": "é" * 300}
    contexts = [
        None,
        [],
        [None],
        [context_item] * 20,
        [{"filename": None, "retrieved_chunk": "y" * 70_000}] * 4 + [context_item],
    ]
    vocab = [
        "<unk>",
        "<s>",
        "</s>",
        "a",
        "ab",
        "abcde",
        "abcdefg",
        "a",
        "",
        " ",
        "🙂",
        ".",
        "(",
        "\n",
        "Tweet",
        "b",
    ]
    problems = _generate_records(
        rng,
        90,
        "problem_id",
        repo_url=[None, "u", "u", "é", "🙂"],
        commit_hash=[None, "c"],
        import_filepath=PATHS,
        import_name=[None, "n"],
        prefix=[None, "", "p", "p\r\n", "ab", "🙂" * 125_000],
        middle=[None, "", " ", "NA", "f(x)", "f(x)", " f(x)\n", "g()", "ab" * 300],
        suffix=[None, "", "s", "s", "\n", "é" * 81_000],
        strategy=[None, "", "random", "random", "if_condition"],
        context_items=contexts,
    )
    problems += [
        {**row, "problem_id": row["problem_id"] + 1, "context_items": [context_item]}
        for row in problems[:20]
    ]
    return {
        "repos": _generate_records(
            rng,
            40,
            "repo_id",
            repo_url=[None, "\n", "u\r\n\n", " u \n"],
            commit_hash=[None, "", "c\n", "c"],
            checkout_entries=[
                None,
                [],
                [".git"],
                ["a"],
                ["a", None, ".b"],
                [""],
                ["a", "a"],
            ],
        ),
        "identifier_tests": _generate_records(
            rng,
            400,
            "map_id",
            copies=True,
            repo_id=[1, 1, 1, 4, 7, 999],
            import_filepath=PATHS,
            import_name=[None, "", "f", "f"],
            test_filepath=TEXTS[:4],
            test_name=TEXTS,
            is_valid=[None, False, True, True, True, True],
            identifier_content=[None, "c", "c", "c"],
            identifier_header_content=[None, *["function f() "] * 5],
            identifier_body_content=bodies,
            file_prefix_to_identifier=[None, "", f"{BOM}// é\r\n"],
            file_suffix_to_identifier=[None, ""],
            mapped_at=timestamps,
        ),
        "source_files": _generate_records(
            rng,
            60,
            "file_id",
            repo_id=[1, 2],
            file_path=[*PATHS[1:], "A.java", "B.java"],
            file_bytes=[
                None,
                b"",
                b"\xff\xfe",
                b"\xed\xa0\x80",
                f"{BOM}class A {{}}\n".encode(),
                b"a\r\n(\x00",
            ],
        ),
        "language_bindings": _generate_records(
            rng,
            12,
            "entry_no",
            lang=[
                "typescript",
                "typescriptreact",
                "csharp",
                "cobol",
                "make",
                "javascriptreact",
            ],
            file_extensions=[
                [],
                [None],
                ["ts", "ts"],
                ["tsx", "js"],
                ["cs", ""],
                ["cob", "Makefile"],
            ],
        ),
        "fim_problems": problems,
        "model_configs": [
            config_row(1, stop_sequences=[None, "", "END", "EN", "\n"]),
            config_row(2, model_name="gpt-4o", top_p=0.95, stop_sequences=[]),
            config_row(
                3, model_name="accounts//models/coder-1", temperature=0.0, max_tokens=0
            ),
            config_row(4, model_name="accounts/a/b/models/é =%", temperature=10.0),
            config_row(5, model_name="accounts/a/models/", template_name=""),
            config_row(6),
        ],
        "predictions": _generate_records(
            rng,
            900,
            "prediction_id",
            copies=True,
            problem_id=range(-23, 260, 3),
            config_id=[1, 2, 2, 3, 4, 5, 77],
            predicted_code=ANSWERS,
            saved_at=timestamps,
        ),
        "editor_requests": _generate_records(
            rng,
            200,
            "request_id",
            copies=True,
            user_input=[None, "", " ", "é", "let a"],
            response_json=REPLIES,
            requested_at=timestamps,
        ),
        "labelled_texts": _generate_records(
            rng,
            150,
            "text_id",
            split_name=["train", "train", "test", "validation", "Train", ""],
            post_text=[
                *TEXTS,
                "abcdef abcdefg<s>",
                *("a" * size for size in range(232, 242)),
            ],
            label_id=[None, 0, 1, 1, 9],
        ),
        "label_classes": [
            {"label_id": label_id, "class_name": name}
            for label_id, name in enumerate(["a_b_ab", "", "never_used_here"])
        ],
        "token_vocab": [
            {"token_id": i, "piece": piece, "is_special": i < 3}
            for i, piece in enumerate(vocab)
        ],
        "loss_steps": _generate_records(
            rng,
            500,
            "record_id",
            copies=True,
            run_id=[1] * 6 + list(range(20)),
            epoch_no=range(3),
            phase=["train", "train", "eval", "Eval"],
            step_no=range(12),
            loss=[None, math.nan, math.inf, 900.0, *[0.5, 0.5 + 1e-10, 2.25] * 8],
            predicted_tokens=[None, [], [None], [3, 3, 1, 99, 8, 10, 9]],
            logged_at=timestamps,
        ),
    }


def write_edge_case_tables(output_dir):
    for table_name, records in make_edge_case_records().items():
        pq.write_table(
            make_arrow_table(table_name, records), f"{output_dir}/{table_name}.parquet"
        )
