"""End-to-end tests of prompt and training input queries on stored tables, against hand-computed values."""

import math

import pytest

from gapsmith.queries import dataset, evaluation, training
from tests.support import mapping_row, problem_row, rows
from tests.test_worked_reports import assert_rows, write_tables

BEGIN = "<｜fim▁begin｜>"
HOLE = "<｜fim▁hole｜>"
END = "<｜fim▁end｜>"
# Token IDs start at 0. A prompt is BOS (1), the text prefix (3), the text itself and the label prefix (4).
PIECES = [
    "<unk>",
    "<s>",
    "</s>",
    "Tweet text : ",
    " Label : ",
    "a",
    "b",
    " b",
    BEGIN,
    HOLE,
    END,
]
VOCABULARY = [
    {"token_id": number, "piece": piece, "is_special": number < 3}
    for number, piece in enumerate(PIECES)
]
# Including EOS, these labels are 3, 2 and 6 tokens long. No text uses the last label.
CLASSES = [
    {"label_id": number, "class_name": name}
    for number, name in enumerate(["a_b", "b", "a_b_b_b_b"])
]


def texts(*records):
    """Build labelled text rows from (split, text, label) tuples, with IDs starting at 0."""
    return [
        dict(zip(("text_id", "split_name", "post_text", "label_id"), (i, *row)))
        for i, row in enumerate(records)
    ]


def context_item(filename, chunk):
    return {"filename": filename, "retrieved_chunk": chunk}


def test_truncation_at_255_256_and_257_tokens(spark, tmp_path):
    total_length_cases = [
        (f"total {total_len}", "a" * (total_len - 6), 0)
        for total_len in (255, 256, 257)
    ]
    prompt_length_cases = [
        (f"prompt {prompt_len}", "a" * (prompt_len - 3), 1)
        for prompt_len in (255, 256, 257)
    ]
    mixed_cases = [
        ("mixed", *row)
        for row in [
            ("", 1),
            ("🙂", 1),
            ("a" * 999, 1),
            (None, 1),
            ("a", 9),
            ("a", None),
        ]
    ]
    labelled_texts = texts(*total_length_cases, *prompt_length_cases, *mixed_cases)
    folder = write_tables(
        tmp_path,
        labelled_texts=labelled_texts,
        label_classes=CLASSES,
        token_vocab=VOCABULARY,
    )
    assert_rows(
        training.build_truncation_report(spark, folder),
        ("total 255", 0, 1, 1, 0, 0, 1, 3, 6),
        ("total 256", 0, 1, 1, 0, 0, 0, 3, 6),
        ("total 257", 0, 1, 0, 1, 0, 0, 3, 6),
        ("prompt 255", 1, 1, 0, 1, 0, 0, 2, 6),
        ("prompt 256", 1, 1, 0, 0, 1, 0, 2, 6),
        ("prompt 257", 1, 1, 0, 0, 1, 0, 2, 6),
        ("mixed", 1, 3, 2, 0, 1, 251 + 250, 2, 6),
    )


def test_prompt_pairs_keep_first_15_context_items_and_may_exceed_budget(
    spark, tmp_path
):
    long_fields = {
        "prefix": "x" * 20_000 + "y" + "🙂" * 99_999,
        "suffix": "s" * 39_999 + "yz",
        "repo_url": "r",
    }
    items = [
        None,
        context_item(None, "c"),
        *(context_item(f"{i}.ts", "k" * 9_000) for i in range(3, 17)),
    ]
    problems = [
        problem_row(1, context_items=items, **long_fields),
        problem_row(2, context_items=[], **long_fields),
        problem_row(3, prefix="", suffix="", repo_url=None, import_filepath=None),
        problem_row(4, middle=""),
    ]
    pairs_df = evaluation.prompt_pairs(
        spark, write_tables(tmp_path, fim_problems=problems)
    )
    context = "#\n\n#\nc" + "".join(f"\n#{i}.ts\n{'k' * 9_000}" for i in range(3, 16))
    assert_rows(
        pairs_df,
        (
            1,
            f"<repo_name>r\n{context}\n#a.ts\n",
            f"{BEGIN}y{'🙂' * 99_999}{HOLE}{'s' * 39_999}y{END}",
        ),
        (
            2,
            "<repo_name>r\n\n#a.ts\n",
            f"{BEGIN}{long_fields['prefix']}{HOLE}{long_fields['suffix']}{END}",
        ),
        (3, "<repo_name>\n\n#\n", BEGIN + HOLE + END),
    )
    assert (
        max(len(row["context_part"] + row["infill_part"]) for row in rows(pairs_df))
        > 200_000
    )


def test_trimming_at_and_just_over_prefix_and_suffix_budgets(spark, tmp_path):
    problems = [
        problem_row(1, prefix="p" * 120_000, suffix="s" * 80_000 + "x"),
        problem_row(
            2, prefix="x" + "é" * 100_000, suffix="s" * 40_000, context_items=[None]
        ),
        problem_row(3, prefix=None, suffix=None, context_items=[]),
    ]
    assert_rows(
        evaluation.prompt_budget_trim(
            spark, write_tables(tmp_path, fim_problems=problems)
        ),
        (1, False, "p" * 120_000, "s" * 80_000, 0, 1),
        (2, True, "é" * 100_000, "s" * 40_000, 1, 0),
        (3, False, "", "", 0, 0),
    )


def test_prompt_budget_sweep(spark, tmp_path):
    # The prompt template adds 56 code points. A 256-token budget keeps the prompt under 1,024 code points and trims
    # the prefix and suffix to 612 and 408, or 512 and 204 with context. Each context item is 3 code points longer
    # than its chunk, with a 1-character separator between items.
    long_fields = {"prefix": "p" * 700, "suffix": "s" * 300, "repo_url": "r"}
    problems = [
        problem_row(1, prefix="p" * 613, suffix="s" * 355, repo_url="r"),
        problem_row(2, prefix="p" * 612, suffix="s" * 356, repo_url="r"),
        problem_row(
            3,
            context_items=[context_item("f", "c" * 200), context_item("g", "c" * 45)],
            **long_fields,
        ),
    ]
    untrimmed_metrics = (3, 0, 0, 0, 2, 1024 + 1024 + 56 + 1000 + 203 + 49)
    assert_rows(
        evaluation.prompt_budget_sweep(
            spark, write_tables(tmp_path, fim_problems=problems)
        ),
        (256, 3, 2, 1, 1, 1, 1023 + 0 + 56 + 716 + 203),
        *((budget, *untrimmed_metrics) for budget in (1024, 4096, 16384, 50000)),
    )


def test_csv_round_trip_preserves_text_and_drops_incomplete_problems(spark, tmp_path):
    overrides = [
        {"middle": 'NA\r\n"q",'},
        {"prefix": ""},
        {"suffix": ""},
        {"middle": ""},
        {"middle": "null"},
    ]
    folder = write_tables(
        tmp_path,
        fim_problems=[problem_row(i, **fields) for i, fields in enumerate(overrides)],
    )
    loaded_df = evaluation.eval_problems_from_csv(spark, folder).select(
        "problem_id", "prefix", "ground_truth"
    )
    assert_rows(loaded_df, (0, "before ", 'NA\r\n"q",'), (4, "before ", "null"))


def test_fim_training_inputs(spark, tmp_path):
    problems = [
        problem_row(1, prefix="a", middle="b b", suffix="?"),
        problem_row(2, prefix="b" + "a" * 152, middle="ba", suffix="a" * 99),
    ]
    long_prompt = [1, 8, *[5] * 152, 9, *[5] * 99, 10]
    assert_rows(
        training.build_fim_training_inputs(
            spark, write_tables(tmp_path, fim_problems=problems, token_vocab=VOCABULARY)
        ),
        (
            1,
            [2] * 247 + [1, 8, 5, 9, 0, 10, 6, 7, 2],
            [0] * 247 + [1] * 9,
            [-100] * 253 + [6, 7, 2],
            False,
        ),
        (2, [*long_prompt, 6], [1] * 256, [-100] * 255 + [6], True),
    )


def test_label_prompts_and_ordered_batches(spark, tmp_path):
    labelled_texts = texts(
        ("test", " Label : ", 0),
        ("test", None, 1),
        ("Test", "", 9),
        *[("train", "a", None)] * 9,
    )
    folder = write_tables(
        tmp_path, labelled_texts=labelled_texts[::-1], label_classes=CLASSES
    )
    assert_rows(
        training.build_label_prompts(spark, folder).where("text_id < 4"),
        (0, "test", "Tweet text :  Label :  Label : ", "a b"),
        (1, "test", None, "b"),
        (2, "Test", "Tweet text :  Label : ", None),
        (3, "train", "Tweet text : a Label : ", None),
    )
    assert_rows(
        training.build_ordered_batches(spark, folder),
        ("test", 0, [0], 1, 1),
        ("Test", 0, [2], 1, 1),
        ("train", 0, [3, 4, 5, 6, 7, 8, 9, 10], 9, 2),
        ("train", 1, [11], 9, 2),
    )


def test_bigram_model_perplexity(spark, tmp_path):
    # Training bigrams: (BOS, a) twice, (a, a) once and (a, EOS) twice. The vocabulary size is 11.
    labelled_texts = texts(
        ("train", "a", 0), ("train", "aa", 0), ("test", "b", None), ("test", None, None)
    )
    report_df = training.compute_token_model_perplexity(
        spark,
        write_tables(tmp_path, labelled_texts=labelled_texts, token_vocab=VOCABULARY),
    )
    train_ppl = ((3 / 13) ** 2 * (2 / 14) * (3 / 14) ** 2) ** (-1 / 5)
    test_ppl = math.sqrt(13 * 11)
    assert_rows(
        report_df,
        ("train", 2, 5, math.log(train_ppl), train_ppl),
        ("test", 1, 2, math.log(test_ppl), test_ppl),
    )


def test_decoding_skips_special_and_unknown_tokens(spark, tmp_path):
    base_step = {"run_id": 1, "epoch_no": 0, "step_no": 4, "phase": "eval"}
    steps = [
        *[
            {
                **base_step,
                "record_id": 1,
                "predicted_tokens": [1, 7, 5, 5, None, 99, -1, 2],
            }
        ]
        * 2,
        {**base_step, "record_id": 2, "predicted_tokens": []},
        {**base_step, "record_id": 3},
        {**base_step, "record_id": 4, "phase": "train", "predicted_tokens": [5]},
    ]
    decoded_df = training.decode_eval_predictions(
        spark, write_tables(tmp_path, loss_steps=steps, token_vocab=VOCABULARY)
    )
    assert_rows(decoded_df, (1, 1, 0, 4, " baa", 5), (2, 1, 0, 4, "", 0))


@pytest.fixture
def mapped(tmp_path):
    mapping_records = [
        *[mapping_row(5, "{\n}", import_name="f")] * 2,
        mapping_row(3, "{\n}", import_name="f", file_prefix_to_identifier=""),
        mapping_row(4, "{ \n}", import_name="f"),
        mapping_row(6, "", import_filepath="v1.cs/a.tsx"),
        mapping_row(7, import_filepath="a.cs", import_name=None),
        mapping_row(8, import_filepath="cob", identifier_content=None),
        mapping_row(9, import_filepath="b.go", is_valid=False),
    ]
    languages = {
        "typescriptreact": ["tsx"],
        "csharp": ["cs"],
        "cobol": ["cob"],
        "typescript": ["TS"],
    }
    bindings = [
        {"entry_no": i, "lang": name, "file_extensions": languages[name]}
        for i, name in enumerate(languages)
    ]
    return write_tables(
        tmp_path, identifier_tests=mapping_records, language_bindings=bindings
    )


def test_distinct_identifiers_and_mapped_file_languages(spark, mapped):
    assert_rows(
        dataset.distinct_identifiers(spark, mapped),
        (3, 1, "src/a.ts", "f", 2, 2, 2),
        (4, 1, "src/a.ts", "f", 2, 1, 2),
        (6, 1, "v1.cs/a.tsx", "f6", 1, 1, 1),
    )
    assert_rows(
        dataset.mapped_file_languages(spark, mapped),
        (1, "src/a.ts", "ts", None, False, None),
        (1, "v1.cs/a.tsx", "tsx", "typescriptreact", True, "tsx"),
        (1, "a.cs", "cs", "csharp", True, None),
        (1, "cob", "cob", "cobol", False, "cobol"),
    )
