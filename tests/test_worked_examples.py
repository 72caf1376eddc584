"""Tests for scoring, prompt building, tokenization and response parsing against hand-computed rows."""

import pytest

from gapsmith.functions.padding import Padding
from gapsmith.operators import accuracy, editor, examples, prompts, scores, tokens
from gapsmith.plans.training import build_collated_batches
from gapsmith.sources.store import read_published
from tests.support import config_row, prediction_row, problem_row, rows, make_input_df


def column(df, sort_key, *columns):
    records = [
        tuple(row.values()) for row in rows(df.orderBy(sort_key).select(*columns))
    ]
    return records if len(columns) > 1 else [value for (value,) in records]


def answers(spark, texts, config_id=1):
    return make_input_df(
        spark,
        "predictions",
        [prediction_row(i, i, config_id, text) for i, text in enumerate(texts)] * 2,
    )


def test_scores_correct_raw_prefix_and_exact_matches(spark):
    cases = [
        ("f(x)", "f(x)", (True, True, True)),
        ("f(x)", "f(x);", (True, True, False)),
        (" f(x)\n", "　\x1cf(x)\x85", (True, False, True)),
        ("f(x)", "​f(x)", (False, False, False)),
        ("f(x)", "f(x)﻿", (True, True, False)),
        ("f(x)", "F(x)", (False, False, False)),
        ("a\nb", "a", (False, False, False)),
        ("\xe9", "é", (False, False, False)),
        (" \t", None, (True, False, True)),
        (" ", "x", (True, False, False)),
    ]
    middles = [*(middle for middle, *_ in cases), "", None]
    problems_df = make_input_df(
        spark,
        "fim_problems",
        [problem_row(i, middle=middle) for i, middle in enumerate(middles)],
    )
    predictions_df = answers(
        spark, [*(prediction for _, prediction, _ in cases), "", "", "no such problem"]
    )
    scored_df = scores.score_predictions(
        predictions_df,
        problems_df,
        make_input_df(spark, "model_configs", [config_row(1)]),
    )
    assert column(
        scored_df, "problem_id", "is_correct", "is_raw_prefix", "is_exact"
    ) == [flags for *_, flags in cases]


def test_cleans_only_chat_model_predictions(spark):
    cases = {
        "```ts\nf()\n```": "f()\n",
        "```\n\n\nf()```": "\nf()",
        "```ts\n`a`": "a",
        "```ts\nf()``` ": "f()``` ",
        "```f()```": "",
        " ```\nf()": " ```\nf()",
        "\n\n<new_code>f()": "\n<new_code>f()",
        "": "",
        None: None,
    }
    configs_df = make_input_df(
        spark, "model_configs", [config_row(1, model_name="gpt-4o"), config_row(2)]
    )
    chat_df = scores.clean_predictions(answers(spark, cases), configs_df)
    expected = [(cleaned, cleaned != raw) for raw, cleaned in cases.items()]
    assert column(chat_df, "prediction_id", "cleaned_code", "changed") == expected
    non_chat_df = scores.clean_predictions(answers(spark, cases, 2), configs_df)
    assert column(non_chat_df, "prediction_id", "cleaned_code") == list(cases)


def test_truncates_predictions_at_stop_sequences(spark):
    configs_df = make_input_df(
        spark,
        "model_configs",
        [config_row(1, stop_sequences=["", None, "END!", ".*", "END"])],
    )
    truncated_df = scores.truncate_predictions(
        answers(spark, ["é END! .*", "a.*END", "END", "end", "", None]), configs_df
    )
    expected = [("é ", "END!"), ("a", ".*"), ("", "END"), ("end", None), ("", None)]
    assert column(truncated_df, "prediction_id", "kept_code", "stopped_by") == expected


def test_accuracies_round_half_to_even(spark):
    counts_by_ext = {
        "js": (1, 8),
        "jsx": (3, 8),
        "ts": (1, 40),
        "TS": (3, 40),
        "py": (2, 3),
    }
    outcomes = [
        (ext, i < num_correct)
        for ext, (num_correct, total) in counts_by_ext.items()
        for i in range(total)
    ]
    problems = [
        problem_row(i, import_filepath=f"a.{ext}", middle="yes")
        for i, (ext, _) in enumerate(outcomes)
    ]
    predictions_df = answers(
        spark, ["yes" if is_correct else "no" for _, is_correct in outcomes]
    )
    configs_df = make_input_df(spark, "model_configs", [config_row(1)])
    report_df = accuracy.build_accuracy_matrix(
        scores.score_predictions(
            predictions_df, make_input_df(spark, "fim_problems", problems), configs_df
        )
    )
    other_extensions = [
        {"ext": "TS", "accuracy": 0.08},
        {"ext": "py", "accuracy": 0.67},
    ]
    expected = {
        "model": "coder-1",
        "js": 0.12,
        "jsx": 0.38,
        "ts": 0.02,
        "tsx": None,
        "other_extensions": other_extensions,
    }
    assert rows(report_df) == [expected]


def test_prompt_must_be_shorter_than_200_000_chars(spark):
    # The prompt template adds 11 + 1 + 3 + 1 + 1 header characters and 13 + 12 + 11 FIM marker characters.
    sizes = [(2, 1), (130_000, 79_946), (130_000, 79_947), (5, 90_000)]
    problems = [
        problem_row(
            i,
            repo_url="r",
            import_filepath="f",
            prefix="🙂" * prefix_len,
            suffix="s" * suffix_len,
        )
        for i, (prefix_len, suffix_len) in enumerate(sizes)
    ]
    prompts_df = prompts.load_problems_with_prompts(
        make_input_df(spark, "fim_problems", problems)
    )
    assert column(prompts_df, "problem_id", "prompt_chars") == [56, 199_999, 0, 80_058]
    assert (
        column(prompts_df, "problem_id", "prompt")[0]
        == "<repo_name>r\n\n#f\n<｜fim▁begin｜>🙂🙂<｜fim▁hole｜>s<｜fim▁end｜>"
    )


def test_context_items_are_added_in_order_within_budget(spark):
    def make_items(*sizes):
        return [{"filename": "n", "retrieved_chunk": "c" * size} for size in sizes]

    # The prompt is 55 characters without context, and each item is 3 characters longer than its chunk.
    boundary_cases = [
        make_items(199_941),
        make_items(199_942, 1),
        make_items(1, 199_936),
        make_items(1, 199_937),
    ]
    contexts = [[*make_items(1), None], *boundary_cases, make_items(*[1] * 16)]
    problems = [
        problem_row(
            i,
            repo_url="r",
            import_filepath="f",
            prefix="p",
            suffix="s",
            context_items=context,
        )
        for i, context in enumerate(contexts)
    ]
    prompts_df = prompts.load_problems_with_prompts(
        make_input_df(spark, "fim_problems", problems), prompts.CONTEXT_PROMPTER
    )
    expected = [(2, 62), (1, 199_999), (0, 55), (2, 199_999), (1, 59), (15, 129)]
    assert column(prompts_df, "problem_id", "items_used", "prompt_chars") == expected
    assert column(prompts_df, "problem_id", "prompt")[0].startswith(
        "<repo_name>r\n#n\nc\n#\n\n#f\n<｜fim▁begin｜>p"
    )


@pytest.fixture
def vocabulary(spark):
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "a",
        "ab",
        "abc",
        "bcd",
        "ab",
        " a",
        "",
        "body : ",
        "Tweet text : ",
        " Label : ",
    ]
    records = [
        {"token_id": i, "piece": piece, "is_special": i < 3}
        for i, piece in enumerate(pieces)
    ]
    return make_input_df(spark, "token_vocab", records)


def labelled(spark, *records):
    columns = ("split_name", "post_text", "label_id")
    return make_input_df(
        spark,
        "labelled_texts",
        [{"text_id": i, **dict(zip(columns, row))} for i, row in enumerate(records)],
    )


def test_greedy_tokenizer_uses_longest_match(spark, vocabulary):
    texts_df = labelled(
        spark, *(("train", text) for text in ["abcd", "ab a", "A🙂", "<s>", "", None])
    )
    tokenized_df = tokens.tokenized_texts(
        texts_df, tokens.build_greedy_tokenizer(vocabulary)
    )
    expected = [([5, 0], 1), ([4, 8], 0), ([0, 0], 2), ([0, 0, 0], 3), ([], 0)]
    assert column(tokenized_df, "text_id", "token_ids", "unknown_tokens") == expected
    with pytest.raises(ValueError, match="max_bytes"):
        tokens.build_greedy_tokenizer(vocabulary, max_bytes=100)


def test_examples_are_left_padded_and_right_truncated(spark, vocabulary):
    texts_df = labelled(spark, ("train", "", 1), ("train", "aaa", 1))
    classes_df = make_input_df(
        spark, "label_classes", [{"label_id": 1, "class_name": "ab_a"}]
    )
    examples_df = examples.build_training_examples(
        texts_df, classes_df, tokens.build_greedy_tokenizer(vocabulary), Padding(7, 2)
    )
    assert column(examples_df, "text_id", "input_ids", "attention_mask", "labels") == [
        (
            [2, 1, 11, 12, 4, 8, 2],
            [0, 1, 1, 1, 1, 1, 1],
            [-100, -100, -100, -100, 4, 8, 2],
        ),
        ([1, 11, 3, 3, 3, 12, 4], [1] * 7, [-100] * 6 + [4]),
    ]


def test_collated_batches_use_configured_text_column(spark, vocabulary, tmp_path):
    records = [
        *[("train", "ab", 1)] * 3,
        ("test", "a"),
        ("train", "a", 9),
        ("test", None),
        ("validation", "a", 1),
    ]
    texts_df = labelled(spark, *records).withColumnRenamed("post_text", "body")
    classes_df = make_input_df(
        spark, "label_classes", [{"label_id": 1, "class_name": "a"}]
    )
    inputs = (
        texts_df,
        classes_df,
        tokens.build_greedy_tokenizer(vocabulary),
        str(tmp_path),
    )
    result = build_collated_batches(*inputs, text_column="body", length=6, batch_size=2)
    ids = [1, 10, 4, 12, 3, 2]
    mask = [1] * 6
    labels = [-100] * 4 + [3, 2]
    assert column(result.rows, ["split_name", "batch_no"], *result.rows.columns) == [
        ("test", 0, [3], [[2, 2, 1, 10, 3, 12]], [[0, 0, 1, 1, 1, 1]], None),
        ("train", 0, [0, 1], [ids] * 2, [mask] * 2, [labels] * 2),
        ("train", 1, [2], [ids], [mask], [labels]),
    ]
    assert column(
        read_published(spark, f"{tmp_path}/rejected"), "text_id", "reason"
    ) == ["unknown_class", "no_text"]
    shuffled = column(
        read_published(spark, f"{tmp_path}/epoch_batches"),
        ["epoch_no", "batch_no"],
        "text_ids",
    )
    assert [
        sorted(full + partial) for full, partial in zip(shuffled[::2], shuffled[1::2])
    ] == [[0, 1, 2]] * 3
    with pytest.raises(ValueError, match="missing: post_text"):
        build_collated_batches(*inputs, text_column="post_text")


def test_parses_completion_service_responses(spark):
    # Synthetic responses, many of them deliberately malformed.
    cases = {
        '{"choices":[{"text":"a"},{"text":"b","text":"c"}]}': "a",
        '{"choices":[{"index":0,"index":1,"text":"a"}]}': "a",
        '{"choices":[{"text":"a"},5,null,{"text":{"b":1,"b":2}}]}': "a",
        ' {"choices":[{"text":"\\u00e9\\n\\r\\nb<BLANKLINE>"}]} ': "é",
        '{"choices":[{"text":"a<|eos_token|>\\n\\n"}]}': "a",
        '{"choices":[{"text":""}]}': "",
        '{"choices":[{"text":5}]}': None,
        '{"choices":[{"text":null},{"text":"b"}]}': None,
        '{"choices":["{\\"text\\":\\"a\\"}"]}': None,
        '{"choices":[[{"text":"a"}]]}': None,
        '{"choices":{"text":"a"}}': None,
        '{"choices":[]}': None,
        '{"choices":[{"text":"a"}]': None,
        '{"choices":[{"text":"a"}]} x': None,
        '[{"choices":[{"text":"a"}]}]': None,
        None: None,
    }
    requests = [
        {"request_id": i, "user_input": " ", "response_json": response}
        for i, response in enumerate(cases)
    ]
    requests.append({**requests[0], "request_id": 99, "user_input": ""})
    actual = column(
        editor.with_answers(make_input_df(spark, "editor_requests", requests)),
        "request_id",
        "status",
        "shown_text",
    )
    expected = [
        ("error", None) if text is None else ("ok", f" {text}")
        for text in cases.values()
    ]
    assert actual == [*expected, ("empty", None)]
