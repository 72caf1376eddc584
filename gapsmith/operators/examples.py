"""Formats labelled texts and infill problems as language model examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    translate,
    when,
)

from gapsmith.functions.arrays import evaluate_once
from gapsmith.functions.padding import Padding
from gapsmith.functions.prompts import Budget
from gapsmith.operators.problems import load_problems
from gapsmith.operators.prompts import PromptBuilder
from gapsmith.operators.skew import broadcast_if_small
from gapsmith.operators.tokens import Tokenizer
from gapsmith.session import checkpoint_with_metric
from gapsmith.sources.tables import require_columns

SEQUENCE_LENGTH = 256

# The default caption that precedes the text in a prompt, and the suffix that asks for the label.
CAPTION, PROMPT_END = "Tweet text", " Label : "


def label_prompt(caption: str = CAPTION) -> Column:
    return concat(lit(f"{caption} : "), "post_text", lit(PROMPT_END))


def with_text_column(df: DataFrame, text_column: str) -> DataFrame:
    """Convert a table to the ``labelled_texts`` schema using ``text_column``; raise if a required column is missing."""
    require_columns(df, ["text_id", "split_name", "label_id", text_column])
    text = col(f"`{text_column.replace('`', '``')}`").cast("string")
    return df.select("text_id", "split_name", text.alias("post_text"), "label_id")


def get_text_labels(classes: DataFrame) -> DataFrame:
    """Return each class's ``text_label``: its name with underscores replaced by spaces."""
    return broadcast_if_small(classes).select(
        "label_id", translate("class_name", "_", " ").alias("text_label")
    )


def build_labelled_prompts(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ``prompt`` and ``text_label`` of every text; either may be null."""
    return texts.join(get_text_labels(classes), "label_id", "left").select(
        "text_id", "split_name", label_prompt().alias("prompt"), "text_label"
    )


def filter_by_split(texts: DataFrame, split: str) -> DataFrame:
    return texts.where(col("split_name") == split)


def get_trainable_rows(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the rows with non-null text and a known class."""
    return texts.where(isnotnull("post_text")).join(
        broadcast_if_small(classes), "label_id", "left_semi"
    )


def get_untrainable_rows(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the rows with null text or an unknown class, each with its ``reason``."""
    reason = when(isnull("prompt"), "no_text").when(
        isnull("text_label"), "unknown_class"
    )
    return (
        build_labelled_prompts(texts, classes)
        .select("text_id", reason.alias("reason"))
        .where(isnotnull("reason"))
    )


def _tokenize_labels(classes: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return get_text_labels(classes).select(
        "label_id", tokenizer.target(col("text_label")).alias("target")
    )


def prompt_tokens(
    texts: DataFrame, tokenizer: Tokenizer, caption: str = CAPTION
) -> DataFrame:
    """Drop rows with null text and add the untruncated ``prompt`` tokens."""
    return texts.where(isnotnull("post_text")).select(
        "*", evaluate_once(prompt=tokenizer.prompt(label_prompt(caption)))
    )


def _build_model_inputs(df: DataFrame, key_column: str, padding: Padding) -> DataFrame:
    prompt, target = col("prompt"), col("target")
    input_columns = padding.example(prompt, target)
    is_truncated = array_size(prompt) + array_size(target) > padding.length
    return df.withColumns(input_columns).select(
        key_column, *input_columns, is_truncated.alias("truncated")
    )


def build_training_examples(
    texts: DataFrame,
    classes: DataFrame,
    tokenizer: Tokenizer,
    padding: Padding,
    caption: str = CAPTION,
) -> DataFrame:
    """Build an example from each trainable text followed by its label. ``truncated`` examples are missing label tokens."""
    tokenized = prompt_tokens(texts, tokenizer, caption).join(
        _tokenize_labels(classes, tokenizer), "label_id"
    )
    return _build_model_inputs(tokenized, "text_id", padding)


def build_inference_examples(
    texts: DataFrame, tokenizer: Tokenizer, padding: Padding, caption: str = CAPTION
) -> DataFrame:
    """Build a prompt-only example from each text for the model to complete."""
    input_columns = padding.inputs(col("prompt"))
    is_truncated = array_size("prompt") > padding.length
    prompts = prompt_tokens(texts, tokenizer, caption)
    return prompts.withColumns(input_columns).select(
        "text_id", *input_columns, is_truncated.alias("truncated")
    )


def build_infill_examples(
    dataset: DataFrame, tokenizer: Tokenizer, padding: Padding, budget: Budget
) -> DataFrame:
    """Build an example from each loaded problem: its infill prompt followed by its ground truth."""
    problems = load_problems(
        dataset, {"infill": PromptBuilder(budget=budget).infill_part()}
    )
    tokens = evaluate_once(
        prompt=tokenizer.prompt(col("infill")),
        target=tokenizer.target(col("ground_truth")),
    )
    return _build_model_inputs(
        problems.select("problem_id", tokens), "problem_id", padding
    )


def summarize_truncation(
    texts: DataFrame,
    classes: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Count examples per split and class whose label is intact, partly truncated or fully truncated at ``max_length``."""
    label_lengths = _tokenize_labels(classes, tokenizer).select(
        "label_id", array_size("target").alias("label_tokens")
    )
    label_lengths, max_label_length = checkpoint_with_metric(
        label_lengths, F.max("label_tokens")
    )
    prompt_length = array_size("prompt")
    remaining_tokens = max_length - prompt_length - col("label_tokens")
    return (
        prompt_tokens(texts.where(isnotnull("label_id")), tokenizer)
        .join(broadcast_if_small(label_lengths), "label_id")
        .groupBy("split_name", "label_id")
        .agg(
            count("*").alias("examples"),
            count_if(remaining_tokens >= 0).alias("intact"),
            count_if((remaining_tokens < 0) & (prompt_length < max_length)).alias(
                "label_cut"
            ),
            count_if(prompt_length >= max_length).alias("label_lost"),
            F.sum(greatest(remaining_tokens, lit(0))).alias("padding_tokens"),
            F.max("label_tokens").alias("label_tokens"),
            lit(max_label_length).alias("longest_label_tokens"),
        )
    )
