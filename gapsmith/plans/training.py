"""Writes tokenized datasets for language model training and inference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull, lit

from gapsmith.functions.padding import Padding
from gapsmith.functions.prompts import Budget
from gapsmith.operators import batches, examples
from gapsmith.operators.examples import SEQUENCE_LENGTH
from gapsmith.operators.tokens import Tokenizer
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.session import staged


def build_padding(
    tokenizer: Tokenizer, length: int = SEQUENCE_LENGTH, pad_token: int | None = None
) -> Padding:
    """Build the padding configuration, defaulting ``pad_token`` to the tokenizer's end-of-sequence token."""
    return Padding(length, tokenizer.end if pad_token is None else pad_token)


def build_training_inputs(
    texts: DataFrame,
    classes: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    *,
    split: str = "train",
    length: int = SEQUENCE_LENGTH,
    pad_token: int | None = None,
) -> Outcome:
    """Write a split's training examples to ``<output>/examples``, and its invalid rows to ``<output>/rejected``."""
    split_df = examples.filter_by_split(texts, split)
    rejected_count = quarantine_rows(
        examples.get_untrainable_rows(split_df, classes), f"{output}/rejected"
    )
    encoded = examples.build_training_examples(
        split_df, classes, tokenizer, build_padding(tokenizer, length, pad_token)
    )
    truncated_count = count_if("truncated")
    outcome = write_result(
        encoded,
        f"{output}/examples",
        omit=["truncated"],
        lost_label_tokens=truncated_count,
    )
    return outcome.noting(rejected=rejected_count)


def build_inference_inputs(
    texts: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    *,
    split: str = "test",
    length: int = SEQUENCE_LENGTH,
    pad_token: int | None = None,
) -> Outcome:
    """Write a split's tokenized prompts to ``<output>/inputs``, and rows with null text to ``<output>/rejected``."""
    split_df = examples.filter_by_split(texts, split)
    missing_text = split_df.where(isnull("post_text")).select(
        "text_id", lit("no_text").alias("reason")
    )
    rejected_count = quarantine_rows(missing_text, f"{output}/rejected")
    encoded = examples.build_inference_examples(
        split_df, tokenizer, build_padding(tokenizer, length, pad_token)
    )
    return write_result(
        encoded, f"{output}/inputs", truncated=count_if("truncated")
    ).noting(rejected=rejected_count)


def build_collated_batches(
    df: DataFrame,
    classes: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    *,
    text_column: str,
    length: int = SEQUENCE_LENGTH,
    batch_size: int = batches.BATCH_SIZE,
    epochs: int = batches.EPOCHS,
    seed: int = 0,
) -> Outcome:
    """Build prompts from the name and value of ``text_column``, tokenize them, and write collated batches.

    The train and test splits are written to ``<output>/batches`` in ID order. The train split is also shuffled
    per epoch and written to ``<output>/epoch_batches``. Invalid rows are quarantined in ``<output>/rejected``.
    """
    texts = examples.with_text_column(df, text_column)
    padding = build_padding(tokenizer, length)
    train = examples.filter_by_split(texts, "train")
    test = examples.filter_by_split(texts, "test")
    invalid = examples.get_untrainable_rows(
        train.union(test.where(isnull("post_text"))), classes
    )
    rejected_count = quarantine_rows(invalid, f"{output}/rejected")
    labelled = examples.build_training_examples(
        train, classes, tokenizer, padding, text_column
    )
    unlabelled = examples.build_inference_examples(
        test, tokenizer, padding, text_column
    )
    encoded = labelled.withColumn("split_name", lit("train")).unionByName(
        unlabelled.withColumn("split_name", lit("test")), allowMissingColumns=True
    )
    encoded = staged(encoded, "examples")
    batch_assignments = batches.assign_shuffled_batches(
        examples.filter_by_split(encoded, "train"), epochs, batch_size, seed
    )
    write_result(
        batches.collate_batches(encoded, batch_assignments, "epoch_no"),
        f"{output}/epoch_batches",
    )
    sequential_batches = batches.collate_batches(
        encoded, batches.assign_sequential_batches(encoded, batch_size), "split_name"
    )
    return write_result(sequential_batches, f"{output}/batches").noting(
        rejected=rejected_count
    )


def build_infill_inputs(
    dataset: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    *,
    prompt_tokens: int,
    length: int = SEQUENCE_LENGTH,
    pad_token: int | None = None,
) -> Outcome:
    """Write one fill-in-the-middle example per problem to ``<output>/examples``, with ``middle`` as the target."""
    padding = build_padding(tokenizer, length, pad_token)
    encoded = examples.build_infill_examples(
        dataset, tokenizer, padding, Budget(prompt_tokens)
    )
    return write_result(encoded, f"{output}/examples", truncated=count_if("truncated"))
