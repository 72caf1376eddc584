"""Assign examples to mini-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from gapsmith.functions.hashing import uniform
from gapsmith.operators.numbering import with_positions

BATCH_SIZE, EPOCHS = 8, 3


def _assign_batch_slots(numbered: DataFrame, batch_size: int) -> DataFrame:
    position = col("position")
    size = lit(batch_size)
    return numbered.withColumns(
        {
            "batch_no": call_function("div", position, size),
            "slot": (position % size).cast("int"),
            "batches": call_function("div", col("group_rows") + size - 1, size),
        }
    )


def assign_shuffled_batches(
    examples: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Assign each example a batch and slot per epoch, shuffling each epoch independently."""
    with_sort_keys = examples.select(
        "text_id", explode(lit(list(range(epochs)))).alias("epoch_no")
    ).withColumn("draw", uniform("text_id", seed, col("epoch_no")))
    numbered = with_positions(with_sort_keys, ["draw", "text_id"], ["epoch_no"])
    return _assign_batch_slots(numbered, batch_size).select(
        "epoch_no", "text_id", "batch_no", "slot", "batches"
    )


def batch_texts_by_id(texts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Group each split's texts into batches in ID order. The last batch may be partial."""
    ids = texts.where(isnotnull("post_text")).select("split_name", "text_id")
    return (
        _assign_batch_slots(
            with_positions(ids, ["text_id"], ["split_name"]), batch_size
        )
        .groupBy("split_name", "batch_no")
        .agg(
            sort_array(collect_list("text_id")).alias("text_ids"),
            F.max("group_rows").alias("split_rows"),
            F.max("batches").alias("split_batches"),
        )
    )


def assign_sequential_batches(
    examples: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each example a batch and slot within its split, in ID order."""
    numbered = with_positions(
        examples.select("split_name", "text_id"), ["text_id"], ["split_name"]
    )
    return _assign_batch_slots(numbered, batch_size).select(
        "text_id", "batch_no", "slot"
    )


def collate_batches(
    examples: DataFrame, assignments: DataFrame, group_col: str
) -> DataFrame:
    """Collate examples into one row per ``group_col`` value and batch, with IDs and arrays in slot order."""
    array_cols = ("input_ids", "attention_mask", "labels")
    members = col("members")
    return (
        examples.join(assignments, "text_id")
        .groupBy(group_col, "batch_no")
        .agg(
            sort_array(collect_list(struct("slot", "text_id", *array_cols))).alias(
                "members"
            )
        )
        .select(
            group_col,
            "batch_no",
            members.text_id.alias("text_ids"),
            *(members[name].alias(name) for name in array_cols)
        )
        .withColumn("labels", when(col("labels")[0].isNotNull(), col("labels")))
    )
