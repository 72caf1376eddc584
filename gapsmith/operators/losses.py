"""Loss metrics and run summaries computed from training step logs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    collect_list,
    count,
    desc,
    every,
    exp,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from gapsmith.operators.tokens import decode_tokens

STEP_KEY = ("run_id", "epoch_no", "phase", "step_no")
PHASES = ("train", "eval")

# Perplexity is not reported above this loss, since exp(loss) is close to overflowing a double.
MAX_LOSS = 700
LOSS_TOLERANCE = 1e-9


def _is_finite(loss: Column) -> Column:
    return F.abs(loss) < math.inf


def get_latest_steps(log: DataFrame) -> DataFrame:
    """Return the latest ``loss`` for each step, since a restarted run logs duplicate steps."""
    latest = F.max(struct("logged_at", "record_id", "loss"))
    return log.groupBy(*STEP_KEY).agg(latest.loss.alias("loss"))


def compute_epoch_losses(log: DataFrame) -> DataFrame:
    """Compute each phase's step count, mean loss and perplexity per run and epoch.

    Loss and perplexity are null if the phase diverged.
    """

    def build_phase_metrics(phase: str) -> list[Column]:
        loss = when(col("phase") == phase, col("loss"))
        mean_loss = when(every(_is_finite(loss)), avg(loss))
        return [
            count(loss).alias(f"{phase}_steps"),
            mean_loss.alias(f"{phase}_loss"),
            when(mean_loss <= MAX_LOSS, exp(mean_loss)).alias(f"{phase}_perplexity"),
        ]

    steps = get_latest_steps(log.where(col("phase").isin(*PHASES)))
    return steps.groupBy("run_id", "epoch_no").agg(
        *(expr for phase in PHASES for expr in build_phase_metrics(phase))
    )


def select_best_epochs(epoch_losses: DataFrame) -> DataFrame:
    """Select each run's earliest epoch with the lowest evaluation loss from ``compute_epoch_losses`` output."""
    min_loss = F.min("eval_loss").over(Window.partitionBy("run_id"))
    best_epoch = F.min(
        when(col("is_lowest"), struct("epoch_no", "eval_loss", "train_loss"))
    )
    return (
        epoch_losses.where(isnotnull("eval_loss"))
        .withColumn("is_lowest", col("eval_loss") - min_loss <= LOSS_TOLERANCE)
        .groupBy("run_id")
        .agg(
            count("*").cast("int").alias("epochs"),
            best_epoch.alias("best"),
            max_by("eval_loss", "epoch_no").alias("last_eval_loss"),
            (best_epoch.epoch_no != F.max("epoch_no")).alias("stopped_improving"),
        )
        .select("run_id", "epochs", "best.*", "last_eval_loss", "stopped_improving")
    )


def update_run_summaries(
    runs: DataFrame, steps: DataFrame, superseded: DataFrame, max_recent: int = 20
) -> DataFrame:
    """Incrementally update the summaries in ``runs`` with new ``steps`` that replace the ``superseded`` ones.

    A summary counts a run's ``steps`` and ``diverged_steps`` and lists its ``recent`` steps, newest first.
    Spark applies the rank limit within each partition before the window shuffle, so no single task
    has to process all steps of a long run.
    """

    def get_count_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "run_id", lit(sign), when(~_is_finite(col("loss")), sign).otherwise(0)
        )

    join_keys = ["run_id", "epoch_no", "step_no"]
    recency_window = Window.partitionBy("run_id").orderBy(
        desc("epoch_no"), desc("step_no")
    )
    recent_steps = (
        runs.select("run_id", inline("recent"))
        .join(steps, join_keys, "left_anti")
        .unionByName(steps.select(*join_keys, "loss"))
        .withColumn("age", row_number().over(recency_window))
        .where(col("age") <= max_recent)
        .groupBy("run_id")
        .agg(
            sort_array(
                collect_list(struct("epoch_no", "step_no", "loss")), asc=False
            ).alias("recent")
        )
    )
    return (
        runs.select("run_id", "steps", "diverged_steps")
        .union(get_count_deltas(steps, 1))
        .union(get_count_deltas(superseded, -1))
        .groupBy("run_id")
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("diverged_steps").alias("diverged_steps"),
        )
        .join(recent_steps, "run_id")
    )


def get_run_status(runs: DataFrame) -> DataFrame:
    """Return each run's progress, recent mean loss and divergence flag from ``update_run_summaries`` output."""
    last_step = col("recent")[0]
    losses = F.filter("recent.loss", _is_finite)
    mean_loss = try_divide(
        aggregate(losses, lit(0.0), lambda total, loss: total + loss),
        array_size(losses),
    )
    return runs.select(
        "run_id",
        "steps",
        last_step.epoch_no.alias("last_epoch"),
        last_step.step_no.alias("last_step"),
        mean_loss.alias("recent_loss"),
        (col("diverged_steps") > 0).alias("diverged"),
    )


def evaluation_texts(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode the predicted tokens of each distinct evaluation record into text."""
    records = log.where(
        (col("phase") == "eval") & isnotnull("predicted_tokens")
    ).dropDuplicates(["record_id"])
    return decode_tokens(
        records,
        ["record_id", "run_id", "epoch_no", "step_no"],
        "predicted_tokens",
        vocabulary,
    )
