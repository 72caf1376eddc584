"""Determine which completions are cached in the prediction log and which still need to be requested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    map_from_entries,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gapsmith.functions.prompts import CHARS_PER_TOKEN
from gapsmith.functions.text import is_non_empty
from gapsmith.operators.skew import broadcast_if_small

CACHE_KEY = ("problem_id", "config_id")


def get_current_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per cache key, with a ``reusable`` flag and the number of ``attempts``."""
    value_cols = [name for name in predictions.columns if name not in CACHE_KEY]
    recency = struct("saved_at", "prediction_id")
    return predictions.groupBy(*CACHE_KEY).agg(
        *(max_by(name, recency).alias(name) for name in value_cols),
        max_by(is_non_empty("predicted_code"), recency).alias("reusable"),
        count_distinct("prediction_id").alias("attempts"),
    )


def find_pending_pairs(
    prompts: DataFrame, configs: DataFrame, cache_entries: DataFrame
) -> DataFrame:
    """Return (problem, config) pairs with a prompt but no reusable entry, with the ``reason`` and ``attempts``.

    Problems are joined to their cache entries before the cross join with configurations, so the
    cross product is never shuffled.
    """
    reason = (
        when(col("reusable"), "hit")
        .when(isnull("predicted_code"), "unreadable")
        .otherwise("empty")
    )
    entry = struct("config_id", struct(reason.alias("reason"), "attempts"))
    entries_by_problem = cache_entries.groupBy("problem_id").agg(
        map_from_entries(collect_list(entry)).alias("known")
    )
    return (
        prompts.where(col("prompt_chars") > 0)
        .join(entries_by_problem, "problem_id", "left")
        .join(broadcast_if_small(configs.select("config_id")))
        .withColumn("entry", col("known")[col("config_id")])
        .select(*CACHE_KEY, "entry.*")
        .fillna({"reason": "never_saved", "attempts": 0})
        .where(col("reason") != "hit")
    )


def compute_coverage(
    prompts: DataFrame, configs: DataFrame, cache_entries: DataFrame
) -> DataFrame:
    """Compute cache coverage and the estimated token cost of pending requests for each configuration.

    Pending work is the total minus cache hits, which avoids a cross join of problems and configurations.
    """
    chars = col("prompt_chars")
    problems = prompts.select("problem_id", chars)
    total = problems.agg(
        struct(
            count("*").alias("all"),
            count_if(chars > 0).alias("prompts"),
            F.sum(chars).alias("chars"),
        )
    ).scalar()
    is_hit = col("reusable") & (chars > 0)
    cache_stats = (
        cache_entries.join(problems, "problem_id", "left")
        .groupBy("config_id")
        .agg(
            count_if(is_hit).alias("hits"),
            F.sum(when(is_hit, chars)).alias("hit_chars"),
            count_if(chars.isNull()).alias("stale"),
        )
    )
    pending = col("total.prompts") - col("hits")
    return (
        configs.join(cache_stats, "config_id", "left")
        .fillna(0, ["hits", "hit_chars", "stale"])
        .withColumn("total", total)
        .select(
            "config_id",
            col("total.all").alias("problems"),
            (col("total.all") - col("total.prompts")).alias("skipped"),
            "hits",
            pending.alias("pending"),
            "stale",
            ((zeroifnull("total.chars") - col("hit_chars")) / CHARS_PER_TOKEN).alias(
                "prompt_tokens"
            ),
            (pending * col("max_tokens")).alias("max_output_tokens"),
        )
    )
