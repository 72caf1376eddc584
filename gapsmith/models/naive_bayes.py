"""Multinomial naive Bayes stored as a DataFrame, so the vocabulary need not fit on one machine.

Log weights are fixed-point integers scaled by one million. Their sums are independent of row
order, so predictions are deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    inline_outer,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from gapsmith.functions.arrays import record
from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint_with_metric

_SCALE = 1_000_000

# Sentinel feature added once to every row; its weights are the log priors. Real features must be non-empty.
_PRIOR_FEATURE = ""


def _occurrences(
    df: DataFrame, keep_cols: Sequence[str], features: Column
) -> DataFrame:
    return df.select(
        *keep_cols, explode(array_append(features, _PRIOR_FEATURE)).alias("feature")
    )


def fit(df: DataFrame, features: Column, label_col: str) -> DataFrame:
    """Compute each feature's add-one smoothed log weight for every label in ``df``."""
    is_prior = col("feature") == _PRIOR_FEATURE
    counts, vocabulary_size = checkpoint_with_metric(
        _occurrences(df, [label_col], features)
        .groupBy("feature", label_col)
        .count()
        .groupBy("feature")
        .agg(
            map_from_entries(collect_list(struct(label_col, "count"))).alias("counts")
        ),
        count_if(~is_prior),
    )
    label_totals = (
        counts.select("feature", explode("counts").alias("label", "count"))
        .groupBy("label")
        .agg(F.sum(when(is_prior, 0).otherwise(col("count"))).alias("total"))
        .agg(collect_list(struct("label", "total")))
    )

    def compute_log_weight(label_stats: Column) -> Column:
        count = coalesce(col("counts")[label_stats.label], lit(0))
        weight = when(is_prior, count).otherwise(
            (count + 1) / (label_stats.total + vocabulary_size)
        )
        return record(
            label=label_stats.label, weight=F.round(log(weight) * _SCALE).cast("bigint")
        )

    weights = transform("labels", compute_log_weight).alias("weights")
    return counts.withColumn("labels", label_totals.scalar()).select("feature", weights)


def predict(
    df: DataFrame, keys: Sequence[str], features: Column, model: DataFrame
) -> DataFrame:
    """Return each row's ``keys``, most likely ``label`` and per-label probabilities (``chances``).

    Unknown features are ignored. The label is null if the model was fitted on empty input.
    """

    def softmax(scores: Column) -> Column:
        max_score = array_max(scores).score
        exp_scores = transform(scores, lambda x: exp((x.score - max_score) / _SCALE))
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return map_from_arrays(scores.label, transform(exp_scores, lambda x: x / total))

    label_score = when(isnotnull("label"), struct("score", "label"))
    return (
        lookup_join(_occurrences(df, keys, features), model, ["feature"], keys)
        .select(*keys, inline_outer("weights"))
        .groupBy(*keys, "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(label_score)).alias("scores"))
        .select(
            *keys,
            array_max("scores").label.alias("label"),
            softmax(col("scores")).alias("chances"),
        )
    )
