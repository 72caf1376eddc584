"""Accuracy reports for scored predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from gapsmith.functions.completions import rounded_ratio
from gapsmith.functions.text import extension, or_empty_string, strip
from gapsmith.operators.bands import assign_length_bands
from gapsmith.syntax.script import SCRIPT_EXTENSIONS


def tally(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``scored`` and ``correct`` row counts and the ``accuracy`` for each group."""
    total = F.count("*")
    correct = count_if("is_correct")
    return scored.groupBy(*group_cols).agg(
        total.alias("scored"),
        correct.alias("correct"),
        (correct / total).alias("accuracy"),
    )


def build_accuracy_matrix(
    scored: DataFrame, extensions: Sequence[str] = SCRIPT_EXTENSIONS
) -> DataFrame:
    """Pivot rounded accuracy per model into a column for each of ``extensions`` and an array for the rest."""
    ext, accuracy = col("ext"), col("accuracy")
    other_extensions = collect_list(when(~ext.isin(*extensions), struct(ext, accuracy)))
    with_path = scored.where(isnotnull("import_filepath")).withColumn(
        "ext", extension("import_filepath")
    )
    return (
        tally(with_path, "model", "ext")
        .withColumn("accuracy", rounded_ratio(col("correct"), col("scored")))
        .groupBy("model")
        .agg(
            *(F.max(when(ext == name, accuracy)).alias(name) for name in extensions),
            sort_array(other_extensions).alias("other_extensions"),
        )
    )


def rollup(scored: DataFrame) -> DataFrame:
    """Compute all three accuracy metrics by model, extension and strategy, including subtotals."""
    group_cols = ["model", "ext", "strategy"]
    metrics = {
        "accuracy": "is_correct",
        "raw_prefix_accuracy": "is_raw_prefix",
        "exact_accuracy": "is_exact",
    }
    return (
        scored.withColumn("strategy", or_empty_string("strategy"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            *(count_if(flag).alias(flag) for flag in metrics.values()),
        )
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("level"),
            F.sum("rows").alias("scored"),
            *(
                (F.sum(flag) / F.sum("rows")).alias(name)
                for name, flag in metrics.items()
            ),
        )
        .select("level", *group_cols, "scored", *metrics)
    )


def compare_config_pairs(scored: DataFrame) -> DataFrame:
    """Compare each pair of configurations on the problems that both answered.

    Problems are pre-aggregated by outcome pattern, which has one entry per configuration, so
    configurations are compared once per pattern rather than once per problem.
    """
    outcomes = sort_array(collect_list(struct("config_id", "is_correct")))
    a = col("a.is_correct")
    b = col("b.is_correct")
    contingency_cells = {
        "both_correct": a & b,
        "only_a": a & ~b,
        "only_b": ~a & b,
        "neither": ~a & ~b,
    }
    return (
        scored.groupBy("problem_id")
        .agg(outcomes.alias("pattern"))
        .groupBy("pattern")
        .count()
        .select("*", posexplode("pattern").alias("earlier", "b"))
        .select("count", "b", explode(F.slice("pattern", 1, col("earlier"))).alias("a"))
        .groupBy(
            col("a.config_id").alias("config_a"), col("b.config_id").alias("config_b")
        )
        .agg(
            F.sum("count").alias("shared"),
            *(
                F.sum(cell.cast("int") * col("count")).alias(name)
                for name, cell in contingency_cells.items()
            ),
        )
        .withColumn("accuracy_gain", (col("only_b") - col("only_a")) / col("shared"))
    )


def classify_difficulty(scored: DataFrame) -> DataFrame:
    """Classify each problem by whether ``all``, ``some`` or ``none`` of the configurations solved it."""
    answered = F.count("*").cast("int")
    solved = count_if("is_correct").cast("int")
    return scored.groupBy("problem_id").agg(
        answered.alias("answered"),
        solved.alias("solved"),
        sort_array(collect_list(when(col("is_correct"), col("config_id")))).alias(
            "solvers"
        ),
        when(solved == 0, "none")
        .when(solved == answered, "all")
        .otherwise("some")
        .alias("verdict"),
        array_size(collect_set(strip(col("answer")))).alias("distinct_answers"),
    )


def compute_accuracy_by_length_band(scored: DataFrame, dataset: DataFrame) -> DataFrame:
    """Compute accuracy by configuration, strategy and middle-length band."""
    bands = assign_length_bands(dataset).select("problem_id", "band")
    return tally(scored.join(bands, "problem_id"), "config_id", "strategy", "band")


def find_lowest_accuracy_repos(
    scored: DataFrame, places: int = 10, min_scored: int = 5
) -> DataFrame:
    """Return the ``places`` lowest-accuracy repositories per configuration with at least ``min_scored`` rows."""
    rank_window = Window.partitionBy("config_id").orderBy(
        "accuracy", desc("scored"), "repo_url"
    )
    return (
        tally(scored.where(isnotnull("repo_url")), "config_id", "repo_url")
        .where(col("scored") >= min_scored)
        .select(
            "config_id",
            row_number().over(rank_window).alias("place"),
            "repo_url",
            "scored",
            "accuracy",
        )
        .where(col("place") <= places)
    )


def compute_confidence_intervals(
    scored: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each configuration's accuracy and its bootstrap confidence interval.

    The number of correct rows in a resample is binomial, so the interval is computed directly from
    that distribution and needs no simulation or seed. Counts more than eight standard deviations
    from the mean have negligible probability at double precision.
    """
    n = col("scored")
    correct = col("correct")
    count = col("count")
    margin = (
        ceil(8 * sqrt(correct * (1 - col("accuracy"))))
        + least(correct, n - correct, lit(1)) * 8
    )
    min_count = greatest(correct - margin, lit(0))
    max_count = least(correct + margin, n)
    log_ratio = when(
        count > min_count, log((n - count + 1) / count * correct / (n - correct))
    ).otherwise(0.0)
    config_window = Window.partitionBy("config_id")
    cumulative_window = config_window.orderBy("count")

    def compute_quantile(probability: float) -> Column:
        return F.min(when(col("cumulative") >= probability, count / n))

    return (
        tally(scored, "config_id")
        .withColumn("count", explode(sequence(min_count, max_count)))
        .withColumn("weight", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "cumulative",
            F.sum("weight").over(cumulative_window)
            / F.sum("weight").over(config_window),
        )
        .groupBy("config_id", "scored", "accuracy")
        .agg(
            compute_quantile((1 - confidence) / 2).alias("low"),
            compute_quantile((1 + confidence) / 2).alias("high"),
        )
    )
