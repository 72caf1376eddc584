"""Per-group length bands, bounded by the 5th and 95th percentiles of text length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, percentile_approx, when

from gapsmith.operators.skew import lookup_join

LOW_PERCENT, HIGH_PERCENT = 5, 95


def compute_length_bands(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact, linearly interpolated percentile bounds of ``middle_length`` per group, in hundredths.

    Rows are pre-aggregated by length. Even a large group has few distinct lengths, so its window
    partition stays small. Using integer hundredths avoids floating-point error.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("count").over(group_window.orderBy("middle_length"))
    histogram = (
        df.groupBy(*group_cols, "middle_length")
        .count()
        .withColumns(
            {
                "end": cumulative_count,
                "last_rank": F.sum("count").over(group_window) - 1,
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        position = col("last_rank") * percent
        first = (col("end") - col("count")) * 100
        last = (col("end") - 1) * 100
        distance = greatest(first - position, position - last, lit(0))
        return F.sum(col("middle_length") * greatest(100 - distance, lit(0)))

    return histogram.groupBy(*group_cols).agg(
        compute_percentile(LOW_PERCENT).alias("low_hundredths"),
        compute_percentile(HIGH_PERCENT).alias("high_hundredths"),
    )


def classify_length(
    length: Column, low_hundredths: Column, high_hundredths: Column
) -> Column:
    """Classify a length as ``short``, ``long`` or ``within`` the inclusive bounds."""
    hundredths = length.cast("bigint") * 100
    return (
        when(hundredths < low_hundredths, "short")
        .when(hundredths > high_hundredths, "long")
        .otherwise("within")
    )


def _get_middle_lengths(problems: DataFrame) -> DataFrame:
    return problems.select(
        "problem_id", "strategy", F.length("middle").alias("middle_length")
    ).where(col("middle").isNotNull() & col("strategy").isNotNull())


def assign_length_bands(problems: DataFrame) -> DataFrame:
    """Return each problem's middle-length ``band`` within its strategy, along with the bounds."""
    lengths = _get_middle_lengths(problems)
    low = col("low_hundredths")
    high = col("high_hundredths")
    band = classify_length(col("middle_length"), low, high)
    return lookup_join(
        lengths,
        compute_length_bands(lengths, ["strategy"]),
        ["strategy"],
        ["problem_id"],
    ).select(
        "problem_id",
        "strategy",
        "middle_length",
        (low / 100).alias("low"),
        (high / 100).alias("high"),
        when(band == "within", col("middle_length")).alias("kept_length"),
        band.alias("band"),
    )


def estimate_length_bands(problems: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p05, p50 and p95 middle lengths per strategy, with a rank error of 1 / ``accuracy``."""
    quantiles = percentile_approx("middle_length", [0.05, 0.5, 0.95], accuracy)
    return (
        _get_middle_lengths(problems)
        .groupBy("strategy")
        .agg(count("*").alias("problems"), quantiles.alias("quantiles"))
        .select(
            "strategy",
            "problems",
            *(
                col("quantiles")[i].alias(name)
                for i, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )
