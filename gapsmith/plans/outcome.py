"""The common job result type, and helpers for writing results and quarantining rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from gapsmith.sources.store import PARQUET, FileFormat, publish

logger = logging.getLogger("gapsmith")


@dataclass(frozen=True)
class Outcome:
    """A job's main output, read back from storage (``rows``), and its run metrics (``figures``)."""

    rows: DataFrame
    figures: Mapping[str, float]

    def noting(self, **metrics: float) -> "Outcome":
        """Log ``metrics`` and return a copy of this outcome that includes them."""
        logger.info("Noted %s", metrics)
        return Outcome(self.rows, {**self.figures, **metrics})


def write_result(
    df: DataFrame,
    output_dir: str,
    file_format: FileFormat = PARQUET,
    *,
    split_by: Sequence[str] = (),
    omit: Sequence[str] = (),
    **metrics: Column,
) -> Outcome:
    """Publish ``df`` without the ``omit`` columns, collecting the row count and ``metrics`` during the write."""
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    published = publish(
        df.observe(observation, *aggregates).drop(*omit),
        output_dir,
        file_format,
        split_by,
    )
    logger.info("Wrote %s: %s", output_dir, observation.get)
    return Outcome(published, observation.get)


def quarantine_rows(df: DataFrame, output_dir: str) -> int:
    """Publish rejected rows and return their count."""
    return write_result(df, output_dir).figures["rows"]
