"""Streaming jobs over the identifier-to-test mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, to_date
from pyspark.sql.streaming import DataStreamWriter

from gapsmith.operators import datapoints, mapping as mappings
from gapsmith.operators.mapping import NAME_KEY, TEST_KEY
from gapsmith.streaming.job import (
    StreamJob,
    foreach_batch_idempotent,
    deduplicate_stream,
)

_NAME_SCHEMA = "repo_id bigint, import_filepath string, import_name string"


class PairIngest(StreamJob):
    """Upserts distinct identifier-test pairs into ``pairs``, and writes unusable rows to ``rejected``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{_NAME_SCHEMA}, test_filepath string, test_name string, first_map_id bigint, first_day date"
        self.pairs = self.keyed_log("pairs", schema, [*NAME_KEY, *TEST_KEY])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        pairs_df = (
            stream.where(mappings.is_usable())
            .groupBy(*NAME_KEY, *TEST_KEY)
            .agg(
                F.min("map_id").alias("first_map_id"),
                F.min(to_date("mapped_at")).alias("first_day"),
            )
        )
        rejected_writer = mappings.get_unusable_rows(stream).writeStream.format(
            "parquet"
        )
        return {
            "pairs": foreach_batch_idempotent(pairs_df, self.pairs.upsert, self.pairs),
            "rejected": rejected_writer.option("path", f"{self.output}/rejected"),
        }

    def result(self) -> DataFrame:
        return self.pairs.current().select(
            "first_map_id", *NAME_KEY, *TEST_KEY, "first_day"
        )


class DatapointBuild(StreamJob):
    """Splits each identifier into datapoints when it first appears, and appends them to ``dataset``."""

    def __init__(
        self, spark: SparkSession, output: str, seed: int = datapoints.DEFAULT_SEED
    ):
        super().__init__(spark, output)
        self.seed = seed
        cut_schema = (
            "kind string, strategy string, prefix string, middle string, suffix string"
        )
        self.dataset = self.log(
            "dataset", f"fingerprint binary, {_NAME_SCHEMA}, {cut_schema}"
        )

    def _store(self, identifiers_df: DataFrame, label: str) -> None:
        cuts_df = datapoints.with_cuts(
            identifiers_df,
            seed=self.seed,
            keep=[*NAME_KEY, *datapoints.CONTEXT_COLUMNS],
        )
        self.dataset.append(
            datapoints.render_datapoints(cuts_df).drop("identifier_id", "cut"), label
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        identifiers_df = mappings.extract_identifiers(stream)
        return {
            "dataset": foreach_batch_idempotent(
                deduplicate_stream(identifiers_df, "fingerprint"),
                self._store,
                self.dataset,
            )
        }

    def result(self) -> DataFrame:
        """Return the datapoint count and total ``middle`` length per identifier name and kind."""
        return (
            self.dataset.rows()
            .groupBy(*NAME_KEY, "kind")
            .agg(
                count("*").alias("datapoints"),
                F.sum(length("middle")).alias("middle_chars"),
            )
        )
