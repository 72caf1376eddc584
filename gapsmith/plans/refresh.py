"""A dataset that is updated incrementally as new mapping deliveries arrive."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gapsmith.operators import datapoints, mapping as mappings, suites
from gapsmith.operators.mapping import NAME_KEY, TEST_KEY
from gapsmith.operators.skew import lookup_join
from gapsmith.session import staged
from gapsmith.sources.store import ChangeLog

_SCHEMA = """
    record string, fingerprint binary, identifier_id bigint, repo_id bigint, import_filepath string,
    import_name string, kind string, strategy string, prefix string, middle string, suffix string,
    test struct<test_filepath: string, test_name: string>"""


class IncrementalDataset:
    """An append-only log of the identifiers, cuts and tests added by each delivery.

    All three record types are written in a single atomic load, so an interrupted job commits all of
    them or none. Cuts are never rewritten, which keeps earlier evaluations comparable.
    """

    def __init__(
        self, spark: SparkSession, path: str, seed: int = datapoints.DEFAULT_SEED
    ):
        self.log = ChangeLog(spark, path, _SCHEMA)
        self.seed = seed

    def _stored(self, record_type: str) -> DataFrame:
        return self.log.rows().where(col("record") == record_type)

    def merge(self, delivery: DataFrame, label: str) -> None:
        """Append a delivery's new identifiers, cuts and tests. No-op if ``label`` has already been merged."""
        if self.log.has(label):
            return
        incoming = staged(mappings.get_distinct_identifiers(delivery), "identifiers")
        existing = self._stored("identifier")
        new_cuts = datapoints.with_cuts(
            incoming.join(existing, "fingerprint", "left_anti"), seed=self.seed
        )
        ids = incoming.select("fingerprint", "identifier_id", *NAME_KEY)
        tests = (
            mappings.get_mapped_tests(delivery)
            .distinct()
            .select(*NAME_KEY, struct(*TEST_KEY).alias("test"))
        )
        inserts = {
            "cut": datapoints.render_datapoints(new_cuts).drop("cut", "identifier_id"),
            "identifier": ids.join(
                existing, ["fingerprint", "identifier_id"], "left_anti"
            ),
            "test": tests.join(self._stored("test"), [*NAME_KEY, "test"], "left_anti"),
        }
        records = (
            df.withColumn("record", lit(record_type))
            for record_type, df in inserts.items()
        )
        self.log.append(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), records),
            label,
        )

    def _identifiers(self) -> DataFrame:
        return (
            self.log.rows()
            .where(col("record") != "test")
            .groupBy("fingerprint")
            .agg(
                *(F.min(name).alias(name) for name in ("identifier_id", *NAME_KEY)),
                F.min("load_no").alias("first_load"),
                count("kind").cast("int").alias("datapoints"),
            )
        )

    def suite_pages(self) -> DataFrame:
        """Return the current tests for each imported name, paginated."""
        return suites.suite_pages(self._stored("test").select(*NAME_KEY, "test.*"))

    def datapoints(self, shared_tests: bool = False) -> DataFrame:
        """Return each cut with its identifier and current ``tests``. With ``shared_tests``, get tests from ``suite_pages``."""
        identifiers = self._identifiers().select(
            "fingerprint", "identifier_id", *NAME_KEY
        )
        cuts = self._stored("cut").select(
            "fingerprint", "kind", "strategy", "prefix", "middle", "suffix"
        )
        columns = [*identifiers.columns[1:], *cuts.columns[1:]]
        if not shared_tests:
            identifiers = lookup_join(
                identifiers,
                suites.merge_suite_pages(self.suite_pages()),
                NAME_KEY,
                ["fingerprint"],
            )
            columns.append("tests")
        return identifiers.join(cuts, "fingerprint").select(columns)

    def changes(self) -> DataFrame:
        """Classify each identifier as ``inserted``, ``updated`` (new tests) or ``unchanged`` by the latest delivery."""
        last_load = len(self.log.parts()) - 1
        test_stats = (
            self._stored("test")
            .groupBy(*NAME_KEY)
            .agg(
                count("*").alias("test_count"), F.max("load_no").alias("last_test_load")
            )
        )
        change_type = (
            when(col("first_load") == last_load, "inserted")
            .when(col("last_test_load") == last_load, "updated")
            .otherwise("unchanged")
        )
        return lookup_join(
            self._identifiers(), test_stats, NAME_KEY, ["fingerprint"]
        ).select(
            "identifier_id",
            *NAME_KEY,
            change_type.alias("outcome"),
            "datapoints",
            "test_count",
        )
