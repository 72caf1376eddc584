"""SparkSession defaults and helpers for partitioning, checkpointing and concurrent jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def create_session(app_name: str = "gapsmith") -> SparkSession:
    """Create a SparkSession for the CLI; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Estimate the partition count for a target ``partition_size``, with the shuffle partition count as a minimum."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / partition_size))


def estimate_input_bytes(rows: DataFrame, max_samples: int = 64) -> int:
    """Estimate the total input file size of ``rows`` from up to ``max_samples`` files, without running a Spark job."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())

    def get_file_size(uri: str) -> int:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        return (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .getFileStatus(path)
            .getLen()
        )

    sampled_files = files[:: len(files) // max_samples + 1]
    return (
        sum(map(get_file_size, sampled_files)) * len(files) // len(sampled_files)
        if files
        else 0
    )


def count_input_splits(scan_df: DataFrame) -> int:
    """Return the number of input splits in a table scan, without running a Spark job."""
    return scan_df.rdd.getNumPartitions()


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism only if it has at most half that many input splits."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if count_input_splits(scan_df) * 2 <= parallelism
        else scan_df
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors share.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gapsmith-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation after an executor failure."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return them with a count or sum observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"] or 0


def staged(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Materialize ``rows`` as Parquet with writer ``options``; unlike ``checkpoint``, this allows column pruning."""
    path = work_folder(rows.sparkSession, prefix)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve cluster utilization, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
