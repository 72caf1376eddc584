"""Requests completions from a user-supplied function with bounded concurrency, and caches every paid response."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gapsmith.operators.cache import CACHE_KEY
from gapsmith.plans.cache import PredictionCache
from gapsmith.session import staged, work_folder
from gapsmith.sources.files import resolve_file_system
from gapsmith.sources.store import COMPACT_PARQUET, qualify_path

# Takes a prompt and the ``REQUEST_SETTINGS`` and returns the completion. It runs on the executors.
# Keep credentials inside the callable: they are never stored in a column, so they cannot leak into outputs.
Completer = Callable[[str, Mapping[str, object]], str]

REQUEST_SETTINGS = (
    "model_name",
    "temperature",
    "max_tokens",
    "top_p",
    "stop_sequences",
)
PROMPT_KEY = ("problem_id", "layout_name")
_COMPLETION_KEY = (*CACHE_KEY, "layout_name", "prompt_hash")
# Maximum number of prompts, with their completions, materialized as Python objects at once.
_SLICE_ROWS = 256


class CompleterError(RuntimeError):
    """Raised when the completer fails. Completions received before the failure are already cached."""


class _AbortSignal:
    """A marker file on shared storage that signals other tasks to stop. Best effort: it never fails a task."""

    def __init__(self, uri: str):
        try:
            self.system, self.path = resolve_file_system(uri)
        except (OSError, pa.ArrowException) as error:
            logging.getLogger("gapsmith").warning(
                "A failure will stop only its own task: %s", error
            )
            self.system = None

    def sound(self) -> None:
        with suppress(OSError):
            if self.system:
                self.system.open_output_stream(self.path).close()

    def has_sounded(self) -> bool:
        with suppress(OSError):
            return (
                bool(self.system)
                and self.system.get_file_info(self.path).type == FileType.File
            )
        return False


def _iter_requests(batch: pa.RecordBatch) -> Iterator[tuple[dict, str, dict]]:
    """Yield the completion key, prompt and settings for each entry in each row's ``runs``."""
    for row in batch.to_pylist():
        prompt, runs = row.pop("prompt"), row.pop("runs")
        for settings in runs:
            yield {**row, "config_id": settings.pop("config_id")}, prompt, settings


def _run_completer(requests: DataFrame, completer: Completer) -> DataFrame:
    """Call the completer for each row's ``runs``, sequentially within each partition, until any call fails.

    Failures are returned as rows rather than raised, because a failed task would discard completions
    that were already paid for, and Spark's retry would request them again.
    """
    signal_uri = qualify_path(
        requests.sparkSession, work_folder(requests.sparkSession, "completer-failed")
    )
    result_columns = (
        lit(None).cast("string").alias(name) for name in ("predicted_code", "failure")
    )
    spark_schema = (
        requests.select("*", inline("runs"))
        .select(*_COMPLETION_KEY, *result_columns)
        .schema
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def complete_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        abort_signal = _AbortSignal(signal_uri)
        aborted = False
        chunks = (
            batch.slice(offset, _SLICE_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _SLICE_ROWS)
        )
        for chunk in chunks:
            results = []
            for key, prompt, settings in () if aborted else _iter_requests(chunk):
                if aborted := aborted or abort_signal.has_sounded():
                    break
                try:
                    results.append(
                        {**key, "predicted_code": completer(prompt, settings)}
                    )
                except Exception as error:
                    results.append({**key, "failure": repr(error)})
                    abort_signal.sound()
                    aborted = True
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return requests.select(*PROMPT_KEY, "prompt_hash", "prompt", "runs").mapInArrow(
        complete_partition, spark_schema
    )


def _assign_request_waves(
    cache_misses: DataFrame, prompts: DataFrame, configs: DataFrame, num_waves: int
) -> DataFrame:
    """Return one row per prompt with cache misses, with its pending ``runs`` settings and ``wave`` (request batch).

    Each join partition holds a single wave, so partitioning the output by wave needs no extra shuffle.
    """

    def matches_prompt(request: Column) -> Column:
        return (request.layout_name == col("layout_name")) & (
            request.prompt_hash == col("prompt_hash")
        )

    num_partitions = num_waves * math.ceil(
        cache_misses.sparkSession.sparkContext.defaultParallelism / num_waves
    )
    run = struct("config_id", *REQUEST_SETTINGS).alias("run")
    requests_by_problem = (
        cache_misses.join(configs.select("config_id", run), "config_id")
        .repartition(num_partitions, "problem_id")
        .groupBy("problem_id")
        .agg(
            collect_list(struct("layout_name", "prompt_hash", "run")).alias("requests")
        )
    )
    pending = (
        prompts.repartition(num_partitions, "problem_id")
        .join(requests_by_problem.hint("merge"), "problem_id")
        .select(
            *PROMPT_KEY,
            "prompt_hash",
            "prompt",
            F.filter("requests", matches_prompt).run.alias("runs"),
        )
        .where(array_size("runs") > 0)
        .withColumn("wave", pmod(F.hash("problem_id"), lit(num_waves)))
    )
    return (
        staged(pending, "waves", ["wave"], **COMPACT_PARQUET.options)
        if num_waves > 1
        else pending
    )


def request_missing_completions(
    cache_misses: DataFrame,
    prompts: DataFrame,
    configs: DataFrame,
    cache: PredictionCache,
    completer: Completer,
    parallel_calls: int,
    requests_per_save: int,
    seconds_per_save: float,
) -> int:
    """Request a completion per cache miss (problem, configuration, layout, prompt hash) and return the request count.

    Requests are batched into waves of about ``requests_per_save``; a lost task repeats only its part of one save.
    Each save is a Spark job, so waves that complete within ``seconds_per_save`` are saved together. The number
    of waves per save at most doubles each time, and falls back to one if the completer slows down.
    After a failure, in-flight calls finish and are saved, and no new calls start.
    """
    cache_misses = staged(cache_misses.select(*_COMPLETION_KEY), "missing")
    request_count = cache_misses.agg(count("config_id")).first()[0]
    if not request_count:
        return 0
    num_waves = math.ceil(request_count / requests_per_save)
    pending = _assign_request_waves(cache_misses, prompts, configs, num_waves)
    wave, waves_per_save = 0, 1
    while wave < num_waves:
        start_time = time.perf_counter()
        requests = pending.where(
            col("wave").between(wave, wave + waves_per_save - 1)
        ).repartition(parallel_calls, "problem_id")
        observation = Observation()
        completions = _run_completer(requests, completer).observe(
            observation, F.max("failure").alias("failure")
        )
        cache.add_answers(completions.where(isnull("failure")))
        if observation.get["failure"]:
            raise CompleterError(observation.get["failure"])
        wave += waves_per_save
        waves_per_save = max(
            1,
            int(
                waves_per_save
                * min(2, seconds_per_save / (time.perf_counter() - start_time))
            ),
        )
    return request_count
