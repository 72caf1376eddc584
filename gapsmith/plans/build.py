"""Build and validate a fill-in-the-middle dataset from multiple repositories."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from gapsmith.functions.completions import scores
from gapsmith.operators import datapoints, mapping as mappings, suites
from gapsmith.operators.bands import classify_length, compute_length_bands
from gapsmith.operators.mapping import FILE_PARTS, NAME_KEY, TEST_KEY
from gapsmith.operators.prompts import load_problems_with_prompts
from gapsmith.operators.repos import validate_checkouts
from gapsmith.operators.skew import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    with_size_buckets,
)
from gapsmith.operators.spans import build_span_lists
from gapsmith.plans.ingest import ingest_mapping
from gapsmith.plans.outcome import Outcome, quarantine_rows, write_result
from gapsmith.session import estimate_partitions, run_concurrently, staged, work_folder
from gapsmith.sources.csv import CSV, GZIPPED_CSV, serialize_nested_columns
from gapsmith.sources.store import (
    COMPACT_PARQUET,
    publish,
    get_published_path,
    read_published,
)

DATASET_COLUMNS = (
    "identifier_id",
    "kind",
    "repo_id",
    "repo_url",
    "commit_hash",
    "import_filepath",
    "import_name",
    "strategy",
    "prefix",
    "middle",
    "suffix",
    "middle_length",
)
# Broadcast up to this many repositories (tens of megabytes); use a shuffle join above that.
_MAX_BROADCAST_REPOS = 500_000
# Bytes a task can sort without spilling, for code (tens of times larger once tokenized) and for whole files.
_TASK_CODE_BYTES = 4 << 20
_TASK_FILE_BYTES = 64 << 20
# Identifiers from the same source file share a bucket up to this size, which matches a Parquet page.
_BUCKET_BYTES = 1 << 20
# Estimated overhead per identifier for its keys and cuts, on top of the file content.
_CUT_BYTES = 500


class _StagedFiles(NamedTuple):
    """Staged identifiers with their ``file_bytes``, plus partition counts for processing code and whole files."""

    rows: DataFrame
    code_partitions: int
    file_partitions: int


def _stage_files(identifiers: DataFrame) -> _StagedFiles:
    spark = identifiers.sparkSession
    size_metrics = Observation()
    df = identifiers.withColumn(
        "file_bytes", sum(map(octet_length, FILE_PARTS), lit(_CUT_BYTES).cast("long"))
    )
    size_cols = {
        "code": octet_length("header") + octet_length("body"),
        "files": "file_bytes",
    }
    df = df.observe(
        size_metrics,
        *(zeroifnull(F.sum(size)).alias(name) for name, size in size_cols.items()),
    )
    return _StagedFiles(
        write_result(df, work_folder(spark, "files"), COMPACT_PARQUET).rows,
        estimate_partitions(spark, size_metrics.get["code"], _TASK_CODE_BYTES),
        estimate_partitions(spark, size_metrics.get["files"], _TASK_FILE_BYTES),
    )


def _validate_mapping_rows(mapping: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return the keys of each mapping row with its rejection ``reason``, or ``ok`` if it is valid."""
    df = mapping.select(
        "map_id", *NAME_KEY, *TEST_KEY, mappings.rejection_reason().alias("reason")
    )
    return (
        df.join(checkouts.select("repo_id", "status"), "repo_id", "left")
        .withColumn("reason", coalesce("reason", "status", lit("unknown_repo")))
        .select(df.columns)
    )


def _build_repo_metadata(cut: DataFrame, valid_repos: DataFrame) -> DataFrame:
    """Return each valid repository's URL, commit hash and length band for each kind of cut."""
    band = struct("kind", struct("low_hundredths", "high_hundredths"))
    return (
        compute_length_bands(
            cut.select("repo_id", inline("lengths")), ["repo_id", "kind"]
        )
        .groupBy("repo_id")
        .agg(map_from_entries(collect_list(band)).alias("bands"))
        .join(valid_repos.select("repo_id", "repo_url", "commit_hash"), "repo_id")
    )


def _enrich_files(
    files: _StagedFiles,
    cuts: DataFrame,
    valid_repos: DataFrame,
    pages: DataFrame | None,
) -> DataFrame:
    """Enrich each distinct file with its ``cuts``, repository metadata and, if given, the tests in ``pages``.

    This is the only shuffle of whole files. Without tests, identifiers from the same source file are
    co-located, so their repeated text compresses well in the shuffle and in every output. With tests, the join
    key is the name, and metadata is joined to the distinct names first, so test arrays only join to files last.
    """
    file_parts = files.rows.drop("identifier_id").unionByName(
        cuts.drop("lengths"), allowMissingColumns=True
    )
    metadata = _build_repo_metadata(cuts, valid_repos)
    join_options = {
        "how": "inner",
        "will_grow": True,
        "in_parts": True,
        "partitions": files.file_partitions,
    }
    if pages is None:
        file_parts = with_size_buckets(
            file_parts,
            ["repo_id", "import_filepath"],
            ["fingerprint"],
            "file_bytes",
            _BUCKET_BYTES,
        )
        join_keys, join_options["salt"] = ["repo_id"], "bundle"
    else:
        metadata_by_name = lookup_join(
            cuts.select(*NAME_KEY).distinct(), metadata, ["repo_id"], NAME_KEY
        )
        join_keys = NAME_KEY
        metadata = metadata_by_name.join(
            suites.merge_suite_pages(pages), list(NAME_KEY)
        )
    return salted_join(
        file_parts.drop("file_bytes"),
        metadata,
        join_keys,
        ["fingerprint"],
        **join_options,
    )


def _build_dataset_rows(enriched_files: DataFrame) -> DataFrame:
    length = F.length("middle")
    band = col("bands")[col("kind")]
    is_within_band = (
        classify_length(length, band.low_hundredths, band.high_hundredths) == "within"
    )
    df = datapoints.render_datapoints(enriched_files).withColumn(
        "middle_length", when(is_within_band, length)
    )
    return df.select(*DATASET_COLUMNS, *{"tests"} & set(df.columns))


def build_dataset(
    mapping: DataFrame | str,
    repos: DataFrame,
    output: str,
    seed: int = datapoints.DEFAULT_SEED,
    *,
    drop_outliers: bool = False,
    lossless: bool = False,
    shared_tests: bool = False,
    plain_csv: bool = False,
) -> Outcome:
    """Apply five cut strategies to every mapped identifier and attach its tests, repository URL and commit hash.

    ``mapping`` is a DataFrame or a path to CSV files. The dataset is written to ``<output>/dataset`` and
    ``<output>/dataset_csv``, and invalid rows to ``<output>/rejected_rows``. ``middle_length`` is
    null when the middle is outside the length band for its kind and repository; ``drop_outliers``
    filters out those rows. ``lossless`` preserves the two line breaks that a line-based cut would drop.
    Each row holds a whole source file, so all CSV files are gzipped unless ``plain_csv`` is set.

    Every row lists all ``tests`` for its name, so m identifiers sharing a name with n tests store m * n
    entries. With ``shared_tests``, that column is omitted and each name's tests are stored once, as
    pages in ``<output>/suites`` and ``<output>/suites_csv``, with repository, path and name as the
    join key. Use ``suites.with_tests`` to join them to the rows that need them.
    """
    metrics = {}
    csv_format = CSV if plain_csv else GZIPPED_CSV
    if isinstance(mapping, str):
        ingested = ingest_mapping(repos.sparkSession, mapping, output)
        mapping, metrics["malformed"] = ingested.rows, ingested.figures["malformed"]
    checkouts = broadcast_if_small(validate_checkouts(repos), _MAX_BROADCAST_REPOS)
    valid_repos = checkouts.where(col("status") == "ok")
    is_valid = col("reason") == "ok"

    def validate_and_build_suites() -> tuple[DataFrame, int]:
        validated = staged(_validate_mapping_rows(mapping, checkouts), "rows")
        pages = suites.suite_pages(validated.where(is_valid))
        if shared_tests:
            publish(
                serialize_nested_columns(publish(pages, f"{output}/suites")),
                f"{output}/suites_csv",
                csv_format,
            )
        return pages, quarantine_rows(
            validated.where(~is_valid), f"{output}/rejected_rows"
        )

    # Only headers and bodies are parsed. The surrounding text is added back once the cuts are computed.
    def compute_cuts() -> tuple[_StagedFiles, DataFrame]:
        files = _stage_files(
            mappings.get_batch_distinct_identifiers(
                mapping.join(valid_repos, "repo_id", "left_semi")
            )
        )
        cuts_df = datapoints.with_cuts(
            files.rows,
            seed=seed,
            keep=NAME_KEY,
            lossless=lossless,
            partitions=files.code_partitions,
        )
        return files, staged(
            cuts_df.withColumn("lengths", datapoints.middle_lengths()).drop("body"),
            "cuts",
        )

    (pages, metrics["rejected_rows"]), (files, cuts) = run_concurrently(
        repos.sparkSession, validate_and_build_suites, compute_cuts
    )
    parse_metrics = Observation()
    counts = (count("*").alias("identifiers"), count_if("broken").alias("broken"))
    df = _build_dataset_rows(
        _enrich_files(
            files, cuts, valid_repos, None if shared_tests else pages
        ).observe(parse_metrics, *counts)
    )
    if drop_outliers:
        df = df.where(isnotnull("middle_length"))
    dataset = write_result(df, f"{output}/dataset", COMPACT_PARQUET)
    publish(serialize_nested_columns(dataset.rows), f"{output}/dataset_csv", csv_format)
    return dataset.noting(**metrics, **parse_metrics.get)


def store_spans(mapping: DataFrame, output: str) -> Outcome:
    """Write each identifier's span lists to ``<output>/spans`` and count parse failures."""
    spans = build_span_lists(mappings.get_batch_distinct_identifiers(mapping))
    return write_result(
        spans, f"{output}/spans", omit=["broken"], broken=count_if("broken")
    )


def _evaluate_with_oracle(dataset: DataFrame) -> DataFrame:
    problems = load_problems_with_prompts(
        dataset.withColumnRenamed("identifier_id", "problem_id"), within=["repo_id"]
    )
    ground_truth = col("ground_truth")
    is_correct = (col("prompt_chars") > 0) & scores(ground_truth, ground_truth)[
        "is_correct"
    ]
    return problems.select(
        col("problem_id").alias("identifier_id"),
        "kind",
        "repo_id",
        "prompt_chars",
        ground_truth,
        is_correct.alias("is_correct"),
    )


def run_oracle_evaluation(
    mapping: DataFrame | str,
    repos: DataFrame,
    output: str,
    seed: int = datapoints.DEFAULT_SEED,
) -> DataFrame:
    """Build a dataset and evaluate it with an oracle that always returns the ground truth.

    This reports how many datapoints are lost per repository and kind, before paying for any model calls.
    Results are written to ``<output>/results``. Stages already published in ``output`` are skipped.
    Scoring needs no tests, so a dataset built here uses ``shared_tests``.
    """
    spark = repos.sparkSession
    if not get_published_path(spark, f"{output}/dataset_csv"):
        build_dataset(mapping, repos, output, seed, shared_tests=True)
    dataset = read_published(spark, f"{output}/dataset")
    if not get_published_path(spark, f"{output}/results"):
        write_result(_evaluate_with_oracle(dataset), f"{output}/results")
    results = read_published(spark, f"{output}/results")

    built_count = count_if(isnull("prompt_chars"))
    loaded_count = count("prompt_chars")
    return (
        results.unionByName(dataset.select("repo_id", "kind"), allowMissingColumns=True)
        .groupBy("repo_id", "kind")
        .agg(
            built_count.alias("built"),
            (built_count - loaded_count).alias("dropped"),
            count_if(col("prompt_chars") == 0).alias("skipped"),
            count_if("is_correct").alias("correct"),
        )
    )
