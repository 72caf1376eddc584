"""Command-line interface with one subcommand per job. Each prints its run metrics as JSON."""

import argparse
import json
import pkgutil
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapsmith.operators.prompts import PLAIN_PROMPTER
from gapsmith.operators.tokens import build_greedy_tokenizer
from gapsmith.plans import build, corpus, evaluate, ingest, resume, serve, training
from gapsmith.plans.outcome import write_result
from gapsmith.plans.refresh import IncrementalDataset
from gapsmith.session import create_session
from gapsmith.sources.deliveries import read_prediction_files
from gapsmith.sources.schemas import SCHEMAS
from gapsmith.sources.store import read_published
from gapsmith.sources.tables import read_path

Metrics = Mapping[str, float]


def _load_source_files(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | str:
    return (
        args.files if args.checkouts else read_path(spark, args.files, "source_files")
    )


def _load_corpus(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame | str, DataFrame | str]:
    is_json = args.bindings.endswith(".json")
    return _load_source_files(spark, args), (
        args.bindings
        if is_json
        else read_path(spark, args.bindings, "language_bindings")
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Build a dataset for multiple repositories from their identifier-to-test mapping and checkout table."""
    repos = read_path(spark, args.repos, "repos")
    mapping = (
        args.mapping if args.csv else read_path(spark, args.mapping, "identifier_tests")
    )
    options = {"shared_tests": args.shared_tests, "plain_csv": args.plain_csv}
    return build.build_dataset(
        mapping, repos, args.output, args.seed, **options
    ).figures


def _build_repo(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Build a dataset for a single repository from its mapping CSV, URL and commit."""
    mapping = ingest.ingest_mapping(spark, args.mapping, args.output, repo_id=1)
    repos = spark.createDataFrame(
        [(1, args.url, args.commit, ["repo"])], SCHEMAS["repos"]
    )
    options = {"shared_tests": args.shared_tests, "plain_csv": args.plain_csv}
    result = build.build_dataset(mapping.rows, repos, args.output, args.seed, **options)
    return result.noting(malformed=mapping.figures["malformed"]).figures


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Merge a batch of mapping rows into a stored dataset. Idempotent per label."""
    dataset = IncrementalDataset(spark, f"{args.output}/loads", args.seed)
    if args.csv:
        batch_df = ingest.ingest_mapping(spark, args.mapping, args.output).rows
    else:
        batch_df = read_path(spark, args.mapping, "identifier_tests")
    dataset.merge(batch_df, args.label)
    return write_result(dataset.changes(), f"{args.output}/changes").figures


def _load_evaluation_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    dataset = ingest.open_dataset(spark, args.dataset, args.output, csv=args.csv)
    return dataset, read_path(spark, args.configs, "model_configs")


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Evaluate model configs with a completer and optionally compare prompt layouts; pass both as module:name."""
    (dataset, configs), predictions, skipped_counts = (
        _load_evaluation_inputs(spark, args),
        None,
        {},
    )
    if args.prediction_files:
        loaded = read_prediction_files(spark, args.prediction_files, dataset, configs)
        predictions = loaded.rows
        skipped_counts = {
            "unreadable_files": loaded.unreadable,
            "unmatched_files": loaded.unmatched,
        }
    if args.predictions:
        stored_predictions = read_path(spark, args.predictions, "predictions")
        predictions = (
            stored_predictions
            if predictions is None
            else predictions.unionByName(stored_predictions)
        )
    inputs = (
        dataset,
        configs,
        predictions,
        args.output,
        pkgutil.resolve_name(args.completer),
    )
    layouts = pkgutil.resolve_name(args.layouts) if args.layouts else PLAIN_PROMPTER
    options = {
        "layouts": layouts,
        "also_under": args.also_under,
        "parallel_calls": args.parallel_calls,
    }
    if isinstance(layouts, Mapping):
        results = evaluate.compare_layouts(*inputs, **options)
        read_published(spark, f"{args.output}/layout_accuracy").orderBy(
            "config_id", "layout_name"
        ).show(truncate=False)
        scored_df = evaluate.filter_to_configured_layouts(results.rows, configs)
    else:
        results = evaluate.evaluate(*inputs, **options)
        scored_df = results.rows
    evaluate.report_results(scored_df, args.output).rows.show(truncate=False)
    return results.noting(**skipped_counts).figures


def _resume(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Resume an evaluation from a directory of cached JSON predictions, adding any that are missing."""
    inputs = (
        *_load_evaluation_inputs(spark, args),
        args.cache,
        args.output,
        pkgutil.resolve_name(args.completer),
    )
    return resume.resume_from_folder(
        *inputs, lang=args.lang, parallel_calls=args.parallel_calls
    ).figures


def _build_batches(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Build collated train and test batches from a text column of a labelled table."""
    texts = spark.read.parquet(args.texts)
    classes = read_path(spark, args.classes, "label_classes")
    tokenizer = build_greedy_tokenizer(read_path(spark, args.vocabulary, "token_vocab"))
    options = {
        name: getattr(args, name)
        for name in ("text_column", "length", "batch_size", "seed")
    }
    return training.build_collated_batches(
        texts, classes, tokenizer, args.output, **options
    ).figures


def _build_training_inputs(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Convert the labelled texts of a split into padded token ids, attention masks and labels."""
    texts = read_path(spark, args.texts, "labelled_texts")
    classes = read_path(spark, args.classes, "label_classes")
    tokenizer = build_greedy_tokenizer(read_path(spark, args.vocabulary, "token_vocab"))
    options = {"split": args.split, "length": args.length}
    return training.build_training_inputs(
        texts, classes, tokenizer, args.output, **options
    ).figures


def _extract_java_classes(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Extract one record per top-level Java class."""
    return corpus.extract_java_classes(
        _load_source_files(spark, args), args.output
    ).figures


def _strip_comments(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Write a copy of the source files without comments. Supports fifteen languages with bindings, eight without."""
    if args.bindings:
        return corpus.strip_all_comments(
            *_load_corpus(spark, args), args.output
        ).figures
    return corpus.strip_comments(_load_source_files(spark, args), args.output).figures


def _index_tokens(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Index source files by their comments, literals, numbers, words and symbols."""
    return corpus.index_tokens(*_load_corpus(spark, args), args.output).figures


def _capture(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Extract named captures from source files using the patterns in a local text file, one per line."""
    patterns = list(
        filter(str.strip, Path(args.patterns).read_text(encoding="utf-8").splitlines())
    )
    return corpus.capture_patterns(
        *_load_corpus(spark, args), patterns, args.output
    ).figures


def _search(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Search source files for the patterns in a table, and report unsupported patterns."""
    patterns = read_path(spark, args.patterns, "syntax_patterns")
    return corpus.search_patterns(
        *_load_corpus(spark, args), patterns, args.output
    ).figures


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Generate responses for a log of editor requests."""
    return serve.answer_requests(
        read_path(spark, args.requests, "editor_requests"), args.output
    ).figures


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Metrics:
    """Run a query, such as evaluation.weakest_repos, over a directory of input tables."""
    query = pkgutil.resolve_name(f"gapsmith.queries.{args.name}")
    return write_result(query(spark, args.tables), args.output).figures


# Subcommand -> (handler, required options, optional options with their defaults).
_COMMANDS = {
    "build": (
        _build,
        ["mapping", "repos"],
        {"csv": False, "seed": 0, "shared-tests": False, "plain-csv": False},
    ),
    "build-repo": (
        _build_repo,
        ["mapping", "url", "commit"],
        {"seed": 0, "shared-tests": False, "plain-csv": False},
    ),
    "refresh": (_refresh, ["mapping", "label"], {"csv": False, "seed": 0}),
    "evaluate": (
        _evaluate,
        ["dataset", "configs", "completer"],
        {
            "csv": False,
            "parallel-calls": 5,
            "layouts": "",
            "also-under": [],
            "predictions": "",
            "prediction-files": "",
        },
    ),
    "resume": (
        _resume,
        ["dataset", "configs", "completer", "cache"],
        {"csv": False, "parallel-calls": 5, "lang": "ts"},
    ),
    "batches": (
        _build_batches,
        ["texts", "text-column", "classes", "vocabulary"],
        {"length": 256, "batch-size": 8, "seed": 0},
    ),
    "training-inputs": (
        _build_training_inputs,
        ["texts", "classes", "vocabulary"],
        {"split": "train", "length": 256},
    ),
    "java-classes": (_extract_java_classes, ["files"], {"checkouts": False}),
    "strip-comments": (
        _strip_comments,
        ["files"],
        {"checkouts": False, "bindings": ""},
    ),
    "tokens": (_index_tokens, ["files", "bindings"], {"checkouts": False}),
    "capture": (_capture, ["files", "bindings", "patterns"], {"checkouts": False}),
    "search": (_search, ["files", "bindings", "patterns"], {"checkouts": False}),
    "answer": (_answer_requests, ["requests"], {}),
    "query": (_run_query, ["name", "tables"], {}),
}
_HELP = {
    "also-under": "layouts under which every configuration runs besides its own",
    "bindings": "a language_bindings table, or a .json file with the extensions of each language",
    "checkouts": "the input is a folder of checkouts, not Parquet",
    "csv": "the input is CSV, not Parquet",
    "shared-tests": "store the tests of each name once, in OUTPUT/suites, instead of in every row",
    "plain-csv": "write OUTPUT/dataset_csv and OUTPUT/suites_csv without gzip",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required, "output"]:
            subparser.add_argument(f"--{option}", required=True, help=_HELP.get(option))
        for option, default in optional.items():
            kwargs = {bool: {"action": "store_true"}, list: {"nargs": "+"}}.get(
                type(default), {"type": type(default)}
            )
            help_text = _HELP.get(option, f"default: {default!r}")
            subparser.add_argument(
                f"--{option}", default=default, help=help_text, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    print(json.dumps(args.run(create_session(), args)))
