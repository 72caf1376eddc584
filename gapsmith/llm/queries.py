"""Entry points that run the corpus operators on a folder of Parquet tables, given a Spark session.

Expected tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Optional tables are ``page_outcomes`` (url, is_bad) and
``public_suffixes`` (suffix).
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
    when,
)

from gapsmith.llm import (
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    toxicity,
)
from gapsmith.llm.alignment import align_documents, with_link_support
from gapsmith.llm.secrets import RULES, scan_secrets
from gapsmith.llm.shingles import SimilarityThreshold
from gapsmith.llm.surrogates import replace_entities
from gapsmith.llm.token_spans import TokenizerPair, read_tokenizers
from gapsmith.llm.url_filter import Rule, classify_urls, page_outcomes
from gapsmith.session import ensure_min_partitions
from gapsmith.sources.store import list_paths

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SECRET_SETTING = "spark.gapsmith.surrogates.secret"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the table at ``<folder>/<table_name>.parquet``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _read_if_present(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame | None:
    return (
        read(spark, folder, table_name)
        if list_paths(spark, f"{folder}/{table_name}.parquet")
        else None
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a three-grade model: 0 for low-quality text, 1 for good-quality but toxic text, 2 for the rest."""
    grade = when(col("quality") == 0, 0).when(
        col("quality") == 1, 2 - coalesce("toxic", lit(0))
    )
    return quality.fit_quality(
        documents, labels.select("doc_id", grade.alias("grade")), grades=3
    )


def surrogate_key(spark: SparkSession) -> str:
    """Return the secret key from the session config, or warn and return a fallback key.

    In local mode the fallback is a hardcoded key: trial runs are reproducible, but anyone can reverse
    numeric surrogates. On a cluster it is a random key that is never persisted.
    """
    if key := spark.conf.get(SECRET_SETTING, None):
        return key
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    consequence = "follow from a public key" if is_local else "differ from run to run"
    warnings.warn(
        f"{SECRET_SETTING} is not set, so surrogates {consequence}.", stacklevel=2
    )
    return "trial run" if is_local else os.urandom(32).hex()


def _tokenizer_file(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def default_vocabulary() -> packing.Vocabulary:
    """Load the byte-level vocabulary from the folder set in the TOKENIZER_DIR environment variable."""
    return packing.read_vocabulary(_tokenizer_file("byte_bpe_50k.tiktoken"))


def default_tokenizers() -> TokenizerPair:
    """Load the byte-level tokenizer and the SentencePiece model from TOKENIZER_DIR."""
    return read_tokenizers(
        _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and credentials with surrogates, returning each text and its surrogate spans."""
    pseudonymized = replace_entities(
        read(spark, folder, "documents").select("doc_id", "text"), surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", array_size("entities").alias("n_entities"), "entities"
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, the probability that it is not low quality, and whether it is kept."""
    documents = read(spark, folder, "documents")
    return quality.grade_documents(
        documents, quality_model(documents, read(spark, folder, "labels"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return decontamination.flag_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on three-word shingles."""
    return near_duplicates.group_near_duplicates(
        read(spark, folder, "documents"), SimilarityThreshold(words=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A fifth of the labels are held out."""
    documents = read(spark, folder, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = toxicity.fit_toxicity(
        documents, read(spark, folder, "labels").where(~is_held_out)
    )
    prediction = (col("score") >= 0.5).cast("int")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        prediction.alias("predicted"),
        "passages",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes, and its highest containment score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(
        read(spark, folder, "documents"), licenses.standard_templates(spark)
    ).select(
        "doc_id",
        "n_words",
        array_size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        "notices",
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model fit on the corpus, with a seventh held out."""
    documents = read(spark, folder, "documents")
    is_held_out = _is_in_fold(2, 7)
    model = language_model.fit_language_model(documents.where(~is_held_out))
    return language_model.score_likelihood(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layout of each document's tokens when packed into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read(spark, folder, "documents"), default_vocabulary(), packing.sequence_costs()
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the URL rules and the labels of its host's pages.

    If the ``page_outcomes`` table is missing, labels are derived from the visible text of the fetched pages.
    """
    pages = read(spark, folder, "pages")
    page_labels = _read_if_present(spark, folder, "page_outcomes")
    suffixes = _read_if_present(spark, folder, "public_suffixes")
    return classify_urls(
        pages,
        page_outcomes(pages) if page_labels is None else page_labels,
        URL_RULES,
        suffixes=suffixes,
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the rule-based findings."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f.kind.isin(*kinds))

    rule_kinds = [rule.kind for rule in RULES]
    return scan_secrets(ensure_min_partitions(read(spark, folder, "documents"))).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report corpus-wide support for the alignment links."""
    aligned = align_documents(
        read(spark, folder, "documents"), default_tokenizers(), with_tokens=False
    )
    digest = when(col("is_aligned"), sha2("groups", 256)).otherwise("")
    with_support = with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
