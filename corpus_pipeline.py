"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the columns of ``documents``. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gapsmith.llm import decontamination, near_duplicates, packing, quality, surrogates
from gapsmith.llm.queries import default_vocabulary, quality_model, read, surrogate_key
from gapsmith.session import staged
from gapsmith.sources.store import publish


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones scores as over 50% likely to be low quality.

    Null text is scored as empty, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    return quality.drop_low_quality(
        docs, quality_model(docs, read(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Rows with null or empty text or a null id are always kept. Rows with the same id are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values. All rows are kept, and null text stays null."""
    masked_df = surrogates.replace_entities(docs, surrogate_key(spark), located_in=None)
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences of several lengths, recording each segment's source document.

    Null or empty text produces only the end token, and duplicate rows are packed once.
    """
    vocabulary = default_vocabulary()
    return packing.fill_sequences(
        docs,
        packing.pack_documents(docs, vocabulary, packing.sequence_costs()),
        vocabulary,
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``, materializing each stage as Parquet.

    If ``output`` is given, each result is published to a subdirectory named after its stage: the cleaned
    texts to ``personal_data``, and the sequences to ``packing``.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = publish(result, f"{output}/{name}") if output else staged(result, name)
    return docs
