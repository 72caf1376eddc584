"""Helpers for document DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

# Tables of ids and hashes are broadcast up to this many rows (tens of megabytes); larger ones are shuffled.
BROADCAST_ROWS = 500_000


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> Column:
    """Return a non-null join key that is equal only for rows with the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def wrap_documents(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``document`` struct and add working ``columns`` beside it, avoiding name collisions."""
    return documents.select(struct("*").alias("document"), *columns)


def unwrap_documents(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the rows nested by ``wrap_documents``, adding or replacing the columns in ``overrides``."""
    original_columns = {
        name: col("document")[name] for name in rows.schema["document"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (original_columns | overrides).items())
    )
