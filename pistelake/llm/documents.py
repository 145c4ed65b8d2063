"""Column expressions for DataFrames of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
DOCUMENT_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"


def sanitised_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, the sanitised ``text``, and any ``extra_cols``."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text(), *extra_cols
    )


def document_key() -> Column:
    """Return the ``document`` join key, which identifies a document even if its id is null or shared with another text.

    Duplicate rows have the same key. Keys sort by id, with nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    fields = [
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(sanitised_text()).alias("text_hash"),
    ]
    return F.struct(*fields).alias("document")


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Return the ``document`` key and the original columns, nested in a ``row`` struct to avoid name collisions."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def assign_fold(n_folds: int) -> Column:
    """Deterministically assign each document to a fold by the CRC32 of its id. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
