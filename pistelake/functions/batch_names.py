"""Format and parse bronze batch names: ``{prefix}_load_{id_lo}_{id_hi}.parquet``, where ``id_hi`` is exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pistelake.functions.casts import empty_to_null

_NAME_FORMAT = "%s_load_%d_%d.parquet"
_NAME_PATTERN = r"(?s)\A(.+)_load_(\d{1,18})_(\d{1,18})\.parquet\z"


def format_batch_name(prefix: Column, id_lo: Column, id_hi: Column) -> Column:
    """Build the batch name for a load over the given id range."""
    return F.format_string(_NAME_FORMAT, prefix, id_lo, id_hi)


def parse_batch_name(name: Column) -> list[Column]:
    """Parse a batch name into ``prefix``, ``id_lo`` and ``id_hi`` columns, all null if the pattern does not match."""
    prefix, id_lo, id_hi = (
        F.regexp_extract(name, _NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return [
        empty_to_null(prefix).alias("prefix"),
        id_lo.try_cast("bigint").alias("id_lo"),
        id_hi.try_cast("bigint").alias("id_hi"),
    ]


def range_start(name: Column) -> Column:
    """Parse the third '_'-delimited segment as an integer. This is the range start if the prefix contains no '_'."""
    return F.regexp_extract(name, r"\A[^_]*_[^_]*_(\d{1,18})(?:_|\z)", 1).try_cast(
        "bigint"
    )
