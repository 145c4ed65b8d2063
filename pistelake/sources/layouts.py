"""Physical table layouts: partitioning, bucketing and clustering."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pistelake.session import get_shuffle_partitions
from pistelake.sources.files import Location, escape_glob

_BUCKET_COLUMN = "key_bucket"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Other values may be too long for a directory name, need escaping, or be read back as null.
_SAFE_VALUE_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"
_DIGEST_MARK = "~"


class Buckets(NamedTuple):
    """Hash partitioning into at most ``count`` buckets, so that small lookups and merges touch few directories.

    Ids arrive in ranges, so each block of ``neighbours`` consecutive ids shares a bucket. Timestamps are bucketed by day.
    """

    column: str
    count: int = 1_024
    neighbours: int = 1_024

    def number(self, schema: StructType) -> Column:
        """Return each row's bucket number."""
        key = F.col(self.column)
        data_type = schema[self.column].dataType
        if isinstance(data_type, IntegralType):
            key = F.call_function("div", key, F.lit(self.neighbours))
        elif isinstance(data_type, TimestampNTZType):
            key = key.cast("date")
        return F.pmod(F.xxhash64(key), F.lit(self.count))


class Layout(NamedTuple):
    """A table's partitioning, its sort order within partitions, and the primary key validated before publishing.

    Raw partition values are also stored in the data files. Directory names use the value if it is path-safe and
    its hash otherwise, so every value can be written and read back unchanged.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    primary_key: str | None = None
    buckets: Buckets | None = None

    def folders(self, schema: StructType) -> dict[str, Column]:
        """Map each partition column to the expression used in its directory name."""
        partition_columns = {name: F.col(name) for name in self.partition_by}
        for name in self._text_levels(schema):
            digest = F.concat(F.lit(_DIGEST_MARK), F.md5(name))
            partition_columns[name] = F.when(
                F.col(name).rlike(_SAFE_VALUE_PATTERN), F.col(name)
            ).otherwise(digest)
        return partition_columns | (
            {_BUCKET_COLUMN: self.buckets.number(schema)} if self.buckets else {}
        )

    def partition(self, schema: StructType) -> Column:
        """Return each row's relative partition path as the column ``partition``."""
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(_DEFAULT_PARTITION)),
            )
            for name, value in self.folders(schema).items()
        )
        return F.concat_ws("/", *segments).alias("partition")

    def distributed(
        self, rows: DataFrame, *tiebreakers: str, costly: bool = False
    ) -> DataFrame:
        """Range-partition ``rows`` by the layout's sort keys, which also spreads large partitions across tasks.

        Spark coalesces small ranges, unless the rows are expensive to process (``costly``) or ``partition_by`` is set.
        """
        sort_keys = [*self.folders(rows.schema).values(), *self.cluster_by]
        num_partitions_arg = (
            [get_shuffle_partitions(rows.sparkSession)]
            if costly or self.partition_by
            else []
        )
        return (
            rows.repartitionByRange(*num_partitions_arg, *sort_keys, *tiebreakers)
            if sort_keys
            else rows
        )

    def write(self, rows: DataFrame, folder: Location) -> None:
        """Sort ``rows`` within each task by the layout's sort keys and write them to a new directory."""
        partition_columns = self.folders(rows.schema)
        rows = rows.withColumns(
            {_raw_column_name(name): F.col(name) for name in self.partition_by}
            | partition_columns
        )
        if sort_keys := [*partition_columns, *self.cluster_by]:
            rows = rows.sortWithinPartitions(*sort_keys)
        rows.write.parquet(
            str(folder), partitionBy=list(partition_columns), compression="snappy"
        )

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read all rows under ``folder``. Partition pruning applies to partitions whose values are not hashed."""
        string_columns = self._text_levels(schema)
        raw_fields = [
            StructField(_raw_column_name(name), StringType()) for name in string_columns
        ]
        df = folder.spark.read.schema(StructType([*schema, *raw_fields])).parquet(
            escape_glob(folder)
        )
        if string_columns:
            has_digest = F.greatest(
                F.lit(False),
                *(F.col(name).startswith(_DIGEST_MARK) for name in string_columns),
            )
            restored = df.filter(has_digest).withColumns(
                {name: F.col(_raw_column_name(name)) for name in string_columns}
            )
            df = df.filter(~has_digest).union(restored)
        return df.select(*schema.names)

    def read_partitions(
        self, folder: Location, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given partition paths under ``folder`` without listing any others."""
        names = [
            _raw_column_name(name) if name in self.partition_by else name
            for name in schema.names
        ]
        file_schema = StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(names, schema, strict=True)
            ]
        )
        reader = folder.spark.read.schema(file_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(escape_glob(f"{folder}/{path}") for path in paths)
        ).toDF(*schema.names)

    def _text_levels(self, schema: StructType) -> list[str]:
        return [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]


UNORDERED = Layout()


def _raw_column_name(name: str) -> str:
    return f"_{name}"
