"""The append-only ledger of competition ids that the loader must not request again."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.functions.casts import to_id
from pistelake.sources.files import AnyPath, Location, escape_glob


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``cmp_id``, dropping lines that are not a single integer."""
    return lines.withColumn("cmp_id", to_id(F.col("line_text"))).filter(
        F.col("cmp_id").isNotNull()
    )


def get_ledger_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct ids in the ledger lines, ignoring blank lines and comments."""
    return parse_id_lines(lines).select("cmp_id").distinct()


class Ledger:
    """A text dataset with one id per line. Appends write new files and never modify existing lines.

    ``path`` is a directory of text files, or a single text file whose appends go to the directory
    ``{path}.d``. A ledger that does not exist yet reads as empty.
    """

    def __init__(self, spark: SparkSession, path: AnyPath):
        self._spark = spark
        location = Location(spark, path)
        self._parts = (
            [location, Location(spark, f"{location}.d")]
            if location.is_file()
            else [location]
        )

    def lines(self) -> DataFrame:
        """Return a snapshot of the lines in the column ``line_text``, excluding later appends."""
        paths = [escape_glob(part) for part in self._parts if part.exists()]
        return self._spark.read.text(paths, lineSep="\n").toDF("line_text")

    def ids(self) -> DataFrame:
        """Return a snapshot of the distinct ids in the column ``cmp_id``."""
        return get_ledger_ids(self.lines())

    def append(self, ids: DataFrame) -> None:
        """Append each distinct ``cmp_id`` that is not already in the ledger."""
        new_ids = (
            ids.select("cmp_id").distinct().join(self.ids(), "cmp_id", "left_anti")
        )
        self._write(new_ids.select(F.col("cmp_id").cast("string")))

    def restore(self, lines: DataFrame) -> Self:
        """Initialize the ledger from a table of ``line_no`` and ``line_text``, unless it already exists."""
        if not self._parts[0].exists():
            self._write(
                lines.orderBy("line_no").select(F.coalesce("line_text", F.lit("")))
            )
        return self

    def _write(self, lines: DataFrame) -> None:
        lines.write.mode("append").text(str(self._parts[-1]))
