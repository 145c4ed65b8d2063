"""Safe casts for source strings. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are more permissive: they accept '2020' as a date and skip control characters.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?"
_TIMEZONE_PATTERN = r" ?(?:Z|UTC|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_DATE_OR_TIMESTAMP_PATTERN = (
    rf"\A\d\d\d\d-\d\d-\d\d(?:[ T]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z"
)


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Cast ASCII digits, with an optional sign and surrounding whitespace, to ``sql_type``. Overflow returns null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def to_id(text: Column) -> Column:
    """Cast an id to bigint, so that ' 12' and '012' compare equal."""
    return to_integer(text, "bigint")


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring a valid trailing time with an optional time zone."""
    return F.when(
        text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.substr(1, 10).try_cast("date")
    )


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)
