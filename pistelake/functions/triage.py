"""Classify the outcomes of requests to the results service."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = 200
STATUS_THROTTLED = 429

# Loader retry policy: retryable HTTP statuses, maximum attempts per id and maximum backoff.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504, 508)
MAX_ATTEMPTS = 5
MAX_BACKOFF_SECONDS = 10


class Outcome(IntEnum):
    """Request outcomes in order of precedence. An id's outcome is the minimum across its requests."""

    VALID = 0
    BAD = 1
    REJECTED = 2
    EXHAUSTED = 3
    RETRY = 4


def succeeded() -> Column:
    """Check whether a logged request returned HTTP 200, even if the response body is malformed."""
    return F.col("status_code") == STATUS_OK


def request_outcome() -> Column:
    """Return the numeric ``Outcome`` of a logged request."""
    return (
        F.when(succeeded(), Outcome.VALID)
        .when(F.col("failure") == "unexpected", Outcome.BAD)
        .when(~F.col("status_code").isin(*RETRYABLE_STATUSES), Outcome.REJECTED)
        .when(F.col("attempt") >= MAX_ATTEMPTS, Outcome.EXHAUSTED)
        .otherwise(Outcome.RETRY)
    )


def outcome_name(outcome: Column) -> Column:
    """Map a numeric ``Outcome`` to its lowercase name."""
    return F.get(F.lit([member.name.lower() for member in Outcome]), outcome)
