"""Helpers for expressions over nested values."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_Expression = TypeVar("_Expression")


def prebuilt(build: Callable[[], _Expression]) -> Callable[[], _Expression]:
    """Cache a large expression per application to avoid repeating its per-node JVM calls in each job or micro-batch."""
    cached_build = lru_cache(1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkSession.active().sparkContext))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    A Column is an expression tree, so referencing an expensive parse twice would evaluate it twice.
    """
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row as a top-level column.

    Predicate pushdown inlines a projected expression into any filter that references it. Spark cannot
    push such a filter below a generator.
    """
    return F.explode(F.array(value))


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Deduplicate an array of structs by a non-null ``field``, keeping the last occurrence."""

    def deduplicate(array: Column) -> Column:
        keys, size = array[field], F.array_size(array)
        deduped = let(
            F.reverse(keys),
            lambda rev_keys: F.filter(
                array,
                lambda item, i: F.array_position(rev_keys, item[field]) == size - i,
            ),
        )
        return F.when(F.array_size(F.array_distinct(keys)) == size, array).otherwise(
            deduped
        )

    return let(items, deduplicate)


def total(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over an array, treating a null array and null values as 0."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            items, zero, lambda acc, item: acc + F.coalesce(value_fn(item), zero)
        ),
        zero,
    )
