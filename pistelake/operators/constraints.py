"""Primary and foreign key checks for Parquet tables, which have no built-in constraints.

All rules on a column are evaluated across tables in a single aggregation that counts rows per value
and table. Partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join


class PrimaryKeyViolationError(ValueError):
    """Raised when a primary key contains nulls or duplicates."""


class Constraint(NamedTuple):
    """A validation rule on one column.

    ``broken`` is the violation predicate. It can reference ``value`` and that value's row count in each table, which is
    in a column named after the table.
    """

    table: str
    name: str
    column: str
    broken: Column


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``PrimaryKeyViolationError`` unless ``key`` is unique and non-null."""
    violations = (
        df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    )
    count, example = violations.agg(F.sum("count"), F.min(key)).first()
    if count:
        raise PrimaryKeyViolationError(
            f"{key} is null or repeated in {count} rows, for example {example!r}"
        )


def primary_key(table: str, column: str) -> list[Constraint]:
    """Build the 'key_not_null' and 'key_unique' constraints for a primary key."""
    return [
        Constraint(table, "key_not_null", column, F.col("value").isNull()),
        Constraint(
            table, "key_unique", column, F.col("value").isNotNull() & (F.col(table) > 1)
        ),
    ]


def foreign_key(table: str, name: str, column: str, parent_table: str) -> Constraint:
    """Build a constraint that every value of ``column`` is non-null and exists in the same column of ``parent_table``."""
    return Constraint(
        table, name, column, F.col("value").isNull() | (F.col(parent_table) == 0)
    )


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint]
) -> DataFrame:
    """Return each violating ``value`` per ``table_name`` and ``rule``, flagged as ``broken``, with its count in ``rows``.

    Valid values are aggregated into one additional row per rule, which is present even if the table is empty.
    """
    spark = next(iter(tables.values())).sparkSession
    default_findings = spark.tvf.inline(
        F.array(*(_finding_struct(rule, F.lit(False), F.lit(0)) for rule in rules))
    )
    finding_dfs = [default_findings.withColumn("value", F.lit(None))]
    for column in sorted({rule.column for rule in rules}):
        checks = F.array(
            *(
                _finding_struct(rule, rule.broken, F.col(rule.table))
                for rule in rules
                if rule.column == column
            )
        )
        column_findings = _count_rows_per_value(tables, column).select(
            F.inline(checks), F.col("value").cast("string")
        )
        finding_dfs.append(column_findings.filter(F.col("rows") > 0))
    return (
        reduce(DataFrame.union, finding_dfs)
        .groupBy(
            "table_name",
            "rule",
            "broken",
            F.when(F.col("broken"), F.col("value")).alias("value"),
        )
        .agg(F.sum("rows").alias("rows"))
    )


def summary(findings: DataFrame) -> DataFrame:
    """Return one row per table and rule, with counts of the violating rows and values."""
    counts = findings.groupBy("table_name", "rule").agg(
        F.sum("rows").alias("rows_checked"),
        F.sum(F.when(F.col("broken"), F.col("rows")).otherwise(0)).alias("bad_rows"),
        F.count("value").alias("bad_values"),
    )
    return counts.withColumn("passed", F.col("bad_rows") == 0)


def find_violating_rows(
    tables: Mapping[str, DataFrame], rules: Sequence[Constraint], findings: DataFrame
) -> DataFrame:
    """Return each violating row once per violated rule, serialised as JSON so rows from all tables share one schema."""
    rule_names = defaultdict(list)
    for rule in rules:
        rule_names[rule.table, rule.column].append(rule.name)

    violation_dfs = []
    for (table, column), names in rule_names.items():
        df = tables[table]
        violations = findings.filter(
            F.col("broken") & (F.col("table_name") == table) & F.col("rule").isin(names)
        )
        violating_rows = lookup_join(
            df.withColumn("value", F.col(column).cast("string")), violations, ["value"]
        )
        row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        violation_dfs.append(
            violating_rows.select(
                "table_name", "rule", "value", row_json.alias("row_json")
            )
        )
    return reduce(DataFrame.union, violation_dfs)


def _count_rows_per_value(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    table_names = [name for name, df in tables.items() if column in df.columns]
    value_dfs = (
        tables[name].select(F.col(column).alias("value"), F.lit(name).alias("table"))
        for name in table_names
    )
    counts = (F.count_if(F.col("table") == name).alias(name) for name in table_names)
    return reduce(DataFrame.union, value_dfs).groupBy("value").agg(*counts)


def _finding_struct(
    rule: Constraint, is_violation: Column, row_count: Column
) -> Column:
    return F.struct(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.name).alias("rule"),
        is_violation.alias("broken"),
        row_count.alias("rows"),
    )
