"""Checks for the silver tables' primary and foreign keys, which the reports rely on."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pistelake.operators import constraints
from pistelake.sources.inputs import SilverTables
from pistelake.sources.scratch import materialize


class KeyAudit(NamedTuple):
    """Audit results: ``report`` has one row per table and rule, ``violations`` one per violating row and rule."""

    report: DataFrame
    violations: DataFrame


def audit_keys(silver: SilverTables, name_prefix: str = "") -> KeyAudit:
    """Check the three primary keys and three foreign keys, reading only the key columns."""
    tables = {name_prefix + name: table for name, table in silver._asdict().items()}
    competitions, events, results = tables
    rules = [
        *constraints.primary_key(competitions, "comp_id"),
        *constraints.primary_key(events, "event_key"),
        *constraints.primary_key(results, "event_key"),
        constraints.foreign_key(events, "competition_exists", "comp_id", competitions),
        constraints.foreign_key(results, "competition_exists", "comp_id", competitions),
        constraints.foreign_key(results, "event_exists", "event_key", events),
    ]
    check_results = materialize(constraints.check_constraints(tables, rules))
    return KeyAudit(
        constraints.summary(check_results),
        constraints.find_violating_rows(tables, rules, check_results),
    )
