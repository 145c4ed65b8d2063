"""Run untrusted SQL against an allowlist of views."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

_SQL_ON_FILES_CONF = "spark.sql.runSQLOnFiles"
# Matches functions that call into the JVM or accept a schema path, the IDENTIFIER clause (which could build their names
# dynamically), and variable substitution. Spark may evaluate these during query analysis, so they are rejected up front.
_FORBIDDEN_SQL_PATTERN = re.compile(
    r"(?<![a-z_])(?:(?:try_)?reflect|java_method|(?:from|to|schema_of)_(?:xml|avro|protobuf)|identifier)(?!\w)|\$\{",
    re.IGNORECASE | re.ASCII,
)
# Logical plan leaves whose rows are defined by the query itself.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}


def run_sandboxed_sql(
    spark: SparkSession, sql: str, allowed_views: Collection[str]
) -> DataFrame:
    """Plan a query, raising ``PermissionError`` if it reads anything but the temporary views in ``allowed_views``.

    Other tables and views, files, scripts and JVM calls are rejected. The SQL is wrapped in a subquery, so DDL, DML
    and other commands fail to parse. No resource limits are enforced.
    """
    if forbidden_match := _FORBIDDEN_SQL_PATTERN.search(sql):
        raise PermissionError(f"a query may not contain {forbidden_match[0]}")
    previous_value = spark.conf.get(_SQL_ON_FILES_CONF)
    spark.conf.set(_SQL_ON_FILES_CONF, "false")
    try:
        df = spark.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)")
    finally:
        spark.conf.set(_SQL_ON_FILES_CONF, previous_value)
    _validate_sources(df._jdf.queryExecution().analyzed(), allowed_views)
    return df


def _validate_sources(plan, allowed_views: Collection[str]) -> None:
    node_name = plan.nodeName()
    children = plan.children()
    if (
        node_name == "View"
        and plan.isTempView()
        and plan.desc().identifier().table() in allowed_views
    ):
        return
    if node_name in ("View", "ScriptTransformation") or (
        children.isEmpty() and node_name not in _ALLOWED_LEAF_NODES
    ):
        raise PermissionError(
            f"a query can only read the views {', '.join(allowed_views)}"
        )
    for subplans in (children, plan.subqueries()):
        for i in range(subplans.size()):
            _validate_sources(subplans.apply(i), allowed_views)
