"""Infer a unified, fully nested schema from heterogeneous JSON documents.

Spark's built-in inference creates a struct field for every key and cannot reconcile a field that is ``[]`` in
one document and an object in another. Here, dynamic or rare keys go into maps, an empty array is treated as
a missing value, and a field with conflicting types is widened to a type that can represent them all.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pistelake.functions.arrays import let
from pistelake.operators.joins import lookup_join
from pistelake.sources.scratch import materialize

# A path is a list of steps. Each step is one of these two markers, or a dot followed by a field name.
_ARRAY_ELEMENT = "[]"
_ANY_KEY = "{}"
# The struct field that collects keys without a dedicated field in the schema.
OVERFLOW_FIELD = "other_keys"

_LEAF_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "variant": VariantType(),
}


def discover_fields(documents: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return one row per field of the unified schema of ``documents`` (columns ``json``, ``source`` and ``year``).

    Support is computed across all documents. A key becomes a field if it is non-numeric and occurs in at least a
    ``min_support`` fraction of the objects at its path. All other keys at that path go into a map with one value type.
    A path therefore has at most ``1 / min_support`` times as many fields as its average object, at any input size.

    Below the top level, a path whose objects mostly have numeric keys is typed entirely as a map.
    """
    observations = materialize(_aggregate_observations(_profile_paths(documents)))
    while (
        collapsed := _collapse_outermost_rare_keys(observations, min_support)
    ) is not None:
        observations = materialize(_aggregate_observations(collapsed))
    fields = (
        observations.where(F.array_size("steps") > 0)
        .groupBy("steps")
        .agg(
            F.array_sort(F.collect_set("kind")).alias("kinds"),
            F.array_sort(F.collect_set("source")).alias("sources"),
            *_summary_aggregates(),
        )
    )
    path = F.regexp_replace(F.array_join("steps", ""), r"\A\.", "")
    return fields.select(
        path.alias("path"), _infer_data_type(F.col("kinds")).alias("data_type"), "*"
    )


def normalise(documents: DataFrame, fields: DataFrame) -> DataFrame:
    """Replace the ``json`` column with a ``document`` struct, using the schema from ``discover_fields``.

    If an object has both schema fields and extra keys, the extra keys go into the ``OVERFLOW_FIELD`` map.
    """
    nodes = {(): _Node("object")}
    for steps, data_type in sorted(fields.select("steps", "data_type").collect()):
        nodes[tuple(steps)] = nodes[tuple(steps[:-1])].below[steps[-1]] = _Node(
            data_type
        )
    return documents.withColumn(
        "document", nodes[()].typed(F.try_parse_json("json"))
    ).drop("json")


@dataclass
class _Node:
    """A node in the unified schema tree. ``below`` maps each path step to its child node."""

    data_type: str
    below: dict[str, "_Node"] = field(default_factory=dict)

    def typed(self, value: Column) -> Column:
        """Convert a variant value to this node's inferred type."""
        if (cast_type := self._plain_type()) is not None:
            return value.try_cast(cast_type)
        if self.data_type == "array":
            return F.transform(
                value.try_cast("array<variant>"), self.below[_ARRAY_ELEMENT].typed
            )
        return let(value.try_cast("map<string, variant>"), self._typed_members)

    def _typed_members(self, members: Column) -> Column:
        names = list(self._fields())
        values = [node.typed(members[name]) for name, node in self._fields().items()]
        if _ANY_KEY in self.below:
            overflow = F.map_filter(members, lambda key, _: ~key.isin(names))
            values.append(
                F.transform_values(
                    overflow, lambda _, member: self.below[_ANY_KEY].typed(member)
                )
            )
        if not names:
            return values[0]
        aliased = (
            value.alias(name)
            for value, name in zip(
                values, _disambiguate_names([*names, OVERFLOW_FIELD]), strict=False
            )
        )
        return F.when(members.isNotNull(), F.struct(*aliased))

    def _plain_type(self) -> DataType | None:
        """Return the type for a direct cast, or None if an overflow map or renamed field is needed at any depth."""
        if self.data_type in _LEAF_TYPES:
            return _LEAF_TYPES[self.data_type]
        child_types = {step: node._plain_type() for step, node in self.below.items()}
        names = list(self._fields())
        if (
            None in child_types.values()
            or (names and _ANY_KEY in child_types)
            or names != _disambiguate_names(names)
        ):
            return None
        if self.data_type == "array":
            return ArrayType(child_types.get(_ARRAY_ELEMENT, StringType()))
        if not names:
            return MapType(StringType(), child_types.get(_ANY_KEY, StringType()))
        return StructType(list(map(StructField, names, child_types.values())))

    def _fields(self) -> dict[str, "_Node"]:
        return {
            step[1:]: node for step, node in self.below.items() if step.startswith(".")
        }


def _profile_paths(documents: DataFrame) -> DataFrame:
    """Count the values of each kind at each JSON path. Runs in Python because column expressions cannot recurse."""
    array_element, any_key = _ARRAY_ELEMENT, _ANY_KEY
    schema = StructType.fromDDL(
        "steps array<string>, kind string, source string, year int, values bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    # Self-contained, so that executors need only pyarrow and not this package.
    def count_kinds(batches):
        import json
        import re
        from collections import defaultdict

        import pyarrow

        match_integer = re.compile(r"0|-?[1-9][0-9]{0,17}").fullmatch

        def create_node():
            """Create a path tree node: value counts by kind, and child nodes by path step."""
            return defaultdict(int), defaultdict(create_node)

        def visit(value, node):
            counts, children = node
            if isinstance(value, str):
                kind = "quoted integer" if match_integer(value) else "string"
            elif isinstance(value, dict):
                mostly_numeric_keys = 2 * sum(map(str.isdigit, value)) >= len(value)
                kind = (
                    "empty object"
                    if not value
                    else "numbered object" if mostly_numeric_keys else "object"
                )
                for key, member in value.items():
                    visit(member, children[any_key if key.isdigit() else f".{key}"])
            elif isinstance(value, list):
                kind = "array" if value else "empty array"
                for member in value:
                    visit(member, children[array_element])
            elif type(value) is int:
                kind = "integer" if abs(value) < 2**63 else "huge integer"
            else:
                kind = {bool: "boolean", float: "fraction"}.get(type(value), "null")
            counts[kind] += 1

        def flatten_counts(node, steps):
            counts, children = node
            yield from (
                {"steps": steps, "kind": kind, "values": n}
                for kind, n in counts.items()
            )
            for step, child in children.items():
                yield from flatten_counts(child, [*steps, step])

        for batch in batches:
            roots = defaultdict(create_node)
            for row in batch.to_pylist():
                visit(
                    json.loads(row["json"] or "null"), roots[row["source"], row["year"]]
                )
            for (source, year), root in roots.items():
                rows = [
                    record | {"source": source, "year": year}
                    for record in flatten_counts(root, [])
                ]
                yield pyarrow.RecordBatch.from_pylist(rows, arrow_schema)

    counts = documents.select("json", "source", "year").mapInArrow(count_kinds, schema)
    return counts.withColumns({"first_year": F.col("year"), "last_year": F.col("year")})


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("values").alias("values"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]


def _aggregate_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("steps", "kind", "source").agg(*_summary_aggregates())


def _collapse_outermost_rare_keys(
    observations: DataFrame, min_support: float
) -> DataFrame | None:
    """Replace the outermost non-field keys with a wildcard, merging their subtrees. Return None if none remain."""
    steps = F.col("steps")
    kind = F.col("kind")
    values = F.col("values")
    objects = observations.where(kind.isin("object", "numbered object")).groupBy(
        steps.alias("parent")
    )
    numeric_keyed_count = F.sum(F.when(kind == "numbered object", values).otherwise(0))
    objects = objects.agg(
        F.sum(values).alias("objects"),
        (2 * numeric_keyed_count > F.sum(values)).alias("is_numbered"),
    )
    keys = observations.where(
        F.try_element_at(steps, F.lit(-1)).startswith(".")
    ).groupBy("steps")
    keys = keys.agg(F.sum(values).alias("support")).withColumn(
        "parent", _parent_path(steps)
    )
    in_map = F.col("is_numbered") & (F.array_size(steps) > 1)
    map_keys = lookup_join(keys, objects, ["parent"]).where(
        in_map | (F.col("support") < min_support * F.col("objects"))
    )
    depth = map_keys.agg(F.min(F.array_size(steps))).first()[0]
    if depth is None:
        return None
    map_keys = map_keys.select(steps.alias("start"), F.lit(True).alias("is_stray"))
    flagged = lookup_join(
        observations.withColumn("start", F.slice(steps, 1, depth)),
        map_keys,
        ["start"],
        "left",
    )

    def replace_with_wildcard(step: Column, index: Column) -> Column:
        return F.when(F.col("is_stray") & (index == depth - 1), _ANY_KEY).otherwise(
            step
        )

    return flagged.withColumn("steps", F.transform(steps, replace_with_wildcard))


def _parent_path(steps: Column) -> Column:
    return F.filter(steps, lambda _, index: index < F.array_size(steps) - 1)


def _infer_data_type(kinds: Column) -> Column:
    """Infer the narrowest lossless type. A mix of scalar and nested values requires a variant."""
    relevant_kinds = F.array_except(kinds, F.lit(["null", "empty array"]))
    relevant_kinds = F.transform(
        relevant_kinds,
        lambda kind: F.when(kind.endswith("object"), "object").otherwise(kind),
    )

    def has_only(required: str, *optional: str) -> Column:
        return F.array_contains(relevant_kinds, required) & F.forall(
            relevant_kinds, lambda kind: kind.isin(required, *optional)
        )

    return (
        F.when(has_only("object"), "object")
        .when(
            has_only("array")
            | (F.array_remove(kinds, "null") == F.lit(["empty array"])),
            "array",
        )
        .when(has_only("boolean"), "boolean")
        .when(has_only("integer", "quoted integer"), "bigint")
        .when(has_only("fraction", "integer"), "double")
        .when(F.arrays_overlap(relevant_kinds, F.lit(["object", "array"])), "variant")
        .otherwise("string")
    )


def _disambiguate_names(names: list[str]) -> list[str]:
    """Append underscores to empty names and case-insensitive duplicates, which tables do not allow as field names."""
    seen, unique_names = {""}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
