"""Union tables whose schemas have drifted.

Parquet's ``mergeSchema`` fails when a field is numeric in one file and a string in another, and a plain
union would cast the string to a number. Here such fields are widened to strings, so no value is lost.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)


class SchemaDifference(NamedTuple):
    """A field that differs between sources, with its type in each source (None where it is missing)."""

    path: str
    types: dict[str, str | None]


def union_with_schema_merge(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, matching fields by name at every depth and adding the table name as ``source``."""
    names = sorted(tables)
    schema = reduce(common_type, (tables[name].schema for name in names))
    aligned_dfs = (
        align_to_schema(tables[name], schema).select(F.lit(name).alias("source"), "*")
        for name in names
    )
    return reduce(DataFrame.union, aligned_dfs)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema``, filling missing fields with null. The target types must be wide enough."""
    return df.select(*_widen_fields(_quoted_col, df.schema, schema))


def schema_differences(tables: Mapping[str, DataFrame]) -> list[SchemaDifference]:
    """Return the leaf fields that are missing from some tables or whose types differ between them."""
    leaves = {name: dict(leaf_types(table.schema)) for name, table in tables.items()}
    paths = sorted(set().union(*leaves.values()))
    candidates = (
        SchemaDifference(
            path, {name: types.get(path) for name, types in leaves.items()}
        )
        for path in paths
    )
    return [
        difference
        for difference in candidates
        if len(set(difference.types.values())) > 1
    ]


def common_type(one: DataType, other: DataType) -> DataType:
    """Return a type that both types can be widened to. Field names match case-insensitively, as in Spark."""
    match one, other:
        case StructType(), StructType():
            fields = {}
            for field in [*one, *other]:
                existing = fields.get(field.name.lower(), field)
                fields[field.name.lower()] = StructField(
                    existing.name, common_type(existing.dataType, field.dataType)
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(common_type(one.elementType, other.elementType))
        case MapType(), MapType():
            return MapType(
                common_type(one.keyType, other.keyType),
                common_type(one.valueType, other.valueType),
            )
        case (NullType(), existing) | (existing, NullType()):
            return existing
        case IntegralType(), IntegralType() if one != other:
            return LongType()
    return one if one == other else StringType()


def leaf_types(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield the lowercase path and the type of every scalar field."""
    match data_type:
        case StructType():
            for field in data_type:
                yield from leaf_types(field.dataType, f"{path}.{field.name.lower()}")
        case ArrayType():
            yield from leaf_types(data_type.elementType, f"{path}[]")
        case MapType():
            yield from leaf_types(data_type.valueType, f"{path}.*")
        case _:
            yield path.removeprefix("."), data_type.simpleString()


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _widen_fields(
    get_field, current: StructType, wanted: StructType
) -> Iterator[Column]:
    source_fields = {field.name.lower(): field for field in current}
    for field in wanted:
        source = source_fields.get(field.name.lower())
        value = (
            _widen(get_field(source.name), source.dataType, field.dataType)
            if source
            else F.lit(None).cast(field.dataType)
        )
        yield value.alias(field.name)


def _widen(value: Column, current: DataType, wanted: DataType) -> Column:
    if current == wanted:
        return value
    match current, wanted:
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_widen_fields(value.getField, current, wanted)),
            )
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda element: _widen(
                    element, current.elementType, wanted.elementType
                ),
            )
        case MapType(), MapType():
            rekeyed = F.transform_keys(
                value, lambda key, _: _widen(key, current.keyType, wanted.keyType)
            )
            return F.transform_values(
                rekeyed,
                lambda _, member: _widen(member, current.valueType, wanted.valueType),
            )
        case StructType() | ArrayType() | MapType(), StringType():
            return F.to_json(value, {"ignoreNullFields": "false"})
    return value.cast(wanted)
