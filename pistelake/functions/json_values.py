"""Parse JSON that must be well-formed but may not match the expected schema."""

import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pistelake.functions.arrays import let
from pistelake.functions.casts import to_integer

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CORRUPT_RECORD_COLUMN = "_damage"
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
# Matches a numeric field value with a fraction, an exponent or more digits than the maximum decimal precision.
_FLOAT_OR_OVERSIZED_INT_PATTERN = r":-?(?:\d++[.eE]|\d{39})"


def parse_object(
    text: Column, object_type: str, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> Column:
    """Parse a string containing exactly one JSON object; return null for anything else.

    ``object_type`` is a map or struct whose values are strings or variants. ``from_json`` ignores trailing
    content after the closing brace, so the input is wrapped in an envelope ending in a sentinel field. The
    parser only reaches the sentinel if it has consumed the entire input as a single value.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit('],"end_of_envelope":true}')),
        f"items array<{object_type}>, end_of_envelope boolean, {_CORRUPT_RECORD_COLUMN} string",
        {**options, **_CORRUPT_RECORD_OPTIONS},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = (
            parsed["end_of_envelope"]
            & parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.array_size(parsed["items"]) == 1)
        )
        return F.when(is_valid, parsed["items"][0])

    return let(envelope, unwrap_envelope)


def count_object_keys(value: Column) -> Column:
    """Count the keys of a variant object without decoding its values. Return null for non-objects."""
    return F.array_size(F.map_keys(value.try_cast("map<string, struct<>>")))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    scalar_type = let(
        F.schema_of_variant(value),
        lambda type_name: F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name != "VOID", "number")
        .otherwise("null"),
    )
    return (
        F.when(_is_object(value), "object")
        .when(_is_array(value), "array")
        .otherwise(scalar_type)
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Nested values of the wrong type become null without affecting their siblings.

    Numbers in string fields use their shortest representation, so 1, 1.0 and 1e0 all become '1'. Quoted integers in
    integer fields are parsed as numbers. For duplicate keys, the last value is kept.
    """
    return let(
        value.try_cast(_with_variant_leaves(data_type)),
        lambda structured: _cast_leaves(structured, data_type),
    )


def parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse compact JSON using the coercion rules of ``cast_variant``.

    Parsing via a variant is several times slower, so a typed parse is used whenever the results are identical.
    The variant fallback handles parse errors and three cases that the typed parse would silently accept: an array
    or object in a string field, non-canonical number formatting, and duplicate map keys.
    """
    typed = F.from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _CORRUPT_RECORD_OPTIONS,
    )

    def apply_fallback(parsed: Column) -> Column:
        needs_variant = text.rlike(_container_mismatch_pattern(schema)) | text.rlike(
            _FLOAT_OR_OVERSIZED_INT_PATTERN
        )
        use_typed = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & ~needs_variant
            & ~_has_duplicate_keys(parsed, schema).eqNullSafe(True)
        )
        return F.when(use_typed, parsed.dropFields(_CORRUPT_RECORD_COLUMN)).otherwise(
            cast_variant(F.try_parse_json(text), schema)
        )

    return let(typed, apply_fallback)


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _is_array(value: Column) -> Column:
    return value.try_cast("array<struct<>>").isNotNull()


def _with_variant_leaves(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_variant_leaves(field.dataType))
                    for field in data_type
                ]
            )
        case MapType():
            return MapType(data_type.keyType, _with_variant_leaves(data_type.valueType))
        case ArrayType():
            return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _cast_leaves(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            fields = [
                _cast_leaves(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case MapType():
            return F.transform_values(
                value, lambda _, map_value: _cast_leaves(map_value, data_type.valueType)
            )
        case ArrayType():
            return F.transform(
                value, lambda element: _cast_leaves(element, data_type.elementType)
            )
        case StringType():
            return _scalar_to_string(value)
        case BooleanType():
            return F.when(
                F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
            )
    return to_integer(F.btrim(F.to_json(value), F.lit('"')), data_type.simpleString())


def _scalar_to_string(value: Column) -> Column:
    """Cast a scalar variant to a string. Only integer-valued doubles need special handling to format as integers."""
    type_name = F.schema_of_variant(value)
    number = value.try_cast("double")
    digits = F.when(
        (type_name == "DOUBLE") & (number % 1 == 0),
        number.try_cast("decimal(38, 0)").cast("string"),
    )
    return F.coalesce(
        digits, F.when(~type_name.endswith(">"), value.try_cast("string"))
    )


def _has_duplicate_keys(value: Column, data_type: DataType) -> Column:
    """Check whether any map within ``value`` has duplicate keys. Treat a null result as false."""
    match data_type:
        case _ if "map<" not in data_type.simpleString():
            return F.lit(False)
        case StructType():
            return reduce(
                operator.or_,
                (
                    _has_duplicate_keys(value[field.name], field.dataType)
                    for field in data_type
                ),
            )
        case ArrayType():
            return F.exists(
                value,
                lambda element: _has_duplicate_keys(element, data_type.elementType),
            )
    has_duplicates = F.array_size(F.array_distinct(F.map_keys(value))) < F.array_size(
        F.map_keys(value)
    )
    return has_duplicates | _has_duplicate_keys(
        F.map_values(value), ArrayType(data_type.valueType)
    )


def _nested_fields(data_type: DataType) -> Iterator[StructField]:
    match data_type:
        case StructType():
            for field in data_type:
                yield field
                yield from _nested_fields(field.dataType)
        case MapType():
            yield from _nested_fields(data_type.valueType)
        case ArrayType():
            yield from _nested_fields(data_type.elementType)


def _container_mismatch_pattern(schema: StructType) -> str:
    """Build a regex matching an array or object where the schema expects a string field or string map value."""
    fields = list(_nested_fields(schema))
    string_fields = "|".join(
        sorted({field.name for field in fields if field.dataType == StringType()})
    )
    map_fields = "|".join(
        sorted(
            {
                field.name
                for field in fields
                if field.dataType == MapType(StringType(), StringType())
            }
        )
    )
    next_bracket_pattern = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\[{}]++)*+[\[{]'
    return rf':[\[{{](?:(?<="(?:{string_fields})":.)|(?<="(?:{map_fields})":.){next_bracket_pattern})'
