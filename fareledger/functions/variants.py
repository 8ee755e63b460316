"""Strict JSON decoding using Spark's variant type.

With a typed schema, `from_json` coerces values: numbers to strings, "12" to a decimal, and numbers to timestamps.
Parsing into variants instead preserves each value's JSON type so that it can be validated.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    concat,
    create_map,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fareledger.functions.dates import parse_timestamp, parse_timestamp_ntz

VARIANT_MAP_TYPE = "map<string,variant>"

_VARIANT_ARRAY_TYPE = "array<variant>"
_NODES_TYPE = "array<struct<path:string,json_type:string,value:variant>>"
_PATHS_TYPE = "array<struct<path:string,json_type:string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(line: Column, schema: str = VARIANT_MAP_TYPE) -> Column:
    """Parse a line into a map or struct of variants, or null unless it is exactly one JSON object matching `schema`.

    Spark's parser ignores anything after the first value, so the line is wrapped in an envelope that ends with its
    checksum. The parser only reaches the checksum if the line is complete and has no trailing content.
    """
    checksum = xxhash64(line)
    envelope_json = concat(
        lit('{"objects":['), line, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope_json,
        f"objects array<{schema}>, seal bigint, error string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(envelope: Column) -> Column:
        is_valid = (
            envelope["error"].isNull()
            & (envelope["seal"] == checksum)
            & (size(envelope["objects"]) == 1)
        )
        return when(is_valid, get(envelope["objects"], 0))

    # Bind the result to a lambda variable through a single-element array so the JSON is parsed only once.
    return get(transform(array(parsed), extract_payload), 0)


def to_variant_schema(data_type: DataType) -> str:
    """Return the DDL string for `data_type`, keeping structs and arrays and replacing leaf types with variant."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"`{field.name}`:{to_variant_schema(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{to_variant_schema(data_type.elementType)}>"
    return "variant"


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    # Keyed by Spark type name prefix. All other types are numeric.
    type_names = {
        "OBJE": "object",
        "ARRA": "array",
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
    }
    type_by_prefix = create_map(
        *[lit(text) for pair in type_names.items() for text in pair]
    )
    return coalesce(
        try_element_at(type_by_prefix, substring(schema_of_variant(value), 1, 4)),
        lit("number"),
    )


def decode(value: Column, data_type: DataType) -> Column:
    """Convert a `to_variant_schema(data_type)` value to `data_type`. Only valid where `matches_schema` is true."""
    if isinstance(data_type, StructType):
        fields = [
            decode(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: decode(element, data_type.elementType))
    if isinstance(data_type, TimestampType):
        return parse_timestamp(value.try_cast("string"))
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp_ntz(value.try_cast("string"))
    return value.try_cast(data_type.simpleString())


def matches_schema(value: Column, decoded: Column, data_type: DataType) -> Column:
    """Check that each variant in `value` is null, or has the expected JSON type and a non-null `decoded` value."""
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            [
                matches_schema(value[field.name], decoded[field.name], field.dataType)
                for field in data_type
            ],
        )
    if isinstance(data_type, ArrayType):
        matches = zip_with(
            value,
            decoded,
            lambda raw, typed: matches_schema(raw, typed, data_type.elementType),
        )
        return coalesce(array_min(matches), lit(True))
    variant_type = coalesce(schema_of_variant(value), lit("VOID"))
    if isinstance(data_type, DecimalType):
        is_expected_type = ~variant_type.isin("STRING", "BOOLEAN")
    else:
        is_expected_type = variant_type == (
            "BIGINT" if isinstance(data_type, LongType) else "STRING"
        )
    return (is_expected_type & decoded.isNotNull()) | (variant_type == "VOID")


def value_paths(root: Column, max_depth: Column) -> Column:
    """Return a struct of `path` and `json_type` for every value in a map of variants, in breadth-first order.

    Paths join keys with '.' and mark array elements with '[]'. `max_depth` can be any upper bound on the
    row's nesting depth; iterations past the deepest level are no-ops.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(
            path.alias("path"),
            json_type(value).alias("json_type"),
            value.alias("value"),
        )

    def map_to_nodes(prefix: Column, obj: Column) -> Column:
        return transform(
            map_entries(obj),
            lambda entry: make_node(concat(prefix, entry["key"]), entry["value"]),
        )

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        elements = transform(
            value.try_cast(_VARIANT_ARRAY_TYPE),
            lambda item: make_node(concat(path, lit("[]")), item),
        )
        fields = map_to_nodes(concat(path, lit(".")), value.try_cast(VARIANT_MAP_TYPE))
        return when(parent["json_type"] == "object", fields).otherwise(elements)

    def make_state(level: Column, seen: Column) -> Column:
        return struct(
            level.cast(_NODES_TYPE).alias("level"), seen.cast(_PATHS_TYPE).alias("seen")
        )

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        containers = F.filter(
            level, lambda node: node["json_type"].isin("object", "array")
        )
        seen = concat(
            state["seen"], transform(level, lambda node: node.dropFields("value"))
        )
        return when(
            size(level) > 0,
            make_state(flatten(transform(containers, get_children)), seen),
        ).otherwise(state)

    initial_state = make_state(map_to_nodes(lit(""), root), array())
    return aggregate(sequence(lit(1), max_depth), initial_state, visit_level)["seen"]
