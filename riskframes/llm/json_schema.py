"""JSON Schema validation for variant values using only column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    when,
)

# Prefix of the `schema_of_variant` output for each JSON type.
_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
# Maps each limit keyword to the JSON type it applies to and a predicate that checks a value against the limit.
_LIMIT_CHECKS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: length(value) >= limit),
    "maxLength": ("string", lambda value, limit: length(value) <= limit),
    "pattern": ("string", lambda value, pattern: value.rlike(pattern)),
    "minItems": ("array", lambda value, limit: size(value) >= limit),
    "maxItems": ("array", lambda value, limit: size(value) <= limit),
}
_SPARK_TYPES = {
    "number": "double",
    "string": "string",
    "array": "array<variant>",
    "object": "map<string, variant>",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def violations(value: Column, schema: Mapping | bool, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of `path:keyword` strings. A missing value has none.

    Unsupported keywords raise `ValueError` instead of being silently ignored.
    """
    if isinstance(schema, bool):
        return array_compact(
            array(when(value.isNotNull() & lit(not schema), f"{path}:unexpected"))
        )
    if (
        unsupported := set(schema)
        - set(_LIMIT_CHECKS)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )

    fields = _cast_json_value(value, "object")
    properties = schema.get("properties", {})
    value_errors = [
        when(value.isNotNull() & ~is_valid, f"{path}:{keyword}")
        for keyword, is_valid in _check_value_constraints(value, schema).items()
    ]
    for name in schema.get("required", ()):
        value_errors.append(
            when(~map_contains_key(fields, name), f"{path}.{name}:required")
        )
    error_arrays = [array_compact(array(lit(None).cast("string"), *value_errors))]
    for name, subschema in properties.items():
        error_arrays.append(
            violations(try_element_at(fields, lit(name)), subschema, f"{path}.{name}")
        )
    if "additionalProperties" in schema:
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        error_arrays.append(
            _validate_elements(
                additional_values, schema["additionalProperties"], f"{path}.*"
            )
        )
    if "items" in schema:
        error_arrays.append(
            _validate_elements(
                _cast_json_value(value, "array"), schema["items"], f"{path}[]"
            )
        )
    return array_distinct(flatten(array_compact(array(*error_arrays))))


def _check_value_constraints(value: Column, schema: Mapping) -> dict[str, Column]:
    """Return a boolean column for each keyword that constrains the value itself rather than its children."""
    checks = {}
    for keyword, (json_type, predicate) in _LIMIT_CHECKS.items():
        if keyword in schema:
            checks[keyword] = ~_is_json_type(value, json_type) | predicate(
                _cast_json_value(value, json_type), schema[keyword]
            )
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = array_max(
            array(*(_is_json_type(value, json_type) for json_type in allowed_types))
        )
    for keyword, options in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema:
            canonical = [
                to_json(parse_json(lit(json.dumps(option)))) for option in options
            ]
            checks[keyword] = to_json(value).isin(canonical)
    if "anyOf" in schema:
        checks["anyOf"] = (
            array_min(
                array(
                    *(
                        size(violations(value, subschema))
                        for subschema in schema["anyOf"]
                    )
                )
            )
            == 0
        )
    return checks


def _validate_elements(values: Column, schema: Mapping | bool, path: str) -> Column:
    return flatten(transform(values, lambda value: violations(value, schema, path)))


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (
            _cast_json_value(value, "number") % 1 == 0
        )
    return schema_of_variant(value).rlike(f"^(?:{_TYPE_PATTERNS[json_type]})")


def _cast_json_value(value: Column, json_type: str) -> Column:
    """Cast a variant to the Spark type for `json_type`, returning null if it has a different JSON type."""
    return when(
        _is_json_type(value, json_type), value.try_cast(_SPARK_TYPES[json_type])
    )
