"""Validate a variant column against a JSON Schema using a single Spark expression."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import ge, gt, le, lt, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

Schema = Mapping | bool

# Regex matching the start of the canonical JSON text for each type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": "[-0-9]",
    "boolean": "true|false",
    "null": "null",
}
# Keyword -> (JSON type it applies to, comparison that detects a violation, error message).
_LIMIT_KEYWORDS = {
    "minimum": ("number", lt, "too small"),
    "exclusiveMinimum": ("number", le, "too small"),
    "maximum": ("number", gt, "too large"),
    "exclusiveMaximum": ("number", ge, "too large"),
    "minLength": ("string", lt, "too short"),
    "maxLength": ("string", gt, "too long"),
    "minItems": ("array", lt, "too few items"),
    "maxItems": ("array", gt, "too many items"),
}
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
)
_SUPPORTED_KEYWORDS = {
    *("type", "enum", "const", "pattern", *_LIMIT_KEYWORDS),
    *("items", "uniqueItems"),
    *("properties", "required", "additionalProperties"),
    *("$ref", "allOf", "anyOf", "oneOf", "not"),
    *_DEFINITION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def schema_violations(value: Column, schema: Mapping) -> Column:
    """An array of what is wrong with ``value``, such as ``$.city: missing``; empty for SQL null.

    A keyword that is not supported is an error, so that no constraint goes unchecked. So is a
    ``$ref`` that is recursive or names none of the schema's own definitions. As in the standard,
    ``format`` only describes. A ``pattern`` is read as a Java regular expression.
    """
    definitions = {
        f"#/{section}/{name}": definition
        for section in _DEFINITION_KEYWORDS
        for name, definition in schema.get(section, {}).items()
    }
    return _collect_violations(value, schema, "$", definitions)


def _collect_violations(
    value: Column, schema: Schema, path: str, definitions: Mapping
) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")
    violations = array(
        *_value_violations(value, schema, path),
        *_array_violations(value, schema, path, definitions),
        *_object_violations(value, schema, path, definitions),
        *_combinator_violations(value, schema, path, definitions),
    )
    return flatten(array_compact(violations.cast("array<array<string>>")))


def _value_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    json_text = to_json(value)
    string_value = when(
        _has_type(json_text, "string"), try_variant_get(value, "$", "string")
    )
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        matches_type = reduce(
            or_, [_has_type(json_text, type_name) for type_name in types]
        )
        yield _violation_if(~matches_type, path, f"not {' or '.join(types)}")
    if "enum" in schema:
        yield _violation_if(
            ~json_text.isin(*map(_canonical_json, schema["enum"])),
            path,
            "not an allowed value",
        )
    if "const" in schema:
        yield _violation_if(
            json_text != _canonical_json(schema["const"]), path, "not an allowed value"
        )
    if "pattern" in schema:
        yield _violation_if(
            ~string_value.rlike(schema["pattern"]), path, "does not match the pattern"
        )
    measures = {
        "number": when(_has_type(json_text, "number"), json_text.try_cast("double")),
        "string": length(string_value),
        "array": array_size(_array_items(value)),
    }
    for keyword, (json_type, violates, message) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield _violation_if(
                violates(measures[json_type], schema[keyword]), path, message
            )


def _array_violations(
    value: Column, schema: Mapping, path: str, definitions: Mapping
) -> Iterator[Column]:
    items = _array_items(value)
    if "items" in schema:
        item_schema = schema["items"]
        violations = transform(
            items,
            lambda item: _collect_violations(
                item, item_schema, f"{path}[]", definitions
            ),
        )
        yield array_distinct(flatten(violations))
    if schema.get("uniqueItems"):
        distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
        yield _violation_if(
            array_size(distinct_items) < array_size(items), path, "has repeated items"
        )


def _object_violations(
    value: Column, schema: Mapping, path: str, definitions: Mapping
) -> Iterator[Column]:
    fields = try_variant_get(value, "$", "map<string,variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield _violation_if(
            ~map_contains_key(fields, name), f"{path}.{name}", "missing"
        )
    for name, property_schema in properties.items():
        yield _collect_violations(
            fields[name], property_schema, f"{path}.{name}", definitions
        )
    extra_keys = array_except(
        map_keys(fields), lit(list(properties)).cast("array<string>")
    )
    extra_schema = schema.get("additionalProperties", True)
    if extra_schema is False:
        yield _violation_if(size(extra_keys) > 0, path, "has unknown members")
    elif extra_schema is not True:
        violations = transform(
            extra_keys,
            lambda key: _collect_violations(
                fields[key], extra_schema, f"{path}.*", definitions
            ),
        )
        yield array_distinct(flatten(violations))


def _combinator_violations(
    value: Column, schema: Mapping, path: str, definitions: Mapping
) -> Iterator[Column]:
    def count_matches(subschemas: list[Schema]) -> Column:
        matches = [
            size(_collect_violations(value, subschema, path, definitions)) == 0
            for subschema in subschemas
        ]
        return when(
            value.isNotNull(), sum(is_match.cast("int") for is_match in matches)
        )

    if "$ref" in schema:
        # Remove the definition while expanding it, so a recursive reference fails to resolve.
        remaining = dict(definitions)
        if (target := remaining.pop(schema["$ref"], None)) is None:
            raise ValueError(
                f"unknown or recursive reference at {path}: {schema['$ref']}"
            )
        yield _collect_violations(value, target, path, remaining)
    for subschema in schema.get("allOf", ()):
        yield _collect_violations(value, subschema, path, definitions)
    if "anyOf" in schema:
        yield _violation_if(
            count_matches(schema["anyOf"]) == 0, path, "fits no alternative"
        )
    if "oneOf" in schema:
        yield _violation_if(
            count_matches(schema["oneOf"]) != 1,
            path,
            "does not fit exactly one alternative",
        )
    if "not" in schema:
        yield _violation_if(
            count_matches([schema["not"]]) == 1, path, "not an allowed value"
        )


def _array_items(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _canonical_json(constant: object) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))


def _has_type(json_text: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(json_text, "number") & (json_text.try_cast("double") % 1 == 0)
    return json_text.rlike(f"^(?:{_TYPE_PATTERNS[type_name]})")


def _violation_if(condition: Column, path: str, message: str) -> Column:
    return when(condition, array(lit(f"{path}: {message}")))
