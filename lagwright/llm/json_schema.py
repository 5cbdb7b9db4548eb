"""Column expressions for JSON canonicalization and JSON Schema validation."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagwright.llm.expressions import let

# In canonical JSON, a value's prefix identifies its type.
_TYPE_PATTERNS = {
    "null": "^null",
    "boolean": "^(true|false)",
    "number": r"^-?\d",
    "string": '^"',
    "array": r"^\[",
    "object": r"^\{",
}

# Maps each range or length keyword to its JSON type and the comparison that signals a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "items",
    "anyOf",
    *_LIMITS,
    *_OBJECT_KEYWORDS,
}


def canonicalize_json(text: Column) -> Column:
    """Return compact JSON with sorted keys and uniform escapes.

    Invalid JSON or duplicate keys yield null. Trailing zeros are stripped from numbers, except that
    a number with an exponent is written as a double.
    """
    return F.to_json(F.try_parse_json(text))


def find_violations(
    value: Column, schema: Mapping | bool, path: Column | None = None
) -> Column:
    """Validate canonical JSON against a schema and return an array of ``path: keyword`` violations.

    Unsupported keywords, such as ``$ref``, raise ``ValueError`` instead of being silently ignored.
    """
    path = F.lit("$") if path is None else path
    if isinstance(schema, bool):
        return _report_violation(F.lit(not schema), path, "not allowed")
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    violations = [
        _report_violation(is_violated, path, keyword)
        for keyword, is_violated in _build_keyword_checks(value, schema)
    ]
    if schema.keys() & _OBJECT_KEYWORDS:
        properties = _read(value, "map<string, variant>")
        violations.append(
            let(
                properties, lambda bound: _find_property_violations(bound, schema, path)
            )
        )
    if "items" in schema:

        def validate_item(item: Column, i: Column) -> Column:
            return find_violations(
                F.to_json(item), schema["items"], F.format_string("%s[%d]", path, i)
            )

        violations.append(
            F.flatten(F.transform(_read(value, "array<variant>"), validate_item))
        )
    return F.flatten(
        F.array_compact(F.array(F.array().cast("array<string>"), *violations))
    )


def _report_violation(is_violated: Column, path: Column, keyword: str) -> Column:
    return F.array_compact(
        F.array(F.when(is_violated, F.concat(path, F.lit(f": {keyword}"))))
    )


def _read(value: Column, data_type: str) -> Column:
    return F.try_parse_json(value).try_cast(data_type)


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return value.rlike(_TYPE_PATTERNS["number"]) & (
            value.try_cast("double") % 1 == 0
        )
    return value.rlike(_TYPE_PATTERNS[type_name])


def _build_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_violated)`` for each keyword that constrains the value itself."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~reduce(
            operator.or_, (_has_type(value, type_name) for type_name in type_names)
        )
    if "enum" in schema:
        yield "enum", ~value.isin(
            [
                canonicalize_json(F.lit(json.dumps(allowed)))
                for allowed in schema["enum"]
            ]
        )
    if "const" in schema:
        yield "const", value != canonicalize_json(F.lit(json.dumps(schema["const"])))
    if "pattern" in schema:
        is_match = _read(value, "string").rlike(schema["pattern"])
        yield "pattern", _has_type(value, "string") & ~is_match
    if "anyOf" in schema:
        failures = (
            F.size(find_violations(value, subschema)) > 0
            for subschema in schema["anyOf"]
        )
        yield "anyOf", reduce(operator.and_, failures)
    measure_by_type = {
        "number": lambda: value.try_cast("double"),
        "string": lambda: F.length(_read(value, "string")),
        "array": lambda: F.size(_read(value, "array<variant>")),
    }
    for keyword, (type_name, violates) in _LIMITS.items():
        if keyword in schema:
            yield keyword, _has_type(value, type_name) & violates(
                measure_by_type[type_name](), schema[keyword]
            )


def _find_property_violations(
    properties: Column, schema: Mapping, path: Column
) -> Column:
    """Return object keyword violations, or null for non-objects, which these keywords ignore."""

    def validate_property(entry: Column) -> Column:
        value = F.to_json(entry["value"])
        property_path = F.concat_ws(".", path, entry["key"])
        violations = find_violations(
            value, schema.get("additionalProperties", True), property_path
        )
        for name, subschema in schema.get("properties", {}).items():
            violations = F.when(
                entry["key"] == name, find_violations(value, subschema, property_path)
            ).otherwise(violations)
        return violations

    missing_required = (
        _report_violation(
            ~F.map_contains_key(properties, name),
            F.concat(path, F.lit(f".{name}")),
            "required",
        )
        for name in schema.get("required", [])
    )
    return F.concat(
        *missing_required,
        F.flatten(F.transform(F.map_entries(properties), validate_property)),
    )
