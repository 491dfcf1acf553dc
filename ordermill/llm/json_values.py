"""Strict JSON parsing, JSON Schema validation and canonical serialization."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

MAX_DEPTH = 100

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Type-specific JSON Schema keywords, mapped to the type they apply to and a validation predicate.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: str):
    """Parse a JSON string, normalizing integral floats such as 2.0 to integers.

    Raises ValueError for ambiguous input: duplicate keys, non-finite numbers, unpaired
    surrogates, and nesting deeper than `MAX_DEPTH`.
    """

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError("A number is not finite.")
        return int(value) if value.is_integer() and abs(value) < 1e21 else value

    def parse_object(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("An object repeats a key.")
        return dict(pairs)

    try:
        value = json.loads(
            text,
            parse_float=parse_number,
            parse_constant=parse_number,
            object_pairs_hook=parse_object,
        )
        if _get_nesting_depth(value) > MAX_DEPTH:
            raise RecursionError
    except RecursionError as error:
        raise ValueError("The nesting is too deep.") from error
    canonical(value).encode()
    return value


def _get_nesting_depth(value) -> int:
    if not isinstance(value, dict | list):
        return 0
    return 1 + max(
        map(_get_nesting_depth, value.values() if isinstance(value, dict) else value),
        default=0,
    )


def canonical(value) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping, so equal values match."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ValueError for schema keywords that `iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema_supported(subschema)


def iter_schema_violations(
    value, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding each violation as `path: keyword`."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    allowed_types = schema.get("type", list(_JSON_TYPES))
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _JSON_TYPES[json_type] for json_type in allowed_types):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, is_valid) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        required = schema.get("required", ())
        additional_schema = schema.get("additionalProperties", True)
        yield from (
            f"{path}.{name}: required" for name in required if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(name, additional_schema)
            yield from iter_schema_violations(
                value[name], property_schema, f"{path}.{name}"
            )
