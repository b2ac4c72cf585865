"""The shape of JSON documents: every field path with the JSON type found there.

Paths join keys with '.', and mark array elements with '[]' after the key, e.g.
`innings[].overs[].deliveries[].runs.total`. Types are object, array, string, integer (a number
without fraction or exponent), float, boolean and null.
"""

from __future__ import annotations

import json


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def parse_object(text: str | None):
    """The document as Python values when the text is exactly one JSON object, else None."""
    if not text:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):  # nested deeper than the parser goes
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def field_types(document: dict) -> set[tuple[str, str]]:
    """Distinct (field path, JSON type) pairs of one document; the root is not listed."""
    seen: set[tuple[str, str]] = set()
    stack: list[tuple[str, object]] = [(key, value) for key, value in document.items()]
    while stack:
        path, value = stack.pop()
        seen.add((path, json_type(value)))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
    return seen
