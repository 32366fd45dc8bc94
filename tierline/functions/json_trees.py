"""Traverse arbitrarily nested JSON while preserving raw values, which Spark's built-ins cannot do.

A *schema* here maps the JSON Pointer of every field and array element, with ``*`` for array indexes,
to the narrowest type that fits its values, or to None if only nulls have been seen.
"""

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARK_TYPE_NAMES = {
    bool: "boolean",
    float: "double",
    str: "string",
    list: "array",
    dict: "struct",
}
VALUE_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def parse_object(line: str) -> dict | None:
    """Parse a line into a dictionary, or return None if it is not exactly one JSON object."""
    try:
        # NaN and Infinity are not valid JSON; ``int`` raises ValueError for both.
        value = json.loads(line, parse_constant=int, parse_int=_parse_json_integer)
    except (ValueError, RecursionError):
        return None
    return value if type(value) is dict else None


def infer_value_type(value: Any) -> str | None:
    """Infer the narrowest Spark type for a parsed JSON value."""
    return "bigint" if type(value) is int else SPARK_TYPE_NAMES.get(type(value))


def to_pointer_segment(name: str) -> str:
    """Escape a field name as a JSON Pointer segment, including the leading slash."""
    return "/" + name.encode(errors="replace").decode().replace("~", "~0").replace(
        "/", "~1"
    )


def name_at(path: str) -> str:
    """Return the unescaped field name from the last segment of a JSON Pointer."""
    return path.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def walk(
    root: dict, path_mapping: Mapping[str, str] | None = None
) -> Iterator[tuple[str, Any]]:
    """Yield ``(pointer, value)`` for every nested value, remapping pointers with ``path_mapping``."""
    stack = [("", root)]
    path_mapping = path_mapping or {}
    while stack:
        path, value = stack.pop()
        path = path_mapping.get(path, path)
        if path:
            yield path, value
        if type(value) is dict:
            stack.extend(
                (path + to_pointer_segment(name), child)
                for name, child in value.items()
            )
        elif type(value) is list:
            stack.extend((path + "/*", child) for child in value)


def get_child_pointers(schema: Mapping[str, str | None]) -> dict[str, list[str]]:
    """Map each pointer to its direct children. The root pointer is the empty string."""
    children = defaultdict(list)
    for path in schema:
        children[path.rpartition("/")[0]].append(path)
    return children


def conform_to_schema(
    text: str,
    schema: Mapping[str, str | None],
    column_names: Mapping[str, str],
    path: str = "",
) -> str:
    """Rewrite valid JSON so that ``from_json`` can apply ``schema`` without reformatting values.

    Fields are renamed according to ``column_names``. Where the schema expects a string, other
    non-null values are encoded as strings containing their original JSON text.
    """
    data_type = schema.get(path, "struct")
    if (
        text == "null"
        or text.startswith('"')
        or data_type in ("bigint", "double", "boolean")
    ):
        return text
    if data_type == "string":
        return json.dumps(text)
    parts = _parts(text)
    if data_type == "array":
        return f"[{','.join([conform_to_schema(part, schema, column_names, path + '/*') for part in parts])}]"
    values = {
        path + to_pointer_segment(json.loads(name)): value
        for name, value in zip(parts, parts)
    }
    fields = [
        f"{json.dumps(column_names[child_path])}:{conform_to_schema(value, schema, column_names, child_path)}"
        for child_path, value in values.items()
    ]
    return f"{{{','.join(fields)}}}"


def _parts(text: str) -> Iterator[str]:
    """Yield the raw text of an array's elements, or of an object's alternating keys and values."""
    decoder, end = json.JSONDecoder(parse_int=len), 1
    while (start := VALUE_SEPARATOR_PATTERN.match(text, end).end()) < len(text) - 1:
        _, end = decoder.raw_decode(text, start)
        yield text[start:end]


def _parse_json_integer(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )
