"""Reference implementation that builds expected Bronze rows with Python's JSON parser."""

import json
from datetime import datetime

from tierline.settings import Settings

LATEST_INGESTION_TIME = datetime(2100, 1, 1)

JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    dict: "object",
}


def parse_object_fields(line):
    """Map field names to (value, raw text), or return None if the line is not a JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(line), dict):
            return None
    except ValueError:
        return None
    fields, remaining = {}, line.strip()[1:].lstrip()
    while remaining.startswith('"'):
        name, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(remaining)
        fields[name] = (value, remaining[:end])
        remaining = remaining[end:].lstrip()[1:].lstrip()
    return fields


def parse_array_elements(text):
    """Yield (value, raw text) for each element of a valid JSON array."""
    remaining = text[1:].lstrip()
    while remaining not in ("", "]"):
        value, end = json.JSONDecoder().raw_decode(remaining)
        yield value, remaining[:end]
        remaining = remaining[end:].lstrip()[1:].lstrip()


def infer_narrowest_type(values):
    """Return the narrowest type that fits all the given non-null values."""
    json_types = {JSON_TYPE_NAMES[type(value)] for value in values}
    if len(json_types) != 1:
        return "string"
    numeric_type = "bigint" if all(map(is_bigint, values)) else "double"
    (json_type,) = json_types
    return {"number": numeric_type, "object": "struct"}.get(json_type, json_type)


def get_field_text(fields, name):
    """Return a field's decoded string, raw JSON for other types, or None if null or missing."""
    value, raw_text = (fields or {}).get(name, (None, None))
    return value if value is None or isinstance(value, str) else raw_text


def is_bigint(value):
    return type(value) is int and -(2**63) <= value < 2**63


def folder_of(feed):
    return Settings.load().delivery("", feed.source, feed.entity).folder


def waiting_lines(tables, path_prefix=""):
    """Return non-blank landing lines under a path, with file metadata and parsed ``fields``."""
    files_by_id = {file["file_id"]: file for file in tables["landing_files"]}
    return [
        file | line | {"fields": parse_object_fields(line["line_text"])}
        for line in tables["landing_lines"]
        if (file := files_by_id.get(line["file_id"]))
        and file["file_path"].startswith(path_prefix)
        and line["line_text"].strip(" ")
    ]


def build_bronze_row(feed, line):
    """Build a landing line's Bronze row from the feed's raw columns and source metadata."""
    return {name: get_field_text(line["fields"], name) for name in feed.raw_columns} | {
        "_corrupt_record": line["line_text"] if line["fields"] is None else None,
        "_source_file": line["file_path"],
        "_source_file_modified_at": line["modified_at"],
    }


def with_pending_lines_loaded(tables, feeds):
    """Return the tables with each feed's pending lines appended as the last ingested rows."""
    ingestion_metadata = {"_ingested_at": LATEST_INGESTION_TIME}
    return tables | {
        feed.name: tables[feed.name]
        + [
            build_bronze_row(feed, line) | ingestion_metadata
            for line in waiting_lines(tables, folder_of(feed))
        ]
        for feed in feeds
    }
