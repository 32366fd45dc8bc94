"""Tests for applying a schema to JSON lines, using synthetic valid and malformed input."""

import json
import random
import re

from tests.awkward_extract import EDGE_CASE_LINES
from tests.plain_json import is_bigint, parse_object_fields
from tests.support import create_df, get_query_plan, rows_of
from tierline.functions.json_text import extract_fields
from tierline.sources.schemas import (
    CORRUPT,
    FIELD_TYPES,
    RESCUED,
    SchemaStore,
    apply_schema,
    resolve_column_names,
    rescued_fields,
)

SCHEMA = dict(zip("abcdefgh", FIELD_TYPES))
VALUES = [
    *(
        '"x"',
        '""',
        '"null"',
        '"3"',
        r'"q\"\\"',
        r'"é\n$1"',
        '"é😀"',
        '",\\"a\\":1}"',
        "null",
    ),
    *(
        "0",
        "-0",
        "12.50",
        "1E+2",
        "9223372036854775807",
        "9223372036854775808",
        "true",
        "false",
    ),
    *(
        "[]",
        '["x" , "y"]',
        '["x",null]',
        "[1,[2]]",
        "{}",
        '{"a": 1.50}',
        '{"a":{"a":["}"]}}',
    ),
]


def generate_json_lines(count):
    """Yield JSON objects with mixed field types, replacing or deleting a character in every third."""
    rng = random.Random(6)
    for index in range(count):
        space = rng.choice(["", "", " ", "\t"])
        names = rng.choices(
            [*SCHEMA, "a", "a", "b", "A", "zz", r"a"], k=rng.randrange(4)
        )
        fields = (
            f'{space}"{name}"{space}:{space}{rng.choice(VALUES)}' for name in names
        )
        line = f"{{{','.join(fields)}}}{space}"
        if index % 3 == 0:
            position = rng.randrange(len(line))
            line = (
                line[:position]
                + rng.choice(["", *'",:{}[]\\0.- '])
                + line[position + 1 :]
            )
        yield line


def reference_column_value(field_type, value, raw_text):
    is_string = type(value) is str
    return {
        "string": value if is_string or value is None else raw_text,
        "strict_string": value if is_string else None,
        "bigint": value if is_bigint(value) else None,
        "double": float(value) if type(value) in (int, float) else None,
        "boolean": value if type(value) is bool else None,
        "array<string>": (
            value if type(value) is list and {*map(type, value)} <= {str} else None
        ),
        "array": raw_text if type(value) is list else None,
        "struct": raw_text if type(value) is dict else None,
    }[field_type]


def reference_row(line):
    parsed = parse_object_fields(line)
    fields = parsed or {}
    row = {
        name: reference_column_value(SCHEMA[name], *fields.get(name, (None, None)))
        for name in SCHEMA
    }
    rescued = {
        name: raw_text
        for name, (value, raw_text) in fields.items()
        if value is not None and row.get(name) is None
    }
    return row | {
        CORRUPT: line if parsed is None else None,
        RESCUED: rescued,
        "original": line,
    }


def test_apply_schema_matches_python_json_parser(spark):
    many_fields = "{" + ",".join(f'"a":{index}' for index in range(5000)) + "}"
    long_values = json.dumps({"b": '"\\' * 20_000, "f": ["x"] * 20_000})
    lines = [*generate_json_lines(12_000), *EDGE_CASE_LINES, many_fields, long_values]
    df = create_df(
        spark, "line string, original string", [(line, line) for line in lines]
    )
    actual = rows_of(apply_schema(df, SCHEMA))
    assert len(actual) == len(lines)
    for row in actual:
        assert row | {RESCUED: dict(row[RESCUED] or {})} == reference_row(
            row["original"]
        )


def test_typical_lines_are_parsed_in_single_pass(spark):
    line = '{"h": {"k": 1}, "a": "x\\n", "d": 12.50, "e": null, "f": ["y"]}'
    extract_expr = extract_fields(
        "line",
        {name: FIELD_TYPES[field_type].usual for name, field_type in SCHEMA.items()},
    )
    (values,) = (
        create_df(spark, "line string", [(line,)]).selectExpr(extract_expr).first()
    )
    assert values[1:] == ['"x\\n"', "", "", "12.50", "null", '["y"]', "", '{"k": 1}']


def test_wide_schema_codegen_stays_below_jit_method_size_limit(spark):
    wide_schema = {f"field_{index}": "string" for index in range(40)}
    df = apply_schema(spark.range(1).selectExpr("string(id) AS line"), wide_schema)
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")),
            )
        )
        < 8000
    )


def test_rescued_fields_infers_narrowest_type_for_undeclared_fields(spark):
    lines = [
        '{"id":1,"n":1,"x":1}',
        '{"n":2.5,"x":"1","ID":1,"a b":[],"z":null}',
        '{"y":',
    ]
    df = apply_schema(create_df(spark, "line string", zip(lines)), {"id": "string"})
    expected = {"ID": "bigint", "a b": "array", "n": "double", "x": "string"}
    assert dict(rescued_fields(df)) == expected


def test_case_insensitive_column_name_collisions_get_suffix():
    names = resolve_column_names(["ship-to", "ID", "id_2", "Id", ""], taken=["id"])
    assert list(names.values()) == ["ship-to", "ID_2", "id_2_2", "Id_3", "_2"]


def test_schema_store_adds_unlimited_fields_and_only_widens_types(spark, tmp_path):
    def extend_schema(fields):
        return SchemaStore(spark, str(tmp_path), {"id": "string"}).extend(fields)

    assert extend_schema([("n", "bigint"), ("id", "bigint")]) == {"n": "bigint"}
    observed_types = ["double", "bigint", "boolean", "bigint"]
    assert [
        extend_schema([("n", field_type)])["n"] for field_type in observed_types
    ] == ["double"] * 2 + ["string"] * 2
    assert (
        len(extend_schema((f"field_{index}", "string") for index in range(2000)))
        == 2001
    )
