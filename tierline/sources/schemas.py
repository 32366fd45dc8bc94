"""Lossless JSON Lines parsing, with schema inference and evolution for undeclared fields.

A *schema* maps field names to the keys of :data:`FIELD_TYPES`. Declared fields are stored as typed
columns. All others are stored as raw JSON and typed on read. This lets a field's type widen without
rewriting existing rows or losing precision, and sparse fields take no space in rows that lack them.
"""

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierline.functions import json_text
from tierline.functions.json_text import (
    extract_fields,
    json_type,
    get_member_value,
    with_json_members,
)
from tierline.functions.sql import (
    alias_expressions,
    compute_once,
    literal,
    format_in_list,
    quoted,
)
from tierline.operators.aggregate import summarize
from tierline.sources.files import FileSystem

CORRUPT = "_corrupt_record"
RESCUED = "_rescued_data"


class FieldType(NamedTuple):
    """A column's SQL type, its JSON value parser and a regex matching common valid values.

    Values that do not match the type are parsed as null.
    """

    stored_as: str
    read: Callable[[str], str]
    usual: str


FIELD_TYPES = {
    "string": FieldType("string", json_text.as_text, json_text.SCALAR),
    "strict_string": FieldType("string", json_text.as_string, json_text.STRING),
    "bigint": FieldType("bigint", json_text.as_integer, json_text.SHORT_INTEGER),
    "double": FieldType("double", json_text.as_number, json_text.NUMBER),
    "boolean": FieldType("boolean", json_text.as_boolean, json_text.BOOLEAN),
    "array<string>": FieldType(
        "array<string>", json_text.as_string_list, json_text.STRING_ARRAY
    ),
    "array": FieldType("string", json_text.as_array_text, json_text.FLAT_ARRAY),
    "struct": FieldType("string", json_text.as_object_text, json_text.FLAT_OBJECT),
}


def infer_fields(
    lines: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Infer the top-level JSON fields in ``line``, returning one row per group and ``field_name``.

    ``data_type`` is the narrowest type that fits all non-null values, and ``filled_lines`` counts
    those values. Mixed or all-null fields fall back to string. Every line is scanned, so rare
    fields are not missed.
    """
    passthrough_columns = [quoted(name) for name in lines.columns if name != "line"]
    fields = (
        with_json_members(lines, "line")
        .selectExpr("*", "explode_outer(array_distinct(_names)) AS field_name")
        .filter("field_name IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "field_name",
            f"{get_member_value('field_name')} AS value",
        )
    )
    return _infer_narrowest_types(fields, by, **measures)


def rescued_fields(df: DataFrame) -> list[tuple[str, str]]:
    """Return the names and inferred types of all fields rescued by :func:`apply_schema`."""
    fields = _infer_narrowest_types(
        df.selectExpr(f"explode({RESCUED}) AS (field_name, value)")
    )
    return sorted(map(tuple, fields.select("field_name", "data_type").collect()))


def widen_type(current_type: str | None, new_type: str) -> str:
    """Return the narrowest common supertype of two types."""
    if current_type in (None, new_type):
        return new_type
    return "double" if {current_type, new_type} == {"bigint", "double"} else "string"


def resolve_column_names(
    fields: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map fields to unique column names, suffixing collisions. Like Spark, this ignores case."""
    names, used = {}, {"", *map(str.casefold, taken)}
    for field in fields:
        candidates = chain([field], (f"{field}_{suffix}" for suffix in count(2)))
        names[field] = next(name for name in candidates if name.casefold() not in used)
        used.add(names[field].casefold())
    return names


def with_inferred_columns(
    stored_columns: Iterable[str], inferred: Mapping[str, str]
) -> list[str]:
    """Build select expressions that promote ``inferred`` fields from rescued data to typed columns.

    Objects and arrays become variants, which can be queried by path regardless of their contents.
    """

    def parse_expr(field: str) -> str:
        value = FIELD_TYPES[inferred[field]].read(f"{RESCUED}[{literal(field)}]")
        return (
            f"try_parse_json({value})"
            if inferred[field] in ("array", "struct")
            else value
        )

    columns = {
        name: parse_expr(field)
        for field, name in resolve_column_names(inferred, stored_columns).items()
    }
    # A variant cannot represent an object with duplicate keys, so such values stay rescued.
    is_unpromoted = (
        f"_name NOT IN {format_in_list(inferred)} OR try_parse_json(_value) IS NULL"
    )
    remaining = f"map_filter({RESCUED}, (_name, _value) -> {is_unpromoted})"
    rescued_column = {RESCUED: f"CASE WHEN size({remaining}) > 0 THEN {remaining} END"}
    return [f"* EXCEPT ({RESCUED})", *alias_expressions(columns | rescued_column)]


def _infer_narrowest_types(
    values: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    type_expr = (
        f"IF({json_text.as_integer('value')} IS NULL, {json_type('value')}, 'integer')"
    )
    field_stats = summarize(
        values.selectExpr("*", f"{type_expr} AS kind"),
        [*by, "field_name"],
        filled_lines="count(kind)",
        data_type="""CASE count(kind)
            WHEN 0 THEN 'string'
            WHEN count_if(kind = 'integer') THEN 'bigint'
            WHEN count_if(kind IN ('integer', 'number')) THEN 'double'
            WHEN count_if(kind = 'boolean') THEN 'boolean'
            WHEN count_if(kind = 'array') THEN 'array'
            WHEN count_if(kind = 'object') THEN 'struct'
            ELSE 'string'
        END""",
        **measures,
    )
    return field_stats.select(*by, "field_name", "data_type", "filled_lines", *measures)


def apply_schema(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Replace the ``line`` column with one column per schema field, without data loss.

    A line that is not a single JSON object is preserved in ``_corrupt_record``. Values with type
    mismatches and undeclared fields are kept as raw JSON in the ``_rescued_data`` map. Most lines
    have neither, so only those that miss the fast path (``_odd``) are parsed field by field.
    """
    passthrough_columns = [quoted(name) for name in lines.columns if name != "line"]
    types = {name: FIELD_TYPES[dtype] for name, dtype in schema.items()}
    patterns = {name: field_type.usual for name, field_type in types.items()}
    extracted = compute_once(
        lines, {"_cut": extract_fields("line", patterns)}
    ).selectExpr(
        *passthrough_columns, "_cut", "CASE WHEN size(_cut) = 1 THEN line END AS _odd"
    )

    value = get_member_value("_name")
    fallback = f"array_prepend(transform(array{format_in_list(schema)}, _name -> {value}), NULL)"
    raw_values = with_json_members(extracted, "_odd").selectExpr(
        "*",
        f"IF(_odd IS NULL, _cut, {fallback}) AS _written",
        f"filter(array_distinct(_names), _name -> {_schema_mismatch_expr('_name', schema)}) AS _misfits",
    )
    fields = {
        name: types[name].read(f"_written[{index}]")
        for index, name in enumerate(types, 1)
    }
    rescued = f"map_from_arrays(_misfits, transform(_misfits, _name -> {value}))"
    return raw_values.selectExpr(
        *alias_expressions(fields),
        f"CASE WHEN _names IS NULL THEN _odd END AS {CORRUPT}",
        f"CASE WHEN size(_misfits) > 0 THEN {rescued} END AS {RESCUED}",
        *passthrough_columns,
    )


def _schema_mismatch_expr(name: str, schema: Mapping[str, str]) -> str:
    """Build a SQL predicate matching a non-null field that is undeclared or has the wrong type."""
    value = get_member_value(name)
    mismatch_cases = " ".join(
        f"WHEN {name} IN {format_in_list(field for field in schema if schema[field] == dtype)} "
        f"THEN {FIELD_TYPES[dtype].read(value)} IS NULL"
        for dtype in dict.fromkeys(schema.values())
    )
    return f"{value} != 'null' AND CASE {mismatch_cases} ELSE true END"


class SchemaStore:
    """The inferred schema of one feed, stored in a folder as versioned JSON files.

    Fields are only ever added, and their types only widen. ``declared`` fields are excluded.
    """

    def __init__(self, spark: SparkSession, folder: str, declared: Container[str]):
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self._declared = declared

    def read(self) -> dict[str, str]:
        """Return the latest schema, with fields in the order they were first seen."""
        versions = self._files.names(self._folder)
        return (
            self._files.read_json(f"{self._folder}/{versions[-1]}") if versions else {}
        )

    def extend(self, fields: Iterable[tuple[str, str]]) -> dict[str, str]:
        """Merge newly observed field names and types into the stored schema and return it."""
        current = self.read()
        versions = self._files.names(self._folder)
        widened = {name: widen_type(current.get(name), dtype) for name, dtype in fields}
        schema = current | {
            name: dtype for name, dtype in widened.items() if name not in self._declared
        }
        if schema != current or not versions:
            self._files.write_json(
                f"{self._folder}/{len(versions) + 1:06d}.json", schema
            )
        return schema
