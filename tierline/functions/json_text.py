"""Extract values from JSON while preserving their original text.

``from_json`` reformats numbers (``12.50`` becomes ``12.5``), ignores content after the first value
and cannot distinguish ``3`` from ``"3"`` in a string column. A raw layer must preserve all of this
information, so values are extracted verbatim in one of two ways:

* :func:`extract_fields` is a single-pass fast path for lines that contain only expected fields;
* :func:`with_json_members` accepts any text and relies on Spark's parser to recognize objects.

Throughout this module, ``value`` refers to the raw JSON text of an extracted value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tierline.functions.sql import compute_once, literal, with_columns


def _comma_separated_pattern(item: str) -> str:
    return rf" *+(?:{item} *+(?:, *+{item} *+)*+)?"


# Patterns for the JSON values found in typical records.
STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
SHORT_INTEGER = r"-?(?:0|[1-9]\d{0,17})"
BOOLEAN = "true|false"
SCALAR = f"(?:{STRING}|{NUMBER}|{BOOLEAN}|null)"
STRING_ARRAY = rf"\[{_comma_separated_pattern(STRING)}\]"
FLAT_ARRAY = rf"\[{_comma_separated_pattern(SCALAR)}\]"
FLAT_OBJECT = rf"\{{{_comma_separated_pattern(f'{STRING} *+: *+{SCALAR}')}\}}"

WHITESPACE = r"[ \t\r\n]*+"
MEMBER_NAME = f"{WHITESPACE}{STRING}{WHITESPACE}:{WHITESPACE}"

# Both patterns assume Spark's parser has accepted the object. They match a field with at most one
# level of nesting, and the text up to and including the next unquoted comma or bracket.
FLAT_MEMBER = (
    rf"\G(?:,|^{WHITESPACE}\{{){MEMBER_NAME}"
    rf"({STRING}|[-+.\w]++|{FLAT_ARRAY}|{FLAT_OBJECT}){WHITESPACE}(?=,|\}}{WHITESPACE}\z)"
)
DELIMITED_SEGMENT = rf'\G(?:[^"\x27\[\]{{}},]++|{STRING})*+[\[\]{{}},]'

EMPTY_OBJECT = rf"^{WHITESPACE}\{{{WHITESPACE}\}}{WHITESPACE}\z"
ANCHORED_STRING_ARRAY = rf"^\[(?:{WHITESPACE}{STRING}{WHITESPACE},?)*+{WHITESPACE}\]\z"


def extract_fields(line: str, patterns: Mapping[str, str]) -> str:
    """Extract the values of the fields named in ``patterns`` into an array, starting at index 1.

    Missing fields yield empty strings. If the line is not an object with only these fields, each
    null or matching its pattern, the array contains only the original line.
    """
    field_pattern = "|".join(
        rf'\Q{name}\E" *+: *+({pattern}|null)' for name, pattern in patterns.items()
    )
    object_pattern = (
        rf'^\{{(?: *+"(?:{field_pattern}) *+(?:,(?= *+")|(?=\}})))*+\}} *+\z'
    )
    replacement = "".join(rf"\n${group}" for group in range(1, len(patterns) + 1))
    return rf"split(regexp_replace({line}, {literal(object_pattern)}, '{replacement}'), '\n')"


def with_json_members(df: DataFrame, text: str) -> DataFrame:
    """Add parallel ``_names`` and ``_values`` array columns for the JSON object in ``text``.

    ``_names`` is null unless the text is exactly one object. Both arrays are reversed so that a
    lookup returns the last occurrence of a duplicate key.
    """
    flat_members_df = compute_once(
        df,
        {
            "_names": f"reverse(json_object_keys({text}))",
            "_values": f"regexp_extract_all({text}, r'{FLAT_MEMBER}', 1)",
        },
    )
    values = f"reverse(IF(size(_values) < size(_names), {_extract_nested_values(text)}, _values))"
    members_df = compute_once(flat_members_df, {"_values": values})
    is_empty = f"{text} RLIKE r'{EMPTY_OBJECT}'"
    is_valid_object = (
        f"size(_names) = size(_values) AND (size(_names) > 0 OR {is_empty})"
    )
    return with_columns(
        members_df, {"_names": f"CASE WHEN {is_valid_object} THEN _names END"}
    )


def _extract_nested_values(text: str) -> str:
    """Extract an object's values, however deeply nested, or return null if there is trailing content.

    A single pass over the commas and brackets records the offsets of the top-level delimiters.
    """
    depth_delta = "IF(endswith(_part, ','), 0, IF(endswith(_part, '[') OR endswith(_part, '{'), 1, -1))"
    end_offset = "_walk.end + octet_length(_part)"
    is_boundary = f"_walk.depth = 0 OR _walk.depth = 1 AND {depth_delta} < 1"
    field = f"string(substr(binary({text}), _walk.cuts[_no] + 1, _cut - _walk.cuts[_no] - 1))"
    byte_length = rf"octet_length(trim(TRAILING ' \t\r\n' FROM {text}))"
    return rf"""aggregate(
        regexp_extract_all({text}, r'{DELIMITED_SEGMENT}', 0),
        struct(0 AS depth, 0 AS end, CAST(array() AS array<int>) AS cuts),
        (_walk, _part) -> struct(
            IF(_walk.depth + {depth_delta} > 0, _walk.depth + {depth_delta}, NULL) AS depth,
            {end_offset} AS end,
            IF({is_boundary}, concat(_walk.cuts, array({end_offset})), _walk.cuts) AS cuts),
        _walk -> CASE WHEN _walk.depth IS NULL AND array_max(_walk.cuts) = {byte_length} THEN transform(
            slice(_walk.cuts, 2, size(_walk.cuts)),
            (_cut, _no) -> btrim(regexp_replace({field}, r'^{MEMBER_NAME}', ''), ' \t\r\n')) END)"""


def get_member_value(name: str) -> str:
    """Look up a field by the SQL expression ``name``; null if absent. Requires :func:`with_json_members`."""
    return f"get(_values, CAST(array_position(_names, {name}) AS INT) - 1)"


def json_type(value: str) -> str:
    """Return 'string', 'number', 'boolean', 'array' or 'object', or null for a null or missing value."""
    return f"""CASE
        WHEN {value} IS NULL OR {value} = 'null' THEN NULL
        WHEN startswith({value}, '"') THEN 'string'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        ELSE 'number'
    END"""


def as_string(value: str) -> str:
    """Decode a JSON string, or return null for any other value."""
    return f"""CASE WHEN startswith({value}, '"') THEN
        IF(contains({value}, r'\\'),
           get_json_object(concat('[', {value}, ']'), '$[0]'),
           btrim({value}, '"'))
    END"""


def as_text(value: str) -> str:
    """Decode a JSON string, or return the raw text of any other non-null value."""
    return f"coalesce({as_string(value)}, CASE WHEN {value} NOT IN ('', 'null') THEN {value} END)"


def as_integer(value: str) -> str:
    """Parse a 64-bit integer with no decimal point or exponent, or return null for any other value."""
    return rf"CASE WHEN {value} RLIKE r'^-?\d+\z' THEN try_cast({value} AS BIGINT) END"


def as_number(value: str) -> str:
    """Parse a JSON number as a double, or return null for any other value."""
    return rf"CASE WHEN {value} RLIKE r'^[-\d]' THEN try_cast({value} AS DOUBLE) END"


def as_boolean(value: str) -> str:
    """Parse a JSON boolean, or return null for any other value."""
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_string_list(value: str) -> str:
    """Parse a JSON array containing only strings, or return null for any other value."""
    return f"CASE WHEN {value} RLIKE r'{ANCHORED_STRING_ARRAY}' THEN from_json({value}, 'array<string>') END"


def as_array_text(value: str) -> str:
    """Return the raw text of a JSON array, or null for any other value."""
    return f"CASE WHEN startswith({value}, '[') THEN {value} END"


def as_object_text(value: str) -> str:
    """Return the raw text of a JSON object, or null for any other value."""
    return f"CASE WHEN startswith({value}, '{{') THEN {value} END"
