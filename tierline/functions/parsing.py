"""Parse raw strings into typed values. Invalid input yields null and never fails a job.

Spark's built-in casts are more permissive than the feed formats (``2025`` as a date, ``1d`` or ``inf``
as a number), so each value is validated before casting. Leading and trailing spaces are ignored.
"""

from tierline.functions.times import to_utc

ISO_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = (
    r"^ *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *\z"
)
DATE_PATTERN = rf"^ *{ISO_DAY_PATTERN}(?:[T ]|\z)"
TIMESTAMP_PATTERN = (
    rf"^ *{ISO_DAY_PATTERN}(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)? *\z"
)


def read_integer(text: str) -> str:
    """Parse an optionally signed 32-bit integer."""
    return (
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


def read_number(text: str) -> str:
    """Parse a double in decimal or scientific notation, or ``NaN``, ``Infinity`` or ``-Infinity``."""
    return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"


def read_date(text: str) -> str:
    """Parse a valid ``yyyy-mm-dd`` date, ignoring anything after a ``T`` or space separator."""
    return f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast(left(ltrim({text}), 10) AS DATE) END"


def read_time(text: str) -> str:
    """Parse an ISO date or timestamp and convert it to UTC. Assume UTC if there is no offset."""
    has_offset = f"substr(rtrim({text}), -6, 1) IN ('+', '-') AND contains({text}, ':')"
    return f"""CASE WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}' THEN
        IF({has_offset},
           {to_utc(f"try_cast({text} AS TIMESTAMP)")},
           try_cast({text} AS TIMESTAMP_NTZ))
    END"""


PARSERS_BY_TYPE = {
    "int": read_integer,
    "double": read_number,
    "date": read_date,
    "timestamp_ntz": read_time,
}


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"
