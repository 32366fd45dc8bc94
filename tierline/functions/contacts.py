"""Normalize phone numbers and email addresses for matching."""

from string import ascii_lowercase, ascii_uppercase


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def normalize_phone(phone: str, calling_code: str) -> str:
    """Normalize a phone number to ``+`` followed by 8 to 15 digits, or return null if invalid.

    The input is truncated at the first letter to drop extensions. A number without a ``+`` or ``00``
    prefix is treated as national: its trunk zero is removed and ``calling_code`` is prepended.
    """
    digits = extract_digits(f"regexp_extract({phone}, '^[^A-Za-z]*', 0)")
    international_number = f"""CASE
        WHEN startswith(ltrim({phone}), '+') THEN {digits}
        WHEN startswith({digits}, '00') THEN substr({digits}, 3)
        ELSE concat({calling_code}, regexp_replace({digits}, '^0', ''))
    END"""
    return rf"concat('+', regexp_substr({international_number}, r'^[1-9]\d{{7,14}}\z'))"


def comparable_email(email: str) -> str:
    """Trim an email address and lowercase its ASCII letters, or return null if it has no ``@``."""
    normalized = f"translate(trim({email}), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"CASE WHEN contains({email}, '@') THEN {normalized} END"


def comparable_phone(phone: str) -> str:
    """Return the digits of a phone number, or null if there are fewer than eight."""
    return rf"regexp_substr({extract_digits(phone)}, r'\d{{8,}}')"
