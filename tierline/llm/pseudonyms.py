"""Replace PII with keyed, format-preserving pseudonyms.

A card number maps to another that passes the Luhn check, a date to another valid date, an address
to another address. The mapping is deterministic, so values stay linked across documents without a
lookup table. It runs as a single projection of built-in functions, without a shuffle.

The query plan contains a digest of the secret, so protect plans and event logs like the secret.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.feistel import FeistelCipher, let
from tierline.llm.frames import with_struct_fields

# The years 1900 to 2099 have 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)


def pseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize the PII in ``text`` and list the type of each replaced value in ``pii_kinds``.

    :data:`PII_TYPES` defines what is replaced. Numbers and dates that fail validation are left
    unchanged, as is all other content, and text length is preserved. Null text stays null; null
    and empty texts get an empty ``pii_kinds``. Rows are processed independently, regardless of
    length or duplicates. Other columns pass through, but an existing ``pii_kinds`` is overwritten.
    Empty input returns no rows.
    """
    return with_struct_fields(
        documents, _replace_pii(F.col("text"), FeistelCipher(secret))
    )


def reidentify(documents: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same secret."""
    return with_struct_fields(
        documents, _replace_pii(F.col("text"), FeistelCipher(secret, inverse=True))
    )


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    pii_pattern = (
        "(?<![A-Za-z0-9])(?:"
        + "|".join(pii_type.pattern for pii_type in PII_TYPES)
        + ")"
    )

    def mask_candidate(candidate: Column) -> Column:
        cases = F
        for pii_type in PII_TYPES:
            pseudonym = pii_type.mask(candidate, cipher)
            replacement = F.struct(
                F.lit(pii_type.name).alias("kind"), pseudonym.alias("new")
            )
            cases = cases.when(
                candidate.rlike(rf"\A(?:{pii_type.pattern})\z"), replacement
            )
        return F.struct(candidate.alias("old"), cases.alias("masked"))

    def rebuild_text(matches: Column) -> Column:
        values = F.transform(
            matches, lambda match: F.coalesce(match.masked.new, match.old)
        )
        segments = F.zip_with(
            F.split(text, pii_pattern), values, lambda a, b: F.concat_ws("", a, b)
        )
        pii_types = F.filter(matches.masked, lambda masked: masked.new.isNotNull()).kind
        rewritten = F.when(F.size(pii_types) > 0, F.array_join(segments, "")).otherwise(
            text
        )
        return F.struct(rewritten.alias("text"), pii_types.alias("pii_kinds"))

    candidates = F.regexp_extract_all(F.ifnull(text, F.lit("")), F.lit(pii_pattern), 0)
    return let(F.transform(candidates, mask_candidate), rebuild_text)


def _split_characters(text: Column) -> Column:
    return F.split(text, "")


def _permute_alphanumerics(text: Column, cipher: FeistelCipher, domain: str) -> Column:
    """Permute ASCII letters and digits within their classes, independent of case and punctuation."""
    chars = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]"), 0)

    def get_ascii_base(char: Column) -> Column:
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    digits = F.transform(chars, lambda char: F.ascii(char) - get_ascii_base(char))
    radices = F.transform(chars, lambda char: F.when(char <= "9", 10).otherwise(26))
    permuted = cipher.permute(digits, radices, domain)
    new_chars = F.zip_with(
        chars, permuted, lambda char, digit: F.char(get_ascii_base(char) + digit)
    )
    separators = F.split(text, "[A-Za-z0-9]")
    return F.array_join(
        F.zip_with(separators, new_chars, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _permute_between(
    prefix: str, suffix: str, domain: str, text: Column, cipher: FeistelCipher
) -> Column:
    """Permute the text between the matches of the ``prefix`` and ``suffix`` patterns."""
    parts = [
        F.regexp_extract(text, rf"\A({prefix})(.*?)({suffix})\z", group)
        for group in (1, 2, 3)
    ]
    return F.concat(
        parts[0], _permute_alphanumerics(parts[1], cipher, domain), parts[2]
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    digits = _split_characters(F.reverse(F.regexp_replace(payload, r"\D", ""))).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        digits, lambda n, i: F.when(i % 2 == 0, doubled[n]).otherwise(n)
    )
    check_digit = F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), 10
    )
    return F.concat(payload, check_digit.cast("string"))


def _mask_card_number(text: Column, cipher: FeistelCipher) -> Column:
    masked = let(_permute_between(".", ".", "card", text, cipher), _with_luhn_digit)
    return F.when(_with_luhn_digit(text) == text, masked)


def _with_iban_check_digits(iban: Column) -> Column:
    """Return the IBAN with its ISO 7064 check digits recomputed."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    chars = _split_characters(
        F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
    )
    values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _mask_iban(text: Column, cipher: FeistelCipher) -> Column:
    masked = let(
        _permute_between(".{4}", "", "iban", text, cipher), _with_iban_check_digits
    )
    return F.when(_with_iban_check_digits(text) == text, masked)


def _mask_ssn(text: Column, cipher: FeistelCipher) -> Column:
    """Mask a valid SSN: area 001 to 899 excluding 666, with a non-zero group and serial."""
    area, group, serial = (F.split(text, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, let(cipher.permute(digits, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _mask_ip_address(text: Column, cipher: FeistelCipher) -> Column:
    """Mask an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(text, r"\.")
    minimums = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    digits = F.zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low)
    in_range = F.zip_with(
        digits, radices, lambda digit, radix: digit.between(0, radix - 1)
    )
    new_octets = F.zip_with(
        cipher.permute(digits, radices, "ip"), minimums, lambda n, low: n + low
    )
    return F.when(
        F.array_min(in_range), F.array_join(new_octets.cast("array<string>"), ".")
    )


def _mask_date(date_format: str, text: Column, cipher: FeistelCipher) -> Column:
    """Mask a date, mapping the same day to the same pseudonymous day in every format."""
    high_radix, low_radix = DAY_RADICES
    day_offset = F.datediff(F.try_to_date(text, date_format), F.lit(FIRST_DAY))
    digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
    permuted = cipher.permute(digits, F.lit(list(DAY_RADICES)), "date")
    new_date = F.date_add(
        F.lit(FIRST_DAY), let(permuted, lambda n: n[0] * low_radix + n[1]).cast("int")
    )
    return F.when(day_offset.isNotNull(), F.date_format(new_date, date_format))


class PiiKind(NamedTuple):
    """A PII type. ``mask`` returns the pseudonym for a match, or null if the match is invalid."""

    name: str
    pattern: str
    mask: Callable[[Column, FeistelCipher], Column]


# Regex patterns for each PII type.
END_BOUNDARY = "(?![A-Za-z0-9])"
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
IBAN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"
IP_ADDRESS = r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"
YEAR = r"(?:19|20)\d\d"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
US_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
INTERNATIONAL_PHONE = r"\+\d(?:[ ()-]{0,2}\d){7,14}"
CALLING_CODE = r"(?:\+\d{1,3}(?!\d)|\+\d)?"
SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?:=["']?|["']? ?[=:] ?["'])"""
)
KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_)"

# If two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiKind(
        "email",
        EMAIL + END_BOUNDARY,
        partial(_permute_between, "", r"\.[A-Za-z]+", "email"),
    ),
    PiiKind("card", CARD + END_BOUNDARY, _mask_card_number),
    PiiKind("iban", IBAN + END_BOUNDARY, _mask_iban),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}" + END_BOUNDARY, _mask_ssn),
    PiiKind("ip_address", IP_ADDRESS + END_BOUNDARY, _mask_ip_address),
    PiiKind("date", rf"{YEAR}-{MONTH}-{DAY}(?!\d)", partial(_mask_date, "yyyy-MM-dd")),
    PiiKind(
        "date",
        rf"{DAY}\.{MONTH}\.{YEAR}{END_BOUNDARY}",
        partial(_mask_date, "dd.MM.yyyy"),
    ),
    PiiKind(
        "date",
        rf"{MONTH}/{DAY}/{YEAR}{END_BOUNDARY}",
        partial(_mask_date, "MM/dd/yyyy"),
    ),
    PiiKind(
        "phone",
        f"(?:{US_PHONE}|{INTERNATIONAL_PHONE}){END_BOUNDARY}",
        partial(_permute_between, CALLING_CODE, "", "phone"),
    ),
    PiiKind(
        "credential",
        rf"{KEY_PREFIX}[A-Za-z0-9]{{16,}}+|{SECRET_ASSIGNMENT}[\w+/-]{{8,}}+",
        partial(
            _permute_between, f"{KEY_PREFIX}|{SECRET_ASSIGNMENT}", "", "credential"
        ),
    ),
)
