"""Strict parsing of strings into numbers and dates. Invalid input returns null.

Spark's built-in casts are too lenient for validation: they accept ``12d``, ``nan`` and ``2021-3``.
Each parser therefore validates the format before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit, split, try_to_date, when

from shelfcast.functions.values import finite

# Missing-value tokens in the regular feeds, and in files from spreadsheets and other programs.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")
COMMON_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("n/a", "nan", "-NaN", "-nan", "None", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Padding allowed around a number: spaces in files, any ASCII whitespace in user-entered requests.
SPACES = " "
WHITE_SPACE = r"\s"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}


def _matches_pattern(text: Column, pattern: str, padding: str) -> Column:
    return text.rlike(rf"\A{padding}*+{pattern}{padding}*+\z")


def is_not_missing(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check that the text is not a missing-value token."""
    # Unlike isin, this generates little code, which keeps wide parsing stages small enough to compile.
    return (
        ~array_contains(split(lit("\n".join(missing)), "\n"), text)
        if missing
        else text.isNotNull()
    )


def null_if_missing(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(is_not_missing(text, missing), text)


def parse_integer(text: Column, padding: str = SPACES) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return when(_matches_pattern(text, _INTEGER, padding), text.try_cast("bigint"))


def parse_decimal(text: Column, padding: str = SPACES) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return when(_matches_pattern(text, _DECIMAL, padding), finite(text))


def parse_float(text: Column) -> Column:
    """Parse an optionally signed decimal number of any magnitude, ``inf`` or ``infinity`` (case-insensitive)."""
    return when(
        _matches_pattern(text, f"(?:{_DECIMAL}|[+-]?(?i:inf|infinity))", SPACES),
        text.try_cast("double"),
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive)."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date as ``yyyy-MM-dd`` or with a Spark datetime ``pattern``, dropping any time component."""
    if pattern is not None:
        tokens = re.findall(r"y+|M+|d+|.", pattern)
        if not set(tokens) <= {*_DATE_PARTS, *"-/. "}:
            return try_to_date(text, pattern)
        date_regex = "".join(_DATE_PARTS.get(token, f"[{token}]") for token in tokens)
        return when(text.rlike(rf"\A{date_regex}\z"), try_to_date(text, pattern))
    return when(text.rlike(rf"\A{_DATE}(?:{_TIME})?\z"), text.try_cast("date"))


def parse_as(text: Column, data_type: str, padding: str = SPACES) -> Column:
    """Parse text as ``bigint``, ``double``, ``date`` or ``string``."""
    match data_type:
        case "bigint":
            return parse_integer(text, padding)
        case "double":
            return parse_decimal(text, padding)
        case "date":
            return parse_date(text)
        case "string":
            return text
    raise ValueError(
        f"Cannot parse text as {data_type!r}; use bigint, double, date or string"
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a CSV field as ``data_type``. Missing-value tokens become null, including in string fields."""
    return null_if_missing(text) if data_type == "string" else parse_as(text, data_type)
