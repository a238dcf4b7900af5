"""Parse CSV text stored in a column. Quotes in quoted fields are escaped by doubling; backslashes are literal.

``from_csv`` parses one record with a known field count and silently repairs malformed quoting. The
regexes here cover what it cannot: whole files, unknown field counts and strict record validation.
They use possessive quantifiers so that fields of any length match without recursion.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    when,
)

from shelfcast.functions.values import quote_identifier

# Spark CSV options for this dialect. Without charToEscapeQuoteEscaping, Spark drops NUL inside quotes.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_STRICT_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_LENIENT_FIELD = rf"(?>{_QUOTED}(?![^,])|[^,]*+)"
_FIELD_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"


def split_records(content: Column) -> Column:
    """Split file content into records on LF or CRLF, skipping blank lines and preserving quoted line breaks."""
    return regexp_extract_all(ltrim(content, lit("\N{BYTE ORDER MARK}")), lit(_RECORD))


def has_field_count(record: Column, n_fields: int, strict: bool) -> Column:
    """Check that a record has exactly ``n_fields`` fields. If ``strict``, also reject malformed quoting."""
    field_pattern = _STRICT_FIELD if strict else _LENIENT_FIELD
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}+\z")


def is_well_quoted(record: Column) -> Column:
    """Check that every field in a record is either fully quoted or contains no quotes."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    )


def parse_record(record: Column, field_names: Iterable[str]) -> Column:
    """Parse a record into a struct of unquoted, untrimmed string fields."""
    schema = ", ".join(f"{quote_identifier(name)} string" for name in field_names)
    return from_csv(record, schema, DIALECT)


def split_fields(record: Column) -> Column:
    """Split a record into any number of fields, preserving the original quoting."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_LENIENT_FIELD}),")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape the quotes inside them."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
