"""Lenient decoding of ``application/x-www-form-urlencoded`` bodies, matching web server behavior."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

_STRAY_PERCENT = "%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD_BYTE = "%[Ee][Dd](?=%[ABab][0-9A-Fa-f])"


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``. Any other ``%`` is preserved, and invalid UTF-8 becomes U+FFFD."""
    # The web standard replaces each byte of an encoded surrogate; the JVM would emit a single replacement character.
    escaped = regexp_replace(
        regexp_replace(text, _SURROGATE_LEAD_BYTE, "%FF"), _STRAY_PERCENT, "%25"
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(
        replace(text, lit("+"), lit(" "))
    )


def pair_name(pair: Column) -> Column:
    """Return the decoded name before the first ``=``."""
    return form_decode(substring_index(pair, "=", 1))


def pair_value(pair: Column) -> Column:
    """Return the decoded value after the first ``=``, or an empty string if there is none."""
    return form_decode(substr(pair, length(substring_index(pair, "=", 1)) + 2))
