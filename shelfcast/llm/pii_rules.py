"""Rule-based PII detection, and extraction of candidate identifiers for classification by context."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# Regexes for the four PII kinds, written to avoid quadratic backtracking on any input.
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches colon-separated hex groups, digit groups, obfuscated emails, or any token with a digit or an at sign.
IDENTIFIER = re.compile(
    r"""(?<![\w@.%+/-])(?:
        (?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}\b
      | [+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++){0,8}(?![\w@]|[.%+/-]\w)
      | \w[\w.%+-]*+[ ]?[\[(]at[\])][ ]?[\w-]++(?:(?:\.|[ ]?[\[(]dot[\])][ ]?)[\w-]++)*+
      | (?=[\w.%+/-]*?[0-9@])\w[\w@.%+/-]*\w
    )""",
    re.VERBOSE,
)
IDENTIFIER_LENGTHS = range(6, 81)
MIN_IDENTIFIER_DIGITS = 2
AT_SIGNS = ("@", "[at]", "(at)")
NOT_DIGITS = re.compile("[^0-9]+")


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = NOT_DIGITS.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(NOT_DIGITS.sub("", match)) <= 15


def may_contain_identifiers(text: str) -> bool:
    """Check for a digit or at sign, as a cheap prefilter with no false negatives for the functions below."""
    return any(map(text.__contains__, [*string.digits, *AT_SIGNS]))


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that pass validation."""
    cursor = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, domain.end()
    for kind, regex, is_valid in (
        ("ip", IP_ADDRESS, _is_ip_address),
        ("card", CARD_NUMBER, _is_card_number),
        ("phone", PHONE_NUMBER, _is_phone_number),
    ):
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def find_identifier_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each candidate identifier, regardless of kind."""
    for match in IDENTIFIER.finditer(text):
        has_digits = len(NOT_DIGITS.sub("", match[0])) >= MIN_IDENTIFIER_DIGITS
        if len(match[0]) in IDENTIFIER_LENGTHS and (
            has_digits or any(sign in match[0] for sign in AT_SIGNS)
        ):
            yield match.span()
