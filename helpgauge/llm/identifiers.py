"""Parsers that expand an anchor match into a candidate personal identifier (PII) and validate it.

A parser takes the text, the anchor's start and end offsets, and the end offset of the previous
candidate of the same kind. It returns the candidate at the anchor, if any, and only scans
characters that could be part of that candidate.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Candidate(NamedTuple):
    start: int
    end: int
    valid: bool


Parser = Callable[[str, int, int, int], Candidate | None]


class IdentifierKind(NamedTuple):
    """A kind of identifier. Anchors are lowercase and are matched ignoring ASCII case."""

    name: str
    anchors: tuple[str, ...]
    parse: Parser


_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_HEX_GROUP_CHARACTERS = frozenset(string.hexdigits + ":")

_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_PATTERN = re.compile(r"(?<!\w)(?:[0-9A-Fa-f]++|::|:(?=[0-9A-Fa-f]))++\w*+")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Text allowed between a keyword and its value, as in "account no.: 123".
_KEYWORD_SUFFIX_PATTERN = (
    r"(?i:\.? ?(?:number|no\b\.?|id\b)?(?: is\b)?)[ :=#]{0,3}(?<![A-Za-z])"
)


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(filter(_DIGITS.__contains__, value))


def _find_run_start(text: str, end: int, floor: int, characters: frozenset[str]) -> int:
    start = end
    while start > floor and text[start - 1] in characters:
        start -= 1
    return start


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    local_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARACTERS)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (
        Candidate(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _make_pattern_parser(
    pattern: re.Pattern,
    is_valid: Callable[[str], bool],
    leading: frozenset[str] = frozenset(),
) -> Parser:
    """Build a parser for a value that contains its anchor, after any run of `leading` characters."""

    def parse(text: str, start: int, _: int, floor: int) -> Candidate | None:
        match = pattern.match(text, _find_run_start(text, start, floor, leading))
        return match and Candidate(*match.span(), is_valid(match[0]))

    return parse


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _IPV6_PATTERN.match(
        text, _find_run_start(text, start, floor, _HEX_GROUP_CHARACTERS)
    )
    if not match:
        return Candidate(start, end, False)
    return Candidate(*match.span(), _is_ipv6(match[0]))


def _make_keyword_parser(
    value: str,
    is_valid: Callable[[str], bool] = bool,
    link: str = _KEYWORD_SUFFIX_PATTERN,
) -> Parser:
    """Build a parser for a value that follows its anchor. The anchor must start a word."""
    pattern = re.compile(f"{link}({value})")

    def parse(text: str, start: int, end: int, _: int) -> Candidate | None:
        match = (
            None
            if text[max(start - 1, 0) : start].isalnum()
            else pattern.match(text, end)
        )
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return parse


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups; fewer are common in source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_URL_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
)

IDENTIFIER_KINDS = (
    IdentifierKind("email", ("@",), _parse_email),
    IdentifierKind(
        "ip",
        tuple(f".{digit}" for digit in string.digits),
        _make_pattern_parser(_IPV4_PATTERN, _is_ipv4, leading=_DIGITS),
    ),
    IdentifierKind(
        "card",
        tuple(string.digits),
        _make_pattern_parser(_DIGIT_SEQUENCE_PATTERN, _is_card),
    ),
    IdentifierKind(
        "phone",
        ("+",),
        _make_pattern_parser(
            _INTERNATIONAL_PHONE_PATTERN, _make_digit_count_validator(8, 15)
        ),
    ),
    IdentifierKind("masked_email", ("[at]", "(at)", " [at] ", " (at) "), _parse_email),
    IdentifierKind("ipv6", (":",), _parse_ipv6),
    IdentifierKind(
        "url_login",
        tuple(f"{scheme}://" for scheme in _URL_SCHEMES),
        _make_keyword_parser(r"[^\s/?#@]++(?=@[\w\[])", link=""),
    ),
    IdentifierKind(
        "local_phone",
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]\b", _make_digit_count_validator(7, 15)
        ),
    ),
    IdentifierKind(
        "iban",
        ("iban",),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _is_iban
        ),
    ),
    IdentifierKind(
        "account",
        ("account", "acct"),
        _make_keyword_parser(
            r"[0-9](?:[ -]?[0-9])++\b", _make_digit_count_validator(6, 19)
        ),
    ),
    IdentifierKind(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b", _is_ssn),
    ),
)
