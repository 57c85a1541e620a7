"""Parsers that expand an anchor match to the surrounding PII span and validate it.

Each parser takes the text, the anchor's ``start`` and ``end`` offsets, and a ``floor`` that limits
backward scanning: the end of the last span it parsed. It returns the newly parsed span, if any.
No parser therefore reads a character more than a few times, so a scan runs in linear time.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

from formtally.llm import identifiers


class ParseResult(NamedTuple):
    """A candidate span that matches a PII type's format, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]

# Scan limit for an address on either side of its anchor, and for an identifier after its keyword.
MAX_SCAN_CHARS = 128

_LOCAL_PART_SYMBOLS = "._%+-"
_LOCAL_PART_CHARS = frozenset(
    string.ascii_letters + string.digits + _LOCAL_PART_SYMBOLS
)
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?)"
_OBFUSCATED_DOMAIN = re.compile(
    rf" ?(?:[^\W_][\w-]*+{_OBFUSCATED_DOT})+[^\W\d_]{{2,}}\b", re.IGNORECASE
)
_USER_INFO = re.compile(r"[\w.~%!$&*+=:-]++(?=@[\w\[])", re.ASCII)

_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]*[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_MAC_ADDRESS = re.compile(r"(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}")

# Text allowed between a keyword and its identifier, as in "account no.: " or "passport number is ".
_KEYWORD_SEPARATOR = re.compile(
    r"(?:[\s:#=.\"'№_-]|(?<![a-z])(?:number|num|no|nr|is)(?![a-z]))*+", re.I
)
DIGIT_GROUP = re.compile(r"[ .-]?\(?([0-9]++)(?!\w)(?:\)(?=[ -]?[0-9]))?")
CODE_GROUP = re.compile(r"[ -]?([A-Z0-9]++)(?!\w)")

_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_UNIT_AND_TOWN = re.compile(
    r"\b(?:\.?,? (?:Apt\.?|Suite|Unit|#) ?[0-9]\w*)?"
    r"(?:\.?,(?: [A-Z][\w.'-]*){1,3},? [A-Z]{2} [0-9]{5}(?:-[0-9]{4})?\b)?"
)


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email around an at-sign: an ASCII local part and a domain of two or more labels."""
    domain = _DOMAIN.match(text, end)
    span_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    return (
        ParseResult(span_start, domain.end()) if domain and span_start < start else None
    )


def written_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an internationalized email, or one whose at-sign or dots are spelled out or escaped."""
    domain = _OBFUSCATED_DOMAIN.match(text, end, end + 2 * MAX_SCAN_CHARS)
    allows_space = text[end - 1] in ")]}"
    if not domain or (domain[0].startswith(" ") and not allows_space):
        return None
    local_end = start - (allows_space and text[start - 1 : start] == " ")
    span_start = _expand_left(
        text,
        local_end,
        max(floor, local_end - MAX_SCAN_CHARS),
        lambda ch: ch.isalnum() or ch in _LOCAL_PART_SYMBOLS,
    )
    ascii_email = email(text, start, end, floor) if text[start] == "@" else None
    is_duplicate = (
        ascii_email is not None
        and ascii_email.start <= span_start
        and ascii_email.end >= domain.end()
    )
    return (
        ParseResult(span_start, domain.end(), not is_duplicate)
        if span_start < local_end
        else None
    )


def login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the userinfo (username and optional password) between a URL's scheme and host."""
    user_info = _USER_INFO.match(text, end)
    return user_info and ParseResult(*user_info.span())


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse up to four dot-separated numbers from a digit anchor and validate them as IPv4."""
    match = _DOTTED_NUMBERS.match(text, start)
    return ParseResult(
        *match.span(), match[0].count(".") == 3 and identifiers.is_ipv4(match[0])
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number from a digit anchor: all groups separated by one space or hyphen."""
    match = _DIGIT_GROUPS.match(text, start)
    return ParseResult(*match.span(), identifiers.is_card(_NOT_DIGIT.sub("", match[0])))


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number that starts with a plus sign and a digit, allowing separators."""
    match = _PHONE_DIGITS.match(text, start + 1)
    return ParseResult(start, match.end(), 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15)


def device_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 or MAC address around a colon. Adjacent letters or digits make it invalid."""
    span_start = _expand_left(text, start, floor, string.hexdigits.__contains__)
    match = _HEX_GROUPS.match(text, span_start)
    address = match[0] if match[0].endswith("::") else match[0].removesuffix(":")
    span_end = span_start + len(address)
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    is_mac = _MAC_ADDRESS.fullmatch(address) is not None
    has_valid_format = address.count(":") > 2 and (
        is_mac or identifiers.is_ipv6(address)
    )
    return ParseResult(span_start, span_end, is_delimited and has_valid_format)


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a house number, street name and any unit and town around a suffix like " Street"."""
    unit_and_town = text[start + 1].isupper() and _UNIT_AND_TOWN.match(
        text, end, end + MAX_SCAN_CHARS
    )
    house_and_street = unit_and_town and _HOUSE_AND_STREET.search(
        text, max(floor, start - MAX_SCAN_CHARS), start
    )
    return (
        ParseResult(house_and_street.start(), unit_and_town.end())
        if house_and_street
        else None
    )


def after_cue(group: re.Pattern, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for the longest valid identifier made of ``group`` matches after a keyword."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        if text[start - 1 : start].isalnum() or text[end : end + 1].isalpha():
            return None
        span_start = pos = _KEYWORD_SEPARATOR.match(
            text, end, end + MAX_SCAN_CHARS
        ).end()
        candidate, result = "", None
        while (
            match := group.match(text, pos)
        ) and match.end() - span_start <= MAX_SCAN_CHARS:
            candidate, pos = candidate + match[1], match.end()
            if is_valid(candidate):
                result = ParseResult(span_start, pos)
        return result

    return parse


def _expand_left(
    text: str, start: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while start > floor and predicate(text[start - 1]):
        start -= 1
    return start
