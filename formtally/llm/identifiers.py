"""Checksum and range validation for account numbers, personal identifiers and IP addresses."""

import ipaddress
from itertools import cycle

_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Checksum weights for US bank routing numbers and (right-aligned) for Russian taxpayer numbers.
_ROUTING_WEIGHTS = (3, 7, 1)
_TAXPAYER_WEIGHTS = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)


def is_card(digits: str) -> bool:
    """Check for a payment card number: 12 to 19 digits with a valid Luhn checksum."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(code: str) -> bool:
    """Check for a country code, two check digits and an account that pass mod-97 (ISO 13616)."""
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def is_routing_number(digits: str) -> bool:
    """Check for a US routing number: nine digits whose weighted sum is divisible by 10."""
    weighted = (
        int(digit) * weight for digit, weight in zip(digits, cycle(_ROUTING_WEIGHTS))
    )
    return len(digits) == 9 and sum(weighted) % 10 == 0


def is_social_security_number(digits: str) -> bool:
    """Check for a US SSN: nine digits with area, group and serial numbers in valid ranges."""
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return len(digits) == 9 and is_issuable


def is_personal_taxpayer_number(digits: str) -> bool:
    """Check for a Russian personal INN: twelve digits, including two valid check digits."""

    def compute_check_digit(payload: str) -> str:
        weights = _TAXPAYER_WEIGHTS[-len(payload) :]
        return str(
            sum(int(digit) * weight for digit, weight in zip(payload, weights))
            % 11
            % 10
        )

    return len(digits) == 12 and all(
        compute_check_digit(digits[:pos]) == digits[pos] for pos in (10, 11)
    )


def is_ipv4(address: str) -> bool:
    """Check that every dot-separated octet is at most 255, ignoring leading zeros."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def is_ipv6(address: str) -> bool:
    """Check for a valid IPv6 address that has at least three explicit groups, not all letters.

    This avoids false positives in source code, such as ``a::b`` or ``[1::2]``.
    """
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return (
        sum(map(bool, address.split(":"))) >= 3
        and not address.replace(":", "").isalpha()
    )
