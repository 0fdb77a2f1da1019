"""Regex-based PII detection: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume incomplete addresses to avoid quadratic rescanning.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*(?:(?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTETS_PATTERN = re.compile(r"\.".join(["0*([1-9][0-9]{0,2}|0)"] * 4))
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def iter_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches that pass validation, grouped by PII kind."""
    detectors = {
        "email": ("@", _EMAIL_PATTERN, lambda value: "@" in value),
        "ip": (".", _IP_PATTERN, is_ip_address),
        "card": (
            "",
            _CARD_PATTERN,
            lambda value: is_card_number(extract_digits(value)),
        ),
        "phone": (
            "+",
            _PHONE_PATTERN,
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    for kind, (required_char, pattern, is_valid) in detectors.items():
        if required_char in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NON_DIGIT_PATTERN.sub("", text)


def is_ip_address(text: str) -> bool:
    """Return whether ``text`` is an IPv4 address: four dot-separated octets of at most 255."""
    octets = _OCTETS_PATTERN.fullmatch(text)
    return bool(octets) and max(map(int, octets.groups())) <= 255


def is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
