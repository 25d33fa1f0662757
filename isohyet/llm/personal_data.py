"""Regex-based detection of personal data (PII): email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalise_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalise_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if len(octets) == 4
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return None if luhn_sum % 10 else digits


def _normalise_phone(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 9 <= len(digits) <= 15 else None


# Maps each kind to a required substring, a regex, and a function that validates and normalises a match.
# The first two regexes also consume incomplete matches, to avoid rescanning a long prefix from every character.
PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        _normalise_email,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]+){3})?"), _normalise_ip),
    "card": ("", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _normalise_card),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _normalise_phone),
}
KINDS = list(PATTERNS)
_PREFILTER_PATTERN = re.compile("[0-9@]")


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield the valid, leftmost non-overlapping matches of each kind. Matches of different kinds may overlap."""
    if not _PREFILTER_PATTERN.search(text):
        return
    for kind, (required_substring, pattern, normalise) in PATTERNS.items():
        for match in pattern.finditer(text) if required_substring in text else ():
            if value := normalise(match[0]):
                yield Mention(kind, *match.span(), value)
