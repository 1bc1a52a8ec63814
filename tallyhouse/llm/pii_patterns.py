"""Rule-based PII detection using regex patterns and checksums. Offsets are in code points."""

from __future__ import annotations

from typing import NamedTuple

import regex

# (*SKIP) avoids quadratic backtracking on long alphanumeric runs without changing what matches.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(_PATTERNS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, checksum: bool = True) -> list[Span]:
    """Return the valid leftmost matches of each PII kind. Spans of different kinds may overlap.

    IP octets must be at most 255, card numbers must have 13 to 19 digits, and phone numbers 9 to
    15. With ``checksum``, cards must also pass the Luhn check. Invalid matches are not rescanned.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0], checksum)
    ]


def _is_valid(kind: str, matched_text: str, checksum: bool) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in matched_text.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "card":
        return 13 <= len(digits) <= 19 and (not checksum or _luhn_sum(digits) % 10 == 0)
    return kind == "email" or 9 <= len(digits) <= 15


def _luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
