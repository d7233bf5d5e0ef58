"""Rule-based detection of base PII spans and generation of candidate spans for the classifier."""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_ip(value: str) -> bool:
    if ":" not in value:
        return all(
            re.fullmatch("0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})", octet)
            for octet in value.split(".")
        )
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


# Checksum, range or suffix validation for each PII kind.
VALIDATORS = {
    "email": lambda value: bool(
        re.search(r"(?:\.|dot[\])}] ?)[^\W\d_]{2,}$", value, re.IGNORECASE)
    ),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "ssn": lambda value: bool(
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value))
    ),
    "iban": lambda value: iban_remainder(value) == 1,
}

# The leading assertions and possessive quantifiers do not affect the matches. They keep the search linear on long runs.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_LOOSE_PATTERNS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[({]at[\])}] ?)[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)*",
        re.IGNORECASE,
    ),
    "ip": re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
}
_NUMBER_FIELD = re.compile(r"[+(]{0,2}[0-9](?:[0-9()./-]*[0-9])?\)?")
_MAX_FIELDS = 6
# Every span contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({]at[\])}]|:[a-f]*:"


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind. Matches that fail validation are dropped entirely."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if kind == "email" or VALIDATORS[kind](match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and the same range may appear under several kinds."""
    for kind, pattern in _LOOSE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for start, end, n_digits in _iter_number_spans(text):
        format_checks = {
            "ip": 4 <= n_digits <= 12 and text.count(".", start, end) == 3,
            "card": 13 <= n_digits <= 19,
            "phone": 7 <= n_digits <= 15,
            "ssn": n_digits == 9,
        }
        yield from (
            Span(kind, start, end)
            for kind, is_match in format_checks.items()
            if is_match
        )


def _iter_number_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, n_digits)`` for each run of up to ``_MAX_FIELDS`` numbers separated by single spaces.

    Shorter runs within a longer one are included so that adjacent values can be detected separately.
    """
    window = deque(maxlen=_MAX_FIELDS)
    previous_end = 0
    for field in _NUMBER_FIELD.finditer(text):
        if text[previous_end : field.start()] != " ":
            window.clear()
        window.appendleft((field.start(), len(extract_digits(field[0]))))
        previous_end = field.end()
        end = field.end() - field[0].endswith(")")
        n_digits = 0
        for start, n_field_digits in window:
            n_digits += n_field_digits
            has_unclosed_paren = text[start] == "(" and text.count(
                "(", start, end
            ) > text.count(")", start, end)
            yield start + has_unclosed_paren, end, n_digits
