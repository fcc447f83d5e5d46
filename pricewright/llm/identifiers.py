"""Detect fixed-format PII and other identifier-like strings in a text.

All searches run in linear time, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Label for a negative example: a string that fully matches a base format but fails validation.
LOOK_ALIKE = "look-alike"

# Base formats. Emails are matched from the "@", then extended left to include the local part.
_EMAIL_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_NUMERIC_SEQUENCE = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_IDENTIFIER_REST = re.compile(
    r"[0-9@](?:[0-9]|[ ()-]{1,2}(?=[0-9]))*+(?:[.:/%+-]{0,2}+[\w@])*+"
)
_IDENTIFIER_START = _EMAIL_LOCAL | {"("}
_WORD = re.compile(r"[^\W\d_]+")

_MIN_IDENTIFIER_LENGTH = 6
_MIN_IDENTIFIER_DIGITS = 4
_CONTEXT_CHARACTERS = 60


class Span(NamedTuple):
    """The code point range [`start`, `end`). `kind` is None for unclassified candidates."""

    kind: str | None
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return base format matches, their look-alikes, and candidates that overlap neither."""
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans = [*_find_email_spans(text), *_find_numeric_spans(text)]
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return spans + [
        span
        for span in _find_candidate_spans(text)
        if 1 not in mask[span.start : span.end]
    ]


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the word patterns around a span, e.g. "call me _", "me _ today" and "_ today or"."""
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
        "\n"
    )[2]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _WORD.findall(before.lower())
    right = _WORD.findall(after.lower())
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if len(left) >= n_left and len(right) >= n_right
    ]


def _extend_left(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _find_email_spans(text: str) -> Iterator[Span]:
    end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = _extend_left(text, domain.start(), end, _EMAIL_LOCAL)
        if start < domain.start():
            end = domain.end()
            yield Span("email", start, end)


def _find_numeric_spans(text: str) -> Iterator[Span]:
    for sequence in _NUMERIC_SEQUENCE.finditer(text):
        for match in _IP.finditer(text, *sequence.span()):
            octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
            is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            yield Span("ip" if is_valid else LOOK_ALIKE, *match.span())
        for match in _CARD.finditer(text, *sequence.span()):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19:
                yield Span(
                    "card" if _passes_luhn(digits) else LOOK_ALIKE, *match.span()
                )
        for match in _PHONE.finditer(text, *sequence.span()):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span())


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _find_candidate_spans(text: str) -> Iterator[Span]:
    end = 0
    for match in _IDENTIFIER_REST.finditer(text):
        start = _extend_left(text, match.start(), end, _IDENTIFIER_START)
        end = match.end()
        value = text[start:end].lstrip("._%-" if ")" in match[0] else "._%-(")
        is_identifier_like = (
            "@" in value or len(_extract_digits(value)) >= _MIN_IDENTIFIER_DIGITS
        )
        if is_identifier_like and len(value) >= _MIN_IDENTIFIER_LENGTH:
            yield Span(None, end - len(value), end)
