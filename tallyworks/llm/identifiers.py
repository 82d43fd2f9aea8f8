"""PII detection within a single text: rule-based matches and candidate identifiers.

Offsets are in code points, and end offsets are exclusive. Every search is linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Match a number with six or more digits in short groups, or a token containing a digit or "@".
_NEXT_GROUP = r"\)? \(?[0-9]{2,4}(?!\.?[0-9])|[).-][0-9]{2,7}"
_GROUPED_NUMBER = rf"(?=(?:[ ().+-]{{0,2}}[0-9]){{6}})\+?\(?[0-9]{{1,5}}(?:{_NEXT_GROUP}){{1,5}}(?![\w@])"
_IDENTIFIER_TOKEN = r"(?=[\w.%+-]*?[0-9@])[\w@+][\w@.%+-]{4,126}\w(?![\w@])"
_CANDIDATE = re.compile(rf"(?<![\w@.%+-])(?:{_GROUPED_NUMBER}|{_IDENTIFIER_TOKEN})")

_DIGITS_TO_NINE = str.maketrans(string.digits, "9" * 10)
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48


class Span(NamedTuple):
    """A character range in a text. ``kind`` is None for a candidate that no rule matched."""

    kind: str | None
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return the rule-based matches, sorted by start offset and then in ``PII_TYPES`` order.

    Each PII type is scanned independently, left to right and without overlaps. A match that fails
    validation is dropped, and its substrings are not retried.
    """
    spans = [Span("email", *offsets) for offsets in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Anchor the search on "@" to avoid quadratic rescanning of long tokens that don't contain one.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield candidate identifiers from the text not covered by ``known_spans``."""
    position = 0
    for _, start, end in [*known_spans, Span(None, len(text), len(text))]:
        yield from (
            Span(None, *match.span())
            for match in _CANDIDATE.finditer(text, position, start)
        )
        position = max(position, end)


def extract_lexical_patterns(text: str, span: Span) -> list[str]:
    """Return a span's patterns: a wildcard with two context tokens, or its word shape with at most one."""
    left_tokens = _tokenize_context(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    )
    right_tokens = _tokenize_context(text[span.end : span.end + _CONTEXT_CHARS])
    far_left, left = ["^", "^", *left_tokens][-2:]
    right, far_right = [*right_tokens, "$", "$"][:2]
    shape = _LETTERS.sub("a", text[span.start : span.end]).translate(_DIGITS_TO_NINE)
    context_patterns = [
        f"{far_left} {left} <*>",
        f"{left} <*> {right}",
        f"<*> {right} {far_right}",
    ]
    return [*context_patterns, f"{left} <{shape}>", f"<{shape}> {right}", f"<{shape}>"]


def _tokenize_context(context: str) -> list[str]:
    return context.lower().translate(_DIGITS_TO_NINE).split()
