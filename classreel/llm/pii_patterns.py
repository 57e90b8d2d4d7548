"""Regex patterns for locating PII: spans that are certain from their format alone, and candidates to be classified.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A span of one kind of PII from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *CERTAIN_KINDS,
    "iban",
    "national_id",
    "secret",
    "name",
    "address",
    "birth_date",
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
)

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_RUN_START = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_DIGITS = tuple(string.digits)
_BASE64 = r"""[A-Za-z0-9+][A-Za-z0-9+/]{19,}+={0,2}+(?=\.?(?![^\s"',;]))"""
_KEY_LABEL = "[A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]++"


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def passes_luhn(value: str) -> bool:
    """Return whether the digits of ``value`` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


_CERTAIN_NUMBER_PATTERNS: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), is_ipv4),
    (
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda card: 14 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
    ),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda phone: 10 <= len(extract_digits(phone)) <= 15,
    ),
]

# Entries are (kind, trigger substrings, high-recall pattern); a pattern runs only if the text contains a trigger.
# A candidate is the ``value`` group, or else the whole match, extended to the end of the ``rest`` group if there is one.
_CANDIDATE_PATTERNS: list[tuple[str, tuple[str, ...], re.Pattern]] = [
    (kind, triggers, re.compile(pattern))
    for kind, triggers, pattern in [
        (
            "email",
            ("[at]", "(at)"),
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+",
        ),
        (
            "ip",
            (":",),
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        ),
        ("card", _DIGITS, r"[0-9](?<![0-9]{2})(?:[ .-]?[0-9]){12,18}(?![ .-]?[0-9])"),
        (
            "phone",
            _DIGITS,
            r"(?:\([0-9]{2,5}\) ?|[0-9](?<![0-9]{2})[0-9]{1,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
        ),
        (
            "iban",
            _DIGITS,
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "national_id",
            _DIGITS,
            r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]",
        ),
        (
            "secret",
            ("=", ":"),
            rf"""[=:](?<=[\w "'].) ?["']?(?P<value>{_BASE64}|[^\s"',;/]{{8,}}+)""",
        ),
        (
            "secret",
            ("PRIVATE KEY",),
            f"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}",
        ),
        (
            "secret",
            KEY_PREFIXES,
            rf"(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}+(?:\.[A-Za-z0-9_-]+)*",
        ),
        (
            "name",
            (" ",),
            rf"{_CAPITAL}(?<!\w.)({_SMALL})(?= (?!.\1\b)(?P<rest>{_CAPITAL}{_SMALL})\b)",
        ),
        (
            "name",
            ("Mr", "Ms", "Dr", "Prof"),
            rf"(?:Mrs?|Ms|Dr|Prof)\.? (?P<value>{_CAPITAL}{_SMALL})\b(?! {_CAPITAL})",
        ),
        (
            "address",
            _DIGITS,
            rf"[0-9](?<!\w.)[0-9]{{0,4}}[a-z]?,?(?: {_CAPITAL}{_SMALL}){{2,4}}",
        ),
        (
            "birth_date",
            _DIGITS,
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        ),
    ]
]


def find_certain_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers.

    Each kind is matched left to right without overlap. An invalid match is dropped without retrying a shorter one.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in _DIGITS):
        for kind, pattern, is_valid in _CERTAIN_NUMBER_PATTERNS:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str, certain_spans: list[Span]) -> list[Span]:
    """Find the distinct candidate PII spans that do not overlap any of ``certain_spans``."""
    certain_mask, candidates = bytearray(len(text)), {}
    for span in certain_spans:
        certain_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    for kind, triggers, pattern in _CANDIDATE_PATTERNS:
        if any(trigger in text for trigger in triggers):
            start_group = "value" if "value" in pattern.groupindex else 0
            end_group = "rest" if "rest" in pattern.groupindex else start_group
            candidates |= dict.fromkeys(
                Span(kind, m.start(start_group), m.end(end_group))
                for m in pattern.finditer(text)
            )
    return [
        span for span in candidates if certain_mask.find(1, span.start, span.end) < 0
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, trying only where one can begin: the last match's end or the start of a local-part run."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_FROM_RUN_START.search(text, end):
        end = match.end()
        yield Span("email", match.start(), end)
