"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords that precede an
identifier. A parser for each PII kind then scans left and right of its anchor for the match boundaries and validates
the candidate. Text without anchors is scanned once and never parsed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtick.llm.arrays import as_objects
from roadtick.llm.tasks import map_rows

BASE_KINDS = ("email", "ip", "card", "phone")

# Context keywords that precede an identifier, and street address suffixes.
_ACCOUNT_CUES = (
    "account",
    "acct",
    "routing",
    "passport",
    "ssn",
    "social security",
    "tax id",
)
_SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey")
_STREET_WORDS = ("street", "avenue", "road", "boulevard", "lane", "drive")

_MAILBOX_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN_RE = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_RE = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IPV4_TAIL_RE = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS_RE = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER_RE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE_RE = re.compile(r" ?(\(?[0-9][ ().0-9-]+[0-9])")
_IBAN_RE = re.compile(r"[ :]{1,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_ACCOUNT_RE = re.compile(
    r"(?: (?:number|no\.?))?[ :#=]{1,3}([a-z]{0,2}[0-9](?:[ -]?[0-9]){5,}+)(?![a-z0-9])"
)
_SECRET_RE = re.compile(r"""["']? ?[=:] ?["']?([^\s"',;&]{6,})""")
_USER_INFO_RE = re.compile(r"([^\s/@]++)@")
_ACCESS_KEY_RE = re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
_HEX_GROUPS_RE = re.compile(r"[0-9a-f:]*+")
_STREET_PREFIX_RE = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w.'-]*){1,3}\Z"
)


class Span(NamedTuple):
    """A PII match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's position in the ASCII-lowercased ``text``. A match must not start before ``floor``."""

    text: str
    original: str
    start: int
    end: int
    floor: int

    def reach_left(self, characters: frozenset[str] | str, end: int) -> int:
        """Return the start offset of the run of ``characters`` that ends at ``end``."""
        while end > self.floor and self.text[end - 1] in characters:
            end -= 1
        return end


#: ``(start, end, is_valid)`` for the range a parser consumed, or ``None`` if the candidate is malformed.
_ParseResult = tuple[int, int, bool] | None


def _parse_email(anchor: _Anchor) -> _ParseResult:
    start = anchor.reach_left(_MAILBOX_CHARACTERS, anchor.start)
    domain = _DOMAIN_RE.match(anchor.text, anchor.end)
    return (start, domain.end(), True) if domain and start < anchor.start else None


def _parse_obfuscated_email(anchor: _Anchor) -> _ParseResult:
    mailbox_end = anchor.reach_left(" ", anchor.start)
    start = anchor.reach_left(_MAILBOX_CHARACTERS, mailbox_end)
    domain = _OBFUSCATED_DOMAIN_RE.match(anchor.text, anchor.end)
    return (start, domain.end(), True) if domain and start < mailbox_end else None


def _parse_ipv4(anchor: _Anchor) -> _ParseResult:
    if not (tail := _IPV4_TAIL_RE.match(anchor.text, anchor.end - 1)):
        return None
    start = anchor.reach_left(string.digits, anchor.start)
    octets = [octet.lstrip("0") for octet in anchor.text[start : tail.end()].split(".")]
    return start, tail.end(), all((len(octet), octet) <= (3, "255") for octet in octets)


def _parse_ipv6(anchor: _Anchor) -> _ParseResult:
    text = anchor.text
    start = anchor.reach_left(string.hexdigits + ":", anchor.start)
    end = _HEX_GROUPS_RE.match(text, anchor.end).end()
    if (
        text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
        or not _extract_digits(text[start:end])
    ):
        return start, end, False
    try:
        return (
            start,
            end,
            bool(ipaddress.IPv6Address(text[start:end])) and end - start > 6,
        )
    except ValueError:
        return start, end, False


def _parse_card(anchor: _Anchor) -> _ParseResult:
    match = _DIGIT_GROUPS_RE.match(anchor.text, anchor.start)
    digits = _extract_digits(match[0])
    return *match.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(anchor: _Anchor) -> _ParseResult:
    match = _PHONE_NUMBER_RE.match(anchor.text, anchor.end)
    return match and (
        anchor.start,
        match.end(),
        8 <= len(_extract_digits(match[0])) <= 15,
    )


def _parse_iban(anchor: _Anchor) -> _ParseResult:
    """Parse the longest IBAN candidate that ends at a word boundary and passes the mod-97 checksum."""
    if not (match := _IBAN_RE.match(anchor.text, anchor.end)):
        return None
    for end in range(match.end(), match.start(1) + 14, -1):
        iban = anchor.text[match.start(1) : end].replace(" ", "")
        remainder = (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
        )
        if (
            remainder == 1
            and anchor.text[end - 1] != " "
            and not anchor.text[end : end + 1].isalnum()
        ):
            return match.start(1), end, True
    return None


def _parse_access_key(anchor: _Anchor) -> _ParseResult:
    match = _ACCESS_KEY_RE.match(anchor.original, anchor.start)
    return match and (*match.span(), True)


def _parse_street_address(anchor: _Anchor) -> _ParseResult:
    if (
        not anchor.original[anchor.start + 1].isupper()
        or anchor.text[anchor.end : anchor.end + 1].isalnum()
    ):
        return None
    prefix = _STREET_PREFIX_RE.search(
        anchor.original, max(anchor.start - 80, anchor.floor), anchor.start
    )
    return prefix and (prefix.start(), anchor.end, True)


def _make_cue_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Callable[[_Anchor], _ParseResult]:
    """Build a parser for the value that follows an anchor. Keyword anchors that start mid-word are ignored."""

    def parse(anchor: _Anchor) -> _ParseResult:
        inside_word = (
            anchor.start > 0
            and anchor.text[anchor.start - 1 : anchor.start + 1].isalpha()
        )
        match = None if inside_word else pattern.match(anchor.text, anchor.end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


_GRAMMAR = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (string.digits, _parse_card),
    "phone": (["+"], _parse_phone),
    "spelled_email": (["[at]", "(at)"], _parse_obfuscated_email),
    "ipv6": ([":"], _parse_ipv6),
    "local_phone": (
        ["tel:", "phone:", "fax:"],
        _make_cue_parser(
            _LOCAL_PHONE_RE, lambda text: 7 <= len(_extract_digits(text)) <= 15
        ),
    ),
    "street": ([f" {word}" for word in _STREET_WORDS], _parse_street_address),
    "iban": (["iban"], _parse_iban),
    "account": (_ACCOUNT_CUES, _make_cue_parser(_ACCOUNT_RE)),
    "login": (["://"], _make_cue_parser(_USER_INFO_RE)),
    "secret": (
        _SECRET_CUES,
        _make_cue_parser(_SECRET_RE, lambda text: not text.rstrip(".").isalpha()),
    ),
    "access_key": (["akia"], _parse_access_key),
}
KINDS = tuple(_GRAMMAR)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in _GRAMMAR.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parse))
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in ``KINDS`` order) and then by position.

    Spans of the same kind never overlap: the leftmost candidate is consumed in full, and no part of an invalid
    candidate is retried. Spans of different kinds may overlap.
    """
    lowercased = (text or "").encode().lower().decode()
    spans = defaultdict(list)
    consumed = dict.fromkeys(KINDS, 0)
    for last_index, (kind, length, parse) in _build_automaton().iter(lowercased):
        start = last_index + 1 - length
        if start >= consumed[kind] and (
            parsed := parse(
                _Anchor(lowercased, text, start, last_index + 1, consumed[kind])
            )
        ):
            start, consumed[kind], is_valid = parsed
            if is_valid:
                spans[kind].append(Span(kind, start, consumed[kind]))
    return [span for kind in KINDS for span in spans[kind]]


def detect_pii(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` that ``scan`` finds in ``text``, for each input row.

    The base kinds are email addresses, IPv4 addresses, card numbers (16 to 19 digits that pass the Luhn check) and
    phone numbers (8 to 15 digits after a plus sign). The other ``KINDS`` only add spans. A null text has no spans.
    Duplicate rows are preserved, and other columns are ignored. No shuffle is required.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_rows(
        documents,
        keep,
        [col("text")],
        lambda texts: [list(map(scan, as_objects(texts)))],
        schema,
    )


def redact(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and the redacted ``text`` for each input row.

    Each PII span is replaced with a tag such as ``[EMAIL]``. Overlapping spans are merged and use the first
    span's tag. A null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [list(map(_redact_text, as_objects(texts)))]

    return map_rows(documents, keep, [col("text")], redact_batch, "text string")


def _redact_text(text: str | None) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        scan(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]
