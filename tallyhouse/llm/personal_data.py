"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is, and again after transducers normalize homoglyphs, spelled-out English digits and
"at"/"dot" obfuscation. Each transducer records its edits, so matches in the normalized text are reported at their
offsets in the source text.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import make_text_udf, sanitize_text

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Maps Cyrillic letters, Greek letters and punctuation to visually similar ASCII characters.
_HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХаеорсухѕіј" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινο" "−。",
        "ABEKMHOPCTXaeopcyxsij" "ABEZHIKMNOPTYXaivo" "-.",
    )
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_INVISIBLE_CHAR_PATTERN = re.compile(
    r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"
)
_DIGIT_NAME_PATTERN = rf"(?ai:{'|'.join(_DIGIT_NAMES)})\b"
_SPELLED_NUMBER_PATTERN = re.compile(
    rf"\b(?=[zotfsenpZOTFSENP])(?:({_DIGIT_NAME_PATTERN})(?:[ ,-]{{1,2}}(?={_DIGIT_NAME_PATTERN}))?|(?ai:plus) (?=[0-9]|{_DIGIT_NAME_PATTERN}))"
)
_OBFUSCATED_DOT_PATTERN = r" ?[\[({<] ?(?ai:dot|\.) ?[\])}>] ?| (?ai:dot) "
# A bare "at" is common in English, so it only matches before a domain whose dot is also obfuscated.
_OBFUSCATED_AT_PATTERN = rf" ?[\[({{<] ?(?ai:at|@) ?[\])}}>] ?| @ | AT | at (?=[A-Za-z0-9-]{{1,63}}+(?:{_OBFUSCATED_DOT_PATTERN}))"
_OBFUSCATED_SEPARATOR_PATTERN = re.compile(
    rf"(?=[ \[({{<])(?:({_OBFUSCATED_AT_PATTERN})|{_OBFUSCATED_DOT_PATTERN})"
)

_TRANSDUCERS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (_INVISIBLE_CHAR_PATTERN, lambda match: ""),
    (
        _SPELLED_NUMBER_PATTERN,
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())) if match[1] else "+",
    ),
    (_OBFUSCATED_SEPARATOR_PATTERN, lambda match: "@" if match[1] else "."),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then in ``PII_KINDS`` order.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``disguised`` flag for obfuscation.
    Unobfuscated spans of each kind are the leftmost non-overlapping matches, and are kept regardless of other matches.
    An IP address has four octets up to 255, a card number has 14 to 19 digits that pass the Luhn check, and a phone
    number has a plus sign and 10 to 15 digits.

    Null or empty text has no spans. Duplicate rows and rows with a null ``doc_id`` each produce a row, and empty input
    produces empty output. Text is never truncated, and other columns are ignored.
    """
    spans_udf = make_text_udf(
        lambda texts: [find_pii_spans(text) for text in texts], _SPANS_SCHEMA
    )
    return docs.select("doc_id", spans_udf(sanitize_text()).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII spans in ``text`` with placeholders like ``[EMAIL]``, merging overlaps and preserving nulls."""
    redact_udf = make_text_udf(
        lambda texts: [_redact_text(text) for text in texts], "string"
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf(sanitize_text()))
    )


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as described in :func:`find_personal_data`."""
    obfuscated_by_span = dict.fromkeys(_find_identifiers(text), False)
    normalized = _normalize_homoglyphs(text)
    rewrites = []
    for pattern, output in _TRANSDUCERS:
        rewrites.append(_RewrittenText(normalized, pattern, output))
        normalized = rewrites[-1].text
    for kind, start, end in _find_identifiers(normalized) if normalized != text else ():
        for rewrite in reversed(rewrites):
            start = rewrite.source_of(start)[0]
            end = rewrite.source_of(end - 1)[1]
        obfuscated_by_span.setdefault((kind, start, end), True)
    spans = [
        (*span, is_obfuscated) for span, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


class _RewrittenText:
    """A transducer's output ``text``, with an offset mapping back to the source."""

    def __init__(
        self, source: str, pattern: re.Pattern, output: Callable[[re.Match], str]
    ):
        # Each edit is (output start, output end, source start, source end).
        self._edits = [(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement, (_, end, _, source_end) = output(match), self._edits[-1]
            start = end + match.start() - source_end
            self._edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace, source)

    def source_of(self, offset: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``offset``."""
        _, end, source_start, source_end = self._edits[
            bisect_right(self._edits, offset, key=lambda edit: edit[0]) - 1
        ]
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


def _normalize_homoglyphs(text: str) -> str:
    """Replace each homoglyph with a single ASCII character, preserving offsets."""
    table = {
        ord(char): _to_ascii_char(char)
        for char in set(_NON_LATIN_PATTERN.findall(text))
    }
    return text.translate(table) if table else text


def _to_ascii_char(char: str) -> str:
    if char.isdigit():
        return str(unicodedata.digit(char))
    if unicodedata.category(char) == "Pd":
        return "-"
    normalized = _HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    return normalized if len(normalized) == 1 and normalized.isascii() else char


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Scan backwards from the "@" to avoid quadratic time on very long words.
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = match.start()
        if start < match.start():
            cursor = match.end()
            yield "email", start, cursor
    for kind, pattern, is_valid in (
        ("ip", _IPV4_PATTERN, _is_ipv4_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ipv4_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= sum(map(str.isdigit, text)) <= 15


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in find_pii_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
