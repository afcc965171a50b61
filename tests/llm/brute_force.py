"""Brute-force reference implementations of the corpus operators."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tallyhouse.llm.tokens import read_tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def encode_text(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def is_in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def expected_near_duplicate_rows(
    texts: Mapping[int, str | None], threshold: Fraction
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) rows based on all-pairs Jaccard similarity."""
    shingles = {
        doc_id: set(map(hash, build_shingles(text))) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingles[a] & shingles[b])
            if Fraction(overlap, min_size + max_size - overlap) >= threshold:
                groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    ]


def expected_stripped_rows(docs: Sequence[tuple], min_sites: int) -> list[tuple]:
    """Strip boilerplate from (doc_id, text, site) rows and return (doc_id, text, n_lines, n_removed) rows."""
    sites_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    sites_by_line[""], rows = set(), []
    for doc_id, text, _ in docs:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        rows.append(
            (
                doc_id,
                None if text is None else "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return rows


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance or, with ``anywhere``, the minimum distance to any substring of ``text``."""
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_char in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (char != pattern_char),
                )
            )
    return min(row) if anywhere else row[-1]


def expected_unigram_rows(
    docs: Iterable[tuple], train_texts: Iterable[str | None]
) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score) for each (doc_id, text) row."""
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total, rows = counts.total(), []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return rows


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(_extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(_extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


_PLAIN_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(_extract_digits(text)) <= 19 and _passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_plain_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans of unobfuscated PII, sorted by start offset and then by rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PLAIN_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_roc_auc(scores_and_labels: Sequence[tuple[float, int]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
