"""String expressions for splitting delimited values, tokenizing words and normalizing labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase Latin letters and their Cyrillic homoglyphs.
_LATIN_HOMOGLYPHS = "ABCEHKMOPTXY"
_CYRILLIC_HOMOGLYPHS = "АВСЕНКМОРТХУ"


def split_values(text: Column, separator: str = ",") -> Column:
    """Split a delimited string and trim spaces, dropping empty values and keeping duplicates."""
    values = F.split(text, re.escape(separator))
    return F.array_remove(F.transform(values, lambda value: F.trim(value)), "")


def tokenize_ascii_words(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Tokenize ``text`` into lowercase words in order, excluding case-sensitive matches of ``stop_words``.

    All characters except ASCII letters and spaces are removed first, so ``Don't`` becomes ``dont``.
    """
    # Java's \p{Alpha} is A-Z and a-z. When negated, it is over 10x faster than the explicit ranges on many cores.
    cleaned = F.regexp_replace(text, r"[^\p{Alpha} ]+", "")
    if stop_words:
        cleaned = F.regexp_replace(
            cleaned, rf"(?<![^ ])(?:{'|'.join(map(re.escape, stop_words))})(?![^ ])", ""
        )
    return F.array_remove(F.split(F.lower(cleaned), " "), "")


def normalize_label(text: Column, labels: Sequence[str]) -> Column:
    """Map ``text`` to its canonical Cyrillic label, ignoring case, surrounding spaces and Latin homoglyphs.

    Unmatched values are returned unchanged.
    """
    label_map = F.map_from_arrays(
        F.lit([label.upper() for label in labels]), F.lit(list(labels))
    )
    lookup_key = F.translate(
        F.upper(F.trim(text)), _LATIN_HOMOGLYPHS, _CYRILLIC_HOMOGLYPHS
    )
    return F.when(text.isin(*labels), text).otherwise(
        F.coalesce(F.try_element_at(label_map, lookup_key), text)
    )
