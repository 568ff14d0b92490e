"""Text expressions: product extraction, topic search, tokenising, stop words.

Patterns are Java regexes with Unicode flags, so Cyrillic and other scripts are
matched, lower-cased and kept as letters exactly like Latin text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.functions.columns import col

UNKNOWN_PRODUCT = "Невідомо"  # "unknown" in Ukrainian, the platform's label

# English stop words removed before counting feedback words.
STOP_WORDS = (
    "a", "about", "after", "all", "am", "an", "and", "any", "are", "as", "at", "be", "been",
    "but", "by", "for", "from", "had", "has", "have", "he", "her", "his", "i", "in", "is",
    "it", "its", "me", "my", "no", "nor", "not", "of", "on", "or", "our", "she", "so",
    "that", "the", "their", "them", "they", "this", "to", "too", "very", "was", "we",
    "were", "with", "you", "your",
)


def extract_product(description: str | Column, default: str = UNKNOWN_PRODUCT) -> Column:
    """Text between the first pair of single quotes, else ``default``.

    An apostrophe inside a word also counts as a quote, as in the platform's
    own extraction; the span is kept verbatim (case, spaces, script).
    """
    found = F.regexp_extract(col(description), "'([^']+)'", 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(default))


def matches_topic(text: str | Column, topic: str) -> Column:
    """Case-insensitive Unicode regex search; a blank topic keeps everything."""
    if topic == "":
        return F.lit(True)
    return F.coalesce(col(text).rlike("(?iU)" + topic), F.lit(False))


def word_tokens(text: str | Column) -> Column:
    """Lower-case, delete all but letters, digits, underscores and spaces, split.

    ``don't`` becomes ``dont`` and emoji vanish. Returns an array without empty
    strings; null text gives an empty array.
    """
    lowered = F.lower(col(text))
    cleaned = F.regexp_replace(lowered, r"(?U)[^\p{L}\p{N}_\s]", "")
    parts = F.split(F.trim(F.regexp_replace(cleaned, r"(?U)\s+", " ")), " ")
    return F.when(col(text).isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(parts, lambda w: w != F.lit(""))
    )


def remove_words(tokens: Column, words: tuple[str, ...] | list[str] = STOP_WORDS) -> Column:
    """Drop listed words from a token array, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.filter(tokens, lambda w: ~F.array_contains(stop, w))


def lexicon_tokens(text: str | Column) -> Column:
    """Words for sentiment scoring: runs of letters and apostrophes, lower-cased,
    with apostrophes trimmed from both ends (so ``don't`` stays one word)."""
    runs = F.regexp_extract_all(F.lower(col(text)), F.lit(r"[\p{L}'’]+"), 0)
    trimmed = F.transform(runs, lambda w: F.regexp_replace(w, r"^['’]+|['’]+$", ""))
    return F.filter(trimmed, lambda w: w != F.lit(""))
