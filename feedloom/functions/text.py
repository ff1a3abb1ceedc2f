"""Markup stripping and tokenisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase words that are too common to be informative.
STOP_WORDS = ("the", "and", "for", "with", "that", "this", "我们", "可以")


def strip_tags(text: Column) -> Column:
    """Remove markup tags, matched from a `<` to the next `>` on the same line."""
    # The second alternative consumes the rest of a line with no `>`, keeping runtime linear for unmatched `<`.
    return F.regexp_replace(text, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")


def extract_letter_runs(text: Column) -> Column:
    """Extract all maximal sequences of Unicode letters, in order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def is_word(token: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return false for single letters, two-letter ASCII tokens and stop words."""
    return (
        (F.octet_length(token) > 2)
        & (F.char_length(token) > 1)
        & ~F.lower(token).isin(*stop_words)
    )
