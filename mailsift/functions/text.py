"""Text cleaning as built-in Spark expressions.

The cleaning runs in a fixed order, and the order matters: punctuation is
deleted before stop words are matched, so ``don't`` becomes ``dont`` and
survives the first stop list; non-ASCII punctuation survives the first pass
and only separates terms in the second.

1. ``strip_punctuation``: delete the 32 ASCII punctuation characters.
2. ``split_words``: split on runs of Unicode white space (plus U+001C-U+001F).
3. ``remove_stop_words``: drop tokens whose lower-case form is a stop word.
4. ``join_tokens``: rebuild one space-separated string.
5. ``analyze_terms``: lower-case, keep runs of two or more word characters
   (Unicode letters, decimal digits, underscore), drop a second stop list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \p{Punct} without the Unicode flag is exactly the ASCII punctuation set
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"\p{Punct}"
# Maximal runs of characters that are neither Unicode white space nor U+001C-U+001F.
WORD_RUN = r"(?U)[^\s\x{1C}-\x{1F}]+"
# Maximal runs of two or more Unicode letters, decimal digits or underscores.
TERM_RUN = r"[\p{L}\p{Nd}_]{2,}"


def strip_punctuation(text: Column) -> Column:
    """Delete ASCII punctuation, putting nothing in its place."""
    return F.regexp_replace(text, ASCII_PUNCTUATION, "")


def split_words(text: Column) -> Column:
    """Array of the white-space separated words of ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Keep tokens whose lower-case form is not a stop word; case, order and
    repeats of the kept tokens are unchanged."""
    words = sorted(set(stop_words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def clean_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Steps 1-3: the cleaned tokens of a message."""
    return remove_stop_words(split_words(strip_punctuation(text)), stop_words)


def join_tokens(tokens: Column) -> Column:
    """Tokens joined by single spaces; an empty array gives ``""``."""
    return F.coalesce(F.array_join(tokens, " "), F.lit(""))


def analyze_terms(text: Column, stop_words: Sequence[str]) -> Column:
    """Lower-case terms of two or more word characters, minus stop words."""
    terms = F.regexp_extract_all(F.lower(text), F.lit(TERM_RUN), 0)
    words = sorted(set(stop_words))
    if not words:
        return terms
    return F.filter(terms, lambda t: ~t.isin(words))


def message_terms(text: Column, first_stop_words: Sequence[str], second_stop_words: Sequence[str]) -> Column:
    """The whole cleaning chain, from a raw message to its terms."""
    return analyze_terms(join_tokens(clean_tokens(text, first_stop_words)), second_stop_words)
