"""Column expressions for article text, tokenization and symbol normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    translate,
    trim,
    upper,
    when,
)

from tickweave.settings import Lexicon

# A word is a maximal sequence of Unicode letters and digits.
WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def article_text() -> Column:
    """Concatenate an article's title and description in lowercase. Returns an empty string if both are null."""
    return lower(concat_ws(" ", "title", "description"))


def words(text: Column) -> Column:
    """Tokenize text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_CHARACTER + "+"), 0)


def keyword_score(text: Column, lexicon: Lexicon = Lexicon()) -> Column:
    """Count positive minus negative terms in lowercase text. Terms match as substrings and count at most once each."""
    score = lit(0.0)
    for term, polarity in lexicon.polarities.items():
        score = score + when(contains(text, lit(term)), polarity).otherwise(0)
    return score


def outlet_name(source: Column | str) -> Column:
    """Return an article's outlet, or ``unknown`` if it is null or empty."""
    return coalesce(nullif(source, lit("")), lit("unknown"))


def canonical_symbol(symbol: Column | str) -> Column:
    """Normalize a symbol by trimming spaces and uppercasing ASCII letters. Other letters are unchanged."""
    trimmed = trim(symbol)
    is_ascii = length(symbol) == octet_length(symbol)
    ascii_uppercased = translate(
        trimmed, string.ascii_lowercase, string.ascii_uppercase
    )
    return when(is_ascii, upper(trimmed)).otherwise(ascii_uppercased)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""
