"""Tokenizers that split text into an array of tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract_all, rtrim, split, when

ASCII_WORD_PATTERN = r"\w+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"

# Also matches the empty token produced by an empty line or by a separator before the first word.
_ASCII_WORD_OR_LEADING_EMPTY_PATTERN = r"\w+|\A(?=\z|\W++\w)"


def space_tokens(line: Column) -> Column:
    """Split on each space, preserving case, punctuation and other whitespace.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty line yields
    one empty token, and a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(array())


def extract_tokens(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, preserving case."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_tokens(line: Column, keep_empty: bool = True) -> Column:
    """Split on runs of characters outside ``[A-Za-z0-9_]``, preserving case.

    With ``keep_empty``, empty tokens follow the same rule as in :func:`space_tokens`. Lowercase
    the tokens rather than the line, because a few non-ASCII letters lowercase to ASCII ones.
    """
    return extract_tokens(
        line, _ASCII_WORD_OR_LEADING_EMPTY_PATTERN if keep_empty else ASCII_WORD_PATTERN
    )
