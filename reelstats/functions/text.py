"""Words of free text.

Text is lower-cased with Unicode default case mapping (no locale) and a word
is a maximal run of Unicode letters or digits.  Everything else separates
words: apostrophes, hyphens, combining marks, symbols and emoji.  There is no
normalisation, so a decomposed accent splits a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters (category L) and digits (category N).
WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of a text column, in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
