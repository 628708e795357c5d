"""Strict integer parsing of text fields.

Spark's cast trims blanks and accepts forms such as ``' 1'``; the text
formats this library reads do not.  A field is an integer only when it is an
optional sign followed by ASCII digits and fits the target width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (\z: the very end of the text).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_TYPES = {32: "int", 64: "bigint"}


def parse_integer(field: Column, bits: int = 32) -> Column:
    """The field as an integer of the given width, NULL when it is not one."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast(_TYPES[bits]))


def is_integer(field: Column, bits: int = 32) -> Column:
    """True when the field is a strict integer of the given width."""
    return F.coalesce(parse_integer(field, bits).isNotNull(), F.lit(False))
